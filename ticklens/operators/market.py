"""The market as a whole, and how single coins move with it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.json import market_cap_usd
from ticklens.functions.values import clean_price

#: Changes that differ by less than this are equal; sums of doubles are not exact.
ROUNDING = 1e-12


def _with_day_before(frame: DataFrame, value: str) -> DataFrame:
    """The rows whose coin has a value above 0 on this calendar day and on the one before, which is ``before``."""
    ordered = Window.partitionBy("coin_id").orderBy("date")
    # Values are tested after the window: a test before it would parse every body twice.
    paired = frame.select("*", F.lag(value).over(ordered).alias("before"), F.lag("date").over(ordered).alias("day_before"))
    adjacent = F.datediff("date", "day_before") == 1
    return paired.where(adjacent & (F.col(value) > 0) & (F.col("before") > 0)).drop("day_before")


def market_changes(prices: DataFrame) -> DataFrame:
    """Relative change of the summed market cap per day, over the coins with a cap above 0 on that day and the day before."""
    caps = _with_day_before(prices.select("coin_id", "date", market_cap_usd("full_response").alias("cap")), "cap")
    return caps.groupBy("date").agg((F.sum("cap") / F.sum("before") - 1).alias("market"))


def _varies(change: str) -> Column:
    return F.max(change) - F.min(change) > ROUNDING


def market_follow(prices: DataFrame) -> DataFrame:
    """How closely each coin's daily price changes follow the market's, itself included.

    ``n_days`` counts the days on which both changed, or could have; coins without such a day
    are absent.  ``beta`` is the coin's change for each unit of market change, NULL where the
    market's change is the same on all these days.  ``correlation`` is NULL also where the coin's is.
    Gaps are never bridged.
    """
    # Bodies are parsed for the caps alone.  The market has one row per calendar day, whatever the number of coins.
    priced = _with_day_before(prices.select("coin_id", "date", clean_price("usd_price").alias("price")), "price")
    changes = priced.select("coin_id", "date", (F.col("price") / F.col("before") - 1).alias("change"))
    both = changes.join(market_changes(prices), "date")
    together = F.covar_pop("change", "market")
    return both.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.when(_varies("market"), F.try_divide(together, F.var_pop("market"))).alias("beta"),
        F.when(
            _varies("market") & _varies("change"),
            F.try_divide(together, F.stddev_pop("change") * F.stddev_pop("market")),
        ).alias("correlation"),
    )
