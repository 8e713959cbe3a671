"""The two analytical reports: monthly averages and rebounds after falls.

Every operator takes a price frame with at least ``coin_id``, ``date`` and
``usd_price`` (and ``full_response`` where a market cap is read).  Lags count
rows, not calendar days: a gap in the series does not break a run of falls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.dates import year_month
from ticklens.functions.json import market_cap_usd
from ticklens.functions.values import clean_price

KEY, DATE, VALUE = "coin_id", "date", "usd_price"


def _series_window(key: str = KEY, date: str = DATE):
    return Window.partitionBy(key).orderBy(date)


def price_lags(prices: DataFrame, n: int = 4, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Attach ``lag1`` .. ``lagN``: the prices of the N previous rows of the same series.

    All lags share one window, so Spark plans one shuffle on the key and one sort.
    """
    w = _series_window(key, date)
    price = clean_price(value)
    return prices.select(
        F.col(key),
        F.col(date),
        price.alias(value),
        *[F.lag(price, k).over(w).alias(f"lag{k}") for k in range(1, n + 1)],
    )


def _rebound_condition(drops: int, value: str = VALUE):
    # usd_price > lag1 < lag2 < ... < lag(drops+1); comparisons with NULL are not true.
    cond = F.col(value) > F.col("lag1")
    for k in range(1, drops + 1):
        cond = cond & (F.col(f"lag{k}") < F.col(f"lag{k + 1}"))
    return cond


def rebound_events(prices: DataFrame, drops: int = 3, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Rows whose price rises right after at least ``drops`` strict falls in a row.

    A tie or a NULL anywhere in the five prices breaks the pattern.  ``rebound``
    is the rise in dollars, ``usd_price - lag1``.
    """
    lagged = price_lags(prices, drops + 1, key, date, value)
    return lagged.where(_rebound_condition(drops, value)).select(
        key, date, value, "lag1", (F.col(value) - F.col("lag1")).alias("rebound")
    )


def average_rebound(prices: DataFrame, drops: int = 3, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Per series, the mean dollar rise over its rebound events; series without events are absent."""
    return (
        rebound_events(prices, drops, key, date, value)
        .groupBy(key)
        .agg(F.avg("rebound").alias("avg_uptake_price"))
    )


#: Words of 64 bits in the filter that keeps newest rows: at most so many rows are sent to all tasks.
FILTER_WORDS = 1 << 20


def newest_rows(prices: DataFrame, *columns: str, key: str = KEY, date: str = DATE) -> DataFrame:
    """Each series' row of its newest day (all of them when several share it).

    The newest days come from two narrow columns.  Each sets a bit of a filter whose
    size doesn't depend on the number of series, and the scan keeps only rows whose bit
    is set: all newest rows, and few others up to some ten million series.  So bodies of
    older rows are neither sorted nor shuffled.
    """
    place = F.xxhash64(key, date)
    word = F.pmod(F.shiftright(place, 6), F.lit(FILTER_WORDS)).alias("_word")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))
    newest = prices.groupBy(key).agg(F.max(date).alias(date))
    marks = newest.groupBy(word).agg(F.bit_or(bit).alias("_marks"))
    marked = prices.select(key, date, *columns, word).join(F.broadcast(marks), "_word")
    marked = marked.where(F.col("_marks").bitwiseAND(bit) != 0)
    by_day = F.rank().over(Window.partitionBy(key).orderBy(F.desc(date)))
    return marked.withColumn("_rank", by_day).where(F.col("_rank") == 1).select(key, date, *columns)


def latest_market_cap(prices: DataFrame, key: str = KEY, date: str = DATE, body: str = "full_response") -> DataFrame:
    """Market cap on each series' newest row, NULL when that row has none.

    Rows tied on the newest date each give a row.
    """
    newest = newest_rows(prices, body, key=key, date=date)
    return newest.select(key, date, market_cap_usd(body).alias("current_market_cap"))


def latest_prices(prices: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE,
                  body: str = "full_response") -> DataFrame:
    """Each series' newest stored row: its day, price (NaN as NULL) and market cap.

    Rows tied on the newest date each give a row.
    """
    newest = newest_rows(prices, value, body, key=key, date=date)
    return newest.select(key, date, clean_price(value).alias(value), market_cap_usd(body).alias("current_market_cap"))


def _current_caps(prices: DataFrame, key: str, date: str, body: str) -> DataFrame:
    """One market cap per series: that of its newest row."""
    caps = newest_rows(prices, body, key=key, date=date).select(key, market_cap_usd(body).alias("cap"))
    return caps.groupBy(key).agg(F.max("cap").alias("current_market_cap"))


def rebound_counts(prices: DataFrame, drops: int = 3, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Every series with its number of rebound events and their mean rise, NULL without events."""
    lagged = price_lags(prices, drops + 1, key, date, value)
    rise = F.when(_rebound_condition(drops, value), F.col(value) - F.col("lag1"))
    return lagged.groupBy(key).agg(F.count(rise).alias("n_events"), F.avg(rise).alias("avg_uptake_price"))


def rebound_summary(prices: DataFrame, drops: int = 3, key: str = KEY, date: str = DATE, value: str = VALUE,
                    body: str = "full_response") -> DataFrame:
    """Every series with its number of rebound events, mean rise (NULL without events) and current cap."""
    rebounds = rebound_counts(prices, drops, key, date, value)
    caps = _current_caps(prices, key, date, body)
    return rebounds.join(caps, key, "inner").select(key, "n_events", "avg_uptake_price", "current_market_cap")


def rebound_report(prices: DataFrame, drops: int = 3, key: str = KEY, date: str = DATE, value: str = VALUE,
                   body: str = "full_response") -> DataFrame:
    """Per series with at least one rebound: mean rise after the falls and the current market cap.

    Two per-key aggregates are joined on the key.  Bodies are read for the
    newest rows only (see :func:`newest_rows`); the lag branch shuffles only
    (key, date, price).  Both sides have one row per key, so the
    join is small and adaptive execution may broadcast it once their real size
    is known.
    """
    rebounds = average_rebound(prices, drops, key, date, value)
    caps = _current_caps(prices, key, date, body)
    return rebounds.join(caps, key, "inner").select(key, "avg_uptake_price", "current_market_cap")


def monthly_average(prices: DataFrame, key: str = KEY, date: str = DATE, value: str = VALUE) -> DataFrame:
    """Mean price of every series in every calendar month it has rows.

    ``year_month`` is unpadded (``2024-1``); NULL and NaN prices are ignored and
    a month with no price at all averages to NULL.
    """
    return (
        prices.select(F.col(key), year_month(date).alias("year_month"), clean_price(value).alias("_p"))
        .groupBy(key, "year_month")
        .agg(F.avg("_p").alias("usd_price_avg"))
    )
