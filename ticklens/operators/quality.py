"""Data-quality checks over the price table: gaps, staleness, coverage.

Warnings that a single-series loader would print are returned as rows, so
one job checks every series.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.dates import day_first
from ticklens.functions.values import clean_price
from ticklens.operators.series import date_steps

KEY, DATE = "coin_id", "date"


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


def _as_of(as_of) -> F.Column:
    return F.lit(as_of if as_of is not None else today_utc()).cast("date")


def gap_report(prices: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """Series whose daily steps are not all one day.

    ``n_gaps`` counts steps other than one day, ``gap_span_days`` sums their
    lengths (one more than the absent days per gap) and ``missing_days`` sums
    length minus one: the true number of absent days.  Rows with NULL prices
    are present days; series without gaps are absent.
    """
    steps = date_steps(prices, key, date).where(F.col("delta_days") != 1)
    return steps.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_gaps"),
        F.sum(F.col("delta_days").cast("long")).alias("gap_span_days"),
        F.sum((F.col("delta_days") - 1).cast("long")).alias("missing_days"),
    )


def stale_series(prices: DataFrame, as_of=None, key: str = KEY, date: str = DATE) -> DataFrame:
    """Series whose newest row is strictly before the day before ``as_of`` (default today, UTC).

    A series whose last row is exactly yesterday is current.
    """
    asof = _as_of(as_of)
    last = prices.groupBy(key).agg(F.max(date).alias("last_date"))
    return last.where(F.col("last_date") < F.date_sub(asof, 1)).select(
        key, "last_date", F.datediff(asof, F.col("last_date")).cast("int").alias("days_behind")
    )


def coin_quality_report(prices: DataFrame, as_of=None, key: str = KEY, date: str = DATE,
                        value: str = "usd_price", body: str = "full_response") -> DataFrame:
    """One row per series: coverage, NULL prices, missing bodies, missing days and staleness.

    The absent days need no window: over a series sorted by date the sum of
    (step - 1) telescopes to (last - first) - (rows - 1), so a single
    aggregation with map-side partial sums answers every column.
    """
    asof = _as_of(as_of)
    agg = prices.groupBy(key).agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(clean_price(value).isNull()).alias("null_prices"),
        F.count_if(F.col(body).isNull()).alias("missing_body"),
    )
    return agg.select(
        key, "first_date", "last_date", "n_rows", "null_prices", "missing_body",
        (F.datediff("last_date", "first_date") - (F.col("n_rows") - 1)).cast("long").alias("missing_days"),
        (F.col("last_date") < F.date_sub(asof, 1)).alias("is_stale"),
    )


def backfill_request_plan(prices: DataFrame, key: str = KEY, date: str = DATE) -> DataFrame:
    """One row per series and absent day strictly inside its stored range.

    ``url_date`` is the day-first form the market API expects.  Each step of
    more than one day expands to its absent days only, so the output size is
    the number of absent days.
    """
    w = Window.partitionBy(key).orderBy(date)
    prev = prices.select(key, date, F.lag(date).over(w).alias("_prev"))
    gaps = prev.where(F.datediff(F.col(date), F.col("_prev")) > 1)
    days = gaps.select(
        key, F.explode(F.sequence(F.date_add("_prev", 1), F.date_sub(F.col(date), 1))).alias(date)
    )
    return days.select(key, date, day_first(date).alias("url_date"))


def load_warnings(prices: DataFrame, as_of) -> DataFrame:
    """One row per series and warning: ``gap`` with the missing points, ``outdated`` for a series that ended early.

    ``missing_points`` sums the steps in days of all rows that do not follow the
    previous row by one day.  A series is outdated when its newest row is older
    than the day before ``as_of``.
    """
    previous = F.lag("date").over(Window.partitionBy("coin_id").orderBy("date"))
    steps = prices.select("coin_id", "date", F.datediff("date", previous).alias("step"))
    found = steps.groupBy("coin_id").agg(
        F.sum(F.when(F.col("step") != 1, F.col("step"))).alias("missing"), F.max("date").alias("latest_date")
    )
    late = F.col("latest_date") < F.date_sub(F.lit(as_of).cast("date"), 1)
    warning = lambda when, name, points: F.when(when, F.struct(F.lit(name).alias("warning"), points.alias("missing_points")))
    both = F.array_compact(F.array(
        warning(F.col("missing").isNotNull(), "gap", F.col("missing").cast("bigint")),
        warning(late, "outdated", F.lit(None).cast("bigint")),
    ))
    return found.select("coin_id", F.inline(both), "latest_date")
