"""Fetch requests for the market API, planned as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklens.functions.dates import day_first, parse_iso_day
from ticklens.operators.snapshots import ACCEPTED, classify_snapshots

# Default request URL; {coin} and {date} are replaced by the coin id and the day-first date.
DEFAULT_URL_TEMPLATE = "https://market.example/coins/{coin}/history?date={date}"


def validate_ranges(ranges: DataFrame) -> DataFrame:
    """Crawl commands with parsed days and a ``problem`` column (NULL when the range is valid).

    A range is valid when its coin is not the empty string, its start is an ISO
    day and its end is NULL or an ISO day.  The coin is used exactly as typed.
    """
    start = parse_iso_day("start_date")
    end = F.coalesce(parse_iso_day("end_date"), F.when(F.col("end_date").isNull(), start))
    problem = (
        F.when(F.col("coin_id").isNull() | (F.col("coin_id") == ""), F.lit("empty_coin"))
        .when(start.isNull(), F.lit("bad_start_date"))
        .when(end.isNull(), F.lit("bad_end_date"))
    )
    return ranges.select("range_id", "coin_id", "start_date", "end_date",
                         start.alias("_start"), end.alias("_end"), problem.alias("problem"))


def invalid_ranges(ranges: DataFrame) -> DataFrame:
    """Commands that give no requests because they are malformed, with the reason."""
    return validate_ranges(ranges).where(F.col("problem").isNotNull()).select(
        "range_id", "coin_id", "start_date", "end_date", "problem"
    )


def request_grid(ranges: DataFrame, url_template: str = DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One fetch request per coin and day of each valid range, both ends included.

    A NULL end means the start day only; an end before the start gives no
    rows (Spark's ``sequence`` would count down, so it is guarded).  Malformed
    ranges give no rows and do not fail the job; see :func:`invalid_ranges`.
    """
    valid = validate_ranges(ranges).where(F.col("problem").isNull() & (F.col("_end") >= F.col("_start")))
    days = valid.select("range_id", "coin_id", F.explode(F.sequence("_start", "_end")).alias("date"))
    url_date = day_first("date")
    url = F.replace(F.replace(F.lit(url_template), F.lit("{coin}"), F.col("coin_id")), F.lit("{date}"), url_date)
    return days.select("range_id", "coin_id", "date", url_date.alias("url_date"), url.alias("url"))


def crawl_outcomes(ranges: DataFrame, prices: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per crawl command, how many of its days are stored, were rejected or never landed.

    A day is stored if ``prices`` has it or an accepted snapshot brings it, even
    without a price.  It is rejected if snapshots landed for it but none was
    accepted.  ``first_open`` is the earliest day that is not stored.  Commands
    without a day to fetch are absent.
    """
    landed = classify_snapshots(snapshots).select(
        "coin_id", F.col("snap_date").alias("date"), (F.col("reason") == ACCEPTED).alias("stored")
    )
    known = prices.select("coin_id", "date", F.lit(True).alias("stored")).unionByName(landed)
    known = known.groupBy("coin_id", "date").agg(F.max("stored").alias("stored"))
    days = request_grid(ranges).select("range_id", "coin_id", "date").join(known, ["coin_id", "date"], "left")
    is_open = F.col("stored").isNull() | ~F.col("stored")
    return days.groupBy("range_id", "coin_id").agg(
        F.count("*").alias("n_days"),
        F.count_if("stored").alias("n_stored"),
        F.count_if(~F.col("stored")).alias("n_rejected"),
        F.count_if(F.col("stored").isNull()).alias("n_missing"),
        F.min(F.when(is_open, F.col("date"))).alias("first_open"),
    )
