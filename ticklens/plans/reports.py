"""Report jobs over the stored price table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.operators import market, quality, reports, series
from ticklens.session import new_work_dir
from ticklens.sources import read_prices, sql_query

# Example user query: the monthly average report written as plain SQL over a view named coin_prices.
MONTHLY_AVERAGE_SQL = """
SELECT coin_id,
       concat(CAST(year(date) AS STRING), '-', CAST(month(date) AS STRING)) AS year_month,
       avg(CASE WHEN isnan(usd_price) THEN NULL ELSE usd_price END) AS usd_price_avg
FROM coin_prices
GROUP BY coin_id, concat(CAST(year(date) AS STRING), '-', CAST(month(date) AS STRING))
"""


def run_price_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored row with the four previous prices of its series."""
    return reports.price_lags(read_prices(spark, data_dir))


def run_rebound_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows where a coin's price rises right after at least three strict falls."""
    return reports.rebound_events(read_prices(spark, data_dir))


def run_average_rebound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin, the mean dollar rise over its rebound events."""
    return reports.average_rebound(read_prices(spark, data_dir))


def run_latest_market_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Market cap on each coin's newest row, NULL when missing there."""
    return reports.latest_market_cap(read_prices(spark, data_dir))


def run_latest_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's newest stored price and market cap."""
    return reports.latest_prices(read_prices(spark, data_dir))


def run_rebound_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per coin with rebounds: mean rise after three falls and the current market cap."""
    return reports.rebound_report(read_prices(spark, data_dir))


def run_rebound_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin with its number of rebound events, mean rise (NULL without events) and current cap."""
    return reports.rebound_summary(read_prices(spark, data_dir))


def run_market_follow_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely each coin's daily price changes follow the whole market, weighted by market cap."""
    return market.market_follow(read_prices(spark, data_dir))


def run_monthly_average_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average price of every coin in every calendar month it has rows."""
    return reports.monthly_average(read_prices(spark, data_dir))


def run_year_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices by coin, year and row position within the year."""
    return series.year_overlay(read_prices(spark, data_dir))


def run_user_sql_query(spark: SparkSession, data_dir: str, text: str = MONTHLY_AVERAGE_SQL,
                       view_name: str = "coin_prices") -> DataFrame:
    """A user's SQL text over the price table registered under ``view_name``."""
    return sql_query(spark, text, **{view_name: read_prices(spark, data_dir)})


def newest_date(prices: DataFrame):
    """The greatest date in a price frame (one value to the driver)."""
    return prices.agg(F.max("date")).first()[0]


def today():
    """The current day in UTC."""
    return dt.datetime.now(dt.timezone.utc).date()


def run_stale_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Coins whose newest row is older than the day before ``as_of`` (today in UTC by default)."""
    return quality.stale_series(read_prices(spark, data_dir), as_of or today())


def run_coin_quality_report(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Coverage, NULL prices, missing bodies, missing days and staleness per coin, as of today in UTC by default."""
    return quality.coin_quality_report(read_prices(spark, data_dir), as_of or today())


def run_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins whose daily series skips days, with the size of the skips."""
    return quality.gap_report(read_prices(spark, data_dir))


def run_backfill_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-crawl requests for every day missing inside a stored series."""
    return quality.backfill_request_plan(read_prices(spark, data_dir))


def run_date_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the previous row of the same coin."""
    return series.date_steps(read_prices(spark, data_dir))


def run_lag_difference(spark: SparkSession, data_dir: str, ks=range(0, 7)) -> DataFrame:
    """Lag-k differences of every coin's prices for k = 0 .. 6, in one pass."""
    return series.lag_differences(read_prices(spark, data_dir), ks)


def run_holdout_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.2) -> DataFrame:
    """Last fifth of each coin's rows marked as test."""
    return series.holdout_split(read_prices(spark, data_dir), test_fraction)


def run_series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct coins, the years each covers, last date and row count."""
    return series.series_catalog(read_prices(spark, data_dir))


def run_history_since(spark: SparkSession, data_dir: str, start_date=None, inclusive: bool = True) -> DataFrame:
    """Price history after a lower date bound, inclusive or exclusive."""
    bounded = series.since(read_prices(spark, data_dir), start_date, inclusive)
    return bounded.select("coin_id", "date", F.nanvl("usd_price", F.lit(None).cast("double")).alias("usd_price"))


def run_price_history(spark: SparkSession, data_dir: str, coin_ids=None) -> DataFrame:
    """Typed history of the chosen coins (all by default), ordered by coin and date."""
    return series.price_history(read_prices(spark, data_dir), coin_ids)


def load_training_data(prices: DataFrame, start_date=None, as_of=None) -> tuple[DataFrame, DataFrame]:
    """(history, warnings): the training history after an optional exclusive start day, sorted, and all its warnings.

    Gaps and staleness never stop the load; see :func:`quality.load_warnings`.
    """
    kept = series.since(prices, start_date, inclusive=False)
    history = kept.select(
        "coin_id", "date", F.nanvl("usd_price", F.lit(None).cast("double")).alias("usd_price"), "full_response"
    ).orderBy("coin_id", "date")
    return history, quality.load_warnings(kept, as_of or today())


def run_training_data_load(spark: SparkSession, data_dir: str, start_date=None) -> DataFrame:
    """Training history from the stored table after an exclusive start day, sorted.

    Its gap and staleness warnings are written to a report table beside it;
    :func:`run_training_load_warnings` returns them.
    """
    history, warnings = load_training_data(read_prices(spark, data_dir), start_date)
    warnings.write.parquet(f"{new_work_dir(spark, 'warnings')}/training_load_warnings")
    return history


def run_training_load_warnings(spark: SparkSession, data_dir: str, start_date=None, as_of=None) -> DataFrame:
    """Every gap and staleness warning of the training history, written to a report table and read back."""
    _, warnings = load_training_data(read_prices(spark, data_dir), start_date, as_of)
    path = f"{new_work_dir(spark, 'warnings')}/training_load_warnings"
    warnings.write.parquet(path)
    return spark.read.parquet(path)
