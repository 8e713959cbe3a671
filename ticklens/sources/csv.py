"""Headed CSV exports of the price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.functions.values import clean_price


def read_prices_csv(spark: SparkSession, path: str, start_date=None) -> DataFrame:
    """Read headed CSV files of prices, binding columns by header name.

    Columns may come in any order and extra columns are dropped.  Every field
    is read as text and cast by name (an explicit schema would bind by
    position).  Empty prices become NULL.  ``start_date`` keeps rows on or after
    that day: the file loader's bound is inclusive.
    """
    raw = (
        spark.read.option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    out = raw.select(
        F.col("coin_id").cast("string").alias("coin_id"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("date"),
        clean_price(F.col("usd_price").try_cast("double")).alias("usd_price"),
    )
    if start_date is not None:
        out = out.where(F.col("date") >= F.lit(start_date).cast("date"))
    return out


def write_prices_csv(prices: DataFrame, path: str, columns=("coin_id", "date", "usd_price")) -> None:
    """Write prices as headed CSV; NULL and NaN prices become empty fields."""
    out = prices.select(
        *[
            F.date_format("date", "yyyy-MM-dd").alias("date") if c == "date"
            else clean_price("usd_price").alias("usd_price") if c == "usd_price"
            else F.col(c)
            for c in columns
        ]
    )
    # Spaces around a coin's name belong to it.
    exact = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("errorifexists").options(header=True, nullValue="", **exact).csv(path)
