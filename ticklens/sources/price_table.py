"""The stored price table: Parquet partitioned by calendar month.

One row per ``(coin_id, date)``; ``ingest_seq`` orders writes of a key, so the
highest sequence wins whole (price, body and sequence together), NULL prices
included, and replaying an old landing cannot undo a correction.  Partitioning
by month lets an upsert rewrite only the months a batch touches, and lets
date-bounded reads leave out whole folders.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens import schemas
from ticklens.functions.values import clean_price
from ticklens.sources.partitioned import KeyedTable, newest_per_key

PARTITION = "month"
STORED = T.StructType(list(schemas.PRICES.fields) + [T.StructField(PARTITION, T.StringType(), True)])
KEYS = ("coin_id", "date")


def _with_month(rows: DataFrame) -> DataFrame:
    return rows.select(
        "coin_id", "date", clean_price("usd_price").alias("usd_price"), "full_response",
        F.col("ingest_seq").cast("long").alias("ingest_seq"),
        F.date_format("date", "yyyy-MM").alias(PARTITION),
    )


TABLE = KeyedTable(
    STORED, PARTITION, KEYS, "ingest_seq",
    origin_rows=lambda spark, path: _with_month(spark.read.schema(schemas.PRICES).parquet(path)),
)


def is_price_table(spark: SparkSession, path: str) -> bool:
    """Whether a price table of this library lies at ``path``."""
    return TABLE.version(spark, path) is not None


def read_price_table(spark: SparkSession, path: str, since: dt.date | str | None = None) -> DataFrame:
    """The stored table, from the day ``since`` on; months before it aren't read."""
    if since is None:
        return TABLE.read(spark, path).select(*schemas.PRICE_COLUMNS)
    first = str(since)[:7]
    rows = TABLE.read(spark, path, lambda month: month >= first)
    return rows.where(F.col("date") >= F.lit(since).cast("date")).select(*schemas.PRICE_COLUMNS)


def read_months(spark: SparkSession, path: str, months: list[str] | None = None) -> DataFrame:
    """The stored rows of the given months (``2025-01``), or of all."""
    if months is None:
        return TABLE.read(spark, path)
    return TABLE.read(spark, path, set(months).__contains__).where(F.col(PARTITION).isin(months))


def start_price_table(spark: SparkSession, path: str, prices_path: str) -> None:
    """Create a price table at ``path`` from Parquet files with one row per coin and day, without copying them.

    The files must stay as they are; months that a later upsert touches are written anew.
    """
    TABLE.start_from(spark, path, prices_path)


def upsert_prices(spark: SparkSession, batch: DataFrame, path: str, stored: bool = False) -> list[str]:
    """Insert or replace whole rows by ``(coin_id, date)``; the highest ``ingest_seq`` wins.

    ``batch`` has the price columns.  Creates the table when absent and
    rewrites only the months present in the batch.  Applying the same batch
    again, in any split or order, leaves the same table.  Returns the months
    rewritten.  ``stored`` says that the batch is read from storage and needs no copy.
    """
    return TABLE.merge(spark, path, _with_month(batch), stored)


def merge_prices(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The upsert's result as a frame, without writing: newest write per key of both inputs."""
    cols = schemas.PRICE_COLUMNS
    both = stored.select(*cols).unionByName(batch.select(*cols))
    both = both.withColumn("usd_price", clean_price("usd_price"))
    return newest_per_key(both, list(KEYS), "ingest_seq")
