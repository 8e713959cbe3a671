"""Parquet readers for the project's tables, always with their declared schema.

A declared schema avoids schema inference over every file footer and pins the
types the operators rely on; Catalyst still prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens import schemas
from ticklens.sources import fs
from ticklens.sources.price_table import is_price_table, read_price_table


def table_path(data_dir: str, name: str) -> str:
    """Where table ``name`` lives under a folder of tables.

    Accepts both ``<dir>/<name>.parquet`` (a file or folder) and ``<dir>/<name>``.
    """
    base = data_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    spark = SparkSession.getActiveSession()
    return candidate if spark is None or fs.exists(spark, candidate) else f"{base}/{name}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    schema = schemas.TABLES.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored price table: coin_id, date, usd_price, full_response, ingest_seq."""
    return read_table(spark, data_dir, "coin_prices")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots: ingest_seq, coin_id, snap_date, landed_at, body."""
    return read_table(spark, data_dir, "coin_snapshots")


def read_crawl_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_ranges")


def read_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forecast_requests")


def read_model_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_fits")


def day_ranges(first: dt.date, last: dt.date, parts: int, column: str = "date") -> list[str]:
    """SQL conditions that cut a database table into about ``parts`` ranges of days.

    Every row meets exactly one: those before ``first`` and without a day are in the first
    range, those after ``last`` in the last.
    """
    days = max((last - first).days + 1, 1)
    starts = [first + dt.timedelta(days=days * i // parts) for i in range(1, min(max(parts, 1), days))]
    if not starts:
        return ["1 = 1"]
    inner = [f"{column} >= '{a}' AND {column} < '{b}'" for a, b in zip(starts, starts[1:])]
    return [f"{column} < '{starts[0]}' OR {column} IS NULL", *inner, f"{column} >= '{starts[-1]}'"]


def read_prices_table(spark: SparkSession, source, start_date=None, ranges: list[str] | None = None,
                      **jdbc_options) -> DataFrame:
    """The price table from a catalog table, a Parquet path or a JDBC source, after an exclusive start day.

    ``source`` is a table name known to the session catalog, a path (anything
    containing a slash; a price table of this library or plain Parquet), or a JDBC
    URL (``jdbc:...``) together with a ``dbtable`` option.  A database is read by one
    task, or with the conditions of :func:`day_ranges` as ``ranges`` by one task for each.  The table loader's bound is exclusive: rows on the
    start day itself are not loaded.  The bound is a filter Spark pushes to
    the scan (or into the JDBC query).
    """
    if isinstance(source, str) and source.startswith("jdbc:"):
        if ranges:
            options = {key: str(value) for key, value in jdbc_options.items() if key != "dbtable"}
            frame = spark.read.jdbc(source, jdbc_options["dbtable"], predicates=ranges, properties=options)
        else:
            frame = spark.read.format("jdbc").option("url", source).options(**jdbc_options).load()
    elif isinstance(source, str) and "/" in source and is_price_table(spark, source):
        frame = read_price_table(spark, source, since=start_date)
    elif isinstance(source, str) and "/" in source:
        frame = spark.read.schema(schemas.PRICES).parquet(source)
    else:
        frame = spark.table(source)
    frame = frame.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PRICES.fields])
    if start_date is not None:
        frame = frame.where(F.col("date") > F.lit(start_date).cast("date"))
    return frame
