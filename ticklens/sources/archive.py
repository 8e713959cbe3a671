"""The raw record archive: JSON Lines partitioned by day.

Each record holds ``coin_id``, ``date`` (ISO text), ``usd_price`` (JSON null
when missing), ``full_response`` as a nested JSON object rather than a quoted
string, and ``ingest_seq``.  Null fields are written, not dropped.  One record
per coin and day: a rewritten key replaces its old record, through the same
partition merge as the price table, so the archive alone can rebuild the
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens import schemas
from ticklens.sources.partitioned import KeyedTable

PARTITION = "day"
_JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}

# Schema of a record as read back: the nested body is returned as JSON text.
RECORD = T.StructType(
    [
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("date", T.DateType(), True),
        T.StructField("usd_price", T.DoubleType(), True),
        T.StructField("full_response", T.StringType(), True),
        T.StructField("ingest_seq", T.LongType(), True),
        T.StructField(PARTITION, T.StringType(), True),
    ]
)

_WRITE = T.StructType(
    [f if f.name != "full_response" else T.StructField("full_response", T.VariantType(), True) for f in RECORD.fields]
)

ARCHIVE = KeyedTable(_WRITE, PARTITION, ("coin_id", "date"), "ingest_seq", "json", _JSON_OPTIONS)


def _records(prices: DataFrame) -> DataFrame:
    return prices.select(
        "coin_id", "date", "usd_price",
        F.try_parse_json("full_response").alias("full_response"),
        F.col("ingest_seq").cast("long").alias("ingest_seq"),
        F.date_format("date", "yyyy-MM-dd").alias(PARTITION),
    )


def archive_prices(spark: SparkSession, prices: DataFrame, path: str, stored: bool = False) -> list[str]:
    """Merge price rows into the archive at ``path``; returns the day partitions rewritten.

    ``stored`` says that the rows are read from storage and need no copy.
    """
    return ARCHIVE.merge(spark, path, _records(prices), stored)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every archive record with the declared schema; the body comes back as JSON text."""
    return ARCHIVE.read(spark, path, schema=RECORD).select(*schemas.PRICE_COLUMNS)
