"""The ingest step: landed snapshots to quarantine, archive and price table.

One call handles one batch of landed snapshots, whether a daily batch or a
streaming micro-batch.  Each sink is a keyed merge, so processing a batch
twice, or replaying an old landing, changes nothing: the quarantine is keyed
by ``ingest_seq``, the archive and the table by ``(coin_id, date)`` with the
highest ``ingest_seq`` winning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.operators.snapshots import accepted_rows, classify_snapshots, rejected_rows
from ticklens.sources.archive import archive_prices
from ticklens.sources.partitioned import KeyedTable, stored_copy
from ticklens.sources.price_table import is_price_table, read_price_table, upsert_prices

QUARANTINE = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType(), False),
        T.StructField("coin_id", T.StringType(), True),
        T.StructField("snap_date", T.DateType(), True),
        T.StructField("reason", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("snap_month", T.StringType(), True),
    ]
)
REJECTS = KeyedTable(QUARANTINE, "snap_month", ("ingest_seq",), "ingest_seq")


@dataclass
class IngestResult:
    """What a batch held, as frames that read it from storage, and the months of the price table that it changed."""

    accepted: DataFrame
    rejected: DataFrame
    months_upserted: list[str]


def quarantine_rejects(spark: SparkSession, rejects: DataFrame, path: str, stored: bool = False) -> None:
    """Merge reject rows into the quarantine table at ``path``, one row per ingest_seq."""
    rows = rejects.select(
        "ingest_seq", "coin_id", "snap_date", "reason", "body",
        F.date_format("snap_date", "yyyy-MM").alias("snap_month"),
    )
    REJECTS.merge(spark, path, rows, stored)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantined landings; none if nothing was ever rejected."""
    if REJECTS.version(spark, path) is None:
        return spark.createDataFrame([], QUARANTINE).drop("snap_month")
    return REJECTS.read(spark, path).drop("snap_month")


def ingest_snapshots(spark: SparkSession, snapshots: DataFrame, *, archive_path: str, quarantine_path: str,
                     table_path: str | None = None, store: bool = True) -> IngestResult:
    """Parse a batch of landed snapshots, quarantine rejects, archive and (optionally) upsert.

    Every body is parsed once: the judged batch is stored in the session's checkpoint
    folder, and all three tables read it from there.  Landings that were
    read twice need no step of their own, because each table keeps one row per key.
    """
    judged = stored_copy(classify_snapshots(snapshots), ["coin_id", "snap_date"])
    accepted, rejected = accepted_rows(judged), rejected_rows(judged)
    quarantine_rejects(spark, rejected, quarantine_path, stored=True)
    archive_prices(spark, accepted, archive_path, stored=True)
    months = []
    if store and table_path is not None:
        months = upsert_prices(spark, accepted, table_path, stored=True)
    return IngestResult(accepted, rejected, months)


def refresh_price_table(spark: SparkSession, snapshots: DataFrame, *, table_path: str, archive_path: str,
                        quarantine_path: str) -> DataFrame:
    """Ingest a batch into the price table at ``table_path``, in place, and report per coin what changed in it.

    Creates the table if it is absent.  One row for each coin that the table
    holds or the batch names: days inserted, replaced by a later write and kept,
    landings rejected, and the newest stored day (NULL without any).
    """
    before = spark.createDataFrame([], "coin_id string, date date, old_seq bigint")
    if is_price_table(spark, table_path):
        # The files of this version stay, so they can be read after the merge.
        before = read_price_table(spark, table_path).select("coin_id", "date", F.col("ingest_seq").alias("old_seq"))
    result = ingest_snapshots(
        spark, snapshots, archive_path=archive_path, quarantine_path=quarantine_path, table_path=table_path
    )
    after = snapshots.select("coin_id", F.lit(None).cast("date").alias("date"), F.lit(None).cast("bigint").alias("ingest_seq"))
    if is_price_table(spark, table_path):
        after = read_price_table(spark, table_path).select("coin_id", "date", "ingest_seq").unionByName(after.distinct())
    changed = after.join(before, ["coin_id", "date"], "left").groupBy("coin_id").agg(
        F.count_if(F.col("date").isNotNull() & F.col("old_seq").isNull()).alias("n_inserted"),
        F.count_if(F.col("ingest_seq") > F.col("old_seq")).alias("n_replaced"),
        F.count_if(F.col("ingest_seq") == F.col("old_seq")).alias("n_kept"),
        F.max("date").alias("last_date"),
    )
    landings = result.rejected.select("coin_id", "ingest_seq").distinct()
    rejected = landings.groupBy("coin_id").agg(F.count("*").alias("n_rejected"))
    return changed.join(rejected, "coin_id", "left").select(
        "coin_id", "n_inserted", "n_replaced", "n_kept",
        F.coalesce("n_rejected", F.lit(0).cast("bigint")).alias("n_rejected"), "last_date",
    )
