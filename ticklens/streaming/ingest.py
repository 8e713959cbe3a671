"""Incremental ingest of landed snapshots with Structured Streaming.

Landed files are read as a file stream with the declared snapshot schema.
Each micro-batch goes through ``foreachBatch`` into the same keyed merges as
the daily batch job, so a batch processed twice, a restart from the
checkpoint, or an old landing replayed changes nothing.  There is no
watermark: a late row for any past day is a backfill or a correction and
must be applied, never dropped.  State lives in the checkpoint folder and the
tables, both on shared storage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens import schemas
from ticklens.operators import reports
from ticklens.operators.ingest import ingest_snapshots, quarantine_rejects
from ticklens.functions.json import market_cap_usd
from ticklens.functions.values import clean_price
from ticklens.operators.snapshots import classify_snapshots, rejected_rows, ACCEPTED
from ticklens.sources import fs
from ticklens.sources.partitioned import KeyedTable
from ticklens.sources.price_table import read_months

# Shards of the per-coin tables: a micro-batch reads and rewrites only the shards of the coins it touched.
REPORT_SHARDS = 64


def snapshot_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over landed snapshot files, oldest first, with the declared schema.

    ``landing`` is a folder of Parquet files; a single file is streamed by
    watching its folder with a name filter.
    """
    reader = spark.readStream.schema(schemas.SNAPSHOTS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.is_file(spark, landing):
        folder, name = landing.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(landing)


def run_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append"):
    """Hand every available micro-batch of ``stream`` to ``handler``, then stop; a failure is raised."""
    query = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def stream_ingest(spark: SparkSession, landing: str, *, table_path: str, archive_path: str, quarantine_path: str,
                  checkpoint: str, max_files_per_trigger: int | None = None,
                  after_batch: Callable[[DataFrame, int, list[str]], None] | None = None) -> None:
    """Fold every landed file into the price table, archive and quarantine, then stop.

    ``after_batch(accepted, epoch, months)`` runs after each micro-batch's upsert
    with its price rows and the months it rewrote, to keep derived reports current.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        result = ingest_snapshots(batch.sparkSession, batch, archive_path=archive_path,
                                  quarantine_path=quarantine_path, table_path=table_path)
        if after_batch is not None:
            after_batch(result.accepted, epoch, result.months_upserted)

    run_batches(snapshot_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


def stream_quarantine(spark: SparkSession, landing: str, *, quarantine_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Quarantine unusable landings with their reason as they arrive; the stream never stops on a bad body."""

    def handle(batch: DataFrame, epoch: int) -> None:
        quarantine_rejects(batch.sparkSession, rejected_rows(classify_snapshots(batch)), quarantine_path)

    run_batches(snapshot_stream(spark, landing, max_files_per_trigger), handle, checkpoint)


LATEST = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("usd_price", T.DoubleType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("shard", T.IntegerType()),
    ]
)
NEWEST_PRICES = KeyedTable(LATEST, "shard", ("coin_id",), ("date", "ingest_seq"))


def _shard(col: str = "coin_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(REPORT_SHARDS)).cast("int")


def stream_latest_price(spark: SparkSession, landing: str, *, latest_path: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> None:
    """Keep each coin's newest accepted price: greatest day, then highest ingest_seq.

    A streaming aggregation keeps one state row per coin; each micro-batch
    emits the coins it changed (update mode) and merges them into the table.
    A late row for an older day never wins over a newer day.
    """
    accepted = classify_snapshots(snapshot_stream(spark, landing, max_files_per_trigger)).where(
        F.col("reason") == ACCEPTED
    )
    newest = accepted.groupBy("coin_id").agg(
        F.max(F.struct("snap_date", "ingest_seq", "usd_price")).alias("_newest")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "coin_id", F.col("_newest.snap_date").alias("date"), F.col("_newest.usd_price").alias("usd_price"),
            F.col("_newest.ingest_seq").alias("ingest_seq"), _shard().alias("shard"),
        )
        NEWEST_PRICES.merge(batch.sparkSession, latest_path, rows)

    run_batches(newest, handle, checkpoint, output_mode="update")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest price of each coin; none before the first accepted snapshot."""
    if NEWEST_PRICES.version(spark, path) is None:
        return spark.createDataFrame([], LATEST).drop("shard")
    return NEWEST_PRICES.read(spark, path).drop("shard")


MONTHLY = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("usd_price_avg", T.DoubleType()),
        T.StructField("month", T.StringType()),
    ]
)

REBOUNDS = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("avg_uptake_price", T.DoubleType()),
        T.StructField("current_market_cap", T.DoubleType()),
        T.StructField("shard", T.IntegerType()),
    ]
)

#: What the live rebound report needs of the price table, kept by coin instead of by month.
SERIES = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("usd_price", T.DoubleType()),
        T.StructField("market_cap", T.DoubleType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("shard", T.IntegerType()),
    ]
)

MONTHLY_REPORT = KeyedTable(MONTHLY, "month", ("coin_id", "year_month"), "year_month")
REBOUND_REPORT = KeyedTable(REBOUNDS, "shard", ("coin_id",), "coin_id")
SERIES_BY_COIN = KeyedTable(SERIES, "shard", ("coin_id", "date"), "ingest_seq")


def refresh_monthly_report(spark: SparkSession, table_path: str, report_path: str, months: list[str] | None) -> None:
    """Recompute the monthly averages of the given months (all when None) from the price table.

    The table is partitioned by month, so only those months are read, and
    only their report partitions are rewritten.
    """
    if months == []:
        return
    report = reports.monthly_average(read_months(spark, table_path, months))
    month = F.date_format(F.to_date(F.col("year_month"), "yyyy-M"), "yyyy-MM")
    MONTHLY_REPORT.replace(spark, report_path, report.withColumn("month", month), months)


def series_path(report_path: str) -> str:
    """Where the live rebound report at ``report_path`` keeps the prices by coin."""
    return f"{report_path}_series"


def refresh_rebound_report(spark: SparkSession, prices: DataFrame, report_path: str) -> None:
    """Bring the rebound report up to date with new or corrected price rows (with all rows, to create it).

    Rebounds depend on a coin's whole series.  The report therefore keeps dates, prices and
    market caps by shards of coins: the rows are merged into their shards, and only these
    are read and reported anew.  A coin whose last rebound disappeared drops out with that.
    """
    rows = prices.select(
        "coin_id", "date", clean_price("usd_price").alias("usd_price"), market_cap_usd("full_response").alias("market_cap"),
        "ingest_seq", _shard().alias("shard"),
    )
    shards = SERIES_BY_COIN.merge(spark, series_path(report_path), rows)
    if not shards:
        return
    series = SERIES_BY_COIN.read(spark, series_path(report_path), set(shards).__contains__)
    caps = series.groupBy("coin_id").agg(F.max_by("market_cap", "date").alias("current_market_cap"))
    report = reports.rebound_counts(series).where("n_events > 0").drop("n_events").join(caps, "coin_id")
    REBOUND_REPORT.replace(spark, report_path, report.withColumn("shard", _shard()), shards)


def read_monthly_report(spark: SparkSession, path: str) -> DataFrame:
    return MONTHLY_REPORT.read(spark, path).drop("month")


def read_rebound_report(spark: SparkSession, path: str) -> DataFrame:
    """Coins with at least one rebound: the mean rise and the current market cap."""
    return REBOUND_REPORT.read(spark, path).drop("shard")
