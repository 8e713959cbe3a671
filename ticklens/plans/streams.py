"""Streaming jobs: landed snapshot files folded in as micro-batches until none are left.

Each job watches the landed snapshot files of a data folder, keeps its state
(checkpoint, tables, reports) in a fresh folder under the session's
checkpoint folder, processes every available file and returns the final
result read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators.ingest import read_quarantine
from ticklens.plans.ingest import working_price_table
from ticklens.session import new_work_dir
from ticklens.sources import read_model_fits, table_path
from ticklens.sources.price_table import read_price_table
from ticklens.streaming import alerts
from ticklens.streaming import ingest as live


def _landing(data_dir: str) -> str:
    return table_path(data_dir, "coin_snapshots")


def run_snapshot_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stored price table after streaming every landed snapshot file into it."""
    work = new_work_dir(spark, "stream")
    table = working_price_table(spark, data_dir, "stream")
    live.stream_ingest(spark, _landing(data_dir), table_path=table, archive_path=f"{work}/archive",
                       quarantine_path=f"{work}/quarantine", checkpoint=f"{work}/checkpoint",
                       max_files_per_trigger=max_files_per_trigger)
    return read_price_table(spark, table)


def run_streaming_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's newest landed price, kept current as snapshots stream in."""
    work = new_work_dir(spark, "latest")
    live.stream_latest_price(spark, _landing(data_dir), latest_path=f"{work}/latest", checkpoint=f"{work}/checkpoint")
    return live.read_latest(spark, f"{work}/latest")


def run_streaming_reject_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusable landed snapshots quarantined with a reason as they stream in."""
    work = new_work_dir(spark, "quarantine")
    live.stream_quarantine(spark, _landing(data_dir), quarantine_path=f"{work}/quarantine",
                           checkpoint=f"{work}/checkpoint")
    return read_quarantine(spark, f"{work}/quarantine")


def run_streaming_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly averages kept current while snapshots stream into the stored table."""
    work = new_work_dir(spark, "monthly")
    table = working_price_table(spark, data_dir, "monthly")
    report = f"{work}/monthly_report"
    live.refresh_monthly_report(spark, table, report, None)
    live.stream_ingest(
        spark, _landing(data_dir), table_path=table, archive_path=f"{work}/archive",
        quarantine_path=f"{work}/quarantine", checkpoint=f"{work}/checkpoint",
        after_batch=lambda accepted, epoch, months: live.refresh_monthly_report(accepted.sparkSession, table, report, months),
    )
    return live.read_monthly_report(spark, report)


def run_streaming_rebound_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebound report kept current while snapshots stream into the stored table."""
    work = new_work_dir(spark, "rebounds")
    table = working_price_table(spark, data_dir, "rebounds")
    report = f"{work}/rebound_report"
    live.refresh_rebound_report(spark, read_price_table(spark, table), report)
    live.stream_ingest(
        spark, _landing(data_dir), table_path=table, archive_path=f"{work}/archive",
        quarantine_path=f"{work}/quarantine", checkpoint=f"{work}/checkpoint",
        after_batch=lambda accepted, epoch, months: live.refresh_rebound_report(accepted.sparkSession, accepted, report),
    )
    return live.read_rebound_report(spark, report)


def run_streaming_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing prices outside the bounds of their coin's newest registered model."""
    work = new_work_dir(spark, "alerts")
    alerts.stream_price_alerts(
        spark, _landing(data_dir), read_model_fits(spark, data_dir), alerts_path=f"{work}/alerts", checkpoint=f"{work}/checkpoint"
    )
    return alerts.read_alerts(spark, f"{work}/alerts")
