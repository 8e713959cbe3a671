"""Ingest jobs: parsing landed snapshots, merging them into the price table, archiving.

Jobs that maintain a table work on a new table under the session's checkpoint
folder.  It starts from the files of the stored table in the data folder, which
are read where they are, and then the landed snapshots are merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators import crawl, quality, quotes, reports, snapshots
from ticklens.operators.ingest import ingest_snapshots, refresh_price_table
from ticklens.session import new_work_dir
from ticklens.sources import read_crawl_ranges, read_prices, read_snapshots, table_path as path_of
from ticklens.sources.archive import archive_prices, read_archive
from ticklens.sources.price_table import read_price_table, start_price_table, upsert_prices


def run_snapshot_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed snapshots as price rows, one per distinct landing."""
    return snapshots.parse_snapshots(read_snapshots(spark, data_dir)).select(
        "ingest_seq", "coin_id", "date", "usd_price", "full_response"
    )


def run_snapshot_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed snapshots whose body yields no price row, with the reason."""
    return snapshots.snapshot_rejects(read_snapshots(spark, data_dir))


def run_landing_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day: rows, writes, accepted, rejected, late writes and coins."""
    return snapshots.landing_daily_summary(read_snapshots(spark, data_dir))


def run_landing_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin-days that landed more than once, repeated reads versus price-changing re-crawls."""
    return snapshots.landing_duplicates(read_snapshots(spark, data_dir))


def run_crawl_request_grid(spark: SparkSession, data_dir: str,
                           url_template: str = crawl.DEFAULT_URL_TEMPLATE) -> DataFrame:
    """One fetch request per coin and day of every valid crawl command.

    All invalid commands are written to a report table beside it; :func:`run_invalid_crawl_ranges` returns them.
    """
    ranges = read_crawl_ranges(spark, data_dir)
    crawl.invalid_ranges(ranges).write.parquet(f"{new_work_dir(spark, 'crawl')}/invalid_ranges")
    return crawl.request_grid(ranges, url_template)


def run_invalid_crawl_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl commands that give no requests because they are malformed, with the reason."""
    return crawl.invalid_ranges(read_crawl_ranges(spark, data_dir))


def run_crawl_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl command, how many of its days are stored, were rejected or never landed."""
    return crawl.crawl_outcomes(
        read_crawl_ranges(spark, data_dir), read_prices(spark, data_dir), read_snapshots(spark, data_dir)
    )


def run_market_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, market cap and traded volume per coin, day and currency of the stored responses."""
    return quotes.market_quotes(read_prices(spark, data_dir))


def working_price_table(spark: SparkSession, data_dir: str, purpose: str) -> str:
    """A new price table that starts from the stored one, for a job to update."""
    path = f"{new_work_dir(spark, purpose)}/coin_prices"
    start_price_table(spark, path, path_of(data_dir, "coin_prices"))
    return path


def upserted_prices(spark: SparkSession, data_dir: str, purpose: str) -> DataFrame:
    """The price table after merging every accepted landed snapshot, read back from storage."""
    path = working_price_table(spark, data_dir, purpose)
    accepted = snapshots.accepted_rows(snapshots.classify_snapshots(read_snapshots(spark, data_dir)))
    upsert_prices(spark, accepted, path)
    return read_price_table(spark, path)


def run_price_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every accepted landed snapshot into the stored price table; the later write wins."""
    return upserted_prices(spark, data_dir, "upsert")


def run_snapshot_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored prices that the landed snapshots will overwrite, with old and new values."""
    accepted = snapshots.parse_snapshots(read_snapshots(spark, data_dir))
    return snapshots.correction_audit(read_prices(spark, data_dir), accepted)


def run_ingest_then_rebound_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rebound report over the price table after the landed snapshots are merged in."""
    return reports.rebound_report(upserted_prices(spark, data_dir, "rebound"))


def run_ingest_then_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly averages over the price table after the landed snapshots are merged in."""
    return reports.monthly_average(upserted_prices(spark, data_dir, "monthly"))


def run_ingest_then_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gap report over the price table after the landed snapshots, backfills included, are merged in."""
    return quality.gap_report(upserted_prices(spark, data_dir, "gaps"))


def run_price_archive_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted snapshots written as a day-partitioned JSON record archive, then read back."""
    path = f"{new_work_dir(spark, 'archive')}/archive"
    accepted = snapshots.accepted_rows(snapshots.classify_snapshots(read_snapshots(spark, data_dir)))
    archive_prices(spark, accepted, path)
    return read_archive(spark, path)


def restore_from_archive(spark: SparkSession, archive_path: str, table_path: str) -> DataFrame:
    """Rebuild a price table from the record archive; running it twice gives the same table."""
    upsert_prices(spark, read_archive(spark, archive_path), table_path)
    return read_price_table(spark, table_path)


def run_snapshot_batch_ingest(spark: SparkSession, data_dir: str, store: bool = True) -> DataFrame:
    """Daily ingest: validate, quarantine rejects, archive and upsert the landed snapshots.

    Returns the stored price table after the job.
    """
    work = new_work_dir(spark, "ingest")
    table = working_price_table(spark, data_dir, "ingest")
    ingest_snapshots(
        spark, read_snapshots(spark, data_dir), archive_path=f"{work}/archive",
        quarantine_path=f"{work}/quarantine", table_path=table, store=store,
    )
    return read_price_table(spark, table)


def run_price_table_refresh(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge the landed snapshots into the price table at ``table_path`` and report per coin what changed.

    Without a path, a new table that starts from the data folder's own is refreshed.
    """
    work = new_work_dir(spark, "refresh")
    return refresh_price_table(
        spark, read_snapshots(spark, data_dir), table_path=table_path or working_price_table(spark, data_dir, "refresh"),
        archive_path=f"{work}/archive", quarantine_path=f"{work}/quarantine",
    )
