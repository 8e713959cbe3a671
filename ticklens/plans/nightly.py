"""The nightly run: ingest what landed, refit every coin, publish the fits and answer all forecast requests."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.operators import registry
from ticklens.operators.forecasting import NO_SEASON, RANDOM_WALK, fit_random_walk
from ticklens.operators.ingest import ingest_snapshots
from ticklens.plans.ingest import working_price_table
from ticklens.session import new_work_dir
from ticklens.sources import read_forecast_requests, read_model_fits, read_snapshots
from ticklens.sources.price_table import read_price_table
from ticklens.sources.registry import append_fits, publish_fits, read_registry


def refresh_forecasts(spark: SparkSession, snapshots: DataFrame, requests: DataFrame, *, table_path: str, archive_path: str,
                      quarantine_path: str, registry_path: str, fit_ts: dt.datetime, order: Sequence[int] = RANDOM_WALK,
                      seasonal_order: Sequence[int] = NO_SEASON) -> DataFrame:
    """Merge ``snapshots`` into the price table, fit and publish one model per coin, and answer ``requests`` from these fits.

    ``fit_ts`` names the run.  A run that stopped can be repeated with the same ``fit_ts``:
    each step finds what it did before and changes nothing.  Returns one row per request with
    the coin's last stored day, a status and the daily forecasts after that day.
    """
    ingest_snapshots(
        spark, snapshots, archive_path=archive_path, quarantine_path=quarantine_path, table_path=table_path
    )
    publish_fits(spark, fit_random_walk(read_price_table(spark, table_path), fit_ts, order, seasonal_order), registry_path)
    name = F.concat("coin_id", F.lit(registry.model_name_suffix(order, seasonal_order)))
    fits = read_registry(spark, registry_path).where((F.col("fit_ts") == F.lit(fit_ts)) & (F.col("model_name") == name))
    answers = registry.score_requests(requests, fits, order, seasonal_order)
    return answers.join(fits.select("coin_id", "last_date"), "coin_id", "left").select(
        "request_id", "coin_id", "target_date", "last_date", "status", "forecasts"
    )


def run_nightly_forecast_refresh(spark: SparkSession, data_dir: str, order: Sequence[int] = RANDOM_WALK,
                                 seasonal_order: Sequence[int] = NO_SEASON, fit_ts: dt.datetime | None = None) -> DataFrame:
    """The nightly run over the tables of a data folder, which stay as they are: table and registry are new ones."""
    work = new_work_dir(spark, "nightly")
    append_fits(read_model_fits(spark, data_dir), f"{work}/model_fits")
    return refresh_forecasts(
        spark, read_snapshots(spark, data_dir), read_forecast_requests(spark, data_dir),
        table_path=working_price_table(spark, data_dir, "nightly"), archive_path=f"{work}/archive",
        quarantine_path=f"{work}/quarantine", registry_path=f"{work}/model_fits",
        fit_ts=fit_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0),
        order=order, seasonal_order=seasonal_order,
    )
