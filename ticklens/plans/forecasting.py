"""Forecasting jobs: holdout evaluation, users' forecasters, and appending fits to the registry."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklens.operators import forecasting, shared_forecaster
from ticklens.plans.reports import newest_date
from ticklens.session import new_work_dir
from ticklens.sources import read_model_fits, read_prices, read_table
from ticklens.sources.registry import append_fits, fit_labels, read_registry


def run_holdout_evaluation(spark: SparkSession, data_dir: str, order=(0, 1, 0), seasonal_order=(0, 0, 0, 0),
                           test_fraction: float = 0.2, alpha: float = 0.05) -> DataFrame:
    """Fit all but the last fifth of each coin, forecast the tail from one origin, and score it.

    The test rows are written to a table beside it; :func:`run_holdout_forecast_rows` returns them.
    """
    scores, rows = forecasting.evaluate_holdout(read_prices(spark, data_dir), order, seasonal_order, test_fraction, alpha)
    rows.write.parquet(f"{new_work_dir(spark, 'holdout')}/forecast_rows")
    return scores


def run_holdout_forecast_rows(spark: SparkSession, data_dir: str, order=(0, 1, 0), seasonal_order=(0, 0, 0, 0),
                              test_fraction: float = 0.2, alpha: float = 0.05) -> DataFrame:
    """Per held-out row: split, actual, one-origin forecast and Gaussian bounds."""
    _, rows = forecasting.evaluate_holdout(read_prices(spark, data_dir), order, seasonal_order, test_fraction, alpha)
    return rows


def run_custom_forecaster_apply(spark: SparkSession, data_dir: str,
                                forecaster: forecasting.Forecaster | None = None,
                                target_date=None) -> DataFrame:
    """A user's fit and forecast pair run on every coin, in the common forecast shape.

    Without a forecaster the average daily change is carried on; without a
    target, forecasts run through 30 days after the table's newest date.
    """
    prices = read_prices(spark, data_dir)
    if target_date is None:
        last = newest_date(prices)
        if last is None:
            raise ValueError("an empty price table needs a target date")
        target_date = last + dt.timedelta(days=30)
    return forecasting.apply_forecaster(prices, forecaster or forecasting.DriftForecaster(), target_date)


def run_model_registry_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the registry's fits twice to an empty registry folder and read them back unchanged."""
    path = f"{new_work_dir(spark, 'registry')}/model_fits"
    batch = read_model_fits(spark, data_dir)
    append_fits(batch, path)
    append_fits(batch, path)
    back = read_registry(spark, path)
    copies = back.groupBy("run_id").agg(F.count(F.lit(1)).alias("copies"))
    return fit_labels(batch).join(copies, "run_id", "left").select(
        "run_id", "model_name", "fit_label", "file_name", "copies"
    )


def run_shared_forecaster_training(spark: SparkSession, data_dir: str, path: str | None = None,
                                   test_fraction: float = 0.2) -> DataFrame:
    """Train one forecaster on all training series, save it at ``path``, and forecast each held-out day with the saved model."""
    path = path or f"{new_work_dir(spark, 'forecaster')}/shared_forecaster"
    rows = shared_forecaster.with_earlier_changes(read_table(spark, data_dir, "ready_prices"), test_fraction)
    shared_forecaster.train(rows).save(path)
    return shared_forecaster.forecast_next_day(PipelineModel.load(path), rows.where("split = 'test'"))
