"""Model registry jobs: newest models, staleness, forecasts, request scoring and backtests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators import registry
from ticklens.plans.ingest import upserted_prices
from ticklens.sources import read_forecast_requests, read_model_fits, read_prices, read_table

# Day through which the registry forecast jobs run when no target is given.
DEFAULT_TARGET = dt.date(2027, 1, 31)


def run_latest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest usable fit of every model name in the registry."""
    return registry.latest_models(read_model_fits(spark, data_dir)).select(
        "model_name", "coin_id", "run_id", "fit_ts", "status", "last_date", "arima_order", "seasonal_order"
    )


def run_stale_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coins whose newest model is behind the price table, or that have none."""
    return registry.stale_model_report(read_prices(spark, data_dir), read_model_fits(spark, data_dir))


def run_registry_forecast(spark: SparkSession, data_dir: str, target_date=DEFAULT_TARGET) -> DataFrame:
    """Daily mean forecasts of each newest registered model through ``target_date``."""
    return registry.registry_forecast(read_model_fits(spark, data_dir), target_date)


def run_registry_forecast_intervals(spark: SparkSession, data_dir: str, target_date=DEFAULT_TARGET,
                                    alpha: float = 0.05) -> DataFrame:
    """Registry forecasts with Gaussian prediction bounds."""
    return registry.registry_forecast_intervals(read_model_fits(spark, data_dir), target_date, alpha)


def run_registry_forecast_with_regressors(spark: SparkSession, data_dir: str, target_date=DEFAULT_TARGET) -> DataFrame:
    """Forecasts of the models fitted with traded volume, given the volumes planned for the days ahead."""
    return registry.forecast_with_regressors(
        read_table(spark, data_dir, "volume_fits"), read_table(spark, data_dir, "volume_plans"), target_date
    )


def run_forecast_request_scoring(spark: SparkSession, data_dir: str, order=(1, 1, 1),
                                 seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """Every forecast request answered from the coin's newest model of the served orders."""
    return registry.score_requests(
        read_forecast_requests(spark, data_dir), read_model_fits(spark, data_dir), order, seasonal_order
    )


def run_request_status_summary(spark: SparkSession, data_dir: str, order=(30, 1, 30),
                               seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """Per coin, answerable requests and the reasons for the others."""
    return registry.request_status_summary(
        read_forecast_requests(spark, data_dir), read_model_fits(spark, data_dir), order, seasonal_order
    )


def run_model_backtest(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Newest models scored against the prices that arrived after their training data."""
    actuals = upserted_prices(spark, data_dir, "backtest")
    return registry.backtest(read_model_fits(spark, data_dir), actuals, horizon)


def run_serving_model_choice(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Per coin, the registered model that came closest to the prices that arrived since its training."""
    return registry.choose_models(read_model_fits(spark, data_dir), upserted_prices(spark, data_dir, "choice"), horizon)
