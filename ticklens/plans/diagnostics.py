"""Model-order diagnostic jobs over the stored price table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticklens.operators import diagnostics
from ticklens.sources import read_prices
from ticklens.sources.tables import read_table


def run_stationarity_scan(spark: SparkSession, data_dir: str, diffs: int = 7) -> DataFrame:
    """Dickey-Fuller statistic and p-value per coin for the level and lag differences 1 .. 6."""
    return diagnostics.stationarity_scan(read_prices(spark, data_dir), diffs)


def run_best_difference(spark: SparkSession, data_dir: str, diffs: int = 7) -> DataFrame:
    """Per coin, the lag difference with the smallest Dickey-Fuller p-value."""
    return diagnostics.best_difference(diagnostics.stationarity_scan(read_prices(spark, data_dir), diffs))


def run_noise_band(spark: SparkSession, data_dir: str, diffs: int = 7) -> DataFrame:
    """Per coin, the chosen difference's length and its approximate 95% white-noise band."""
    return diagnostics.noise_band(diagnostics.stationarity_scan(read_prices(spark, data_dir), diffs))


def run_acf(spark: SparkSession, data_dir: str, lags: int = 90, alpha: float = 0.05) -> DataFrame:
    """ACF of each coin's chosen difference up to 90 lags, with Bartlett bands."""
    return diagnostics.autocorrelations(read_prices(spark, data_dir), lags, alpha)


def run_pacf(spark: SparkSession, data_dir: str, lags: int = 90, alpha: float = 0.05) -> DataFrame:
    """Yule-Walker PACF of each coin's chosen difference, with a flat band."""
    return diagnostics.partial_autocorrelations(read_prices(spark, data_dir), lags, alpha)


def run_differencing_diagnostics(spark: SparkSession, data_dir: str, diffs: int = 7, lags: int = 90,
                                 alpha: float = 0.05) -> DataFrame:
    """Scan, chosen difference, ACF and PACF rows for every coin from one grouped pass."""
    return diagnostics.diagnose(read_prices(spark, data_dir), diffs, lags, alpha)


def run_model_order_report(spark: SparkSession, data_dir: str, diffs: int = 7, lags: int = 90,
                           alpha: float = 0.05) -> DataFrame:
    """Chosen difference, noise band and outstanding lags of every training series in ``ready_prices``."""
    return diagnostics.order_report(read_table(spark, data_dir, "ready_prices"), diffs, lags, alpha)
