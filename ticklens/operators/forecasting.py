"""Holdout evaluation of the random walk, and users' own forecasters run on every series."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens import schemas
from ticklens.functions.values import clean_price
from ticklens.operators.grouping import by_series
from ticklens.operators.registry import model_name_suffix
from ticklens.session import ship_package

KEY, DATE, VALUE = "coin_id", "date", "usd_price"
RANDOM_WALK = (0, 1, 0)
NO_SEASON = (0, 0, 0, 0)
#: A random walk is fitted to at least so many prices.
LEAST_PRICES = 3


def holdout_forecasts(prices: DataFrame, test_fraction: float = 0.2, alpha: float = 0.05, key: str = KEY,
                      date: str = DATE, value: str = VALUE) -> DataFrame:
    """Every row with the random walk's forecast for the test rows, made from the end of the train rows.

    The last ``int(n * test_fraction)`` rows are the test rows.  Each is forecast
    as the last observed train price.  The variance of one step is the mean
    squared change between observed train prices, a change over g rows counting
    as g steps; bounds widen with the steps since the last observed price.  A
    series with fewer than three train prices has no forecast.  All of it shares one window over the series.
    """
    series = Window.partitionBy("coin_id")
    ordered = series.orderBy("date")
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    frame = (
        prices.select(F.col(key).alias("coin_id"), F.col(date).alias("date"), clean_price(value).alias("actual"))
        .withColumns({"pos": F.row_number().over(ordered), "n": F.count(F.lit(1)).over(series)})
        .withColumn("n_test", F.floor(F.col("n") * F.lit(float(test_fraction))))
        .withColumn("n_train", F.col("n") - F.col("n_test"))
    )
    observed = F.when((F.col("pos") <= F.col("n_train")) & F.col("actual").isNotNull(), F.struct("pos", "actual"))
    frame = frame.withColumn("_seen", observed).withColumn("_before", F.last("_seen", ignorenulls=True).over(earlier))
    steps = F.col("_seen.pos") - F.col("_before.pos")
    frame = frame.select(
        "coin_id", "date", "actual", "n_train", "n_test", (F.col("pos") - F.col("n_train")).cast("int").alias("step"),
        "pos",
        F.max("_seen").over(series).alias("_last"),
        F.avg(F.pow(F.col("_seen.actual") - F.col("_before.actual"), 2) / steps).over(series).alias("_variance"),
        (F.count("_seen").over(series) >= LEAST_PRICES).alias("_fitted"),
    )
    forecast = F.when(F.col("_fitted") & (F.col("step") > 0), F.col("_last.actual"))
    half = NormalDist().inv_cdf(1 - alpha / 2) * F.sqrt(F.col("_variance") * (F.col("pos") - F.col("_last.pos")))
    return frame.select(
        "coin_id", "date", "n_train", "n_test", "step", "actual", forecast.alias("forecast"),
        (forecast - half).alias("lower"), (forecast + half).alias("upper"),
        F.when(F.col("_fitted"), "ok").otherwise("failed").alias("fit_status"),
    )


def _require_random_walk(order: Sequence[int], seasonal_order: Sequence[int]) -> None:
    if tuple(order) != RANDOM_WALK or tuple(seasonal_order) != NO_SEASON:
        raise ValueError(f"only the random walk {RANDOM_WALK} without a season can be fitted; use apply_forecaster for other models")


def fit_random_walk(prices: DataFrame, fit_ts: dt.datetime, order: Sequence[int] = RANDOM_WALK,
                    seasonal_order: Sequence[int] = NO_SEASON) -> DataFrame:
    """One registry row per coin: a random walk fitted to its whole history, NULL prices being missing observations.

    The variance of one step is that of :func:`holdout_forecasts`.  Coins with fewer than
    three prices get status ``too_short``.  ``run_id`` follows from coin, orders and
    ``fit_ts``, so the same fit always has the same id.
    """
    _require_random_walk(order, seasonal_order)
    ordered = Window.partitionBy("coin_id").orderBy("date")
    rows = prices.select("coin_id", "date", clean_price("usd_price").alias("price")).withColumn("pos", F.row_number().over(ordered))
    seen = F.when(F.col("price").isNotNull(), F.struct("pos", "price"))
    before = F.last(seen, ignorenulls=True).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    change = F.pow(F.col("price") - F.col("before.price"), 2) / (F.col("pos") - F.col("before.pos"))
    fits = rows.withColumn("before", before).groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_obs"), F.max("date").alias("last_date"), F.count("price").alias("n_prices"),
        F.avg(change).alias("sigma2"), F.max(F.when(F.col("price").isNotNull(), F.struct("date", "price"))).alias("newest"),
    )
    fitted = F.col("n_prices") >= LEAST_PRICES
    name = F.concat("coin_id", F.lit(model_name_suffix(order, seasonal_order)))
    run_id = F.xxhash64(name, F.lit(fit_ts)).bitwiseAND(F.lit((1 << 63) - 1))
    nothing, orders = F.array().cast("array<double>"), [F.array(*map(F.lit, o)) for o in (order, seasonal_order)]
    values = {
        "run_id": run_id, "model_name": name, "fit_ts": F.lit(fit_ts), "arima_order": orders[0], "seasonal_order": orders[1],
        "method": F.when(fitted, "moments"), "status": F.when(fitted, "ok").otherwise("too_short"), "intercept": F.lit(None),
        "sigma2": F.when(fitted, F.col("sigma2")), "recent_values": F.when(fitted, F.array("newest.price")),
        **{column: F.when(fitted, nothing) for column in ("ar", "ma", "seasonal_ar", "seasonal_ma", "recent_errors")},
    }
    return fits.select(*[values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in schemas.MODEL_FITS.fields])


def forecast_errors(scored: DataFrame) -> DataFrame:
    """Per series: ``rmse`` over rows with an actual, and ``relative_rmse = rmse / mean(actual)``."""
    has_actual = (F.col("step") > 0) & F.col("actual").isNotNull() & F.col("forecast").isNotNull()
    sq = F.when(has_actual, F.pow(F.col("actual") - F.col("forecast"), 2))
    agg = scored.groupBy("coin_id").agg(
        F.first("n_train").alias("n_train"), F.first("n_test").alias("n_test"),
        F.first("fit_status").alias("fit_status"),
        F.sqrt(F.avg(sq)).alias("_rmse"), F.avg(F.when(has_actual, F.col("actual"))).alias("_mean"),
    )
    status = (
        F.when(F.col("n_test") == 0, "no_test_rows")
        .when(F.col("fit_status") != "ok", "fit_failed")
        .otherwise("ok")
    )
    scored_ok = status == "ok"
    return agg.select(
        "coin_id", "n_train", "n_test",
        F.when(scored_ok, F.col("_rmse")).alias("rmse"),
        F.when(scored_ok & (F.col("_mean") != 0), F.col("_rmse") / F.col("_mean")).alias("relative_rmse"),
        status.alias("status"),
    )


def evaluate_holdout(prices: DataFrame, order: Sequence[int] = RANDOM_WALK, seasonal_order: Sequence[int] = NO_SEASON,
                     test_fraction: float = 0.2, alpha: float = 0.05, **names) -> tuple[DataFrame, DataFrame]:
    """(scores per series, forecast rows per test row) of a one-origin holdout evaluation of the random walk."""
    _require_random_walk(order, seasonal_order)
    rows = holdout_forecasts(prices, test_fraction, alpha, **names)
    return forecast_errors(rows), rows.where(F.col("step") > 0).select(
        "coin_id", "date", "step", F.lit("test").alias("split"), "actual", "forecast", "lower", "upper"
    )


class Forecaster:
    """Extension point: a fit and forecast pair run on every series.

    ``fit`` receives one series as a pandas frame with ``date`` and ``value``
    columns, sorted by date, and returns any state; ``forecast`` receives that
    state and the list of future dates and returns one value per date.
    Instances are shipped to executors, so they must be picklable.
    """

    def fit(self, history: pd.DataFrame):
        raise NotImplementedError

    def forecast(self, state, dates: list) -> Sequence[float]:
        raise NotImplementedError


class DriftForecaster(Forecaster):
    """Carries the average daily change of a series on from its last price."""

    def fit(self, history: pd.DataFrame):
        seen = history.dropna()
        days = (pd.to_datetime(seen["date"]).max() - pd.to_datetime(seen["date"]).min()).days if len(seen) else 0
        return seen["value"], (seen["value"].iloc[-1] - seen["value"].iloc[0]) / days if days else 0.0

    def forecast(self, state, dates: list) -> Sequence[float]:
        values, change = state
        return [values.iloc[-1] + change * step if len(values) else None for step in range(1, len(dates) + 1)]


FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("forecast", T.DoubleType()),
    ]
)


def apply_forecaster(prices: DataFrame, forecaster: Forecaster, target_date, key: str = KEY, date: str = DATE,
                     value: str = VALUE, parallelism: int | None = None) -> DataFrame:
    """Run a user's :class:`Forecaster` on every series, forecasting each day after its last date through ``target_date``."""
    ship_package(prices.sparkSession)
    target = pd.Timestamp(target_date).date()

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        last = pd.Timestamp(pdf["date"].max()).date()
        steps = (target - last).days
        if steps <= 0:
            return pd.DataFrame(columns=["coin_id", "date", "step", "forecast"])
        history = pd.DataFrame({"date": pdf["date"].to_numpy(), "value": pdf["y"].to_numpy(dtype=float, na_value=np.nan)})
        days = [last + dt.timedelta(days=h) for h in range(1, steps + 1)]
        values = forecaster.forecast(forecaster.fit(history), days)
        return pd.DataFrame({
            "coin_id": pdf["coin_id"].iloc[0], "date": days, "step": np.arange(1, steps + 1, dtype="int32"),
            "forecast": pd.array(values, dtype="Float64").astype("float64"),
        })

    frame = prices.select(F.col(key).alias("coin_id"), F.col(date).alias("date"), clean_price(value).alias("y"))
    return by_series(frame, "coin_id", parallelism).applyInPandas(run, FORECAST_SCHEMA)
