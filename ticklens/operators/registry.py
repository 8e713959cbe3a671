"""The model registry: newest models, staleness, forecasts, request scoring, backtests.

The registry is an append-only table with one row per fit.  Nothing is
resolved once and cached: every job picks the newest usable fit itself, so a
retrain is served as soon as it is published.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticklens.functions.values import clean_price
from ticklens.functions.polynomials import forecast_path, model_polys, psi_weights
from ticklens.session import ship_package
from ticklens.sources.partitioned import newest_per_key

FAILED = "failed"
USABLE = ("ok", "not_converged")


def model_name_suffix(order: Sequence[int], seasonal_order: Sequence[int] = (0, 0, 0, 0)) -> str:
    """``_ARIMA_p.d.q_P.D.Q.s``: what follows the coin id in a model name."""
    return "_ARIMA_" + ".".join(str(int(x)) for x in order) + "_" + ".".join(str(int(x)) for x in seasonal_order)


def latest_models(fits: DataFrame) -> DataFrame:
    """Newest usable fit (``ok`` or ``not_converged``) of every model name.

    Newest means greatest ``fit_ts``, then greatest ``run_id``.  ``max_by``
    over the whole row is a partial aggregate, so many fits of one model
    collapse before the shuffle.
    """
    ordered = fits.where(F.col("status").isin(*USABLE)).withColumn("_order", F.struct("fit_ts", "run_id"))
    return newest_per_key(ordered, ["model_name"], "_order").drop("_order")


def newest_fit_per_coin(fits: DataFrame) -> DataFrame:
    """Newest usable fit of each coin, whatever its orders."""
    ordered = fits.where(F.col("status") != F.lit(FAILED)).withColumn("_order", F.struct("fit_ts", "run_id"))
    return newest_per_key(ordered, ["coin_id"], "_order").drop("_order")


def stale_model_report(prices: DataFrame, fits: DataFrame) -> DataFrame:
    """Per coin of the price table: its last price date against its newest usable model.

    ``no_model`` without a usable fit; ``behind`` when the model's last
    training day is NULL or older than the newest price; else ``current``.
    """
    last = prices.groupBy("coin_id").agg(F.max("date").alias("last_price_date"))
    newest = newest_fit_per_coin(fits).select("coin_id", "run_id", F.col("last_date").alias("model_last_date"))
    joined = last.join(newest, "coin_id", "left")
    status = (
        F.when(F.col("run_id").isNull(), "no_model")
        .when(F.col("model_last_date").isNull() | (F.col("model_last_date") < F.col("last_price_date")), "behind")
        .otherwise("current")
    )
    return joined.select("coin_id", "last_price_date", "run_id", "model_last_date", status.alias("status"))


PATHS = "model_name string, coin_id string, run_id bigint, last_date date, forecasts array<double>, variances array<double>"

#: Array columns of a fit.
MODEL_LISTS = ["ar", "ma", "seasonal_ar", "seasonal_ma", "recent_values", "recent_errors"]
_MODEL_COLUMNS = ["model_name", "coin_id", "run_id", "last_date", "arima_order", "seasonal_order", "intercept", "sigma2", *MODEL_LISTS]


def can_forecast() -> Column:
    """Whether a model row has a last day, all coefficients of its orders and enough recent values to go on from."""
    p, d, q = (F.get("arima_order", F.lit(i)) for i in range(3))
    season = F.coalesce(F.get("seasonal_order", F.lit(3)), F.lit(0))
    P, D, Q = (F.when(season > 0, F.get("seasonal_order", F.lit(i))).otherwise(0) for i in range(3))
    size = lambda name: F.coalesce(F.array_size(name), F.lit(0))
    return (
        F.col("last_date").isNotNull()
        & (size("ar") >= p) & (size("ma") >= q) & (size("seasonal_ar") >= P) & (size("seasonal_ma") >= Q)
        & (size("recent_values") >= p + d + season * (P + D))
    )


def _as_list(value) -> list:
    if value is None:
        return []
    if isinstance(value, float) and math.isnan(value):
        return []
    return [math.nan if x is None else float(x) for x in value]


def _path(row) -> tuple[np.ndarray, np.ndarray] | None:
    """Means and variances of a model's next ``steps`` days."""
    p, d, q = (int(x) for x in row.arima_order[:3])
    sp = list(row.seasonal_order) + [0, 0, 0, 0]
    P, D, Q, s = (int(x) for x in sp[:4])
    if not s:
        P = D = Q = 0
    if not row.ready or not row.steps > 0:
        return None
    steps = int(row.steps)
    a, b = model_polys(_as_list(row.ar)[:p], _as_list(row.ma)[:q], _as_list(row.seasonal_ar)[:P],
                       _as_list(row.seasonal_ma)[:Q], d, D, s)
    c = row.intercept
    c = 0.0 if c is None or (isinstance(c, float) and math.isnan(c)) or d or D else float(c)
    mean = forecast_path(a, b, _as_list(row.recent_values), _as_list(row.recent_errors), steps, c)
    sigma2 = math.nan if row.sigma2 is None else float(row.sigma2)
    return mean, sigma2 * np.cumsum(psi_weights(a, b, steps) ** 2)


def _forecast_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        paths = [_path(row) or (None, None) for row in batch.itertuples(index=False)]
        done = batch[["model_name", "coin_id", "run_id", "last_date"]].copy()
        done["forecasts"], done["variances"] = ([path[i] for path in paths] for i in (0, 1))
        yield done


def forecast_paths(models: DataFrame, target) -> DataFrame:
    """Every model row with its daily mean forecasts and their variances, as one array each, through a target day.

    ``target`` is a date, or the name of a column of ``models`` holding each
    model's own target.  The arrays begin on the day after the model's last
    training day.  They are NULL for a target on or before it, and for models
    that can't forecast (see :func:`can_forecast`).  Each model row is
    independent, so the work is a ``mapInPandas`` over model rows.
    """
    ship_package(models.sparkSession)
    target_col = F.col(target) if isinstance(target, str) else F.lit(target).cast("date")
    steps = F.coalesce(F.datediff(target_col, "last_date"), F.lit(0)).alias("steps")
    rows = models.select(*_MODEL_COLUMNS, steps, F.coalesce(can_forecast(), F.lit(False)).alias("ready"))
    # Model rows are tiny but each forecast is a CPU-bound recursion: spread them
    # round-robin over a fixed number of tasks, which adaptive execution keeps
    # instead of coalescing them by bytes into a few huge tasks.
    n = max(models.sparkSession.sparkContext.defaultParallelism * 8, 1)
    return rows.repartition(n).mapInPandas(_forecast_batches, PATHS)


def forecast_models(models: DataFrame, target) -> DataFrame:
    """The forecasts of :func:`forecast_paths`, one row per model and day; models without any are absent."""
    steps = F.posexplode(F.arrays_zip("forecasts", "variances")).alias("_step", "_day")
    return forecast_paths(models, target).select("*", steps).select(
        "model_name", "coin_id", "run_id", F.date_add("last_date", F.col("_step") + 1).alias("date"),
        (F.col("_step") + 1).alias("step"), F.col("_day.forecasts").alias("forecast"), F.col("_day.variances").alias("variance"),
    )


def registry_forecast(fits: DataFrame, target_date) -> DataFrame:
    """Forecasts of each newest registered model through ``target_date``."""
    fc = forecast_models(latest_models(fits), target_date)
    return fc.select("model_name", "coin_id", "run_id", "date", "step", "forecast")


def with_bounds(forecasts: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Gaussian prediction bounds ``forecast -/+ z sqrt(variance)``, z at 1 - alpha/2."""
    z = NormalDist().inv_cdf(1.0 - alpha / 2.0)
    half = F.lit(z) * F.sqrt("variance")
    return forecasts.withColumn("lower", F.col("forecast") - half).withColumn("upper", F.col("forecast") + half)


def registry_forecast_intervals(fits: DataFrame, target_date, alpha: float = 0.05) -> DataFrame:
    fc = with_bounds(forecast_models(latest_models(fits), target_date), alpha)
    return fc.select("model_name", "date", "step", "forecast", "lower", "upper")


def served_models(fits: DataFrame, order=(30, 1, 30), seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """The served model of each coin: its newest usable fit named ``<coin>_ARIMA_<p.d.q>_<P.D.Q.s>``, matched exactly."""
    name = F.concat(F.col("coin_id"), F.lit(model_name_suffix(order, seasonal_order)))
    return latest_models(fits).where(F.col("model_name") == name)


def _distinct_requests(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "coin_id", "target_date").dropDuplicates(["request_id"])


def _status() -> Column:
    return (
        F.when(F.col("model_name").isNull(), "no_model")
        .when(F.col("target_date") <= F.col("last_date"), "target_not_after_history")
        .otherwise("ok")
    )


def request_status(requests: DataFrame, fits: DataFrame, order=(30, 1, 30), seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """Each distinct request with its served model's name and last day, and a status.

    ``no_model`` without a served model; ``target_not_after_history`` when the target is
    on or before the model's last training day; else ``ok``.
    """
    served = served_models(fits, order, seasonal_order).select("coin_id", "model_name", "last_date")
    return _distinct_requests(requests).join(served, "coin_id", "left").withColumn("status", _status())


def score_requests(requests: DataFrame, fits: DataFrame, order=(30, 1, 30), seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """Answer every request with a day-to-price map from its coin's served model, or a reason.

    Each served model is forecast once, to the furthest target asked of it, into one
    array.  An answer is a slice of that array, so the work grows with the requests and
    not with their days.
    """
    furthest = requests.groupBy("coin_id").agg(F.max("target_date").alias("target_day"))
    models = served_models(fits, order, seasonal_order).join(furthest, "coin_id")
    answers = _distinct_requests(requests).join(forecast_paths(models, "target_day"), "coin_id", "left")
    answers = answers.withColumn("status", _status())
    days = F.sequence(F.date_add("last_date", 1), F.col("target_date"))
    prices = F.transform(F.sequence(F.lit(0), F.datediff("target_date", "last_date") - 1), lambda i: F.get("forecasts", i))
    return answers.select(
        "request_id", "coin_id", "target_date", "status",
        F.when(F.col("status") == "ok", F.map_from_arrays(days, prices)).alias("forecasts"),
    )


def request_status_summary(requests: DataFrame, fits: DataFrame, order=(30, 1, 30),
                           seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """Per coin: requests, how many can be answered, and why the others cannot."""
    statuses = request_status(requests, fits, order, seasonal_order)
    horizon = F.when(F.col("status") == "ok", F.datediff("target_date", "last_date"))
    return statuses.groupBy("coin_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.count_if(F.col("status") == "no_model").alias("n_no_model"),
        F.count_if(F.col("status") == "target_not_after_history").alias("n_past_target"),
        F.max(horizon).cast("int").alias("max_horizon"),
    )


def backtest(fits: DataFrame, actuals: DataFrame, horizon: int = 30) -> DataFrame:
    """Score each newest model's forecasts against prices that arrived after its training data.

    Days T+1 .. T+horizon with a non-null actual are scored; models without
    any scored day are absent.
    """
    models = latest_models(fits).withColumn("target_day", F.date_add("last_date", int(horizon)))
    fc = forecast_models(models, "target_day").select("model_name", "coin_id", "date", "forecast")
    actual = actuals.select("coin_id", "date", F.nanvl("usd_price", F.lit(None).cast("double")).alias("actual"))
    scored = fc.join(actual, ["coin_id", "date"], "inner").where(F.col("actual").isNotNull())
    agg = scored.groupBy("model_name", "coin_id").agg(
        F.count(F.lit(1)).alias("n_scored"),
        F.sqrt(F.avg(F.pow(F.col("actual") - F.col("forecast"), 2))).alias("rmse"),
        F.avg("actual").alias("_mean"),
    )
    return agg.select(
        "model_name", "coin_id", "n_scored", "rmse",
        F.when(F.col("_mean") != 0, F.col("rmse") / F.col("_mean")).alias("relative_rmse"),
    )


def forecast_with_regressors(fits: DataFrame, volumes: DataFrame, target_date) -> DataFrame:
    """Daily forecasts of models fitted with the day's traded volume as regressor, through ``target_date``.

    A price is ``beta`` times the volume plus an error that follows the ARIMA model.  Past
    errors come from the recent prices and volumes, paired from the newest back, and are
    forecast as any series; the effect of the volume expected on each day, joined by coin
    and day, comes on top.  Without a volume for a day (absent, NULL or NaN) its forecast is
    NULL.  Repeated rows of ``volumes`` (coin_id, date, volume_usd) count once.  Each model
    uses its newest usable fit; one that lacks its last day, ``beta`` or a list gives no rows.
    """
    newest = latest_models(fits)
    complete = F.lit(True)
    for name in ("beta", "recent_volumes", *MODEL_LISTS):
        complete = complete & F.col(name).isNotNull()
    pairs = F.arrays_zip(F.reverse("recent_values"), F.reverse("recent_volumes"))
    errors = F.transform(pairs, lambda pair: pair["0"] - F.col("beta") * pair["1"])
    known = F.slice(errors, 1, F.least(F.size("recent_values"), F.size("recent_volumes")))
    models = newest.where(complete).select(
        *[c for c in _MODEL_COLUMNS if c not in ("recent_values", "intercept")],
        F.lit(0.0).alias("intercept"), F.reverse(known).alias("recent_values"), "beta",
    )
    planned = volumes.select("coin_id", "date", clean_price("volume_usd").alias("volume")).dropDuplicates(["coin_id", "date"])
    days = forecast_models(models, target_date).join(models.select("model_name", "beta"), "model_name")
    return days.join(planned, ["coin_id", "date"], "left").select(
        "model_name", "coin_id", "run_id", "date", "step",
        (F.col("forecast") + F.col("beta") * F.col("volume")).alias("forecast"),
    )


def choose_models(fits: DataFrame, actuals: DataFrame, horizon: int = 30) -> DataFrame:
    """Per coin, the model whose forecasts came closest to the prices that arrived since.

    Candidates are the newest usable fits that can forecast.  All candidates of a coin are
    scored on the same days: those with an actual price among the ``horizon`` days after the
    newest candidate's training data.  The smallest ``rmse`` wins, then the first name.
    Coins without a scored day are absent.
    """
    of_coin = Window.partitionBy("coin_id")
    candidates = latest_models(fits).where(can_forecast()).withColumns({
        "_since": F.max("last_date").over(of_coin), "n_candidates": F.count(F.lit(1)).over(of_coin),
    })
    facts = candidates.select("model_name", "_since", "n_candidates")
    paths = forecast_paths(candidates.withColumn("_until", F.date_add("_since", horizon)), "_until").join(facts, "model_name")
    first = F.datediff("_since", "last_date")
    days = paths.select(
        "coin_id", "model_name", "run_id", "_since", "n_candidates",
        F.posexplode(F.slice("forecasts", first + 1, F.lit(horizon))).alias("_day", "forecast"),
    ).withColumn("date", F.date_add("_since", F.col("_day") + 1))
    actual = actuals.select("coin_id", "date", clean_price("usd_price").alias("actual")).where("actual IS NOT NULL")
    scores = days.join(actual, ["coin_id", "date"]).groupBy("coin_id", "model_name", "run_id", "n_candidates").agg(
        F.count(F.lit(1)).alias("n_scored"), F.sqrt(F.avg(F.pow(F.col("actual") - F.col("forecast"), 2))).alias("rmse")
    )
    best = F.min(F.struct("rmse", "model_name", "run_id", "n_candidates", "n_scored")).alias("best")
    return scores.groupBy("coin_id").agg(best).select(
        "coin_id", "best.model_name", "best.run_id", "best.rmse", "best.n_candidates", "best.n_scored"
    )
