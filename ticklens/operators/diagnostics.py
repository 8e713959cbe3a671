"""Model-order aids for every series: unit-root scan, chosen difference, ACF and PACF.

One grouped pass per series computes the Dickey-Fuller scan of the level and
its lag differences, chooses the difference with the smallest p-value, and
computes the autocorrelations of that chosen series.  The result is a long
frame with a ``kind`` column; the per-question views below select from it
and derive the rest with Spark aggregates.  Only (coin_id, date, price)
enter the groups; a series is bounded by its days, so a group fits a task.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticklens.functions import stattests
from ticklens.functions.values import clean_price
from ticklens.operators.grouping import by_series
from ticklens.session import ship_package

KEY, DATE, VALUE = "coin_id", "date", "usd_price"
# Approximate 95% white-noise band constant used by the noise band.
NOISE_BAND_Z = 1.96

DIAGNOSTICS_SCHEMA = T.StructType(
    [
        T.StructField("coin_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("lag", T.IntegerType()),
        T.StructField("n_obs", T.IntegerType()),
        T.StructField("used_lags", T.IntegerType()),
        T.StructField("adf_stat", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("band", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)


def _diagnose_group(diffs: int, lags: int, alpha: float, with_correlations: bool):
    z = NormalDist().inv_cdf(1.0 - alpha / 2.0)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        coin = pdf["coin_id"].iloc[0]
        y = pdf["y"].to_numpy(dtype=float, na_value=np.nan)
        rows = []
        best = None
        for k in range(diffs):
            series = stattests.lag_difference(y, k) if k < len(y) else np.zeros(0)
            status, n, used, tau, p = stattests.adf_test(series)
            rows.append({"coin_id": coin, "kind": "scan", "k": k, "n_obs": n, "used_lags": used,
                         "adf_stat": tau, "p_value": p, "status": status})
            if p is not None and (best is None or p < best[1]):
                best = (k, p)
        if best is not None and with_correlations:
            k = best[0]
            x = stattests.lag_difference(y, k)
            n = len(x)
            r = stattests.acf(x, lags)
            band = stattests.bartlett_band(r, n, z)
            rows += [{"coin_id": coin, "kind": "best_difference", "k": k, "n_obs": n, "p_value": best[1]},
                     {"coin_id": coin, "kind": "noise_band", "k": k, "n_obs": n, "band": NOISE_BAND_Z / math.sqrt(n)}]
            rows += [{"coin_id": coin, "kind": "acf", "k": k, "lag": j, "n_obs": n, "value": float(r[j]),
                      "band": float(band[j])} for j in range(len(r))]
            top = min(lags, n // 2 - 1)
            if top >= 0:
                pacf = stattests.pacf_durbin_levinson(r, top) if top <= len(r) - 1 else None
                if pacf is not None:
                    flat = z / math.sqrt(n)
                    rows += [{"coin_id": coin, "kind": "pacf", "k": k, "lag": j, "n_obs": n,
                              "value": float(pacf[j]), "band": 0.0 if j == 0 else flat} for j in range(top + 1)]
        return pd.DataFrame(rows, columns=[f.name for f in DIAGNOSTICS_SCHEMA.fields])

    return run


def diagnose(prices: DataFrame, diffs: int = 7, lags: int = 90, alpha: float = 0.05,
             with_correlations: bool = True, key: str = KEY, date: str = DATE, value: str = VALUE,
             parallelism: int | None = None) -> DataFrame:
    """Scan rows (``kind = scan``), then each series' chosen difference with its noise band, ACF and PACF rows."""
    ship_package(prices.sparkSession)
    frame = prices.select(F.col(key).alias("coin_id"), F.col(date).alias("date"), clean_price(value).alias("y"))
    return by_series(frame, "coin_id", parallelism).applyInPandas(
        _diagnose_group(diffs, lags, alpha, with_correlations), DIAGNOSTICS_SCHEMA
    )


def stationarity_scan(prices: DataFrame, diffs: int = 7, **kw) -> DataFrame:
    """Dickey-Fuller statistic and p-value of the level and of lag differences 1 .. diffs-1."""
    scan = diagnose(prices, diffs, with_correlations=False, **kw).where(F.col("kind") == "scan")
    return scan.select("coin_id", "k", "n_obs", "used_lags", "adf_stat", "p_value", "status")


def best_difference(scan: DataFrame) -> DataFrame:
    """Per series, the lag difference with the smallest p-value; the smallest k wins a tie."""
    usable = scan.where(F.col("p_value").isNotNull())
    return usable.groupBy("coin_id").agg(
        F.min_by("k", F.struct("p_value", "k")).alias("best_k"),
        F.min("p_value").alias("p_value"),
    )


def noise_band(scan: DataFrame) -> DataFrame:
    """Length of each series' chosen difference and the white-noise band 1.96 / sqrt(n)."""
    usable = scan.where(F.col("p_value").isNotNull())
    best = usable.groupBy("coin_id").agg(F.min_by(F.struct("k", "n_obs"), F.struct("p_value", "k")).alias("best"))
    size = F.col("best.n_obs").cast("long")
    return best.select("coin_id", F.col("best.k").alias("best_k"), size.alias("n_obs"), (F.lit(NOISE_BAND_Z) / F.sqrt(size)).alias("band"))


def autocorrelations(prices: DataFrame, lags: int = 90, alpha: float = 0.05, **kw) -> DataFrame:
    """ACF of each series' chosen difference with Bartlett bands."""
    rows = diagnose(prices, lags=lags, alpha=alpha, **kw).where(F.col("kind") == "acf")
    return rows.select("coin_id", "lag", F.col("value").alias("acf"), "band")


def partial_autocorrelations(prices: DataFrame, lags: int = 90, alpha: float = 0.05, **kw) -> DataFrame:
    """Yule-Walker PACF of each series' chosen difference with a flat band."""
    rows = diagnose(prices, lags=lags, alpha=alpha, **kw).where(F.col("kind") == "pacf")
    return rows.select("coin_id", "lag", F.col("value").alias("pacf"), "band")


def order_report(prices: DataFrame, diffs: int = 7, lags: int = 90, alpha: float = 0.05, **kw) -> DataFrame:
    """Per series, what helps to choose model orders: one row for each series with a chosen difference.

    ``acf_lags`` and ``pacf_lags`` list the lags from 1 on whose (partial)
    autocorrelation lies outside its band, in ascending order.
    """
    rows = diagnose(prices, diffs, lags, alpha, **kw).where(F.col("kind") != "scan")

    def of(kind: str, column: str):
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    def outside(kind: str):
        stands_out = (F.col("kind") == kind) & (F.col("lag") >= 1) & (F.abs("value") > F.col("band"))
        return F.array_sort(F.collect_list(F.when(stands_out, F.col("lag"))))

    return rows.groupBy("coin_id").agg(
        of("best_difference", "k").alias("best_k"),
        of("best_difference", "p_value").alias("p_value"),
        of("best_difference", "n_obs").cast("bigint").alias("n_obs"),
        of("noise_band", "band").alias("noise_band"),
        outside("acf").alias("acf_lags"),
        outside("pacf").alias("pacf_lags"),
    )
