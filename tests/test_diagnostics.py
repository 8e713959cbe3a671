"""Unit-root scan, autocorrelations and their Spark jobs on hand-worked series."""

import datetime as dt
import math

import numpy as np
import pytest

from ticklens.functions import stattests
from ticklens.operators import diagnostics

RAMP = np.array([1.0, 2.0, 3.0, 4.0, 5.0])
ZIGZAG = np.array([10, 12, 11, 13, 12, 14, 13, 15, 14, 16], dtype=float)


def test_acf_of_a_ramp():
    assert np.allclose(stattests.acf(RAMP, 4), [1, 0.4, -0.1, -0.4, -0.4])


def test_acf_and_pacf_of_the_zigzag():
    r = stattests.acf(ZIGZAG, 2)
    assert r[1:] == pytest.approx([0.3, 0.533333], abs=1e-6)
    assert stattests.pacf_durbin_levinson(stattests.acf(ZIGZAG, 4), 2)[1:] == pytest.approx([0.3, 0.487179], abs=1e-6)


def test_noise_band_constant():
    assert 1.96 / math.sqrt(5) == pytest.approx(0.876539, abs=1e-6)


def test_pvalues_at_critical_values():
    assert stattests.adf_pvalue(-3.43) == pytest.approx(0.01, abs=0.001)
    assert stattests.adf_pvalue(-2.86) == pytest.approx(0.05, abs=0.001)
    assert stattests.adf_pvalue(-2.57) == pytest.approx(0.10, abs=0.001)
    assert stattests.adf_pvalue(-20) == 0.0 and stattests.adf_pvalue(3) == 1.0


def test_constant_difference_gets_a_status():
    eight_ones = stattests.lag_difference(ZIGZAG, 2)
    assert np.allclose(eight_ones, 1.0)
    assert stattests.adf_test(eight_ones)[0] == "constant"
    assert stattests.adf_test(np.array([1.0, np.nan, 2, 3, 4, 5, 6]))[0] == "null_values"
    assert stattests.adf_test(RAMP)[0] == "too_short"


def test_dickey_fuller_statistic_matches_least_squares():
    rng = np.random.default_rng(7)
    y = np.cumsum(rng.normal(size=200))
    status, n, used, tau, p = stattests.adf_test(y, max_lag=0)
    dy, lag = np.diff(y), y[:-1]
    X = np.column_stack([np.ones(len(lag)), lag])
    beta = np.linalg.lstsq(X, dy, rcond=None)[0]
    resid = dy - X @ beta
    se = math.sqrt(resid @ resid / (len(dy) - 2) * np.linalg.inv(X.T @ X)[1, 1])
    assert (status, used) == ("ok", 0)
    assert tau == pytest.approx(beta[1] / se, rel=1e-9)


def test_white_noise_is_stationary_and_random_walk_differences_win():
    rng = np.random.default_rng(1)
    walk = np.cumsum(rng.normal(size=400))
    levels = stattests.adf_test(walk)
    diffs = stattests.adf_test(np.diff(walk))
    assert levels[4] > 0.05 and diffs[4] < 0.01


def test_jobs_over_a_small_frame(spark):
    rng = np.random.default_rng(2)
    start = dt.date(2020, 1, 1)
    walk = np.cumsum(rng.normal(size=300)) + 100
    rows = [("walk", start + dt.timedelta(days=i), float(v)) for i, v in enumerate(walk)]
    rows += [("flat", start + dt.timedelta(days=i), 5.0) for i in range(30)]
    rows += [("gap", start + dt.timedelta(days=i), None if i == 3 else float(i % 5)) for i in range(30)]
    prices = spark.createDataFrame(rows, "coin_id string, date date, usd_price double")
    scan = diagnostics.stationarity_scan(prices).cache()
    assert scan.count() == 21
    statuses = {(r.coin_id, r.k): r.status for r in scan.collect()}
    assert statuses[("flat", 0)] == "constant" and statuses[("gap", 0)] == "null_values"
    best = {r.coin_id: r for r in diagnostics.best_difference(scan).collect()}
    assert set(best) <= {"walk", "gap"} and "walk" in best
    band = {r.coin_id: r for r in diagnostics.noise_band(scan).collect()}
    assert band["walk"].n_obs == 300 - best["walk"].best_k
    assert band["walk"].band == pytest.approx(1.96 / math.sqrt(band["walk"].n_obs))
    acf = diagnostics.autocorrelations(prices).where("coin_id = 'walk'").orderBy("lag").collect()
    x = stattests.lag_difference(walk, best["walk"].best_k)
    assert [r.acf for r in acf] == pytest.approx(list(stattests.acf(x, 90)), abs=1e-12)
    pacf = diagnostics.partial_autocorrelations(prices).where("coin_id = 'walk'").collect()
    assert len(pacf) == 91 and all(r.band == (0.0 if r.lag == 0 else pytest.approx(1.959964 / math.sqrt(len(x)), abs=1e-6)) for r in pacf)


@pytest.mark.parametrize("step", [1.0, 0.1, 1e-7])
def test_a_straight_line_counts_as_constant(step):
    assert stattests.adf_test(np.arange(60) * step) == ("constant", 60, None, None, None)
