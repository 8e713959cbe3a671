"""Unit-root test and autocorrelations of one series, in NumPy.

Used inside grouped tasks, one series per call.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) approximate p-value of the Dickey-Fuller tau with a constant:
# bounds, the switch point, and the polynomial coefficients of the two branches.
TAU_MAX = 2.74
TAU_MIN = -18.83
TAU_STAR = -1.61
TAU_SMALL_P = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def normal_cdf(x: float) -> float:
    return 0.5 * (1.0 + math.erf(x / math.sqrt(2.0)))


def adf_pvalue(tau: float) -> float:
    if tau > TAU_MAX:
        return 1.0
    if tau < TAU_MIN:
        return 0.0
    coefs = TAU_SMALL_P if tau <= TAU_STAR else TAU_LARGE_P
    return normal_cdf(sum(c * tau ** i for i, c in enumerate(coefs)))


def _ols(y: np.ndarray, X: np.ndarray):
    beta, _, rank, _ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    return beta, float(resid @ resid), rank


def adf_test(y: np.ndarray, max_lag: int | None = None):
    """Augmented Dickey-Fuller test with a constant.

    Regress dy[t] on a constant, y[t-1] and dy[t-1..t-L].  L minimises AIC
    over 0 .. min(ceil(12 (n/100)^0.25), n//2 - 2), every candidate fitted on
    the rows usable at the largest L, then the chosen L is refitted on all
    its usable rows.  Returns (status, n, used_lags, tau, p_value).
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if np.isnan(y).any():
        return "null_values", n, None, None, None
    if n < 6:
        return "too_short", n, None, None, None
    if np.all(y == y[0]):
        return "constant", n, None, None, None
    top = int(math.ceil(12.0 * (n / 100.0) ** 0.25)) if max_lag is None else int(max_lag)
    top = max(0, min(top, n // 2 - 2))
    dy = np.diff(y)

    def design(lags: int, first: int):
        rows = np.arange(first, n - 1)
        cols = [np.ones(len(rows)), y[rows]] + [dy[rows - j] for j in range(1, lags + 1)]
        return dy[rows], np.column_stack(cols)

    best = 0
    if max_lag is None and top > 0:
        scores = []
        for lags in range(top + 1):
            target, X = design(lags, top)
            _, ssr, _ = _ols(target, X)
            m = len(target)
            aic = m * math.log(ssr / m) + 2 * X.shape[1] if ssr > 0 else -math.inf
            scores.append((aic, lags))
        best = min(scores)[1]
    elif max_lag is not None:
        best = top
    target, X = design(best, best)
    beta, ssr, rank = _ols(target, X)
    dof = len(target) - X.shape[1]
    # A line or a perfect cycle leaves nothing but rounding errors, whose size follows that of the values.
    if dof <= 0 or rank < X.shape[1] or ssr <= len(target) * (1e-12 * np.abs(y).max()) ** 2:
        return "constant", n, None, None, None
    cov = np.linalg.inv(X.T @ X) * (ssr / dof)
    tau = float(beta[1] / math.sqrt(cov[1, 1]))
    return "ok", n, best, tau, adf_pvalue(tau)


def lag_difference(y: np.ndarray, k: int) -> np.ndarray:
    """x[t] - x[t-k] by rows (the series itself for k = 0)."""
    return y.copy() if k == 0 else y[k:] - y[:-k]


def acf(x: np.ndarray, lags: int) -> np.ndarray:
    """Sample autocorrelation r[0..min(lags, n-1)] around the whole-series mean (FFT)."""
    x = np.asarray(x, dtype=float)
    n = len(x)
    c = x - x.mean()
    size = 1 << int(math.ceil(math.log2(max(2 * n, 2))))
    f = np.fft.rfft(c, size)
    acov = np.fft.irfft(f * np.conj(f), size)[: min(lags, n - 1) + 1]
    return acov / acov[0]


def bartlett_band(r: np.ndarray, n: int, z: float) -> np.ndarray:
    """z * sqrt((1 + 2 sum_{j<k} r[j]^2) / n) at each lag k >= 1; 0 at lag 0."""
    band = np.zeros(len(r))
    if len(r) > 1:
        cum = np.concatenate([[0.0], np.cumsum(r[1:-1] ** 2)])
        band[1:] = z * np.sqrt((1.0 + 2.0 * cum) / n)
    return band


def pacf_durbin_levinson(r: np.ndarray, lags: int) -> np.ndarray:
    """Yule-Walker partial autocorrelations pacf[0..lags] from autocorrelations r."""
    out = np.zeros(lags + 1)
    out[0] = 1.0
    phi = np.zeros(0)
    for k in range(1, lags + 1):
        num = r[k] - (phi @ r[k - 1 : 0 : -1] if k > 1 else 0.0)
        den = 1.0 - (phi @ r[1:k] if k > 1 else 0.0)
        kk = num / den
        phi = np.concatenate([phi - kk * phi[::-1], [kk]])
        out[k] = kk
    return out
