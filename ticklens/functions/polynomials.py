"""Lag polynomials of seasonal ARIMA models, and the forecast recursion.

Conventions: phi(B) = 1 - sum ar[i] B^i, Phi(B) = 1 - sum seasonal_ar[i] B^(i s),
theta(B) = 1 + sum ma[i] B^i, Theta(B) = 1 + sum seasonal_ma[i] B^(i s).  The
model is phi Phi (1-B)^d (1-B^s)^D (y - c) = theta Theta e.  Polynomials are
coefficient arrays starting at B^0.
"""

from __future__ import annotations

import numpy as np


def ar_poly(coefs, lag: int = 1) -> np.ndarray:
    """1 - sum c[i] B^(i lag)."""
    coefs = np.asarray(coefs if coefs is not None else [], dtype=float)
    out = np.zeros(len(coefs) * lag + 1)
    out[0] = 1.0
    out[lag::lag] = -coefs
    return out


def ma_poly(coefs, lag: int = 1) -> np.ndarray:
    """1 + sum c[i] B^(i lag)."""
    coefs = np.asarray(coefs if coefs is not None else [], dtype=float)
    out = np.zeros(len(coefs) * lag + 1)
    out[0] = 1.0
    out[lag::lag] = coefs
    return out


def diff_poly(d: int, D: int = 0, s: int = 0) -> np.ndarray:
    """(1 - B)^d (1 - B^s)^D."""
    out = np.array([1.0])
    for _ in range(int(d)):
        out = np.convolve(out, [1.0, -1.0])
    if s and D:
        seasonal = np.zeros(int(s) + 1)
        seasonal[0], seasonal[-1] = 1.0, -1.0
        for _ in range(int(D)):
            out = np.convolve(out, seasonal)
    return out


def model_polys(ar, ma, seasonal_ar, seasonal_ma, d: int, D: int, s: int):
    """Full AR polynomial (differencing included) and full MA polynomial."""
    lag = int(s) if s else 1
    a = np.convolve(np.convolve(ar_poly(ar), ar_poly(seasonal_ar if s else [], lag)), diff_poly(d, D, s))
    b = np.convolve(ma_poly(ma), ma_poly(seasonal_ma if s else [], lag))
    return a, b


def psi_weights(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """First ``n`` coefficients of b(B) / a(B) as a power series (psi[0] = 1)."""
    psi = np.zeros(n)
    for j in range(n):
        acc = b[j] if j < len(b) else 0.0
        upto = min(j, len(a) - 1)
        if upto:
            acc -= np.dot(a[1 : upto + 1], psi[j - upto : j][::-1])
        psi[j] = acc
    return psi


def forecast_path(a: np.ndarray, b: np.ndarray, history, errors, steps: int, c: float = 0.0) -> np.ndarray:
    """Mean forecasts for ``steps`` days after the last history value.

    ``history`` are past values (newest last), ``errors`` past innovations
    aligned to end at the same day (earlier ones count as 0).  Future
    innovations are 0 and earlier forecasts stand in for future values.
    """
    m, k = len(a) - 1, len(b) - 1
    z = list(np.asarray(history, dtype=float)[-m:] - c) if m else []
    hist_e = np.asarray(errors if errors is not None else [], dtype=float)
    e = [0.0] * max(0, k - len(hist_e)) + list(hist_e[-k:] if k else [])
    out = np.empty(steps)
    for h in range(steps):
        val = 0.0
        if m:
            val -= float(np.dot(a[1:], np.asarray(z[-m:])[::-1]))
        if k:
            val += float(np.dot(b[1:], np.asarray(e[-k:])[::-1]))
        z.append(val)
        e.append(0.0)
        out[h] = val + c
    return out
