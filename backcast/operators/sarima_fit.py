"""Seasonal ARIMA (1,1,1)x(1,1,1,12) fits, vectorised over many series.

The series is differenced once at lag 1 and once at the season:
``w[t] = y[t] - y[t-1] - y[t-12] + y[t-13]``.  ``w`` follows the
multiplicative ARMA model

    (1 - phi B)(1 - Phi B^12) w[t] = (1 + theta B)(1 + Theta B^12) e[t]

with no constant.  Coefficients maximise the exact Gaussian likelihood of
``w``, whose covariances have a closed form.  The Durbin-Levinson recursion
gives each value's prediction error from all values before it, and the
likelihood is greatest where the sum of squared standardised errors times the
n-th root of the covariance determinant is least (Brockwell and Davis 1991).

The recursion depends on the coefficients only.  So many coefficients are tried on
all series with one matrix product each, and the search starts from a series' best.

Coefficients are unconstrained.  One beyond 1 gives ``w`` the same
covariances, up to scale, as its reciprocal, so both are equally likely; the
one within the unit circle is reported and used.

Forecasts are the expected values given the whole training series, with both
differences undone.  A fit whose forecasts are not finite is reported as NaN
so callers can treat the series as failed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np

from backcast.operators.smoothing_fit import _lm

M = 12
#: Nearest an autoregressive coefficient comes to 1 in computing covariances,
#: which have no finite value at 1.
UNIT_ROOT_GAP = 1e-5

#: Coefficients tried on every series before the search.
GRID = np.array(list(product(np.linspace(-0.9, 0.9, 6), repeat=4)))
#: Most numbers of one matrix while the grid is tried.
GRID_CELLS = 2_000_000


def differenced(Y: np.ndarray, m: int = M) -> np.ndarray:
    """``w`` of each series; its first value belongs to month ``m + 1`` (from 0)."""
    return Y[:, m + 1 :] - Y[:, m:-1] - Y[:, 1:-m] + Y[:, : -m - 1]


def within_unit_circle(P: np.ndarray) -> np.ndarray:
    """Coefficients with those beyond 1 replaced by their reciprocals."""
    return np.where(np.abs(P) > 1, 1 / np.where(P == 0, 1, P), P)


def autocovariances(P: np.ndarray, count: int, m: int = M) -> np.ndarray:
    """Covariances of ``w`` at lags 0 to ``count - 1`` (count, B), up to a factor.

    They convolve those of the monthly and of the seasonal ARMA(1,1) part.  Both
    fall geometrically, so seasons beyond the lags asked for sum in closed form.
    """
    phi, theta, Phi, Theta = P.T
    most = 1 - UNIT_ROOT_GAP
    phi, Phi = (np.clip(within_unit_circle(a), -most, most) for a in (phi, Phi))
    month0, month1 = 1 + theta**2 + 2 * phi * theta, (1 + phi * theta) * (phi + theta)
    year0, year1 = 1 + Theta**2 + 2 * Phi * Theta, (1 + Phi * Theta) * (Phi + Theta)
    lags = np.arange(count)
    seasons = (count - 1) // m + 1
    powers = np.ones((m * seasons + m, len(P)))  # of phi
    for k in range(1, len(powers)):
        np.multiply(powers[k - 1], phi, out=powers[k])
    monthly = np.concatenate([month0[None], month1 * powers[: m * seasons]])
    out = year0 * monthly[:count]
    for k in range(1, seasons):
        out += year1 * Phi ** (k - 1) * monthly[np.abs(lags - m * k)]
    rest = year1 * month1 / (1 - Phi * powers[m])
    out += rest * Phi ** (seasons - 1) * powers[m * seasons - 1 - lags]
    out += rest * powers[m - 1 : m - 1 + count]
    return out


def predictors(cov: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each place from the second on, how earlier values (the latest first) predict
    it (places before, B), and the variance (B) of the error, from the covariances ``cov``."""
    weights, var = np.zeros(cov.shape), cov[0]  # of the latest value first
    for t in range(1, len(cov)):
        known = weights[: t - 1]
        last = (cov[t] - np.einsum("kb,kb->b", known, cov[t - 1 : 0 : -1])) / var
        known -= last * known[::-1]
        weights[t - 1] = last
        var = var * (1 - last**2)
        yield weights[:t], var


def predicted(W: np.ndarray, n: np.ndarray, P: np.ndarray, m: int = M):
    """Each value's expectation given all before it, and its variance.

    From place ``n`` of a row on, ``W`` is unknown: expectations stand in for
    it, which makes them forecasts given the first ``n`` values.
    """
    B, size = W.shape
    cov = autocovariances(P, size, m)
    W = W.T.copy()  # a month of all series lies together
    mean = np.zeros((size, B))
    var = np.empty((size, B))
    var[0] = cov[0]
    W[0, n <= 0] = 0.0
    shortest = n.min(initial=size)
    for t, (weights, spread) in enumerate(predictors(cov), 1):
        var[t] = spread
        mean[t] = np.einsum("kb,kb->b", weights, W[t - 1 :: -1])
        if t >= shortest:
            W[t] = np.where(t < n, W[t], mean[t])
    return mean.T, var.T


def likelihood_errors(W: np.ndarray, n: np.ndarray, P: np.ndarray, m: int = M) -> np.ndarray:
    """Errors whose sum of squares is least where the likelihood is greatest."""
    with np.errstate(all="ignore"):
        mean, var = predicted(W, n, P, m)
        known = np.arange(W.shape[1]) < n[:, None]
        spread = np.where(known, np.log(var), 0.0).sum(axis=1) / np.maximum(n, 1)
        return np.where(known, (W - mean) / np.sqrt(var) * np.exp(spread / 2)[:, None], 0.0)


def best_of_grid(W: np.ndarray, n: np.ndarray, m: int = M) -> np.ndarray:
    """The coefficients of :data:`GRID` (B, 4) under which each series is likeliest."""
    B, size = W.shape
    known = np.arange(size)[:, None] < n
    unit = np.maximum(np.abs(W).max(axis=1), 1e-300)  # single precision is enough to choose
    values = np.where(known, (W / unit[:, None]).T, 0.0).astype(np.float32)
    least, best = np.full(B, np.inf), np.zeros((B, 4))
    for P in np.array_split(GRID, -(-len(GRID) * size * max(size, B) // GRID_CELLS)):
        cov = autocovariances(P, size, m)
        errors = np.zeros((len(P), size, size), np.float32)  # of each place, for a unit of each value
        spread = np.zeros((size, len(P)))
        errors[:, 0, 0], spread[0] = 1 / np.sqrt(cov[0]), np.log(cov[0])
        for t, (weights, var) in enumerate(predictors(cov), 1):
            errors[:, t, :t] = (-weights[::-1] / np.sqrt(var)).T
            errors[:, t, t], spread[t] = 1 / np.sqrt(var), np.log(var)
        found = errors @ values
        found *= found
        if not known.all():
            found *= known
        total = np.log(np.maximum(found.sum(axis=1), 1e-30)) + spread.cumsum(axis=0)[n - 1].T / n
        first = total.argmin(axis=0)
        total = total[first, np.arange(B)]
        best[total < least] = P[first[total < least]]
        least = np.minimum(least, total)
    return best


def fit_sarima(Y: np.ndarray, T: np.ndarray, horizon: int, m: int = M):
    """Fit each series (row of ``Y`` with ``T`` values, more than ``m + 1``).

    Returns forecasts (B, horizon), the least sums of :func:`likelihood_errors`
    squared, and coefficients (phi, theta, Phi, Theta) of each series.
    """
    B = len(Y)
    W, n = differenced(Y, m), T - m - 1
    best_P, best_s = _lm(
        W, n, best_of_grid(W, n, m), iters=60, resid=likelihood_errors, bounded=0, lam0=0.1, worse=10.0,
        fd_step=lambda Q: 1e-7 + 1e-6 * np.abs(Q), rtol=1e-4, patience=3,
    )
    best_P = within_unit_circle(best_P)
    rows = np.arange(B)
    with np.errstate(all="ignore"):
        mean, _ = predicted(np.pad(W, ((0, 0), (0, horizon))), n, best_P, m)
        y = np.pad(Y, ((0, 0), (0, horizon)))
        for t in (T + k for k in range(horizon)):
            y[rows, t] = mean[rows, t - m - 1] + y[rows, t - 1] + y[rows, t - m] - y[rows, t - m - 1]
    fc = y[rows[:, None], T[:, None] + np.arange(horizon)]
    fc = np.where(np.isfinite(fc).all(axis=1, keepdims=True), fc, np.nan)
    return fc, best_s, best_P
