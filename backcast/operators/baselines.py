"""The four baseline forecasters as array expressions on a series row.

Each builder takes the series' value array ``ys`` (month order) and training
length ``T`` and returns an array of ``horizon`` forecasts, or NULL when the
series is too short for the method.  They run inside whole-stage generated
projections; no Python is involved.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from backcast.config import HORIZON, SEASON


def _at(ys: Column, idx: Column) -> Column:
    return F.try_element_at(ys, idx)


def naive(ys: Column, n_train: Column, horizon: int = HORIZON) -> Column:
    """The last training value at every step."""
    return F.when(n_train >= 1, F.array_repeat(_at(ys, n_train), horizon))


def seasonal_naive(
    ys: Column, n_train: Column, horizon: int = HORIZON, season: int = SEASON
) -> Column:
    """The value one season earlier, cycling the last season:
    ``y[T - p + 1 + (k - 1) mod p]`` with ``p = min(season, T)``."""
    p = F.least(F.lit(season), n_train)
    return F.when(
        n_train >= 1,
        F.transform(
            F.sequence(F.lit(1), F.lit(horizon)),
            lambda k: _at(ys, n_train - p + 1 + F.pmod(k - 1, p)),
        ),
    )


def sma(ys: Column, n_train: Column, horizon: int = HORIZON, window: int = 3) -> Column:
    """Mean of the last ``window`` training values at every step; not
    recursive.  NULL when ``T < window``."""
    tail = F.slice(ys, n_train - window + 1, window)
    mean = F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x) / F.lit(float(window))
    return F.when(n_train >= window, F.array_repeat(mean, horizon))


def wma(
    ys: Column,
    n_train: Column,
    horizon: int = HORIZON,
    weights: Sequence[float] = (1, 2, 3),
) -> Column:
    """``sum(w * y) / sum(w)`` over the last ``len(weights)`` training values,
    the last weight on the newest value.  NULL when ``T < len(weights)``."""
    size = len(weights)
    total = None
    for i, w in enumerate(weights):
        term = F.lit(float(w)) * _at(ys, n_train - size + 1 + i)
        total = term if total is None else total + term
    mean = total / F.lit(float(sum(weights)))
    return F.when(n_train >= size, F.array_repeat(mean, horizon))


def baseline_arrays(ys: Column, n_train: Column, horizon: int = HORIZON) -> dict[str, Column]:
    """Forecast arrays of the four baselines, by model label."""
    return {
        "Naive": naive(ys, n_train, horizon),
        "Seasonal Naive": seasonal_naive(ys, n_train, horizon),
        "SMA(3)": sma(ys, n_train, horizon, 3),
        "WMA(1,2,3)": wma(ys, n_train, horizon, (1, 2, 3)),
    }
