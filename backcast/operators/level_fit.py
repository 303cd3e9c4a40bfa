"""Simple exponential smoothing, fitted to many series at once.

For a given weight, one-step errors are linear in the starting level: raising it
by 1 lowers the error of month ``t`` by ``(1 - alpha) ** (t - 1)``.  So one pass
over the months gives the best starting level of a weight and its squared error,
and only the weight is searched: over a grid, then ever closer around the best.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.operators.smoothing_fit import chunked
from backcast.session import ship_package

#: Steps of the grid of weights between 0 and 1.
GRID = 20
#: How often the grid is narrowed to a quarter around the best weight.
NARROWED = 3


def _fitted(Y: np.ndarray, T: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """``sse``, ``alpha``, starting level and last level (4, weights, B) of the weights ``alpha`` (weights, B)."""
    # levels from the first value on, the effect of a higher start, and sums of products
    level, effect = np.repeat(Y[None, :, 0], len(alpha), axis=0), np.ones(alpha.shape)
    ee, ef, ff = np.zeros((3, *alpha.shape))
    for t in range(Y.shape[1]):
        live = t < T
        error = np.where(live, Y[:, t] - level, 0.0)
        reach = np.where(live, effect, 0.0)
        level += alpha * error
        ee += error * error
        ef += error * reach
        ff += reach * reach
        effect = np.where(live, (1 - alpha) * effect, effect)
    raised = ef / ff
    return np.stack([np.maximum(ee - raised * ef, 0.0), alpha, Y[:, 0] + raised, level + raised * effect])


def fit_level(Y: np.ndarray, T: np.ndarray, horizon: int):
    """Fitted simple smoothing: (forecasts (B,H), sse, alpha, initial level) of each row
    of ``Y`` with its ``T`` values, at least 1.  Of equally good weights the smallest wins."""
    rows = np.arange(len(Y))
    weights = np.repeat(np.arange(GRID + 1)[:, None] / GRID, len(Y), axis=1)
    with np.errstate(all="ignore"):
        for narrowed in range(NARROWED + 1):
            fits = _fitted(Y, T, weights)
            best = np.where(np.isnan(fits[0]), np.inf, fits[0]).argmin(axis=0)
            sse, alpha, start, level = fits[:, best, rows]
            step = 1 / GRID / 4 ** (narrowed + 1)
            weights = np.clip(alpha + step * np.arange(-4, 5)[:, None], 0.0, 1.0)
    return np.repeat(level[:, None], horizon, axis=1), sse, alpha, start


def add_level_fit(series: DataFrame, name: str) -> DataFrame:
    """Add struct ``name``: ``sse``, ``alpha``, ``level_0`` and ``level`` of the best fit.

    ``series`` has ``ys`` and ``n_train`` (at least 1).  ``level``, the last one, is
    the forecast of every later month.
    """

    @F.pandas_udf("sse double, alpha double, level_0 double, level double")
    def fit(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for train in batches:
            if len(train):
                forecast, sse, alpha, start = chunked(fit_level, [np.asarray(y, float) for y in train], 1)
                yield pd.DataFrame({"sse": sse, "alpha": alpha, "level_0": start, "level": forecast[:, 0]})

    ship_package(series.sparkSession)
    return series.withColumn(name, fit(F.slice("ys", F.lit(1), F.col("n_train"))))
