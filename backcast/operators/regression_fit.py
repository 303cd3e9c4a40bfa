"""Per-series least squares of revenue on drivers, lags and month flags.

Each series is solved on its own training rows with an intercept: features
and target are centred on their training means, the centred problem is solved
by singular values (the minimum-norm solution when the design is
rank-deficient, e.g. a merchant that never ran a promotion), and the
intercept is recovered as ``mean(y) - coef . mean(x)``.
"""

from __future__ import annotations

import numpy as np

# Singular values of the design below this fraction of the largest count as
# zero, once every column has unit length.  Null directions then show up as
# rounding noise near 1e-15, and the unit of a column has no say.
RCOND = 1e-10


def fit_predict(X: np.ndarray, y: np.ndarray, n_train: int) -> np.ndarray:
    """Fitted values on rows ``n_train..`` of ``X`` after fitting rows
    ``0..n_train-1``.  ``X`` is (..., n, p) and ``y`` (..., n), for one series or many."""
    Xtr, ytr = X[..., :n_train, :], y[..., :n_train, None]
    xm = Xtr.mean(axis=-2, keepdims=True)
    ym = ytr.mean(axis=-2, keepdims=True)
    centred = np.where(np.ptp(Xtr, axis=-2, keepdims=True) > 0, Xtr - xm, 0.0)
    # The triangular factor has the singular values of the design and is much smaller.
    basis, small = np.linalg.qr(centred)
    length = np.linalg.norm(small, axis=-2, keepdims=True)
    rank = np.linalg.matrix_rank(small / np.where(length > 0, length, 1.0), rtol=RCOND)
    left, size, right = np.linalg.svd(small, full_matrices=False)
    used = np.arange(size.shape[-1]) < rank[..., None]
    along = (left.mT @ (basis.mT @ (ytr - ym)))[..., 0]
    coef = right.mT @ np.divide(along, size, out=np.zeros_like(along), where=used)[..., None]
    return ((X[..., n_train:, :] - xm) @ coef + ym)[..., 0]
