"""The driver regression against a brute-force solve: the design matrix comes
from its reference SQL in DuckDB, each merchant is solved by singular
values on the centred training rows, and the holdout fitted values
must equal the Spark job's forecasts."""

from __future__ import annotations

import os

import duckdb
import numpy as np

from backcast.operators.regression_fit import fit_predict
from backcast.plans import models, panel
from conftest import data_dir

FEATURES = ["marketing_spend", "promo_month", "macro_index", "rev_lag1", "rev_lag12"] + [
    f"m_{j}" for j in range(2, 13)
]


def test_regression_forecasts_match_a_direct_solve(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(
        "CREATE VIEW merchant_months AS SELECT * FROM "
        f"read_parquet('{os.path.join(folder, 'merchant_months.parquet')}')"
    )
    design = con.execute(panel.DESIGN_MATRIX_SQL).fetchdf().sort_values(["merchant_id", "date"])
    want = {}
    for mid, rows in design.groupby("merchant_id"):
        X = rows[FEATURES].to_numpy(dtype=float)
        y = rows["y"].to_numpy(dtype=float)
        train = ~rows["is_test"].to_numpy()
        xm, ym = X[train].mean(axis=0), y[train].mean()
        # The rank is that of standardised columns, so units have no say.  It is
        # below the number of rows, as the columns are centred.
        centred, varies = X[train] - xm, np.ptp(X[train], axis=0) > 0
        rank = np.linalg.matrix_rank(centred[:, varies] / centred[:, varies].std(axis=0))
        rank = min(rank, train.sum() - 1)
        left, size, right = np.linalg.svd(centred)
        coef = right[:rank].T @ (left[:, :rank].T @ (y[train] - ym) / size[:rank])
        fitted = X[~train] @ coef + (ym - xm @ coef)
        for step, value in enumerate(fitted, start=1):
            want[(mid, step)] = (value, np.abs(y).max())
    got = models.forecast_linear_regression(spark, folder).collect()
    assert len(got) == len(want)
    for r in got:
        value, scale = want[(r.merchant_id, r.step)]
        assert abs(r.forecast - value) <= 1e-6 * scale, (r.merchant_id, r.step, r.forecast, value)


def test_forecasts_follow_the_unit_of_revenue():
    """Revenue, its lags and spend in another unit give forecasts in that unit."""
    rng = np.random.default_rng(8)
    months = np.eye(12)[np.arange(60) % 12][:, 1:]
    drivers = [rng.gamma(2.0, 50.0, 60), rng.integers(0, 2, 60), rng.normal(1, 0.1, 60)]
    X = np.column_stack([*drivers, rng.gamma(9.0, 100.0, (60, 2)), months])
    y = rng.gamma(9.0, 100.0, 60)
    plain = fit_predict(X, y, 48)
    for factor in (1e3, 1e4, 1e6):
        unit = np.ones(X.shape[1])
        unit[[0, 3, 4]] = factor
        np.testing.assert_allclose(fit_predict(X * unit, y * factor, 48) / factor, plain, rtol=1e-6)
