"""Fitted forecasters: known answers, optimality against brute force, and
the driver regression's exact recovery."""

from __future__ import annotations

import numpy as np
import pytest

from backcast.operators import regression_fit, sarima_fit, smoothing_fit
from backcast.operators.fitted import smoothing_parameters
from backcast.operators.level_fit import add_level_fit, fit_level

SEASON = np.array([80, 85, 90, 95, 100, 100, 100, 100, 100, 105, 115, 130], float)
T48 = np.array([48])


def _ses_errors(y: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Least squared error of each weight, by solving for the starting level."""
    out = []
    for a in alpha:
        level, effect, errors, effects = 0.0, 1.0, [], []
        for value in y:
            errors.append(value - level)
            effects.append(effect)
            level, effect = a * value + (1 - a) * level, (1 - a) * effect
        start = np.dot(errors, effects) / np.dot(effects, effects)
        out.append(((np.array(errors) - start * np.array(effects)) ** 2).sum())
    return np.array(out)


def test_ses_reaches_the_brute_force_optimum(spark):
    rng = np.random.default_rng(7)
    series = [1000 + np.cumsum(rng.normal(0, 30, n)) for n in (12, 24, 36, 48, 48, 48)]
    series += [1000 + rng.normal(0, 30, 48), 100.0 + 10 * np.arange(1, 49), np.full(30, 5.0), np.zeros(12)]
    rows = [(i, [*y.tolist(), 9e9], len(y)) for i, y in enumerate(series)]  # the last value is no training month
    table = spark.createDataFrame(rows, "id int, ys array<double>, n_train int")
    for row in add_level_fit(table, "fit").collect():
        y, fit = series[row.id], row.fit
        best = _ses_errors(y, np.linspace(0, 1, 1001)).min()
        assert fit.sse <= 1.01 * best + 1e-9
        level, sse = fit.level_0, 0.0
        for value in y:
            sse += (value - level) ** 2
            level = fit.alpha * value + (1 - fit.alpha) * level
        assert fit.level == pytest.approx(level) and fit.sse == pytest.approx(sse, abs=1e-6)
        if row.id == 7:
            assert fit.level == pytest.approx(580.0, abs=1e-3)


def _one_step_error(row, y: np.ndarray) -> float:
    level, trend = row.level_0, row.trend_0 or 0.0
    season, sse = list(row.season_0 or [1.0] * 12), 0.0
    for t, value in enumerate(y):
        base, factor = level + trend, season[t % 12]
        sse += (value - base * factor) ** 2
        new = row.alpha * value / factor + (1 - row.alpha) * base
        trend = (row.beta or 0.0) * (new - level) + (1 - (row.beta or 0.0)) * trend
        if row.season_0:
            season[t % 12] = row.gamma * value / base + (1 - row.gamma) * factor
        level = new
    return sse


def test_parameters_give_their_squared_error(spark):
    rng = np.random.default_rng(5)
    t = np.arange(1, 61)
    series = {f"M{i}": (800 + 6 * i * t) * SEASON[(t - 1) % 12] / 100 * rng.uniform(0.95, 1.05, 60) for i in range(4)}
    series |= {"flat": np.full(40, 7.0), "zero": np.zeros(24), "refund": rng.normal(0, 50, 48)}
    rows = [(name, len(y) - 12, y.tolist()) for name, y in series.items()]
    table = spark.createDataFrame(rows, "merchant_id string, n_train int, ys array<double>")
    found = {(r.merchant_id, r.Model): r for r in smoothing_parameters(spark, table).collect()}
    seasonal = {name for name in series if name not in ("zero", "refund")}
    assert set(found) == {(n, m) for n in series for m in ("SES", "Holt")} | {(n, "Holt-Winters") for n in seasonal}
    for (name, model), row in found.items():
        y = series[name][:-12]
        assert row.sse == pytest.approx(_one_step_error(row, y), rel=1e-6, abs=1e-8 * (y @ y) + 1e-12)
        assert (row.beta is None, row.gamma is None, row.season_0 is None) == (
            model == "SES", model != "Holt-Winters", model != "Holt-Winters")
        assert 0 <= (row.beta or 0) <= row.alpha <= 1 and 0 <= (row.gamma or 0) <= 1 - row.alpha + 1e-12
        assert found[name, "Holt"].sse <= 1.01 * found[name, "SES"].sse


def test_holt_on_a_ramp():
    y = (100.0 + 10 * np.arange(1, 49))[None]
    fc, sse, *_ = smoothing_fit.fit_holt(y, T48, 12)
    assert fc[0] == pytest.approx(580.0 + 10 * np.arange(1, 13), abs=1e-6)
    assert sse[0] < 1e-9


def test_holt_reaches_the_brute_force_optimum():
    rng = np.random.default_rng(7)
    y = 1000 + np.cumsum(rng.normal(0, 30, size=(6, 48)), axis=1)
    T = np.full(6, 48)
    _, sse, *_ = smoothing_fit.fit_holt(y, T, 12)
    g = np.linspace(0, 1, 121)
    A, K = np.meshgrid(g, g, indexing="ij")
    for i in range(3):
        brute, _, _ = smoothing_fit._holt_sse(y[i : i + 1], T[i : i + 1], A.ravel()[None], (A * K).ravel()[None])
        assert sse[i] <= np.nanmin(brute) * (1 + 1e-9)


def test_holt_winters_on_exact_seasonal_data():
    t = np.arange(1, 61)
    y = (1000 + 10 * t) * SEASON[(t - 1) % 12] / 100
    fc, sse, _ = smoothing_fit.fit_holt_winters(y[None, :48], T48, 12)
    assert np.abs(fc[0] - y[48:]).max() < 1e-6 * y.max()


def test_holt_winters_never_worse_than_its_start():
    rng = np.random.default_rng(3)
    t = np.arange(1, 49)
    y = (500 + 5 * t) * SEASON[(t - 1) % 12] / 100 * rng.uniform(0.9, 1.1, size=(4, 48))
    T = np.full(4, 48)
    _, sse, _ = smoothing_fit.fit_holt_winters(y, T, 12)
    start = smoothing_fit._hw_start(y, T)
    start[:, :3] = 0.3, 0.1, 0.1
    base = smoothing_fit._sse(smoothing_fit._hw_run(y, T, start)[0])
    assert np.all(sse <= base)


def test_holt_winters_reaches_a_multi_start_optimum_with_weights_on_bounds():
    # No trend and a fixed season put the best trend and season weights at 0.
    rng = np.random.default_rng(11)
    t = np.arange(1, 49)
    y = 800 * SEASON[(t - 1) % 12] / 100 * rng.uniform(0.95, 1.05, size=(3, 48))
    T = np.full(3, 48)
    _, sse, _ = smoothing_fit.fit_holt_winters(y, T, 12)
    start = smoothing_fit._hw_start(y, T)[:, :-1]
    best = np.full(3, np.inf)
    for _ in range(30):
        P0 = start * rng.uniform(0.97, 1.03, size=start.shape)
        P0[:, :3] = rng.uniform(0, 1, size=(3, 3))
        _, s = smoothing_fit._lm(y, T, P0, resid=smoothing_fit._hw_resid)
        best = np.minimum(best, s)
    assert np.all(sse <= best * 1.01)


def _seasonal_series(count: int) -> np.ndarray:
    t = np.arange(1, 49)
    noise = np.random.default_rng(9).uniform(0.9, 1.1, size=(count, 48))
    return (500 + 5 * t) * SEASON[(t - 1) % 12] / 100 * noise


def test_holt_winters_slopes_are_those_of_its_errors():
    y, T = _seasonal_series(3), np.array([48, 40, 30])
    P = smoothing_fit._hw_start(y, T)[:, :-1]
    P[:, :3] = 0.3, 0.4, 0.2
    slopes = smoothing_fit._hw_slopes(y, T, P)
    for k in range(P.shape[1]):
        step = np.zeros_like(P)
        step[:, k] = 1e-5 * np.maximum(np.abs(P[:, k]), 0.1)
        change = smoothing_fit._hw_resid(y, T, P + step) - smoothing_fit._hw_resid(y, T, P - step)
        expected = change / (2 * step[:, k : k + 1])
        assert slopes[:, k] == pytest.approx(expected, rel=1e-3, abs=1e-4 * np.abs(expected).max())


def test_holt_winters_runs_few_recursions_a_series(monkeypatch):
    # Finite differences from every start took thousands.
    rows, errors = [], smoothing_fit._hw_errors
    monkeypatch.setattr(smoothing_fit, "_hw_errors", lambda Y, *a, **k: rows.append(len(Y)) or errors(Y, *a, **k))
    smoothing_fit.fit_holt_winters(_seasonal_series(40), np.full(40, 48), 12)
    assert 0 < sum(rows) < 500 * 40


def test_holt_slopes_are_those_of_its_errors():
    y, T = _seasonal_series(2), np.array([48, 30])
    P = np.array([[0.3, 0.4, 500.0, 5.0], [0.8, 0.1, 450.0, -3.0]])
    slopes = smoothing_fit._holt_slopes(y, T, P)
    for k, step in enumerate(np.diag([1e-6, 1e-6, 1e-3, 1e-3])):
        change = smoothing_fit._holt_resid(y, T, P + step) - smoothing_fit._holt_resid(y, T, P - step)
        assert slopes[:, k] == pytest.approx(change / (2 * step[k]), rel=1e-4, abs=1e-3)


def test_sarima_covariances_fall_by_the_coefficient():
    # Without seasonal and moving-average terms the lags have a known ratio.
    found = sarima_fit.autocovariances(np.array([[0.5, 0.0, 0.0, 0.0], [-0.8, 0.0, 0.0, 0.0]]), 30)
    assert found == pytest.approx(np.array([[0.5], [-0.8]]).T ** np.arange(30)[:, None])


def test_sarima_reproduces_a_deterministic_seasonal_trend():
    t = np.arange(1, 61)
    y = 1000 + 10 * t + SEASON[(t - 1) % 12]
    fc, css, _ = sarima_fit.fit_sarima(y[None, :48].astype(float), T48, 12)
    assert fc[0] == pytest.approx(y[48:], abs=1e-6)


def test_sarima_recovers_coefficients():
    rng = np.random.default_rng(11)
    phi, theta, Phi, Theta = 0.5, 0.3, 0.4, 0.2
    n = 600
    e = rng.normal(0, 1, n + 50)
    w = np.zeros(n + 50)
    for t in range(13, n + 50):
        w[t] = (phi * w[t - 1] + Phi * w[t - 12] - phi * Phi * w[t - 13] + e[t]
                + theta * e[t - 1] + Theta * e[t - 12] + theta * Theta * e[t - 13])
    w = w[50:]
    y = np.zeros(n + 13)
    for t in range(13, n + 13):
        y[t] = w[t - 13] + y[t - 1] + y[t - 12] - y[t - 13]
    _, _, P = sarima_fit.fit_sarima(y[None], np.array([len(y)]), 12)
    assert P[0] == pytest.approx([phi, theta, Phi, Theta], abs=0.12)


def test_sarima_likelihood_is_that_of_the_joint_distribution():
    # Covariances from the model's response to single shocks, for coefficients
    # on both sides of 1 on the moving-average side.
    rng = np.random.default_rng(2)
    for phi, theta, Phi, Theta in [(0.6, -0.3, -0.5, 0.4), (-0.7, 1.6, 0.3, -0.9)]:
        shock = np.zeros(900)
        shock[13] = 1
        response = np.zeros(900)
        for t in range(13, 900):
            response[t] = (phi * response[t - 1] + Phi * response[t - 12] - phi * Phi * response[t - 13]
                           + shock[t] + theta * shock[t - 1] + Theta * shock[t - 12] + theta * Theta * shock[t - 13])
        lags = np.array([response[: 900 - h] @ response[h:] for h in range(40)])
        w = rng.normal(size=30)
        cov = lags[np.abs(np.subtract.outer(np.arange(30), np.arange(30)))]
        least = w @ np.linalg.solve(cov, w) * np.exp(np.linalg.slogdet(cov)[1] / 30)
        P = np.array([[phi, theta, Phi, Theta]])
        errors = sarima_fit.likelihood_errors(w[None], np.array([30]), P)
        assert (errors**2).sum() == pytest.approx(least, rel=1e-8)
        # Forecasts are expectations given all 30 values.
        ahead = lags[np.abs(np.subtract.outer(np.arange(30, 40), np.arange(30)))] @ np.linalg.solve(cov, w)
        mean, _ = sarima_fit.predicted(np.r_[w, np.zeros(10)][None], np.array([30]), P)
        assert mean[0, 30:] == pytest.approx(ahead, rel=1e-6, abs=1e-9)


def test_sarima_coefficients_beyond_one_are_as_likely_as_their_reciprocals():
    w = np.random.default_rng(4).normal(size=(1, 30))
    inside = np.array([[0.5, -0.4, 0.8, 0.2]])
    one, other = (
        (sarima_fit.likelihood_errors(w, np.array([30]), P) ** 2).sum() for P in (inside, 1 / inside)
    )
    assert one == pytest.approx(other)


def test_sarima_is_never_less_likely_than_any_coefficients_of_the_grid():
    rng = np.random.default_rng(8)
    y = _seasonal_series(20) + np.cumsum(rng.normal(0, 20, (20, 48)), axis=1)
    T = np.where(np.arange(20) < 10, 48, 30)
    _, least, _ = sarima_fit.fit_sarima(y, T, 12)
    W, count = sarima_fit.differenced(y), len(sarima_fit.GRID)
    for w, n, found in zip(W, T - 13, least):
        errors = sarima_fit.likelihood_errors(np.tile(w, (count, 1)), np.full(count, n), sarima_fit.GRID)
        assert found <= (errors**2).sum(axis=1).min() * (1 + 1e-6)


def test_sarima_runs_few_recursions_a_series(monkeypatch):
    # Four starts with finite differences took over 200.
    rows, errors = [], sarima_fit.likelihood_errors
    monkeypatch.setattr(sarima_fit, "likelihood_errors", lambda W, *a: rows.append(len(W)) or errors(W, *a))
    sarima_fit.fit_sarima(_seasonal_series(40), np.full(40, 48), 12)
    assert 0 < sum(rows) < 100 * 40


def test_regressions_solved_together_equal_those_solved_alone():
    rng = np.random.default_rng(6)
    X, y = rng.normal(size=(5, 60, 4)), rng.normal(size=(5, 60))
    X[1, :, 2] = 0.1  # never changes
    X[2, :, 3] = 2 * X[2, :, 1]
    together = regression_fit.fit_predict(X, y, 48)
    for i in range(5):
        assert together[i] == pytest.approx(regression_fit.fit_predict(X[i], y[i], 48), rel=1e-9)


def test_regression_recovers_an_exact_linear_model():
    t = np.arange(1, 61)
    spend = 100 + (37 * t % 53)
    promo = (t % 5 == 0).astype(float)
    macro = 1 + (11 * t % 17) / 100
    mon = (t - 1) % 12 + 1
    y = 500 + 3 * spend + 200 * promo + 400 * macro + 25 * mon
    lag1 = np.r_[np.nan, y[:-1]]
    lag12 = np.r_[np.full(12, np.nan), y[:-12]]
    lag1[0] = y[0]
    lag12[:12] = y[0]
    flags = np.stack([(mon == j).astype(float) for j in range(2, 13)], axis=1)
    X = np.column_stack([spend, promo, macro, lag1, lag12, flags])
    fc = regression_fit.fit_predict(X, y, 48)
    assert fc[:3] == pytest.approx([1306, 1618, 1371], abs=1e-6)
    assert fc == pytest.approx(y[48:], abs=1e-6)


def test_regression_is_finite_without_promotions():
    rng = np.random.default_rng(5)
    X = np.column_stack([rng.uniform(1, 2, 60), np.zeros(60), rng.uniform(1, 2, 60)])
    y = 3 * X[:, 0] + rng.normal(0, 0.1, 60)
    assert np.all(np.isfinite(regression_fit.fit_predict(X, y, 48)))


def test_derivatives_are_taken_once_at_each_place_of_a_search():
    rng = np.random.default_rng(3)
    Y = 1000 * (SEASON[np.arange(48) % 12] / 100) * (1 + rng.normal(0, 0.05, (6, 48)))
    seen, slopes = [], smoothing_fit._hw_slopes
    start = smoothing_fit._hw_start(Y, np.full(6, 48))[:, :16]
    start[:, :3] = 0.9  # far from the best weights, so that some steps fail

    def counted(Y, T, P):
        seen.extend((y[0], *p) for y, p in zip(Y, P))
        return slopes(Y, T, P)

    smoothing_fit._lm(Y, np.full(6, 48), start, resid=smoothing_fit._hw_resid, slopes=counted)
    assert len(seen) > 6 and len(set(seen)) == len(seen)


def test_a_series_fits_alike_alone_and_beside_longer_ones():
    rng = np.random.default_rng(11)
    series = [1000 + np.cumsum(rng.normal(0, 30, n)) for n in (12, 30, 48)]
    together = smoothing_fit.chunked(fit_level, series, 12)
    for i, y in enumerate(series):
        alone = smoothing_fit.chunked(fit_level, [y], 12)
        assert all(np.array_equal(a[0], b[i]) for a, b in zip(alone, together))
