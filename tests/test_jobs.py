"""Whole jobs on the test tables, held against each other and against plain recomputation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from backcast.config import HORIZON, PORTFOLIO_MODELS
from backcast.plans import backtest, models, outputs, panel, portfolio, saved, supplier
from backcast.plans.common import load_panel, load_scores
from conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def _scores(rows: pd.DataFrame) -> pd.DataFrame:
    """MAPE, sMAPE, MAE and RMSE per merchant and model of long forecasts."""
    error = (rows["forecast"] - rows["actual"]).abs()
    parts = pd.DataFrame({
        "merchant_id": rows["merchant_id"],
        "Model": rows["Model"],
        "MAPE": 100 * error / rows["actual"].clip(lower=1e-8),
        "sMAPE": 200 * error / (rows["forecast"].abs() + rows["actual"].abs()).clip(lower=1e-8),
        "MAE": error,
        "RMSE": error**2,
    })
    out = parts.groupby(["merchant_id", "Model"]).mean()
    return out.assign(RMSE=np.sqrt(out["RMSE"])).sort_index()


def test_smoothing_scores_follow_from_the_forecasts(spark, small):
    actual = outputs.forecast_wide(spark, small).toPandas().set_index(["merchant_id", "date"])["Actual"]
    jobs = {"SES": models.forecast_ses, "Holt": models.forecast_holt, "Holt-Winters": models.forecast_holt_winters}
    rows = []
    for model, job in jobs.items():
        own = job(spark, small).toPandas().assign(Model=model)
        assert set(own.groupby("merchant_id").size()) == {HORIZON}
        rows.append(own.join(actual.rename("actual"), ["merchant_id", "date"]))
    assert rows[0].groupby("merchant_id")["forecast"].nunique().max() == 1  # a flat line
    curve = rows[1].sort_values("step").groupby("merchant_id")["forecast"].apply(lambda f: np.ptp(np.diff(f)) / (1 + abs(f).max()))
    assert curve.max() < 1e-9  # a straight one
    found = models.smoothing_backtest(spark, small).toPandas().set_index(["merchant_id", "Model"]).sort_index()
    want = _scores(pd.concat(rows))
    assert found.index.equals(want.index)
    np.testing.assert_allclose(found[want.columns], want, rtol=1e-9)


def test_sarima_forecasts_beat_the_last_value(spark, small):
    rows = models.forecast_sarima(spark, small).toPandas().assign(Model="SARIMA")
    actual = outputs.forecast_wide(spark, small).toPandas().set_index(["merchant_id", "date"])
    rows = rows.join(actual, ["merchant_id", "date"]).rename(columns={"Actual": "actual"})
    assert np.isfinite(rows["forecast"]).all() and set(rows.groupby("merchant_id").size()) == {HORIZON}
    own = _scores(rows)["sMAPE"].median()
    assert own < _scores(rows.assign(forecast=rows["Naive"]))["sMAPE"].median()


def test_leaderboard_holds_baselines_and_regression(spark, small):
    board = models.leaderboard(spark, small).toPandas().set_index(["merchant_id", "Model"]).sort_index()
    base = backtest.baseline_backtest(spark, small).toPandas().set_index(["merchant_id", "Model"]).sort_index()
    own = board[board["model_order"] < 9]
    assert own.index.equals(base.index)
    np.testing.assert_allclose(own[base.columns].astype(float), base.astype(float), rtol=1e-9)
    fits = models.forecast_linear_regression(spark, small).toPandas().assign(Model="Linear Regression")
    actual = outputs.forecast_wide(spark, small).toPandas().set_index(["merchant_id", "date"])["Actual"]
    want = _scores(fits.join(actual.rename("actual"), ["merchant_id", "date"]))
    found = board[board["model_order"] == 9]
    np.testing.assert_allclose(found[want.columns], want, rtol=1e-6)


def test_wide_forecasts_and_their_saved_copies(spark, small, scratch_dir):
    long = backtest.align_actuals(spark, small).toPandas()
    model = next(c for c in long.columns if c.lower() == "model")
    want = long.pivot_table(index=["merchant_id", "date"], columns=model, values="forecast").sort_index()
    wide = outputs.forecast_wide(spark, small).toPandas()
    stored = outputs.sink_series_forecast(spark, small, scratch_dir).toPandas()
    for table in (wide, stored):
        table = table.set_index(["merchant_id", "date"]).sort_index()
        assert table.index.equals(want.index)
        np.testing.assert_allclose(table[want.columns], want)
    # writing one merchant again leaves the others in place
    one = sorted(set(wide["merchant_id"]))[0]
    slim = load_panel(spark, small).where(f"merchant_id = '{one}'")
    outputs.write_by_key(outputs.wide_forecasts(slim), scratch_dir, "merchant_id", outputs.wide_forecasts(slim).schema)
    assert spark.read.parquet(scratch_dir).count() == len(wide)


def test_portfolio_tables_agree(spark, small):
    forecasts = portfolio.portfolio_forecasts(spark, small).toPandas()
    scores = _scores(forecasts)
    assert set(forecasts["Model"]) == set(PORTFOLIO_MODELS) and np.isfinite(forecasts["forecast"]).all()
    best = portfolio.portfolio_best_models(spark, small).toPandas().set_index("merchant_id")
    lowest = scores["MAPE"].groupby("merchant_id").min()
    np.testing.assert_allclose(best["MAPE"].sort_index(), lowest, rtol=1e-6)
    status = portfolio.portfolio_status(spark, small).toPandas().set_index("merchant_id")["status"]
    assert set(status[status == "ok"].index) == set(best.index)
    before = panel.series_status(spark, small).toPandas().set_index("merchant_id")["status"]
    assert set(status.index) == set(before.index)
    assert (status[before != "ok"] == before[before != "ok"]).all()


def test_supplier_backtest_has_known_means(spark):
    found = supplier.supplier_baseline_backtest(spark, data_dir("sf0.01")).toPandas().set_index("Model")
    known = {"Naive": 86.3878, "Seasonal Naive": 79.1382, "SMA(3)": 72.8522, "WMA(1,2,3)": 74.8350}
    assert found["mean_MAPE"].to_dict() == pytest.approx(known, abs=5e-5)
    assert set(found["n_series"]) == {97}
    assert found["rank"].to_dict() == {"SMA(3)": 1, "WMA(1,2,3)": 2, "Seasonal Naive": 3, "Naive": 4}


def test_approximate_counts_are_close(spark):
    folder = data_dir("sf0.01")
    rows = load_panel(spark, folder).select("merchant_id", "date", "region").toPandas().dropna(subset=["merchant_id"])
    rows["region"] = rows["region"].str.strip().str.lower().fillna("-")
    rows["month"] = pd.to_datetime(rows["date"]).dt.to_period("M").dt.start_time.dt.date
    exact = rows.groupby(["region", "month"])["merchant_id"].nunique().sort_index()
    found = panel.approx_merchant_counts(spark, folder).toPandas().fillna({"region": "-"})
    found = found.set_index(["region", "month"])["merchants"].sort_index()
    assert found.index.equals(exact.index)
    assert ((found - exact).abs() <= 0.02 * exact).mean() >= 0.95


def test_approximate_quartiles_are_close_in_rank(spark):
    folder = data_dir("sf0.01")
    rows = load_scores(spark, folder).distinct().toPandas().dropna(subset=["merchant_id", "MAPE"])
    groups = {key: np.sort(own["MAPE"].to_numpy()) for key, own in rows.groupby(["run_id", "Model"])}
    found = saved.approx_error_quantiles(spark, folder).toPandas().set_index(["run_id", "Model"])
    assert set(found.index) == set(groups)
    for key, row in found.iterrows():
        values = groups[key]
        assert row["n"] == len(values)
        for column, share in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            low, high = np.searchsorted(values, row[column], "left"), np.searchsorted(values, row[column], "right")
            assert high > low  # an observed value
            assert low - 0.01 * len(values) - 1 <= share * len(values) <= high + 0.01 * len(values) + 1
