"""The backtest of all models on a small panel: which merchants are kept, the
report over their scores and the chart table."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from backcast.config import PORTFOLIO_MODELS, SERIES_MODELS
from backcast.plans import portfolio
from backcast.plans.common import load_panel
from backcast.session import once_per_input
from conftest import make_panel, panel_rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Five made-up merchants of 48 months, one of them too short to forecast
    and one with a month without revenue."""
    rng = np.random.default_rng(8)
    season = 1 + 0.2 * np.sin(np.arange(48) * np.pi / 6)

    def drivers(i):
        return 100.0 + (37 * i) % 53, int(i % 5 == 0), 1 + (11 * i) % 17 / 100

    rows = []
    for i in range(3):
        values = (1000 + 10 * np.arange(48)) * season * rng.uniform(0.95, 1.05, 48)
        rows += panel_rows(f"M{i}", values.tolist(), drivers=drivers)
    rows += panel_rows("short", [100.0] * 20, drivers=drivers)
    rows += panel_rows("zero", [0.0] + [100.0 + i for i in range(47)], drivers=drivers)
    place = str(tmp_path_factory.mktemp("panel"))
    make_panel(spark, rows).write.parquet(os.path.join(place, "merchant_months.parquet"))
    return place


def test_report_summarises_the_scores_of_all_nine_models(spark, folder):
    scores = portfolio.backtest_portfolio(spark, folder).toPandas()
    assert set(scores["merchant_id"]) == {"M0", "M1", "M2"}
    assert len(scores) == 3 * len(PORTFOLIO_MODELS)
    assert set(scores["Model"]) == set(PORTFOLIO_MODELS)
    report = portfolio.portfolio_report(spark, folder).toPandas().set_index("Model")
    assert sorted(report["rank"]) == list(range(1, 10))
    base = scores.loc[scores["Model"] == "Seasonal Naive", "MAPE"].mean()
    for model, mape in scores.groupby("Model")["MAPE"]:
        row = report.loc[model]
        assert row["n"] == 3
        assert row["mean_value"] == pytest.approx(mape.mean())
        assert [row["q1"], row["median"], row["q3"]] == pytest.approx(np.quantile(mape, [0.25, 0.5, 0.75]))
        assert row["improvement_pct"] == pytest.approx(100 * (base - mape.mean()) / base, abs=1e-9)
    assert report["mean_value"].idxmin() == report["rank"].idxmin()


def test_overlay_has_history_actuals_and_eight_forecasts(spark, folder):
    chart = portfolio.portfolio_overlay(spark, folder).toPandas()
    assert chart.groupby("merchant_id").size().to_dict() == dict.fromkeys(["M0", "M1", "M2"], 48 + 96)
    assert set(chart["series"]) == {"Train", "Actual", *SERIES_MODELS}
    assert not chart["value"].isna().any()
    one = chart[chart["merchant_id"] == "M1"]
    actual = one[one["series"] == "Actual"].sort_values("date")["value"].to_numpy()
    errors = {
        m: np.mean(np.abs(one[one["series"] == m].sort_values("date")["value"].to_numpy() / actual - 1))
        for m in SERIES_MODELS
    }
    assert set(one.loc[one["is_best"], "series"]) == {min(errors, key=errors.get)}
    assert one["is_best"].sum() == 12


def test_one_merchant_by_exact_id(spark, folder):
    assert portfolio.portfolio_overlay(spark, folder, "").count() == 0
    assert portfolio.portfolio_overlay(spark, folder, "M2").count() == 48 + 96
    best = portfolio.backtest_series(spark, folder, "M2").where("is_best").collect()
    assert len(best) == 1
    wide = portfolio.series_forecast_wide(spark, folder, "M2")
    assert wide.count() == 12 and set(SERIES_MODELS) <= set(wide.columns)


def test_every_merchant_has_a_status(spark, folder, scratch_dir):
    tables = portfolio.run_portfolio(spark, load_panel(spark, folder), scratch_dir)
    status = {r.merchant_id: r.status for r in tables["status"].collect()}
    assert {m for m, s in status.items() if s == "ok"} == {"M0", "M1", "M2"}
    assert set(status) == {"M0", "M1", "M2", "short", "zero"}
    steps = tables["forecasts"].groupBy("merchant_id", "Model").agg(F.count("forecast").alias("n"))
    assert {r.n for r in steps.collect()} == {12}
    assert tables["best_models"].count() == 3


def test_models_are_fitted_again_only_when_the_input_changes(spark, scratch_dir):
    place = os.path.join(scratch_dir, "merchant_months.parquet")
    runs = []

    def run():
        runs.append(1)
        return {"n": load_panel(spark, scratch_dir).groupBy().count()}

    def n_rows():
        return once_per_input("count", scratch_dir, load_panel(spark, scratch_dir), run)["n"].first()[0]

    make_panel(spark, panel_rows("M0", [1.0, 2.0])).write.parquet(place)
    assert [n_rows(), n_rows(), len(runs)] == [2, 2, 1]
    make_panel(spark, panel_rows("M1", [3.0])).write.mode("append").parquet(place)
    assert [n_rows(), n_rows(), len(runs)] == [3, 3, 2]


def test_best_models_follow_the_metric_asked_for(spark, folder):
    scores = portfolio.backtest_portfolio(spark, folder).toPandas()
    for metric in ("MAPE", "RMSE"):
        best = {r.merchant_id: r for r in portfolio.portfolio_best_models(spark, folder, metric).collect()}
        assert set(best) == {"M0", "M1", "M2"}
        for merchant, least in scores.groupby("merchant_id")[metric].min().items():
            assert best[merchant][metric] == pytest.approx(least) and best[merchant].Best_By == metric
