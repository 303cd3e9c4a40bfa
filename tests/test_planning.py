"""Next-year plans, the choice of models before the year it is scored on, and the
boosted trees, on small panels."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from backcast.plans import backtest, models, planning
from conftest import make_panel, month, panel_rows

SERIES = ("M0", "M1", "M2", "twice", "gone")


def _rows(seed: int = 3, last_year: float = 1.0) -> list[tuple]:
    """Made-up merchants of 60 months; ``last_year`` scales their last 12."""
    rng = np.random.default_rng(seed)
    season = 1 + 0.3 * np.sin(np.arange(60) * np.pi / 6)
    scale = np.where(np.arange(60) < 48, 1.0, last_year)
    rows = []
    for i, name in enumerate(SERIES):
        values = (1000 + 10 * i * np.arange(60)) * season * rng.uniform(0.97, 1.03, 60) * scale
        rows += panel_rows(name, values.tolist(), start=-12 if name == "gone" else 0)
    rows += panel_rows("short", [100.0] * 20, start=40)
    rows += panel_rows("gap", [100.0] * 20 + [...] + [100.0] * 39)
    rows += panel_rows("flat", [50.0] * 60)
    rows += panel_rows(None, [1.0] * 60)
    return rows


def _save(spark, place: str, rows: list[tuple]) -> str:
    make_panel(spark, rows).write.parquet(os.path.join(place, "merchant_months.parquet"))
    directory = [("M0", "EMEA", "Retail"), ("M1", "EMEA", "Retail"), ("M2", "APAC", None), ("twice", "EMEA", "Travel"),
                 ("gone", "EMEA", "Retail"), ("m0", "LATAM", "Retail")]
    table = spark.createDataFrame(directory, "merchant_id string, region string, vertical string")
    table.write.parquet(os.path.join(place, "merchants.parquet"))
    return place


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = _rows()
    # an earlier, wrong delivery of one merchant
    rows += [(*r[:4], r[4] * 3, *r[5:13], r[13].replace(day=1, hour=0)) for r in rows if r[1] == "twice"]
    return _save(spark, str(tmp_path_factory.mktemp("plan")), rows)


def test_next_year_continues_every_usable_series(spark, folder, scratch_dir):
    found = planning.forecast_next_year(spark, folder, scratch_dir).toPandas()
    assert found.groupby("merchant_id").size().to_dict() == dict.fromkeys([*SERIES, "flat"], 12)
    for name, own in found.sort_values("step").groupby("merchant_id"):
        first = 48 if name == "gone" else 60
        assert own["date"].tolist() == [month(first + k) for k in range(12)]
        assert own["Model"].nunique() == own["holdout_MAPE"].nunique() == 1
    flat = found[found["merchant_id"] == "flat"]
    assert set(flat["Model"]) == {"Naive"}  # every model is right, the first one wins
    assert flat["forecast"].tolist() == [50.0] * 12
    expected = 1000 * (1 + 0.3 * np.sin(np.arange(60, 72) * np.pi / 6))
    own = found[found["merchant_id"] == "M0"].sort_values("step")
    assert np.abs(own["forecast"] / expected - 1).mean() < 0.08
    left = spark.read.parquet(os.path.join(scratch_dir, "left_out")).toPandas().set_index("merchant_id")
    assert left["status"].to_dict() == {"short": "too_short", "gap": "missing_target"}
    assert left["reason"].notna().all()


def test_choice_matches_scores_of_each_origin(spark, folder):
    """The holdout error of the winner is the one the backtest gives it."""
    found = planning.selection_backtest(spark, folder).toPandas().set_index("merchant_id")
    assert set(found.index) == {*SERIES, "flat"} - {"twice"}
    scores = pd.concat([
        backtest.baseline_backtest(spark, folder).toPandas(), models.smoothing_backtest(spark, folder).toPandas()
    ]).set_index(["merchant_id", "Model"])["MAPE"]
    for name, row in found.iterrows():
        assert row["best_MAPE"] <= min(row["chosen_MAPE"], row["baseline_MAPE"])
        assert row["baseline_MAPE"] == pytest.approx(scores[name, "Seasonal Naive"])
        assert row["best_MAPE"] <= scores[name].min() + 1e-9
        if row["chosen_model"] != "SARIMA":
            assert row["chosen_MAPE"] == pytest.approx(scores[name, row["chosen_model"]])


def test_choice_ignores_the_year_it_is_scored_on(spark, folder, scratch_dir):
    before = planning.selection_backtest(spark, folder).toPandas().set_index("merchant_id")
    changed = _save(spark, scratch_dir, [r for r in _rows(last_year=2.5) if r[1] != "twice"])
    after = planning.selection_backtest(spark, changed).toPandas().set_index("merchant_id")
    assert after["chosen_model"].to_dict() == before["chosen_model"].to_dict()
    assert (after.loc["M0", "chosen_MAPE"] > 2 * before.loc["M0", "chosen_MAPE"]).all()


def test_plan_adds_up_to_all_planned_merchants(spark, folder, scratch_dir):
    plan = planning.revenue_plan(spark, folder, scratch_dir).toPandas()
    each = spark.read.parquet(os.path.join(scratch_dir, "forecasts")).toPandas()
    each = each[each["merchant_id"] != "gone"]  # stopped a year before the latest month
    groups = {(r.region, r.vertical): r.n_merchants for r in plan.itertuples()}
    assert groups == {("EMEA", "Retail"): 2, ("APAC", None): 1, ("EMEA", "Travel"): 1, (None, None): 1}
    assert len(plan) == 4 * 12
    for column in ("forecast", "last_year"):
        sums = plan.groupby("date")[column].sum()
        assert sums.to_numpy() == pytest.approx(each.groupby("date")[column].sum().to_numpy())
    panel = {(r[1], r[0]): r[4] for r in _rows()}
    travel = plan[plan["vertical"] == "Travel"].sort_values("date")
    assert travel["last_year"].tolist() == pytest.approx([panel["twice", month(48 + k)] for k in range(12)])


def test_empty_panel_gives_no_plan(spark, scratch_dir):
    place = _save(spark, os.path.join(scratch_dir, "in"), panel_rows("short", [1.0, 2.0]))
    assert planning.forecast_next_year(spark, place, os.path.join(scratch_dir, "a")).count() == 0
    assert planning.revenue_plan(spark, place, os.path.join(scratch_dir, "b")).count() == 0
    assert planning.selection_backtest(spark, place).count() == 0
    assert models.forecast_boosted_trees(spark, place).count() == 0


def _driven(last_year: float) -> list[tuple]:
    """Made-up merchants of very different size whose promotions and spend raise revenue."""
    rng = np.random.default_rng(11)
    rows = []
    for i in range(36):
        n = 24 if i == 0 else 48
        promo, spend = rng.integers(0, 2, n), rng.uniform(50, 150, n)
        values = 10.0 ** (i % 5) * (1 + 0.4 * promo + 0.004 * spend) * rng.uniform(0.98, 1.02, n)
        values[-12:] *= last_year
        rows += panel_rows(
            f"M{i:02}", values.tolist(), drivers=lambda t, p=promo, s=spend: (float(s[t]) if t % 9 else None, int(p[t]), 1.0)
        )
    return rows + panel_rows("none", [0.0] * 30, drivers=lambda t: (None, None, None))


def test_trees_learn_from_all_merchants(spark, tmp_path):
    found = []
    for scale in (1.0, 3.0):
        place = str(tmp_path / str(scale))
        make_panel(spark, _driven(scale)).write.parquet(os.path.join(place, "merchant_months.parquet"))
        found.append(models.forecast_boosted_trees(spark, place).toPandas().set_index(["merchant_id", "step"]).sort_index())
    rows, other = found
    assert rows.groupby("merchant_id").size().to_dict() == dict.fromkeys([*(f"M{i:02}" for i in range(36)), "none"], 12)
    assert np.isfinite(rows["forecast"]).all()
    # revenue of the holdout changes what is reported, never what is forecast
    assert other["actual"].to_numpy() == pytest.approx(3 * rows["actual"].to_numpy())
    assert other["forecast"].to_numpy() == pytest.approx(rows["forecast"].to_numpy())
    error = 200 * (rows["forecast"] - rows["actual"]).abs() / (rows["forecast"].abs() + rows["actual"].abs()).clip(1e-8)
    naive = backtest.metric_smape(spark, str(tmp_path / "1.0")).where("model = 'Seasonal Naive'").toPandas()
    assert error.groupby("merchant_id").mean().drop("none").mean() < 0.6 * naive["sMAPE"].mean()


def test_variance_of_saved_forecasts(spark):
    """Two made-up merchants in one group and one that the directory lacks."""
    nan = float("nan")
    sheet = [(month(48), "A", 90.0, 80.0), (month(49), "A", 100.0, 130.0), (month(48), "B", 50.0, 60.0),
             (month(49), "B", 50.0, nan), (month(50), "B", 50.0, 60.0), (month(48), "C", 5.0, 7.0)]
    blank = ", ".join(f"CAST(NULL AS double) {c}" for c in ("seasonal_naive", "sma_3", "wma", "ses", "holt", "holt_winters", "sarima"))
    sheets = spark.createDataFrame(sheet, "date date, merchant_id string, actual double, naive double")
    sheets = sheets.selectExpr("*", *blank.split(", "))
    panel = make_panel(spark, panel_rows("A", [100.0, 110.0], 48, day=9) + panel_rows("B", [50.0, 50.0, None], 48)
                       + panel_rows("C", [5.0], 48) + panel_rows("D", [9.0], 48))
    merchants = spark.createDataFrame([("A", "EMEA", None), ("B", "EMEA", None)], "merchant_id string, region string, vertical string")
    found = planning.compare_sheets(sheets, panel, merchants).drop("vertical", "Model").collect()
    assert {tuple(r) for r in found} == {
        ("EMEA", month(48), 2, 140.0, 150.0, 10.0, 10.0, 10.0),
        ("EMEA", month(49), 1, 130.0, 110.0, -20.0, 10.0, -10.0),
        (None, month(48), 1, 7.0, 5.0, -2.0, 0.0, -2.0),
    }
