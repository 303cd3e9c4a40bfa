"""Calendar, lag, back-fill and design-matrix features."""

from __future__ import annotations

import datetime

import pytest

from backcast.operators import features, prepare
from conftest import make_panel, month, panel_rows


def test_backfill_fills_from_next_later_month_else_zero(spark):
    df = spark.createDataFrame(
        [("A", month(i), v) for i, v in enumerate([None, 2.0, None, 4.0, None])],
        "merchant_id string, date date, x double",
    )
    got = [r.x for r in features.backfill(df, ["x"]).orderBy("date").collect()]
    assert got == [2.0, 2.0, 4.0, 4.0, 0.0]


def test_densify_and_lags(spark):
    rows = panel_rows("A", [1.0, 2.0, ..., 4.0] + [float(i) for i in range(5, 16)])
    rows += panel_rows("A", [7.0], start=0)  # a repeated month is kept
    prepared = prepare.prepare_panel(make_panel(spark, rows))
    dense = prepare.densify_calendar(prepared).collect()
    added = [r for r in dense if r.is_added]
    assert [(r.date, r.revenue) for r in added] == [(datetime.date(2020, 3, 1), None)]
    assert len(dense) == len(rows) + 1
    # merchants with a repeated month get no lags
    assert features.lag_features(prepared).count() == 0


def test_lags_on_dense_series(spark):
    values = [float(i) for i in range(1, 15)]
    values[5] = ...
    prepared = prepare.prepare_panel(make_panel(spark, panel_rows("A", values)))
    got = {r.date: r for r in features.lag_features(prepared).collect()}
    assert got[month(6)].rev_lag1 is None  # month 5 was added empty
    assert got[month(6)].revenue == 7.0
    assert got[month(12)].rev_lag12 == 1.0
    assert got[month(11)].rev_lag12 is None


def test_month_flags(spark):
    prepared = prepare.prepare_panel(make_panel(spark, panel_rows("A", [1.0] * 12)))
    for r in features.month_dummies(prepared).collect():
        flags = [r[f"m_{j}"] for j in range(2, 13)]
        assert sum(flags) == (0 if r.date.month == 1 else 1)


def test_rolling_mean(spark):
    prepared = prepare.prepare_panel(make_panel(spark, panel_rows("A", [float(i) for i in range(1, 25)])))
    clean = prepare.clean_series(prepared)
    got = {r.date: r.rolling_mean for r in features.rolling_mean(clean, 3).collect()}
    assert got[month(0)] is None and got[month(1)] is None
    assert got[month(2)] == pytest.approx(2.0)
    assert got[month(23)] == pytest.approx(23.0)


def test_min_history_gate_and_holdout(spark):
    rows = panel_rows("LONG", [1.0] * 30) + panel_rows("SHORT", [1.0] * 20)
    prepared = prepare.prepare_panel(make_panel(spark, rows))
    kept = prepare.min_history_gate(prepared).collect()
    assert {r.merchant_id for r in kept} == {"LONG"} and all(r.n_months == 30 for r in kept)
    split = prepare.holdout_split(prepare.clean_series(prepared)).collect()
    test = sorted((r.step, r.t) for r in split if r.is_test)
    assert test == [(k, 18 + k) for k in range(1, 13)]
    assert all(r.step is None for r in split if not r.is_test)
