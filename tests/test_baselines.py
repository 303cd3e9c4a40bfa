"""Baseline forecasts and the five metrics on series with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from backcast.plans.backtest import baseline_leaderboard, baseline_long
from conftest import make_panel, panel_rows

RAMP = [100.0 + 10 * t for t in range(1, 61)]

# Known values of the ramp y = 100 + 10t with a 12-month holdout.
RAMP_EXPECTED = {
    "Naive": (9.818621, 10.461636, 65.0, 73.598007, 0.541667),
    "Seasonal Naive": (18.658216, 20.584695, 120.0, 120.0, 1.0),
    "SMA(3)": (11.373472, 12.193979, 75.0, 82.563107, 0.625),
    "WMA(1,2,3)": (10.855188, 11.613369, 71.666667, 79.547330, 0.597222),
}


@pytest.fixture(scope="module")
def ramp_board(spark):
    panel = make_panel(spark, panel_rows("RAMP", RAMP))
    return {r["Model"]: r for r in baseline_leaderboard(panel).collect()}


def test_ramp_metrics(ramp_board):
    assert set(ramp_board) == set(RAMP_EXPECTED)
    for model, expected in RAMP_EXPECTED.items():
        row = ramp_board[model]
        got = (row.MAPE, row.sMAPE, row.MAE, row.RMSE, row.MASE)
        assert got == pytest.approx(expected, abs=1e-6), model


def test_ramp_forecasts(spark):
    panel = make_panel(spark, panel_rows("RAMP", RAMP))
    fc = {
        (r.Model, r.step): r.forecast for r in baseline_long(panel).collect()
    }
    for k in range(1, 13):
        assert fc[("Naive", k)] == 580.0
        assert fc[("Seasonal Naive", k)] == 460.0 + 10 * k
        assert fc[("SMA(3)", k)] == pytest.approx(570.0)
        assert fc[("WMA(1,2,3)", k)] == pytest.approx(573.333333, abs=1e-6)


def test_constant_series_ties_go_to_model_order(spark):
    from backcast.operators.ranking import best_model

    panel = make_panel(spark, panel_rows("FLAT", [100.0] * 36))
    board = baseline_leaderboard(panel)
    rows = board.collect()
    assert all(r.MAPE == 0 and r.sMAPE == 0 and r.MAE == 0 and r.RMSE == 0 for r in rows)
    # constant training data: the MASE scale falls back to 1e-8
    assert all(r.MASE == 0 for r in rows)
    assert best_model(board).first().Model == "Naive"


def test_ties_up_to_rounding_noise_go_to_model_order(spark):
    from backcast.operators.ranking import best_model, best_model_all_metrics, model_ranks

    # A flat training tail: Naive, SMA(3) and WMA(1,2,3) forecast the same
    # value, but the two averages of 987.3 come out one unit in the last place
    # lower, which would hand them the win on a holdout below it.
    values = [1000.0 + 10 * (i % 5) for i in range(21)] + [987.3] * 3 + [900.0] * 12
    board = baseline_leaderboard(make_panel(spark, panel_rows("TAIL", values)))
    assert best_model(board).first().Model == "Naive"
    assert {r.Model for r in best_model_all_metrics(board).collect()} == {"Naive"}
    ranks = {r.Model: r.rank for r in model_ranks(board).collect()}
    assert ranks["Naive"] < ranks["SMA(3)"] < ranks["WMA(1,2,3)"]


def test_result_does_not_depend_on_row_order_or_dates(spark):
    clean = make_panel(spark, panel_rows("A", RAMP))
    # month-end dates and shuffled rows give the same scores
    shuffled = make_panel(spark, list(reversed(panel_rows("A", RAMP, day=28))))
    a = sorted(baseline_leaderboard(clean).collect())
    b = sorted(baseline_leaderboard(shuffled.repartition(5)).collect())
    assert a == b


def test_other_series_do_not_change_a_series(spark):
    alone = make_panel(spark, panel_rows("A", RAMP))
    both = make_panel(spark, panel_rows("A", RAMP) + panel_rows("B", [5.0 + t for t in range(40)]))
    a = baseline_leaderboard(alone).collect()
    b = baseline_leaderboard(both).where(F.col("merchant_id") == "A").collect()
    assert sorted(a) == sorted(b)


def test_dirty_series_are_not_scored(spark):
    rows = (
        panel_rows("OK", RAMP)
        + panel_rows("SHORT", [1.0] * 23)
        + panel_rows("GAP", [1.0] * 10 + [...] + [1.0] * 30)
        + panel_rows("NULLREV", [1.0] * 10 + [None] + [1.0] * 30)
        + panel_rows("NANREV", [1.0] * 10 + [float("nan")] + [1.0] * 30)
        + panel_rows("DUP", [1.0] * 40)
        + panel_rows("DUP", [2.0])
        + panel_rows(None, [1.0] * 30)
    )
    board = baseline_leaderboard(make_panel(spark, rows))
    assert {r.merchant_id for r in board.collect()} == {"OK"}


def test_negative_and_zero_actuals_follow_signed_clip(spark):
    # training ends at 1.0; holdout actuals are 0 (once) and -5, the rest 1
    values = [1.0] * 24 + [0.0] + [-5.0] + [1.0] * 10
    board = baseline_leaderboard(make_panel(spark, panel_rows("Z", values)))
    naive = [r for r in board.collect() if r.Model == "Naive"][0]
    # |0 - 1| / 1e-8 and |-5 - 1| / 1e-8 dominate the mean
    assert naive.MAPE == pytest.approx(100 * (1e8 + 6e8) / 12, rel=1e-12)
    assert naive.sMAPE == pytest.approx(100 * (2.0 + 2 * 6 / 6) / 12, rel=1e-12)
    assert math.isfinite(naive.MAPE)


def test_tie_key_merges_only_rounding_noise(spark):
    import math

    from backcast.functions.columns import tie_key

    x = 88158.59166666667
    rows = [(x,), (math.nextafter(x, 0.0),), (x * (1 + 1e-9),), (None,), (float("nan"),)]
    keys = [r[0] for r in spark.createDataFrame(rows, "v double").select(tie_key("v")).collect()]
    assert keys[0] == keys[1]
    assert keys[2] > keys[0]
    assert keys[3] is None
    assert math.isnan(keys[4])
