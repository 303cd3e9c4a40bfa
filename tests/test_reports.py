"""Box statistics, summaries, rankings and selections over leaderboards."""

from __future__ import annotations

import pytest

from backcast.operators import ranking
from backcast.operators.saved import error_outliers, latest_saved_scores, leaderboard_report, score_issues


def board(spark, rows):
    return spark.createDataFrame(
        rows,
        "merchant_id string, Model string, model_order int, MAPE double, sMAPE double, "
        "MAE double, RMSE double, MASE double",
    )


def test_quartiles_and_whiskers(spark):
    rows = [(f"M{i}", "Naive", 1, x, 1.0, 1.0, 1.0, 1.0) for i, x in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 100.0])]
    rows += [(f"M{i}", "SMA(3)", 3, x, 1.0, 1.0, 1.0, 1.0) for i, x in enumerate([1.0, 1.0, 1.0, 100.0])]
    rows += [("MX", "SMA(3)", 3, None, 1.0, 1.0, 1.0, 1.0)]
    got = {r.Model: r for r in ranking.error_distribution(board(spark, rows)).collect()}
    n = got["Naive"]
    assert (n.q1, n.median, n.q3) == pytest.approx((2.25, 3.5, 4.75))
    assert (n.whisker_low, n.whisker_high) == (1.0, 5.0)
    assert n.n == 6 and n.mean_value == pytest.approx(115 / 6)
    s = got["SMA(3)"]
    assert s.n == 4
    assert s.q3 == pytest.approx(25.75)
    assert s.whisker_high == pytest.approx(25.75)
    assert s.whisker_low == 1.0


def test_best_model_skips_null_and_nan_and_breaks_ties_by_order(spark):
    rows = [
        ("A", "SMA(3)", 3, 5.0, 1.0, 1.0, 1.0, 1.0),
        ("A", "Naive", 1, float("nan"), 1.0, 1.0, 1.0, 1.0),
        ("A", "Seasonal Naive", 2, 5.0, 1.0, 1.0, 1.0, 1.0),
        ("B", "Naive", 1, None, 1.0, 1.0, 1.0, 1.0),
    ]
    best = {r.merchant_id: r for r in ranking.best_model(board(spark, rows)).collect()}
    assert set(best) == {"A"}
    assert best["A"].Model == "Seasonal Naive" and best["A"].Best_By == "MAPE"
    ranks = {(r.merchant_id, r.Model): r.rank for r in ranking.model_ranks(board(spark, rows)).collect()}
    assert ranks[("A", "Seasonal Naive")] == 1 and ranks[("A", "SMA(3)")] == 2
    assert ranks[("A", "Naive")] == 3


def test_summary_label_and_improvement(spark):
    rows = [
        ("A", "Naive", 1, 12.25, 1.0, 1.0, 1.0, 1.0),
        ("A", "Seasonal Naive", 2, 10.0, 1.0, 1.0, 1.0, 1.0),
        ("B", "Naive", 1, 12.25, 1.0, 1.0, 1.0, 1.0),
        ("B", "Seasonal Naive", 2, 30.0, 1.0, 1.0, 1.0, 1.0),
    ]
    summary = ranking.model_summary(board(spark, rows), "MAPE")
    got = {r.Model: r for r in summary.collect()}
    assert got["Naive"].label == "12.3%" and got["Naive"].rank == 1
    assert got["Seasonal Naive"].label == "20.0%"
    mae = {r.Model: r.label for r in ranking.model_summary(board(spark, rows), "MAE").collect()}
    assert mae["Naive"] == "1.0"
    imp = {r.Model: r.improvement_pct for r in ranking.baseline_improvement(summary).collect()}
    assert imp["Seasonal Naive"] == 0.0
    assert imp["Naive"] == pytest.approx(100 * (20 - 12.25) / 20)


def scores(spark, rows):
    return spark.createDataFrame(
        rows,
        "run_id bigint, scored_at timestamp, merchant_id string, Model string, MAPE double, "
        "sMAPE double, MAE double, RMSE double, MASE double",
    )


def test_saved_score_reports(spark):
    import datetime

    ts = datetime.datetime(2024, 1, 1)
    later = datetime.datetime(2024, 2, 1)
    rows = [(1, ts, f"M{i}", "Naive", float(x), 1.0, 1.0, 2.0, 1.0) for i, x in enumerate([1.0, 2.0, 3.0, 4.0, 5.0, 100.0])]
    rows.append(rows[0])  # an exact repeat counts once
    rows.append((1, ts, None, "Naive", 7.0, 1.0, 1.0, 2.0, 1.0))
    rows.append((2, later, "M0", "Naive", float("nan"), 1.0, 1.0, 2.0, 1.0))
    rows.append((3, later, "M0", "Naive", 9.0, 1.0, 1.0, 2.0, 1.0))
    df = scores(spark, rows)
    rep = {r.run_id: r for r in leaderboard_report(df).collect()}
    assert rep[1].n == 6 and rep[1].n_outliers == 1
    assert (rep[1].q1, rep[1].median, rep[1].q3) == pytest.approx((2.25, 3.5, 4.75))
    assert rep[1].label == "19.2%"
    out = error_outliers(df).collect()
    assert [(r.merchant_id, r.value, r.side) for r in out if r.run_id == 1] == [("M5", 100.0, "high")]
    latest = {r.merchant_id: r for r in latest_saved_scores(df).collect()}
    assert latest["M0"].run_id == 3  # same scored_at: greater run wins


def test_score_issues(spark):
    import datetime

    ts = datetime.datetime(2024, 1, 1)
    good = (1, ts, "A", "Naive", 1.0, 1.0, 1.0, 2.0, 1.0)
    rows = [
        good, good, good,
        (1, ts, None, "Naive", 1.0, 1.0, 1.0, 2.0, 1.0),
        (1, ts, "B", "Naive", float("nan"), 1.0, 1.0, 2.0, 1.0),
        (1, ts, "C", "Naive", 1e10, 250.0, 3.0, 2.0, 1e8),
        (1, ts, "D", "Naive", -1.0, 1.0, 1.0, 2.0, 1.0),
    ]
    got = sorted((r.merchant_id or "", r.issue) for r in score_issues(scores(spark, rows)).collect())
    assert got == sorted(
        [
            ("A", "repeated"), ("A", "repeated"),
            ("", "null_merchant"),
            ("B", "failed"),
            ("C", "sentinel"), ("C", "smape_range"), ("C", "rmse_below_mae"),
            ("D", "negative"),
        ]
    )
