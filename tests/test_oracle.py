"""Jobs compared with their reference SQL, run in DuckDB over the same
tables at sf0.01."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from backcast.plans import backtest, models, outputs, panel, saved, supplier
from conftest import data_dir

TABLES = [
    "merchant_months", "backtest_scores", "forecast_sheets", "merchants",
    "lineitem", "supplier", "nation", "region",
]

CASES = [
    ("baseline_backtest", backtest.baseline_backtest, backtest.BASELINE_BACKTEST_SQL, ["merchant_id", "Model"]),
    ("metric_mape", backtest.metric_mape, backtest.METRIC_SQL["MAPE"], ["merchant_id", "model"]),
    ("metric_mase", backtest.metric_mase, backtest.METRIC_SQL["MASE"], ["merchant_id", "model"]),
    ("mase_scale", backtest.mase_scale, backtest.MASE_SCALE_SQL, ["merchant_id"]),
    ("best_model", backtest.best_model, backtest.BEST_MODEL_SQL, ["merchant_id"]),
    ("distinct_series", panel.distinct_series, panel.DISTINCT_SERIES_SQL, ["merchant_id"]),
    ("panel_quality_report", panel.panel_quality_report, panel.PANEL_QUALITY_REPORT_SQL, ["merchant_id"]),
    ("merge_panel_revisions", panel.merge_panel_revisions, panel.MERGE_PANEL_REVISIONS_SQL, ["merchant_id", "date"]),
    ("latest_saved_scores", saved.latest_saved_scores, saved.LATEST_SAVED_SCORES_SQL, ["merchant_id", "Model"]),
    ("validate_horizon", saved.validate_horizon, saved.VALIDATE_HORIZON_SQL, ["merchant_id", "model"]),
    ("leaderboard_report", saved.leaderboard_report, saved.LEADERBOARD_REPORT_SQL, ["run_id", "Model"]),
    ("supplier_month_panel", supplier.supplier_month_panel, supplier.SUPPLIER_MONTH_PANEL_SQL, ["merchant_id", "date"]),
    ("backtest_revised_panel", outputs.backtest_revised_panel, outputs.BACKTEST_REVISED_PANEL_SQL, ["merchant_id", "Model"]),
    ("forecast_naive", backtest.forecast_naive, backtest.FORECAST_SQL["forecast_naive"], ["merchant_id", "step"]),
    ("forecast_seasonal_naive", backtest.forecast_seasonal_naive, backtest.FORECAST_SQL["forecast_seasonal_naive"], ["merchant_id", "step"]),
    ("forecast_sma", backtest.forecast_sma, backtest.FORECAST_SQL["forecast_sma"], ["merchant_id", "step"]),
    ("forecast_wma", backtest.forecast_wma, backtest.FORECAST_SQL["forecast_wma"], ["merchant_id", "step"]),
    ("holdout_split", panel.holdout_split, panel.HOLDOUT_SPLIT_SQL, ["merchant_id", "date"]),
    ("rolling_mean", panel.rolling_mean, panel.ROLLING_MEAN_SQL, ["merchant_id", "date"]),
    ("lag_features", panel.lag_features, panel.LAG_FEATURES_SQL, ["merchant_id", "date"]),
    ("backfill_features", panel.backfill_features, panel.BACKFILL_FEATURES_SQL, ["merchant_id", "date"]),
    # outputs without a key (repeats kept) are compared sorted on every column
    ("densify_calendar", panel.densify_calendar, panel.DENSIFY_CALENDAR_SQL, ["merchant_id", "date", "revenue", "is_added"]),
    ("min_history_gate", panel.min_history_gate, panel.MIN_HISTORY_GATE_SQL, ["merchant_id", "date", "revenue", "n_months"]),
    ("month_dummies", panel.month_dummies, panel.MONTH_DUMMIES_SQL, ["merchant_id", "date"]),
    ("align_actuals", backtest.align_actuals, backtest.ALIGN_ACTUALS_SQL, ["merchant_id", "model", "step"]),
    ("error_by_step", backtest.error_by_step, backtest.ERROR_BY_STEP_SQL, ["Model", "step"]),
    ("model_summary", backtest.model_summary, backtest.REPORT_SQL["model_summary"], ["Model"]),
    ("model_ranks", backtest.model_ranks, backtest.REPORT_SQL["model_ranks"], ["merchant_id", "Model"]),
    ("best_model_all_metrics", backtest.best_model_all_metrics, backtest.REPORT_SQL["best_model_all_metrics"], ["merchant_id", "Best_By"]),
    ("model_win_counts", backtest.model_win_counts, backtest.REPORT_SQL["model_win_counts"], ["Model"]),
    ("baseline_improvement", backtest.baseline_improvement, backtest.REPORT_SQL["baseline_improvement"], ["Model"]),
    ("error_distribution", backtest.error_distribution, backtest.REPORT_SQL["error_distribution"], ["Model"]),
    ("leaderboard_by_segment", backtest.leaderboard_by_segment, backtest.REPORT_SQL["leaderboard_by_segment"], ["vertical", "Model"]),
    ("scan_leaderboard", saved.scan_leaderboard, saved.SCAN_LEADERBOARD_SQL,
     ["run_id", "scored_at", "merchant_id", "Model", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"]),
    ("error_outliers", saved.error_outliers, saved.ERROR_OUTLIERS_SQL, ["run_id", "Model", "merchant_id"]),
    ("validate_saved_scores", saved.validate_saved_scores, saved.VALIDATE_SAVED_SCORES_SQL,
     ["run_id", "scored_at", "merchant_id", "Model", "issue"]),
    ("design_matrix", panel.design_matrix, panel.DESIGN_MATRIX_SQL, ["merchant_id", "date"]),
    ("sink_best_models", outputs.sink_best_models, backtest.BEST_MODEL_SQL, ["merchant_id"]),
    ("sink_series_metrics", outputs.sink_series_metrics, backtest.SERIES_METRICS_SQL, ["merchant_id", "Model"]),
    ("scan_panel", panel.scan_panel, panel.SCAN_PANEL_SQL,
     ["merchant_id", "date", "loaded_at", "revenue", "region", "vertical", "orders",
      "marketing_spend", "promo_month", "macro_index"]),
    ("filter_series", panel.filter_series, panel.FILTER_SERIES_SQL, ["date", "loaded_at", "revenue"]),
    ("smoothing_grid_fit", models.smoothing_grid_fit, models.SMOOTHING_GRID_FIT_SQL, ["merchant_id"]),
    ("score_wide", saved.score_wide, saved.SCORE_WIDE_SQL, ["merchant_id", "Model"]),
    ("forecast_sheet_best_model", saved.forecast_sheet_best_model, saved.FORECAST_SHEET_BEST_MODEL_SQL, ["merchant_id"]),
    ("series_status", panel.series_status, panel.SERIES_STATUS_SQL, ["merchant_id"]),
    ("forecast_overlay", outputs.forecast_overlay, outputs.FORECAST_OVERLAY_SQL, ["merchant_id", "date", "series"]),
    ("normalize_panel", panel.normalize_panel, panel.NORMALIZE_PANEL_SQL,
     ["merchant_id", "date", "revenue", "marketing_spend", "promo_month", "macro_index"]),
]


@pytest.fixture(scope="module")
def duck():
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    import datetime

    import pandas as pd

    if v is pd.NA or v is pd.NaT:
        return None
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, datetime.datetime) and v.time() == datetime.time(0) and v.tzinfo is None:
        return v.date()
    return v


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        # pandas shows missing numbers as NaN on one side and None on the
        # other, so both count as missing here.
        a_missing = a is None or math.isnan(a)
        b_missing = b is None or math.isnan(b)
        if a_missing or b_missing:
            return a_missing and b_missing
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name,job,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, duck, name, job, sql, key):
    got = job(spark, data_dir("sf0.01")).toPandas()
    want = duck.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    got = got.sort_values(key, na_position="first").reset_index(drop=True)
    want = want.sort_values(key, na_position="first").reset_index(drop=True)
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            a, b = _norm(a), _norm(b)
            if a is not None and a != a and not isinstance(a, float):
                a = None
            if b is not None and b != b and not isinstance(b, float):
                b = None
            assert _same(a, b), (name, col, i, a, b)
