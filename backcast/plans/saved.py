"""Jobs over saved results of earlier runs: score tables and wide forecast
sheets.  None of them refits a model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.config import METRICS
from backcast.operators import ranking, saved, sheets
from backcast.operators.prepare import prepare_panel
from backcast.plans.common import load_panel, load_scores, load_sheets
from backcast.session import folder_tag, output_path
from backcast.sources.sinks import write_table
from backcast.sql import load_sql

KEY = "merchant_id"

# Reference SQL of saved-result jobs (see backcast.sql).
LATEST_SAVED_SCORES_SQL = load_sql(__file__, "latest_saved_scores")
VALIDATE_HORIZON_SQL = load_sql(__file__, "validate_horizon")
LEADERBOARD_REPORT_SQL = load_sql(__file__, "leaderboard_report")
SCAN_LEADERBOARD_SQL = load_sql(__file__, "scan_leaderboard")
ERROR_OUTLIERS_SQL = load_sql(__file__, "error_outliers")
VALIDATE_SAVED_SCORES_SQL = load_sql(__file__, "validate_saved_scores")
_SHEET_SCORES_SQL = load_sql(__file__, "score_wide")
SCORE_WIDE_SQL = f"""
SELECT merchant_id, "Model", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
FROM ({_SHEET_SCORES_SQL}
)
"""
# Best sheet column by MAPE; values equal to 12 significant digits tie and go
# to the column that comes first in the sheet.
FORECAST_SHEET_BEST_MODEL_SQL = f"""
SELECT "Model", merchant_id, 'MAPE' AS "Best_By", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY merchant_id ORDER BY CAST(printf('%.11e', "MAPE") AS DOUBLE), sheet_order) AS rn
  FROM ({_SHEET_SCORES_SQL}
  ) WHERE "MAPE" IS NOT NULL AND NOT isnan("MAPE")
) WHERE rn = 1
"""


def scan_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every saved score row with its declared types; NaN metrics as NULL."""
    return saved.normalize_scores(load_scores(spark, folder))


def latest_saved_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The most recent saved score of each merchant and model across runs."""
    return saved.latest_saved_scores(load_scores(spark, folder))


def validate_saved_scores(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Saved rows that break the metric laws, one row per issue, also written
    to a quarantine table."""
    issues = saved.score_issues(load_scores(spark, folder))
    target = quarantine or output_path(spark, "scores_quarantine-" + folder_tag(folder))
    write_table(issues, target, issues.schema)
    return spark.read.schema(issues.schema).parquet(target)


def leaderboard_report(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Per run and model: mean error, quartiles, whiskers, outliers, label."""
    return saved.leaderboard_report(load_scores(spark, folder), metric)


def error_outliers(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Saved scores beyond their run's and model's whiskers."""
    return saved.error_outliers(load_scores(spark, folder), metric)


def approx_error_quantiles(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Approximate quartiles of saved errors per run and model."""
    return saved.approx_error_quantiles(load_scores(spark, folder), metric)


def score_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of every model column of the saved forecast sheets."""
    scored = sheets.score_wide(load_sheets(spark, folder), prepare_panel(load_panel(spark, folder)))
    return scored.select(KEY, "Model", *METRICS)


def validate_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Saved forecasts whose usable steps differ from the 12-month horizon."""
    return sheets.validate_horizon(load_sheets(spark, folder))


def forecast_sheet_best_model(spark: SparkSession, folder: str) -> DataFrame:
    """Best model of each saved forecast sheet by MAPE (ties to the column
    that comes first in the sheet)."""
    scored = sheets.score_wide(load_sheets(spark, folder), prepare_panel(load_panel(spark, folder)))
    return ranking.best_model(scored.withColumnRenamed("sheet_order", "model_order"), "MAPE")
