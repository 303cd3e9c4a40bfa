"""Backtest jobs over the merchant-month panel: baseline forecasts, their
scores, and the selections and reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.config import BASELINE_MODELS, EPS, HORIZON, METRICS, check_metric
from backcast.operators import ranking
from backcast.operators.scoring import long_forecasts, score_models
from backcast.plans.common import baseline_models, holdout_series, load_panel
from backcast.sql import load_sql

KEY = "merchant_id"
LEADERBOARD_COLUMNS = [KEY, "Model", "model_order", *METRICS]

# Reference SQL of the baseline jobs (see backcast.sql).
BASELINE_BACKTEST_SQL = load_sql(__file__, "baseline_backtest")
MASE_SCALE_SQL = load_sql(__file__, "mase_scale")
_CLEAN_SERIES_PRELUDE = load_sql(__file__, "clean_series_prelude")
FORECAST_SQL = {
    name: _CLEAN_SERIES_PRELUDE + load_sql(__file__, name)
    for name in ("forecast_naive", "forecast_seasonal_naive", "forecast_sma", "forecast_wma")
}
METRIC_SQL = {
    m: f'SELECT merchant_id, "Model" AS model, "{m}" FROM ({BASELINE_BACKTEST_SQL})'
    for m in METRICS
}
ALIGN_ACTUALS_SQL = _CLEAN_SERIES_PRELUDE + load_sql(__file__, "align_actuals")
# Error per model and horizon step over the aligned baseline forecasts.
ERROR_BY_STEP_SQL = f"""
SELECT model AS "Model", step, count(*) AS n_series,
       100.0 * avg(abs((actual - forecast) / greatest(actual, 1e-8))) AS mean_ape,
       avg(abs(actual - forecast)) AS mean_ae
FROM ({ALIGN_ACTUALS_SQL}
)
WHERE actual IS NOT NULL AND forecast IS NOT NULL
GROUP BY model, step
"""


def _over_baseline(name: str) -> str:
    """Reference SQL ``name`` with the baseline leaderboard as a leading CTE
    named ``baseline_leaderboard``."""
    lines = load_sql(__file__, name).splitlines()
    i = 0
    while i < len(lines) and lines[i].startswith("--"):
        i += 1
    comment, body = "\n".join(lines[:i]), "\n".join(lines[i:]).strip()
    cte = f"baseline_leaderboard AS (\n{BASELINE_BACKTEST_SQL}\n)"
    if body[:4].upper() == "WITH":
        return f"{comment}\nWITH {cte},\n{body[4:].lstrip()}"
    return f"{comment}\nWITH {cte}\n{body}"


REPORT_SQL = {
    name: _over_baseline(name)
    for name in (
        "model_summary", "model_ranks", "best_model_all_metrics", "model_win_counts",
        "baseline_improvement", "error_distribution", "leaderboard_by_segment",
    )
}
# Saved leaderboard rows without the model order (one folder per merchant).
SERIES_METRICS_SQL = f"""
SELECT merchant_id, "Model", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
FROM ({BASELINE_BACKTEST_SQL}
)
"""
BEST_MODEL_SQL = f"""
SELECT "Model", merchant_id, 'MAPE' AS "Best_By", "MAPE", "sMAPE", "MAE", "RMSE", "MASE"
FROM (
  SELECT *, row_number() OVER (PARTITION BY merchant_id ORDER BY CAST(printf('%.11e', "MAPE") AS DOUBLE), model_order) AS rn
  FROM ({BASELINE_BACKTEST_SQL}) WHERE "MAPE" IS NOT NULL AND NOT isnan("MAPE")
) WHERE rn = 1
"""


def baseline_leaderboard(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Five metrics of the four baselines for every clean series."""
    series = holdout_series(panel, horizon)
    return score_models(series, baseline_models(horizon)).select(*LEADERBOARD_COLUMNS)


def baseline_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Score Naive, Seasonal Naive, SMA(3) and WMA(1,2,3) on the last 12
    months of every clean merchant series."""
    return baseline_leaderboard(load_panel(spark, folder))


def baseline_long(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Every baseline forecast step beside its holdout month and actual."""
    series = holdout_series(panel, horizon)
    return long_forecasts(series, baseline_models(horizon))


def align_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Pair every baseline forecast step with its holdout month and actual."""
    return baseline_long(load_panel(spark, folder)).select(
        KEY,
        F.col("Model").alias("model"),
        F.col("step").cast("int").alias("step"),
        "date",
        "actual",
        "forecast",
    )


def error_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """How each baseline's error grows over the horizon: per model and step,
    the clean series scored, their mean absolute percentage error (signed
    actual clipped at 1e-8, as in MAPE) and mean absolute error.

    The long forecast rows are partially aggregated per (model, step) before
    the shuffle, so the exchange carries one row per task and group.
    """
    long = baseline_long(load_panel(spark, folder))
    usable = F.col("forecast").isNotNull() & F.col("actual").isNotNull()
    err = F.col("actual") - F.col("forecast")
    return (
        long.where(usable)
        .groupBy("Model", "model_order", "step")
        .agg(
            F.count(F.lit(1)).alias("n_series"),
            (F.lit(100.0) * F.avg(F.abs(err / F.greatest(F.col("actual"), F.lit(EPS))))).alias(
                "mean_ape"
            ),
            F.avg(F.abs(err)).alias("mean_ae"),
        )
        .select(
            "Model",
            F.col("step").cast("int").alias("step"),
            "n_series",
            "mean_ape",
            "mean_ae",
        )
    )


def _single_baseline(spark: SparkSession, folder: str, label: str) -> DataFrame:
    series = holdout_series(load_panel(spark, folder))
    models = {label: baseline_models()[label]}
    return long_forecasts(series, models).select(
        KEY, F.col("step").cast("int").alias("step"), "date", "forecast"
    )


def forecast_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Every holdout month forecast with the last training value."""
    return _single_baseline(spark, folder, "Naive")


def forecast_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Every holdout month forecast with the value one season earlier."""
    return _single_baseline(spark, folder, "Seasonal Naive")


def forecast_sma(spark: SparkSession, folder: str, window: int = 3) -> DataFrame:
    """Every holdout month forecast with the mean of the last ``window``
    training values."""
    from backcast.operators.baselines import sma

    series = holdout_series(load_panel(spark, folder))
    return long_forecasts(series, {"SMA(3)": sma(F.col("ys"), F.col("n_train"), HORIZON, window)}).select(
        KEY, F.col("step").cast("int").alias("step"), "date", "forecast"
    )


def forecast_wma(spark: SparkSession, folder: str) -> DataFrame:
    """Every holdout month forecast with the (1, 2, 3)-weighted mean of the
    last three training values."""
    return _single_baseline(spark, folder, "WMA(1,2,3)")


def _one_metric(spark: SparkSession, folder: str, metric: str) -> DataFrame:
    lb = baseline_backtest(spark, folder)
    return lb.select(KEY, F.col("Model").alias("model"), metric)


def metric_mape(spark: SparkSession, folder: str) -> DataFrame:
    """MAPE of each baseline per merchant (signed actual clipped at 1e-8)."""
    return _one_metric(spark, folder, "MAPE")


def metric_smape(spark: SparkSession, folder: str) -> DataFrame:
    """Symmetric MAPE of each baseline per merchant, 0 to 200."""
    return _one_metric(spark, folder, "sMAPE")


def metric_mae(spark: SparkSession, folder: str) -> DataFrame:
    """Mean absolute error of each baseline per merchant."""
    return _one_metric(spark, folder, "MAE")


def metric_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Root mean squared error of each baseline per merchant."""
    return _one_metric(spark, folder, "RMSE")


def metric_mase(spark: SparkSession, folder: str) -> DataFrame:
    """MASE of each baseline per merchant."""
    return _one_metric(spark, folder, "MASE")


def mase_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Per clean merchant, the mean absolute seasonal difference of training
    revenue ``d`` and the MASE scale derived from it."""
    return holdout_series(load_panel(spark, folder)).select(KEY, "d", "scale")


def best_model(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """The baseline with the lowest ``metric`` for each merchant."""
    return ranking.best_model(baseline_backtest(spark, folder), metric)


def best_model_all_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The winning baseline of every merchant under each of the five metrics."""
    return ranking.best_model_all_metrics(baseline_backtest(spark, folder))


def model_ranks(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Rank of every baseline within its merchant by ``metric``."""
    return ranking.model_ranks(baseline_backtest(spark, folder), metric)


def model_summary(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Mean ``metric`` per baseline across merchants, ranked, with a label."""
    return ranking.model_summary(baseline_backtest(spark, folder), metric)


def baseline_improvement(spark: SparkSession, folder: str) -> DataFrame:
    """Relative MAPE reduction of each baseline against Seasonal Naive."""
    return ranking.baseline_improvement(model_summary(spark, folder, "MAPE"))


def model_win_counts(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """How many merchants each baseline wins under ``metric``."""
    return ranking.model_win_counts(
        spark, baseline_backtest(spark, folder), BASELINE_MODELS, metric
    )


def error_distribution(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Box statistics of ``metric`` across merchants, per baseline."""
    check_metric(metric)
    return ranking.error_distribution(baseline_backtest(spark, folder), metric)


def leaderboard_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Mean MAPE and MASE per baseline within each business vertical."""
    from backcast.operators.prepare import prepare_panel

    panel = load_panel(spark, folder)
    verticals = ranking.merchant_vertical(prepare_panel(panel))
    return ranking.leaderboard_by_segment(baseline_leaderboard(panel), verticals)
