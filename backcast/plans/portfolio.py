"""The portfolio backtest (nine models on every merchant) and the
single-merchant backtest (eight models on one merchant).

Both share one plan: clean series rows with their design features, the
baselines as array expressions, the fitted models in one Python stage, and
scoring as folds on each row.  The fitted series are checkpointed once so
the leaderboard, best models, forecasts and statuses written from them do not
refit anything.
"""

from __future__ import annotations

import os
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.config import HORIZON, METRICS, MODEL_ORDER, PORTFOLIO_MODELS, SEASON, SERIES_MODELS
from backcast.functions.columns import tie_key
from backcast.operators import ranking
from backcast.operators.fitted import FITTED, fit_models, forecast_column, model_columns
from backcast.operators.prepare import filter_series, prepare_panel, series_status
from backcast.operators.scoring import _clean_array, long_forecasts, score_models
from backcast.plans.common import baseline_models, load_panel
from backcast.plans.models import design_series
from backcast.plans.outputs import overlay
from backcast.session import checkpoint_dir, folder_tag, once_per_input, output_path
from backcast.sources.schemas import BEST_MODEL_SCHEMA, LEADERBOARD_SCHEMA
from backcast.sources.sinks import read_table, write_table

KEY = "merchant_id"
LEADERBOARD_COLUMNS = [KEY, "Model", "model_order", *METRICS]
SERIES_METRICS_SCHEMA = (
    "Model string, model_order int, MAPE double, sMAPE double, MAE double, "
    "RMSE double, MASE double, is_best boolean"
)


def _all_finite(arr):
    return arr.isNotNull() & F.forall(_clean_array(arr), lambda x: x.isNotNull())


def _eligible(series: DataFrame, season: int = SEASON) -> DataFrame:
    """Series Holt-Winters can run on: two full training seasons, all
    training values positive (status ``ok`` for a clean series)."""
    train = F.slice("ys", 1, F.col("n_train"))
    return series.where(
        (F.col("n_train") >= 2 * season) & (F.array_min(train) > 0)
    )


def fitted_series(
    spark: SparkSession,
    panel: DataFrame,
    models: list[str],
    horizon: int = HORIZON,
) -> DataFrame:
    """Eligible series rows with a forecast array per requested model and
    ``kept`` true when every model forecast all steps finitely.  Checkpointed
    to the session's checkpoint folder."""
    series = _eligible(design_series(panel, horizon))
    fitted_models = [m for m in models if m in FITTED]
    fitted = fit_models(spark, series, fitted_models, horizon)
    cols = {**baseline_models(horizon), **model_columns(fitted_models)}
    cols = {m: c for m, c in cols.items() if m in models}
    finite = F.lit(True)
    failed = F.array(
        *[F.when(~_all_finite(c), F.lit(m)) for m, c in sorted(cols.items(), key=lambda kv: MODEL_ORDER[kv[0]])]
    )
    for c in cols.values():
        finite = finite & _all_finite(c)
    for m, c in baseline_models(horizon).items():
        if m in models:
            fitted = fitted.withColumn(forecast_column(m), c)
    out = fitted.withColumn("kept", finite).withColumn(
        "failed_models", F.array_compact(failed)
    )
    # Persist first so writing the checkpoint does not run the fits again.
    checkpoint_dir(spark)
    out = out.persist()
    saved = out.checkpoint(eager=True)
    out.unpersist()
    return saved


def _model_map(models: list[str]) -> dict:
    return {m: F.col(forecast_column(m)) for m in models}


def status_with_fits(prepared: DataFrame, fitted: DataFrame) -> DataFrame:
    """Series status with merchants whose fits were not finite marked
    ``fit_failed`` and the failing models named."""
    status = series_status(prepared)
    fails = fitted.where(~F.col("kept")).select(KEY, "failed_models")
    joined = status.join(fails, KEY, "left")
    failed = (F.col("status") == "ok") & F.col("failed_models").isNotNull()
    return joined.select(
        KEY,
        F.when(failed, F.lit("fit_failed")).otherwise(F.col("status")).alias("status"),
        F.when(
            failed,
            F.concat(F.lit("no finite forecast from "), F.array_join("failed_models", ", ")),
        )
        .otherwise(F.col("reason"))
        .alias("reason"),
        "n_months",
        "n_rows",
    )


def run_portfolio(
    spark: SparkSession,
    panel: DataFrame,
    target: str,
    metric: str = "MAPE",
    models: list[str] | None = None,
    horizon: int = HORIZON,
) -> dict[str, DataFrame]:
    """Backtest every merchant and write, under ``target``: ``status`` (every
    merchant with its reason), ``leaderboard`` (replaced, empty with schema
    when no merchant qualifies), ``best_models`` (by ``metric``) and
    ``forecasts`` (long holdout forecasts of all models).  Returns the tables
    read back, and as ``series`` the fitted series of :func:`fitted_series`."""
    models = list(models or PORTFOLIO_MODELS)
    prepared = prepare_panel(panel)
    fitted = fitted_series(spark, panel, models, horizon)
    kept = fitted.where("kept")
    mm = _model_map(models)
    lb = score_models(kept, mm).select(*LEADERBOARD_COLUMNS)
    fc = long_forecasts(kept, mm)
    status = status_with_fits(prepared, fitted)
    paths = {n: os.path.join(target, n) for n in ("status", "leaderboard", "best_models", "forecasts")}
    write_table(status, paths["status"], status.schema)
    write_table(lb, paths["leaderboard"], LEADERBOARD_SCHEMA)
    # From the written scores, which would otherwise be computed again.
    best = ranking.best_model(read_table(spark, paths["leaderboard"], LEADERBOARD_SCHEMA), metric)
    write_table(best, paths["best_models"], BEST_MODEL_SCHEMA)
    write_table(fc, paths["forecasts"], fc.schema)
    return {
        "series": fitted,
        "status": read_table(spark, paths["status"], status.schema),
        "leaderboard": read_table(spark, paths["leaderboard"], LEADERBOARD_SCHEMA),
        "best_models": read_table(spark, paths["best_models"], BEST_MODEL_SCHEMA),
        "forecasts": read_table(spark, paths["forecasts"], fc.schema),
    }


def _portfolio(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Tables of the portfolio backtest of ``folder``.  All jobs of a session share
    one run, so the models are fitted once per input."""
    panel = load_panel(spark, folder)
    target = output_path(spark, "portfolio-" + folder_tag(folder))
    return once_per_input("portfolio", folder, panel, lambda: run_portfolio(spark, panel, target))


def backtest_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Nine models backtested and scored on every merchant whose series is
    usable and whose fits are all finite (the leaderboard)."""
    return _portfolio(spark, folder)["leaderboard"]


def portfolio_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout forecasts of all nine models for every kept merchant."""
    fc = _portfolio(spark, folder)["forecasts"]
    return fc.select(KEY, "Model", "model_order", F.col("step").cast("int").alias("step"), "date", "actual", "forecast")


def portfolio_best_models(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """Best of the nine models per kept merchant by ``metric``."""
    return ranking.best_model(_portfolio(spark, folder)["leaderboard"], metric)


def portfolio_status(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every merchant in the portfolio backtest: ``ok`` or the
    first reason it was left out, fits without finite forecasts included."""
    return _portfolio(spark, folder)["status"]


def portfolio_report(spark: SparkSession, folder: str, metric: str = "MAPE") -> DataFrame:
    """The nine models compared across all kept merchants: mean ``metric``, its
    spread and outliers, and the gain over Seasonal Naive."""
    return ranking.model_report(_portfolio(spark, folder)["leaderboard"], metric)


def portfolio_overlay(
    spark: SparkSession, folder: str, merchant_id: str | None = None
) -> DataFrame:
    """Chart table of one merchant, or of all: training history, holdout actuals
    and the forecasts of eight models, with the best model's rows marked.
    Merchants with a fit that is not finite have no rows."""
    if merchant_id is None:
        series = _portfolio(spark, folder)["series"]
    else:
        series = fitted_series(spark, filter_series(load_panel(spark, folder), merchant_id), SERIES_MODELS)
    shown = F.array(*[F.lit(m) for m in SERIES_MODELS])
    return overlay(series.where(~F.arrays_overlap("failed_models", shown)), _model_map(SERIES_MODELS))


# ------------------------------------------------------- single series ----


def first_ok_merchant(spark: SparkSession, panel: DataFrame) -> str | None:
    """Smallest merchant id whose series status is ok."""
    row = (
        series_status(prepare_panel(panel))
        .where(F.col("status") == "ok")
        .agg(F.min(KEY).alias("m"))
        .first()
    )
    return row["m"] if row else None


def series_path(target: str, merchant_id: str) -> str:
    """Folder of one merchant's tables; the id is escaped, so it stays one name."""
    return os.path.join(target, f"{KEY}={quote(merchant_id, safe='')}")


def run_series(
    spark: SparkSession,
    panel: DataFrame,
    merchant_id: str,
    target: str,
    metric: str = "MAPE",
    models: list[str] | None = None,
    horizon: int = HORIZON,
) -> tuple[DataFrame, str | None]:
    """Backtest one merchant with ``models`` (default: the eight without the
    regression).  Writes its wide forecast table and its metrics table under
    the merchant's folder in ``target`` and returns ``(metrics with is_best, best label)``.
    A merchant whose status is not ok gives zero rows and no label."""
    models = list(models or SERIES_MODELS)
    one = filter_series(panel, merchant_id)
    # A clean series that Holt-Winters can run on is exactly status ok.
    fitted = fitted_series(spark, one, models, horizon)
    mm = _model_map(models)
    lb = score_models(fitted, mm)
    v = F.when(F.col(metric).isNotNull() & ~F.isnan(metric), F.col(metric))
    w = Window.partitionBy(KEY).orderBy(tie_key(v).asc_nulls_last(), "model_order")
    metrics = lb.select(
        "Model",
        "model_order",
        *METRICS,
        ((F.row_number().over(w) == 1) & v.isNotNull()).alias("is_best"),
    )
    wide = (
        long_forecasts(fitted, mm)
        .groupBy("date", KEY, F.col("actual").alias("Actual"))
        .pivot("Model", models)
        .agg(F.first("forecast"))
    )
    folder = series_path(target, merchant_id)
    write_table(wide, os.path.join(folder, "forecast"), wide.schema)
    write_table(metrics, os.path.join(folder, "metrics"), metrics.schema)
    out = read_table(spark, os.path.join(folder, "metrics"), metrics.schema)
    best = out.where("is_best").select("Model").first()
    return out, (best["Model"] if best else None)


def backtest_series(
    spark: SparkSession, folder: str, merchant_id: str | None = None, metric: str = "MAPE"
) -> DataFrame:
    """Eight models backtested on one merchant (default: the smallest id
    whose series is usable), scored, with the best model by ``metric``
    marked."""
    panel = load_panel(spark, folder)
    mid = first_ok_merchant(spark, panel) if merchant_id is None else merchant_id
    target = output_path(spark, "series-" + folder_tag(folder))
    if mid is None:
        return spark.createDataFrame([], SERIES_METRICS_SCHEMA)
    metrics, _ = run_series(spark, panel, mid, target, metric)
    return metrics


def series_forecast_wide(
    spark: SparkSession, folder: str, merchant_id: str | None = None
) -> DataFrame:
    """Wide holdout forecast table of one merchant's eight-model backtest:
    ``date``, ``merchant_id``, ``Actual`` and one column per model."""
    panel = load_panel(spark, folder)
    mid = first_ok_merchant(spark, panel) if merchant_id is None else merchant_id
    target = output_path(spark, "series_forecast-" + folder_tag(folder))
    if mid is None:
        return spark.createDataFrame([], "date date, merchant_id string, Actual double")
    run_series(spark, panel, mid, target)
    return spark.read.parquet(os.path.join(series_path(target, mid), "forecast"))
