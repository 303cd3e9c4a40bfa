"""Jobs of the fitted forecasters: smoothing, SARIMA and the regression."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.config import DRIVERS, HORIZON
from backcast.operators import features
from backcast.operators.boosted_trees import forecast_trees
from backcast.operators.fitted import fit_models, model_columns, smoothing_parameters
from backcast.operators.prepare import clean_series, prepare_panel
from backcast.operators.scoring import long_forecasts, score_models
from backcast.operators.series import with_holdout
from backcast.plans.backtest import LEADERBOARD_COLUMNS
from backcast.plans.common import baseline_models, holdout_series, load_panel
from backcast.sql import load_sql

KEY = "merchant_id"

# Reference SQL of the grid fit (see backcast.sql).
# The fold is a recursive CTE, so the shared prelude opens WITH RECURSIVE.
SMOOTHING_GRID_FIT_SQL = load_sql(__file__, "clean_series_prelude").replace(
    "WITH prep AS", "WITH RECURSIVE prep AS", 1
) + load_sql(__file__, "smoothing_grid_fit")


def design_series(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Series rows of every clean merchant with revenue ``ys`` and the
    regression's feature vectors ``X`` (month order), plus holdout columns."""
    clean = clean_series(prepare_panel(panel), horizon, tuple(DRIVERS))
    design = features.design_matrix(clean)
    cols = features.design_columns()
    rows = F.array_sort(
        F.collect_list(
            F.struct(
                F.col("t"),
                F.col("y"),
                F.array(*[F.col(c).cast("double") for c in cols]).alias("x"),
            )
        )
    )
    grouped = design.groupBy(KEY).agg(
        F.first("first_month").alias("first_month"),
        F.first("n_train").alias("n_train"),
        rows.alias("_rows"),
    )
    series = grouped.select(
        KEY,
        "first_month",
        (F.col("n_train") + F.lit(horizon)).alias("n"),
        "n_train",
        F.transform("_rows", lambda r: r["y"]).alias("ys"),
        F.transform("_rows", lambda r: r["x"]).alias("X"),
    )
    return with_holdout(series, horizon)


def _forecast_rows(fitted: DataFrame, model: str) -> DataFrame:
    long = long_forecasts(fitted, model_columns([model]), drop_absent=True)
    return long.select(KEY, F.col("step").cast("int").alias("step"), "date", "forecast")


def fitted_forecasts(spark: SparkSession, folder: str, model: str) -> DataFrame:
    """Holdout forecasts of one fitted model for every clean series it
    applies to."""
    panel = load_panel(spark, folder)
    series = design_series(panel) if model == "Linear Regression" else holdout_series(panel)
    fitted = fit_models(spark, series, [model])

    return _forecast_rows(fitted, model)


def forecast_ses(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout forecasts of fitted simple exponential smoothing (flat)."""
    return fitted_forecasts(spark, folder, "SES")


def forecast_holt(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout forecasts of fitted additive-trend smoothing (no season)."""
    return fitted_forecasts(spark, folder, "Holt")


def forecast_holt_winters(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout forecasts of fitted additive-trend, multiplicative-season
    smoothing, for series with two full seasons of positive training data."""
    return fitted_forecasts(spark, folder, "Holt-Winters")


def forecast_sarima(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout forecasts of a seasonal ARIMA (1,1,1)x(1,1,1,12)."""
    return fitted_forecasts(spark, folder, "SARIMA")


def forecast_linear_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout fitted values of each merchant's least-squares regression on
    drivers, revenue lags and month flags."""
    return fitted_forecasts(spark, folder, "Linear Regression")


def forecast_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout forecasts of every clean merchant by one boosted-tree model that
    learns from all merchants' promotions, marketing spend and macro index."""
    return forecast_trees(clean_series(prepare_panel(load_panel(spark, folder)), HORIZON, (*DRIVERS, "seasonal_index")))


def smoothing_fit_params(spark: SparkSession, folder: str) -> DataFrame:
    """Weights, initial states and squared error behind each clean merchant's
    SES, Holt and Holt-Winters forecast."""
    return smoothing_parameters(spark, holdout_series(load_panel(spark, folder)))


def smoothing_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of SES, Holt and Holt-Winters on every clean series (Holt-
    Winters only where it applies)."""
    series = holdout_series(load_panel(spark, folder))
    models = ["SES", "Holt", "Holt-Winters"]
    fitted = fit_models(spark, series, models)
    return score_models(fitted, model_columns(models), drop_absent=True).select(
        *LEADERBOARD_COLUMNS
    )


def regression_leaderboard(spark: SparkSession, panel: DataFrame) -> DataFrame:
    """Five metrics of the four baselines and the regression per clean series."""
    series = design_series(panel)
    fitted = fit_models(spark, series, ["Linear Regression"])
    models = {**baseline_models(), **model_columns(["Linear Regression"])}
    return score_models(fitted, models).select(*LEADERBOARD_COLUMNS)


def leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """All five metrics of each clean merchant for the four baselines and the
    driver regression, in one table."""
    lb = regression_leaderboard(spark, load_panel(spark, folder))
    return lb.select("Model", KEY, "model_order", *LEADERBOARD_COLUMNS[3:])


def smoothing_grid_fit(
    spark: SparkSession, folder: str, steps: int = 100
) -> DataFrame:
    """Simple exponential smoothing fitted per clean series on the grid
    ``alpha = 0, 1/steps, ..., 1``: level starts at the first value, SSE sums
    one-step errors from the second value on, the least SSE wins (ties to the
    smaller alpha) and the forecast is the last level.  Runs entirely as
    array expressions; no Python."""
    series = holdout_series(load_panel(spark, folder))
    train = F.slice("ys", 1, F.col("n_train"))

    def fold(alpha):
        start = F.struct(F.element_at(train, 1).alias("l"), F.lit(0.0).alias("sse"))
        return F.aggregate(
            F.slice(train, 2, F.col("n_train") - 1),
            start,
            lambda acc, y: F.struct(
                (alpha * y + (F.lit(1.0) - alpha) * acc["l"]).alias("l"),
                (acc["sse"] + (y - acc["l"]) * (y - acc["l"])).alias("sse"),
            ),
        )

    grid = F.transform(
        F.sequence(F.lit(0), F.lit(steps)),
        lambda i: F.struct(
            fold(i.cast("double") / F.lit(float(steps)))["sse"].alias("sse"),
            (i.cast("double") / F.lit(float(steps))).alias("alpha"),
            fold(i.cast("double") / F.lit(float(steps)))["l"].alias("forecast"),
        ),
    )
    best = F.array_min(F.filter(grid, lambda g: ~F.isnan(g["sse"])))
    return series.select(
        KEY,
        best["alpha"].alias("alpha"),
        best["sse"].alias("sse"),
        best["forecast"].alias("forecast"),
    )


