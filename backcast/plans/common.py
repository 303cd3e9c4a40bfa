"""Shared building blocks of the jobs: loading, clean series, baseline series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.config import HORIZON
from backcast.operators.baselines import baseline_arrays
from backcast.operators.prepare import clean_series, prepare_panel
from backcast.operators.series import series_rows, with_holdout
from backcast.sources.tables import read_panel, read_scores, read_sheets, table_path


def load_panel(spark: SparkSession, folder: str) -> DataFrame:
    return read_panel(spark, table_path(folder, "merchant_months"))


def load_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_scores(spark, table_path(folder, "backtest_scores"))


def load_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_sheets(spark, table_path(folder, "forecast_sheets"))


def holdout_series(
    panel: DataFrame, horizon: int = HORIZON, carry: tuple[str, ...] = ()
) -> DataFrame:
    """One row per clean series with its values, holdout actuals, holdout
    dates and MASE scale."""
    clean = clean_series(prepare_panel(panel), horizon, carry)
    return with_holdout(series_rows(clean, carry), horizon)


def baseline_models(horizon: int = HORIZON) -> dict:
    """Forecast-array columns of the four baselines over a series row."""
    return baseline_arrays(F.col("ys"), F.col("n_train"), horizon)
