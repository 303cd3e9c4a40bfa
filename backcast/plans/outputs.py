"""Jobs that save baseline results and read them back, the overlay table
behind a forecast chart, the backtest on the revised panel and the batched,
resumable backtest."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from backcast.config import BASELINE_MODELS, HORIZON, METRICS, MODEL_ORDER
from backcast.functions.columns import tie_key
from backcast.operators import ranking
from backcast.operators.revisions import latest_versions
from backcast.operators.scoring import _clean_array
from backcast.plans.backtest import baseline_leaderboard, baseline_long
from backcast.plans.backtest import BASELINE_BACKTEST_SQL
from backcast.plans.panel import MERGE_PANEL_REVISIONS_SQL
from backcast.plans.common import baseline_models, holdout_series, load_panel
from backcast.session import folder_tag, output_path
from backcast.sources.schemas import BEST_MODEL_SCHEMA, LEADERBOARD_SCHEMA
from backcast.sources.sinks import read_by_key, read_table, write_by_key, write_table
from backcast.sql import load_sql

KEY = "merchant_id"

# Reference SQL: the revised-panel backtest is the baseline backtest over the
# latest version of each merchant month.
BACKTEST_REVISED_PANEL_SQL = (
    f"WITH merchant_months AS ({MERGE_PANEL_REVISIONS_SQL}) "
    f"SELECT * FROM ({BASELINE_BACKTEST_SQL})"
)
FORECAST_OVERLAY_SQL = load_sql(__file__, "clean_series_prelude") + load_sql(
    __file__, "forecast_overlay"
)
SERIES_METRICS_SCHEMA = StructType(
    [f for f in LEADERBOARD_SCHEMA.fields if f.name != "model_order"]
)


def _target(spark: SparkSession, name: str, folder: str, target: str | None) -> str:
    return target or output_path(spark, f"{name}-{folder_tag(folder)}")


def sink_leaderboard(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the baseline leaderboard to a table (replacing earlier output;
    an empty result still leaves the table with its schema) and read it back."""
    path = _target(spark, "leaderboard", folder, target)
    write_table(baseline_leaderboard(load_panel(spark, folder)), path, LEADERBOARD_SCHEMA)
    return read_table(spark, path, LEADERBOARD_SCHEMA)


def sink_best_models(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the best baseline per merchant by MAPE to a table and read it back."""
    lb = baseline_leaderboard(load_panel(spark, folder))
    path = _target(spark, "best_models", folder, target)
    write_table(ranking.best_model(lb, "MAPE"), path, BEST_MODEL_SCHEMA)
    return read_table(spark, path, BEST_MODEL_SCHEMA)


def sink_series_metrics(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each merchant's baseline metrics into its own folder (rewriting
    a merchant replaces only its folder) and read all of them back."""
    lb = baseline_leaderboard(load_panel(spark, folder))
    path = _target(spark, "series_metrics", folder, target)
    write_by_key(lb, path, KEY, SERIES_METRICS_SCHEMA)
    return read_by_key(spark, path, KEY, SERIES_METRICS_SCHEMA)


def wide_forecasts(panel: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per clean merchant and holdout month: ``date``,
    ``merchant_id``, ``Actual`` and one column per baseline model; a model
    with no forecast for any series is left out.  The pivot groups on the
    merchant, so it reuses the series' partitioning."""
    long = baseline_long(panel, horizon).where(F.col("forecast").isNotNull())
    present = list(BASELINE_MODELS)
    wide = (
        long.groupBy("date", KEY, F.col("actual").alias("Actual"))
        .pivot("Model", present)
        .agg(F.first("forecast"))
    )
    keep = [m for m in present if m in wide.columns]
    return wide.select("date", KEY, "Actual", *keep)


def forecast_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Holdout actuals and baseline forecasts of every clean merchant, one
    column per model."""
    return wide_forecasts(load_panel(spark, folder))


def sink_series_forecast(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write each clean merchant's wide forecast table into its own folder
    (rewriting a merchant replaces only its folder) and read all back."""
    wide = wide_forecasts(load_panel(spark, folder))
    path = _target(spark, "series_forecast", folder, target)
    write_by_key(wide, path, KEY, wide.schema)
    return read_by_key(spark, path, KEY, wide.schema).select(*wide.columns)


def _best_label(models: dict) -> F.Column:
    """Label of the best baseline by MAPE computed on the series row."""
    from backcast.operators.scoring import metric_struct

    cands = F.array(
        *[
            F.struct(
                tie_key(
                    metric_struct(F.col("actuals"), _clean_array(arr), F.col("scale"))["MAPE"]
                ).alias("v"),
                F.lit(MODEL_ORDER[m]).alias("o"),
                F.lit(m).alias("Model"),
            )
            for m, arr in models.items()
        ]
    )
    usable = F.filter(cands, lambda c: c["v"].isNotNull() & ~F.isnan(c["v"]))
    return F.array_min(usable)["Model"]


def _forecast_points(model: str, arr, steps):
    return F.transform(
        steps,
        lambda k: F.struct(
            F.element_at("dates", k).alias("date"),
            F.lit(model).alias("series"),
            F.try_element_at(_clean_array(arr), k).alias("value"),
            F.lit(True).alias("is_holdout"),
        ),
    )


def overlay(series: DataFrame, models: dict) -> DataFrame:
    """Training history, holdout actuals and the forecasts of ``models`` (arrays
    by label) of each series row on one time axis, with the rows of the model
    with the lowest MAPE marked."""
    s = series.withColumn("_best", _best_label(models))
    train = F.transform(
        F.sequence(F.lit(1), F.col("n_train")),
        lambda t: F.struct(
            F.add_months("first_month", t - 1).alias("date"),
            F.lit("Train").alias("series"),
            F.element_at("ys", t).alias("value"),
            F.lit(False).alias("is_holdout"),
        ),
    )
    steps = F.sequence(F.lit(1), F.lit(HORIZON))
    actual = F.transform(
        steps,
        lambda k: F.struct(
            F.element_at("dates", k).alias("date"),
            F.lit("Actual").alias("series"),
            F.element_at("actuals", k).alias("value"),
            F.lit(True).alias("is_holdout"),
        ),
    )
    fcs = [_forecast_points(m, arr, steps) for m, arr in models.items()]
    rows = s.select(KEY, "_best", F.inline(F.concat(train, actual, *fcs)))
    return rows.select(
        KEY,
        "date",
        "series",
        "value",
        "is_holdout",
        F.coalesce(F.col("series") == F.col("_best"), F.lit(False)).alias("is_best"),
    )


def forecast_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Chart table of each clean merchant with every baseline forecast."""
    return overlay(holdout_series(load_panel(spark, folder)), baseline_models())


def backtest_revised_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Baseline backtest on the latest delivered version of each merchant
    month, so merchants whose months were only re-sent are scored."""
    return baseline_leaderboard(latest_versions(load_panel(spark, folder)))


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException:
        return False


def merchant_versions(panel: DataFrame) -> DataFrame:
    """Every merchant with a ``version`` that changes with any of its feed rows
    and not with their order."""
    code = F.xxhash64(*panel.columns).cast("decimal(38,0)")
    version = F.concat_ws("-", F.count(F.lit(1)).cast("string"), F.sum(code).cast("string"))
    return panel.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(version.alias("version"))


def run_batched(
    spark: SparkSession,
    panel: DataFrame,
    target: str,
    batches: int = 4,
    horizon: int = HORIZON,
) -> DataFrame:
    """Baseline backtest committed in ``batches`` merchant batches.

    Merchants that are not yet finished with their present figures fall into
    batches by a hash of their id, and their months and revenue are stored by batch once.
    A batch writes its leaderboard rows to a folder of its own and then records
    its merchants with that folder.  Only recorded folders are read, so a batch
    is visible once complete.  A restart skips recorded merchants, and one that
    is new or has changed figures is scored again.
    """
    finished = os.path.join(target, "finished")
    recorded = f"{KEY} string, version string, run string"
    versions = merchant_versions(panel)
    pending = versions
    if _exists(spark, finished):
        done = spark.read.schema(recorded).parquet(finished)
        pending = versions.join(done, [KEY, "version"], "left_anti")
    run = uuid.uuid4().hex
    source = os.path.join(target, "pending", run)
    batch = F.pmod(F.xxhash64(F.col(KEY)), F.lit(batches)).cast("int").alias("batch")
    figures = panel.select("date", KEY, "revenue")  # all that the baselines use
    stored = figures.join(pending, KEY).select(*figures.columns, "version", batch)
    stored.write.partitionBy("batch").parquet(source)
    rows = spark.read.schema(stored.schema).parquet(source)
    for b in range(batches):
        part = rows.where(F.col("batch") == b)
        if part.isEmpty():
            continue
        results = os.path.join(target, "results", f"{run}-{b}")
        board = baseline_leaderboard(part.select(*figures.columns), horizon)
        write_table(board, results, LEADERBOARD_SCHEMA)
        marks = part.select(KEY, "version", F.lit(results).alias("run")).distinct()
        marks.write.mode("append").parquet(finished)
    if not _exists(spark, finished):
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)
    marks = spark.read.schema(recorded).parquet(finished).join(versions, [KEY, "version"], "left_semi")
    folders = [r["run"] for r in marks.select("run").distinct().collect()]  # one for each batch written
    if not folders:
        return spark.createDataFrame([], LEADERBOARD_SCHEMA)
    boards = spark.read.schema(LEADERBOARD_SCHEMA).parquet(*folders)
    written = boards.withColumn("_run", F.regexp_extract("_metadata.file_path", "([^/]+)/[^/]+$", 1))
    marks = marks.select(KEY, F.regexp_extract("run", "([^/]+)$", 1).alias("_run"))
    return written.join(marks, [KEY, "_run"], "left_semi").select(KEY, "Model", "model_order", *METRICS)


def batched_backtest(spark: SparkSession, folder: str, batches: int = 4) -> DataFrame:
    """Baseline backtest run in merchant batches committed one by one and
    resumable after a stop; the result equals the one-shot backtest."""
    target = output_path(spark, f"batched-{folder_tag(folder)}-{batches}")
    return run_batched(spark, load_panel(spark, folder), target, batches)


