"""Model selection and portfolio reports over leaderboard rows.

A leaderboard has one row per series and model with the five metrics.  It is
small next to the panel (one row per merchant and model) and normally arrives
hash-partitioned by merchant, so per-merchant selections plan no exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.config import METRICS, MODEL_ORDER, PERCENT_METRICS, check_metric
from backcast.functions.columns import tie_key
from backcast.operators.quantiles import group_statistics
from backcast.session import saved

KEY = "merchant_id"


def _usable(col: str):
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c)


def best_model(leaderboard: DataFrame, metric: str = "MAPE") -> DataFrame:
    """The model with the lowest ``metric`` for each merchant.

    NULL and NaN never win; ties (equal to 12 significant digits, see
    :func:`tie_key`) go to the lower ``model_order``, never to the label.
    ``min`` over a struct is a partial aggregate, so a merchant's candidates
    are reduced map-side.
    """
    check_metric(metric)
    pick = F.min(
        F.struct(
            tie_key(metric).alias("_v"),
            F.col("model_order").alias("_o"),
            F.col("Model"),
            *[F.col(m) for m in METRICS],
        )
    ).alias("w")
    won = leaderboard.where(_usable(metric)).groupBy(KEY).agg(pick)
    return won.select(
        F.col("w.Model").alias("Model"),
        KEY,
        F.lit(metric).alias("Best_By"),
        *[F.col(f"w.{m}").alias(m) for m in METRICS],
    )


def model_ranks(leaderboard: DataFrame, metric: str = "MAPE") -> DataFrame:
    """Rank 1..k of every model within its merchant by ``metric``; NULL and NaN
    rank last, ties (see :func:`tie_key`) by ``model_order``."""
    check_metric(metric)
    v = F.when(_usable(metric), F.col(metric))
    w = Window.partitionBy(KEY).orderBy(tie_key(v).asc_nulls_last(), F.col("model_order"))
    return leaderboard.select(
        KEY,
        "Model",
        v.alias("value"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def best_model_all_metrics(leaderboard: DataFrame) -> DataFrame:
    """For every merchant and metric, the winning model and its value."""
    long = leaderboard.select(
        KEY,
        "Model",
        "model_order",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("Best_By"), F.col(m).alias("value"))
                    for m in METRICS
                ]
            )
        ),
    ).where(_usable("value"))
    won = long.groupBy(KEY, "Best_By").agg(
        F.min(F.struct(tie_key("value").alias("k"), "model_order", "Model", "value")).alias("w")
    )
    return won.select(KEY, "Best_By", F.col("w.Model").alias("Model"), F.col("w.value").alias("value"))


def display_label(value_col, metric: str):
    """Value rounded half up to one decimal, without thousands separators,
    followed by ``%`` for MAPE and sMAPE."""
    text = F.format_string("%.1f", F.round(value_col, 1))
    if metric in PERCENT_METRICS:
        text = F.concat(text, F.lit("%"))
    return F.when(value_col.isNotNull(), text)


def model_summary(leaderboard: DataFrame, metric: str = "MAPE") -> DataFrame:
    """Unweighted mean ``metric`` per model across merchants, ranked from best
    to worst (ties by ``model_order``), with a display label."""
    check_metric(metric)
    per_model = leaderboard.groupBy("Model", "model_order").agg(
        F.avg(F.when(_usable(metric), F.col(metric))).alias("mean_value")
    )
    # One row per model: a global window over a handful of rows.
    w = Window.orderBy(F.col("mean_value").asc_nulls_last(), F.col("model_order"))
    return per_model.select(
        "Model",
        "mean_value",
        F.row_number().over(w).cast("int").alias("rank"),
        display_label(F.col("mean_value"), metric).alias("label"),
    )


def baseline_improvement(summary: DataFrame, baseline: str = "Seasonal Naive") -> DataFrame:
    """Relative error reduction ``100 * (base - mean) / base`` of every model
    against ``baseline``; NULL when the baseline mean is 0 or NULL."""
    base = F.max(F.when(F.col("Model") == baseline, F.col("mean_value"))).over(
        Window.partitionBy()
    )
    pct = F.when(
        base.isNotNull() & (base != 0),
        F.lit(100.0) * (base - F.col("mean_value")) / base,
    )
    return summary.select(
        "Model",
        "mean_value",
        F.when(F.col("Model") == baseline, F.lit(0.0)).otherwise(pct).alias("improvement_pct"),
    )


def model_win_counts(
    spark: SparkSession,
    leaderboard: DataFrame,
    models: list[str],
    metric: str = "MAPE",
) -> DataFrame:
    """Merchants won by each of ``models`` under ``metric`` (winless models
    with 0) and their share of all merchants that have a winner."""
    wins = best_model(leaderboard, metric).groupBy("Model").agg(
        F.count(F.lit(1)).alias("wins")
    )
    names = spark.createDataFrame(
        [(m, MODEL_ORDER.get(m, 0)) for m in models], "Model string, model_order int"
    )
    total = F.sum("wins").over(Window.partitionBy())
    return (
        names.join(wins, "Model", "left")
        .select("Model", "model_order", F.coalesce("wins", F.lit(0)).cast("long").alias("wins"))
        .select(
            "Model",
            "wins",
            F.when(total > 0, F.col("wins") / total).alias("share"),
        )
    )


def quartile_stats(values: DataFrame, keys: list[str], x: str = "x") -> DataFrame:
    """Per group: ``n``, ``mean_value``, linearly interpolated ``q1``,
    ``median``, ``q3`` and box-plot whiskers (furthest values within 1.5 IQR
    of the box, never inside it) and ``n_outliers``, the values beyond them.

    Quartiles are exact, and no group is gathered in one task; whiskers are a
    partial aggregate after joining the per-group box back to the values.
    ``values`` is read several times, so callers save it first.
    """
    box = group_statistics(values, keys, x, (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    low, high = F.col(x) < F.col("q1") - reach, F.col(x) > F.col("q3") + reach
    stats = ["n", "mean_value", "q1", "median", "q3"]
    return (
        values.select(*keys, x)
        .join(box, keys)
        .groupBy(*keys)
        .agg(
            *[F.first(c).alias(c) for c in stats],
            F.min(F.when(~low, F.col(x))).alias("_low"),
            F.max(F.when(~high, F.col(x))).alias("_high"),
            F.count(F.when(low | high, 1)).alias("n_outliers"),
        )
        .select(
            *keys,
            *stats,
            F.least("_low", "q1").alias("whisker_low"),
            F.greatest("_high", "q3").alias("whisker_high"),
            "n_outliers",
        )
    )


def error_distribution(leaderboard: DataFrame, metric: str = "MAPE") -> DataFrame:
    """Box statistics of ``metric`` across merchants, per model."""
    check_metric(metric)
    values = leaderboard.where(_usable(metric)).select("Model", KEY, F.col(metric).alias("x"))
    return quartile_stats(saved(values), ["Model"]).select(
        "Model", "n", "mean_value", "q1", "median", "q3", "whisker_low", "whisker_high"
    )


def model_report(
    leaderboard: DataFrame, metric: str = "MAPE", baseline: str = "Seasonal Naive"
) -> DataFrame:
    """One row per model that has scores: box statistics of ``metric`` across
    merchants, the gain of its mean over that of ``baseline`` in percent (NULL
    if that is 0), its rank by the mean (ties by ``model_order``) and a label."""
    check_metric(metric)
    values = leaderboard.where(_usable(metric)).select(
        "Model", "model_order", KEY, F.col(metric).alias("x")
    )
    stats = quartile_stats(saved(values), ["Model", "model_order"])
    # One row per model: global windows over a handful of rows.
    mean = F.col("mean_value")
    base = F.max(F.when(F.col("Model") == baseline, mean)).over(Window.partitionBy())
    by_mean = Window.orderBy(tie_key("mean_value"), "model_order")
    return stats.select(
        "Model", "n", "mean_value", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers",
        F.when(base != 0, 100.0 * (base - mean) / base).alias("improvement_pct"),
        F.row_number().over(by_mean).alias("rank"),
        display_label(mean, metric).alias("label"),
    )


def merchant_vertical(prepared: DataFrame) -> DataFrame:
    """Each merchant's most frequent vertical (trimmed, lower-cased), ties to
    the alphabetically first; NULL values are ignored.  Counting happens per
    (merchant, vertical) first, so a hot merchant is reduced map-side."""
    v = F.lower(F.trim(F.col("vertical")))
    counts = (
        prepared.select(KEY, v.alias("vertical"))
        .where(F.col("vertical").isNotNull())
        .groupBy(KEY, "vertical")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return counts.groupBy(KEY).agg(
        F.min(F.struct((-F.col("c")).alias("nc"), F.col("vertical"))).alias("w")
    ).select(KEY, F.col("w.vertical").alias("vertical"))


def leaderboard_by_segment(leaderboard: DataFrame, verticals: DataFrame) -> DataFrame:
    """Merchants, mean MAPE and mean MASE per vertical and model."""
    return (
        leaderboard.join(verticals, KEY, "left")
        .groupBy("vertical", "Model")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg(F.when(_usable("MAPE"), F.col("MAPE"))).alias("mean_MAPE"),
            F.avg(F.when(_usable("MASE"), F.col("MASE"))).alias("mean_MASE"),
        )
    )
