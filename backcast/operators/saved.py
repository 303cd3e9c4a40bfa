"""Reports over saved leaderboards of earlier runs, without refitting.

Saved scores may hold exact repeated rows, rows without a merchant, NaN on
failed fits and sentinel values (MAPE 1e10, MASE 1e8).  Exact repeats are
folded with a partial aggregate before any per-group work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.config import METRICS, check_metric
from backcast.functions.columns import clean_double
from backcast.operators.ranking import display_label, quartile_stats
from backcast.session import saved

KEY = "merchant_id"
SCORE_COLUMNS = ["run_id", "scored_at", KEY, "Model", *METRICS]


def _usable(c):
    return c.isNotNull() & ~F.isnan(c)


def normalize_scores(scores: DataFrame) -> DataFrame:
    """Every saved row, with NaN metric values as NULL."""
    return scores.select(
        "run_id", "scored_at", KEY, "Model", *[clean_double(m).alias(m) for m in METRICS]
    )


def metric_values(scores: DataFrame, metric: str) -> DataFrame:
    """``(run_id, Model, merchant_id, x)`` of distinct rows that have a
    merchant and a usable ``metric``."""
    check_metric(metric)
    return (
        scores.where(F.col(KEY).isNotNull())
        .select(*SCORE_COLUMNS)
        .distinct()
        .where(_usable(F.col(metric)))
        .select("run_id", "Model", KEY, F.col(metric).alias("x"))
    )


def leaderboard_report(scores: DataFrame, metric: str = "MAPE") -> DataFrame:
    """Per run and model: mean, quartiles, whiskers, outlier count and label."""
    stats = quartile_stats(saved(metric_values(scores, metric)), ["run_id", "Model"])
    return stats.select(
        "run_id",
        "Model",
        F.col("n").cast("long").alias("n"),
        "mean_value",
        "q1",
        "median",
        "q3",
        "whisker_low",
        "whisker_high",
        F.col("n_outliers").cast("long").alias("n_outliers"),
        display_label(F.col("mean_value"), metric).alias("label"),
    )


def error_outliers(scores: DataFrame, metric: str = "MAPE") -> DataFrame:
    """Saved scores beyond their run's and model's whiskers."""
    values = saved(metric_values(scores, metric))
    fences = quartile_stats(values, ["run_id", "Model"]).select(
        "run_id", "Model", "whisker_low", "whisker_high"
    )
    side = F.when(F.col("x") < F.col("whisker_low"), "low").when(
        F.col("x") > F.col("whisker_high"), "high"
    )
    return (
        values.join(fences, ["run_id", "Model"], "inner")
        .select("run_id", "Model", KEY, F.col("x").alias("value"), side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def approx_error_quantiles(
    scores: DataFrame, metric: str = "MAPE", accuracy: int = 10000
) -> DataFrame:
    """Exact count and approximate quartiles (observed values whose rank is
    within ``n / accuracy`` of the exact rank) per run and model.  The sketches
    are merged across tasks, so no group is held whole in memory."""
    qs = F.percentile_approx(
        F.col("x"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy
    )
    return (
        metric_values(scores, metric)
        .groupBy("run_id", "Model")
        .agg(F.count(F.lit(1)).alias("n"), qs.alias("qs"))
        .select(
            "run_id",
            "Model",
            F.col("n").cast("long").alias("n"),
            F.col("qs")[0].alias("q1"),
            F.col("qs")[1].alias("median"),
            F.col("qs")[2].alias("q3"),
        )
    )


def latest_saved_scores(scores: DataFrame) -> DataFrame:
    """Most recent saved score of each merchant and model across runs: the
    greatest ``scored_at``, then the greater ``run_id``, then the smaller MAPE
    (NULL and NaN last).  NaN values are kept as they are."""
    mape = F.col("MAPE")
    key = F.struct(
        F.col("scored_at").alias("_a"),
        F.col("run_id").alias("_b"),
        _usable(mape).alias("_c"),
        F.when(_usable(mape), -mape).alias("_d"),
        *[F.col(m).alias(f"_m_{m}") for m in METRICS],
    )
    won = (
        scores.where(F.col(KEY).isNotNull())
        .groupBy(KEY, "Model")
        .agg(F.max(key).alias("w"))
    )
    return won.select(
        F.col("w._b").alias("run_id"),
        F.col("w._a").alias("scored_at"),
        KEY,
        "Model",
        *[F.col(f"w._m_{m}").alias(m) for m in METRICS],
    )


#: Extra copies of one saved row that a single array stands for.
COPIES = 10_000


def score_issues(scores: DataFrame) -> DataFrame:
    """One row per saved row and issue it has, and one ``repeated`` row per
    extra copy of an exact repeat.

    Issues of single rows need no shuffle; only repeats are counted.
    """
    m = {k: F.col(k) for k in METRICS}
    ok = {k: _usable(v) for k, v in m.items()}
    checks = {
        "null_merchant": F.col(KEY).isNull(),
        "failed": ~(ok["MAPE"] & ok["sMAPE"] & ok["MAE"] & ok["RMSE"] & ok["MASE"]),
        "sentinel": (ok["MAPE"] & (m["MAPE"] == 1e10)) | (ok["MASE"] & (m["MASE"] == 1e8)),
        "smape_range": ok["sMAPE"] & ((m["sMAPE"] < 0) | (m["sMAPE"] > 200)),
        "rmse_below_mae": ok["RMSE"] & ok["MAE"] & (m["RMSE"] < m["MAE"]),
        "negative": (ok["MAPE"] & (m["MAPE"] < 0))
        | (ok["MAE"] & (m["MAE"] < 0))
        | (ok["RMSE"] & (m["RMSE"] < 0))
        | (ok["MASE"] & (m["MASE"] < 0)),
    }
    row = ["run_id", "scored_at", KEY, "Model"]
    found = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]))
    single = scores.select(*row, F.explode(found).alias("issue"))
    extra = scores.groupBy(*SCORE_COLUMNS).agg((F.count(F.lit(1)) - 1).alias("_extra")).where("_extra > 0")
    # In two steps, so that no array grows with the number of copies.
    starts = F.sequence(F.lit(0).cast("long"), F.col("_extra") - 1, F.lit(COPIES).cast("long"))
    parts = extra.select(*row, "_extra", F.explode(starts).alias("_start"))
    copies = F.least(F.col("_extra") - F.col("_start"), F.lit(COPIES)).cast("int")
    return single.union(parts.select(*row, F.explode(F.array_repeat(F.lit("repeated"), copies))))
