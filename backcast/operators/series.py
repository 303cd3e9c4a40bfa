"""One row per clean series holding its months as arrays.

Series are short (one value per month), so holding one merchant's months in
an array is bounded by its calendar span, never by how often rows were sent.
Forecasts and metrics then become array expressions on that row: no join
between forecasts and actuals, and no further shuffle after the group-by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backcast.config import SEASON
from backcast.functions.metrics import mase_scale_expr

KEY = "merchant_id"


def _sorted_values(col: str) -> Column:
    return F.transform(
        F.array_sort(F.collect_list(F.struct(F.col("t"), F.col(col).alias("v")))),
        lambda x: x["v"],
    )


def series_rows(clean: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Collapse clean months into ``(merchant_id, first_month, n, T, ys, ...)``.

    ``ys`` is revenue in month order; each ``carry`` column becomes an array in
    the same order.  Grouping on the merchant reuses the partitioning of the
    clean months, so no new exchange is planned.
    """
    aggs = [
        F.first("first_month").alias("first_month"),
        F.first("n").alias("n"),
        F.first("n_train").alias("n_train"),
        _sorted_values("revenue").alias("ys"),
    ] + [_sorted_values(c).alias(c) for c in carry]
    return clean.groupBy(KEY).agg(*aggs)


def seasonal_diff_mean(ys: Column, n_train: Column, season: int = SEASON) -> Column:
    """Mean of ``|y[t] - y[t - season]|`` over training ``t = season+1..T``;
    NULL when ``T <= season``."""
    idx = F.sequence(F.lit(season + 1), n_train)
    total = F.aggregate(
        F.transform(
            idx,
            lambda t: F.abs(F.element_at(ys, t) - F.element_at(ys, t - season)),
        ),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )
    return F.when(n_train > season, total / (n_train - season).cast("double"))


def with_holdout(series: DataFrame, horizon: int, season: int = SEASON) -> DataFrame:
    """Add holdout ``actuals``, holdout ``dates`` and the MASE ``d``/``scale``."""
    steps = F.sequence(F.lit(1), F.lit(horizon))
    return (
        series.withColumn(
            "actuals", F.transform(steps, lambda k: F.element_at("ys", F.col("n_train") + k))
        )
        .withColumn(
            "dates",
            F.transform(steps, lambda k: F.add_months("first_month", F.col("n_train") + k - 1)),
        )
        .withColumn("d", seasonal_diff_mean(F.col("ys"), F.col("n_train"), season))
        .withColumn("scale", mase_scale_expr(F.col("d")))
    )
