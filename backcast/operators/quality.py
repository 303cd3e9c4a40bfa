"""Data-quality profiles of the raw panel feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.functions.columns import month_start, months_apart

KEY = "merchant_id"


def panel_quality_report(panel: DataFrame, late_days: int = 60) -> DataFrame:
    """Counts of data problems per non-null merchant.

    Rows are first reduced to distinct rows with their multiplicity, then to
    months, then to merchants; each step is a partial aggregate, so copies of
    a hot merchant's history are folded before any exchange.
    """
    cols = panel.columns
    rows = panel.where(F.col(KEY).isNotNull())
    distinct = rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    rev = F.col("revenue")
    month = month_start("date")
    month_end = F.add_months(month, 1).cast("timestamp")
    late_after = month_end + F.make_interval(days=F.lit(late_days))
    flagged = distinct.select(
        KEY,
        month.alias("month"),
        F.col("_c"),
        F.when(rev.isNull() | F.isnan(rev), F.col("_c")).otherwise(0).alias("_null"),
        F.when(rev <= 0, F.col("_c")).otherwise(0).alias("_nonpos"),
        F.when(F.dayofmonth("date") != 1, F.col("_c")).otherwise(0).alias("_off"),
        F.when(F.col("loaded_at") > late_after, F.col("_c")).otherwise(0).alias("_late"),
    )
    months = flagged.groupBy(KEY, "month").agg(
        F.count(F.lit(1)).alias("_versions"),
        F.sum("_c").alias("_c"),
        F.sum("_null").alias("_null"),
        F.sum("_nonpos").alias("_nonpos"),
        F.sum("_off").alias("_off"),
        F.sum("_late").alias("_late"),
    )
    per = months.groupBy(KEY).agg(
        F.sum("_c").alias("n_rows"),
        F.sum("_versions").alias("_versions"),
        F.sum(F.when(F.col("_versions") >= 2, 1).otherwise(0)).alias("n_repeated_months"),
        F.count(F.lit(1)).alias("_present"),
        F.min("month").alias("_first"),
        F.max("month").alias("_last"),
        F.sum("_null").alias("n_null_revenue"),
        F.sum("_nonpos").alias("n_nonpositive"),
        F.sum("_off").alias("n_offday"),
        F.sum("_late").alias("n_late"),
    )
    span = months_apart("_last", "_first") + 1
    return per.select(
        KEY,
        F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("_versions")).cast("long").alias("n_exact_repeats"),
        F.col("n_repeated_months").cast("long").alias("n_repeated_months"),
        (span - F.col("_present")).cast("long").alias("n_missing_months"),
        F.col("n_null_revenue").cast("long").alias("n_null_revenue"),
        F.col("n_nonpositive").cast("long").alias("n_nonpositive"),
        F.col("n_offday").cast("long").alias("n_offday"),
        F.col("n_late").cast("long").alias("n_late"),
    )


def approx_merchant_counts(panel: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct merchants per region (trimmed, lower-cased; NULL its
    own group) and month, from HyperLogLog++ sketches merged across tasks."""
    return (
        panel.where(F.col(KEY).isNotNull())
        .select(
            F.lower(F.trim(F.col("region"))).alias("region"),
            month_start("date").alias("month"),
            KEY,
        )
        .groupBy("region", "month")
        .agg(F.approx_count_distinct(KEY, rsd).cast("long").alias("merchants"))
    )
