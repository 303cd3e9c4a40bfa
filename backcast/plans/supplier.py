"""A merchant-month panel built from shared order lines, a supplier standing
in for a merchant, and the baseline backtest on it.

Money is summed as exact two-place decimals, then turned into doubles, so
the totals do not depend on the order rows are added in.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.operators.prepare import clean_series
from backcast.operators.series import series_rows, with_holdout
from backcast.operators.scoring import score_models
from backcast.plans.common import baseline_models
from backcast.sources.tables import table_path
from backcast.sql import load_sql

KEY = "merchant_id"
FIRST_DAY = "1996-01-01"
END_DAY = "2001-01-01"

# Reference SQL of the supplier panel (see backcast.sql).
SUPPLIER_MONTH_PANEL_SQL = load_sql(__file__, "supplier_month_panel")


def supplier_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue, spend, orders and promotion flag per supplier for
    1996-2000, with economy-wide seasonal and macro indices, region, and a
    stand-in vertical."""
    li = spark.read.parquet(table_path(folder, "lineitem"))
    sup = spark.read.parquet(table_path(folder, "supplier")).select("s_suppkey", "s_nationkey")
    nat = spark.read.parquet(table_path(folder, "nation")).select("n_nationkey", "n_regionkey")
    reg = spark.read.parquet(table_path(folder, "region")).select("r_regionkey", "r_name")
    ship = F.col("l_shipdate")
    lines = li.where(
        (ship >= F.lit(FIRST_DAY).cast(li.schema["l_shipdate"].dataType))
        & (ship < F.lit(END_DAY).cast(li.schema["l_shipdate"].dataType))
    ).select(
        "l_suppkey",
        "l_orderkey",
        F.trunc(F.to_date(ship), "month").alias("date"),
        F.col("l_extendedprice").cast("decimal(12,2)").alias("price"),
        F.col("l_discount").cast("decimal(3,2)").alias("disc"),
    )
    monthly = lines.groupBy("l_suppkey", "date").agg(
        F.sum(F.col("price") * (F.lit(1) - F.col("disc"))).alias("rev"),
        F.sum(F.col("price") * F.col("disc")).alias("spend"),
        F.countDistinct("l_orderkey").alias("n_orders"),
        F.when(F.sum("disc") > F.lit(Decimal("0.055")) * F.count(F.lit(1)), 1)
        .otherwise(0)
        .alias("promo"),
    )
    # One row per month: a global window over a few dozen rows.
    totals = monthly.groupBy("date").agg(F.sum("rev").alias("total"))
    grand = F.sum("total").over(Window.partitionBy()).cast("double")
    indices = totals.select(
        "date",
        (
            F.lit(12.0)
            * F.sum("total").over(Window.partitionBy(F.month("date"))).cast("double")
            / grand
        ).alias("seasonal_index"),
        (F.lit(60.0) * F.col("total").cast("double") / grand).alias("macro_index"),
    )
    region = (
        sup.join(nat, sup.s_nationkey == nat.n_nationkey, "inner")
        .join(reg, nat.n_regionkey == reg.r_regionkey, "inner")
        .select("s_suppkey", F.col("r_name").alias("region"))
    )
    rev = F.col("rev").cast("double")
    spend = F.col("spend").cast("double")
    return (
        monthly.join(indices, "date", "inner")
        .join(region, monthly.l_suppkey == region.s_suppkey, "inner")
        .select(
            "date",
            F.format_string("M%03d", F.col("l_suppkey")).alias(KEY),
            "region",
            F.format_string("V%d", F.pmod(F.col("l_suppkey"), F.lit(5))).alias("vertical"),
            rev.alias("revenue"),
            F.col("n_orders").cast("long").alias("orders"),
            (rev / F.col("n_orders")).alias("avg_order_value"),
            spend.alias("marketing_spend"),
            F.col("promo").cast("int").alias("promo_month"),
            "seasonal_index",
            "macro_index",
            (spend / rev).alias("mktg_rev_ratio"),
            (spend / F.col("n_orders")).alias("cac_per_order"),
        )
    )


def supplier_baseline_backtest(spark: SparkSession, folder: str, months: int = 60) -> DataFrame:
    """Mean MAPE of each baseline over supplier series that cover all
    ``months`` months (the last 12 held out), with the series count and a
    rank (1 = lowest mean)."""
    panel = supplier_month_panel(spark, folder)
    clean = clean_series(panel).where(F.col("n") == months)
    series = with_holdout(series_rows(clean), 12)
    lb = score_models(series, baseline_models())
    per = lb.groupBy("Model", "model_order").agg(
        F.avg("MAPE").alias("mean_MAPE"), F.count(F.lit(1)).alias("n_series")
    )
    w = Window.orderBy(F.col("mean_MAPE").asc_nulls_last(), "model_order")
    return per.select(
        "Model",
        "mean_MAPE",
        F.col("n_series").cast("long").alias("n_series"),
        F.row_number().over(w).cast("int").alias("rank"),
    )
