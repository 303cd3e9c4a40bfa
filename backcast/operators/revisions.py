"""Reduce a feed of re-sent monthly figures to the latest version of each
merchant month (an upsert by load time).

The winner of a (merchant, month) is a ``max`` over a struct whose leading
fields are the ordering keys, so the reduction is a partial aggregate: even a
merchant that re-sends its whole history many times is folded map-side
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.functions.columns import clean_double, month_start

KEY = "merchant_id"
PANEL_COLUMNS = [
    "date",
    "merchant_id",
    "region",
    "vertical",
    "revenue",
    "orders",
    "avg_order_value",
    "marketing_spend",
    "promo_month",
    "seasonal_index",
    "macro_index",
    "mktg_rev_ratio",
    "cac_per_order",
    "loaded_at",
]
_REST = [c for c in PANEL_COLUMNS if c not in ("date", "merchant_id", "loaded_at", "revenue")]


def version_key():
    """Ordering struct of a row version: later ``loaded_at`` wins, then the
    greater revenue (NULL loses), then the remaining columns so that the
    winner never depends on row order."""
    return F.struct(
        F.col("loaded_at").alias("_k1"),
        F.col("revenue").alias("_k2"),
        *[F.col(c).alias(f"_r_{c}") for c in _REST],
    )


def pick_latest(rows: DataFrame) -> DataFrame:
    """Reduce rows whose ``date`` is already a month start to the winning
    version per (merchant, month), in panel column order."""
    won = rows.groupBy(KEY, "date").agg(F.max(version_key()).alias("w"))
    return won.select(
        "date",
        KEY,
        F.col("w._r_region").alias("region"),
        F.col("w._r_vertical").alias("vertical"),
        F.col("w._k2").alias("revenue"),
        *[F.col(f"w._r_{c}").alias(c) for c in _REST if c not in ("region", "vertical")],
        F.col("w._k1").alias("loaded_at"),
    )


def latest_versions(panel: DataFrame) -> DataFrame:
    """One row per non-null merchant and month: the latest delivered version,
    with ``date`` floored to the month and NaN revenue as NULL."""
    rows = (
        panel.where(F.col(KEY).isNotNull())
        .withColumn("date", month_start("date"))
        .withColumn("revenue", clean_double("revenue"))
    )
    return pick_latest(rows)
