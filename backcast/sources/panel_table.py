"""A panel table kept current by upserts: one row per merchant and month, the
latest delivered version winning.

The table is plain Parquet, partitioned by month.  An upsert reads only the months
its rows fall in, merges them with the new rows and lets Spark overwrite those
partitions.  The winner of a merchant month is a maximum, so merging the same rows
again, as after a failure, gives the same table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.operators.revisions import PANEL_COLUMNS, pick_latest
from backcast.session import saved
from backcast.sources.schemas import PANEL_SCHEMA


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        spark.read.parquet(path)  # fails if there is no folder, or no file in it
    except AnalysisException:
        return None
    return spark.read.schema(PANEL_SCHEMA).parquet(path).select(*PANEL_COLUMNS)


def read_panel_table(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the panel table (empty with the panel schema if absent)."""
    stored = _stored(spark, path)
    return spark.createDataFrame([], PANEL_SCHEMA).select(*PANEL_COLUMNS) if stored is None else stored


def upsert(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Merge ``rows`` (dates already month starts) into the table at ``path``."""
    latest = pick_latest(rows.select(*PANEL_COLUMNS))
    stored = _stored(spark, path)
    if stored is not None:
        latest = saved(latest)
        months = [r["date"] for r in latest.select("date").distinct().collect()]  # one per calendar month
        # saved before it replaces the partitions it was read from
        latest = saved(pick_latest(stored.where(F.col("date").isin(months)).union(latest)))
    (
        latest.hint("rebalance", "date")  # few files a month, yet a large month in many tasks
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )


def upsert_latest(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Upsert ``rows`` into the table at ``path`` and return the whole table."""
    upsert(spark, rows, path)
    return read_panel_table(spark, path)
