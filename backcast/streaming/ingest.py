"""Stream the panel feed into a typed table, quarantining unusable rows.

Two file-sink queries read the same source: usable rows are appended to the
panel table and unusable rows to a quarantine table.  Each has its own
checkpoint, and the file sink's commit log makes every micro-batch visible
exactly once, so stopping and restarting at any point neither loses nor
duplicates a row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import DateType, StructField, StructType

from backcast.plans.panel import scan_rows
from backcast.sources.schemas import PANEL_SCHEMA

INGEST_COLUMNS = [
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
    "month",
    "loaded_at",
]


INGEST_SCHEMA = StructType(
    [f for f in PANEL_SCHEMA.fields if f.name != "loaded_at"]
    + [StructField("month", DateType()), PANEL_SCHEMA["loaded_at"]]
)


def feed_stream(
    spark: SparkSession,
    source: str,
    max_files: int | None = None,
) -> DataFrame:
    """The Parquet feed files at ``source`` (a folder or a path pattern) as a
    stream with the declared panel schema.
    New files are picked up as they land; ``max_files`` bounds a batch."""
    reader = spark.readStream.schema(PANEL_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(source)


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the two sink queries; returns ``(panel_query, quarantine_query)``."""
    rows = scan_rows(feed_stream(spark, source, max_files))
    good = rows.where(F.col("valid")).select(*INGEST_COLUMNS)
    bad = rows.where(~F.col("valid"))

    def sink(df: DataFrame, path: str, name: str):
        w = (
            df.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", os.path.join(checkpoint, name))
            .outputMode("append")
        )
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return sink(good, table, "panel"), sink(bad, quarantine, "quarantine")


def ingest_panel(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Ingest everything available at ``source`` and return the panel table."""
    queries = start_ingest(
        spark, source, table, quarantine, checkpoint, max_files
    )
    for q in queries:
        q.awaitTermination()
    return spark.read.schema(INGEST_SCHEMA).parquet(table).select(*INGEST_COLUMNS)
