"""Keep a panel table current from the streamed feed: the latest version of
each merchant month wins.

Each micro-batch is merged into the panel table.  The winner of a merchant month
is a maximum, so a batch replayed after a failure, or an older version arriving
late, never changes the outcome.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.functions.columns import clean_double, month_start
from backcast.sources.panel_table import read_panel_table, upsert
from backcast.streaming.ingest import feed_stream


def _prepare(batch: DataFrame) -> DataFrame:
    return (
        batch.where(F.col("merchant_id").isNotNull())
        .withColumn("date", month_start("date"))
        .withColumn("revenue", clean_double("revenue"))
    )


def start_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
):
    """Start the streaming upsert query."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, _prepare(batch), table)

    w = (
        feed_stream(spark, source, max_files)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
    )
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


def upsert_panel(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files: int | None = None,
) -> DataFrame:
    """Merge everything available at ``source`` and return the panel table."""
    start_upsert(spark, source, table, checkpoint, max_files).awaitTermination()
    return read_panel_table(spark, table)
