"""Streaming jobs over the panel feed, run to completion on what is
available.  Default tables and checkpoints live under the session's output
folder, one set per input folder, so a rerun resumes from its checkpoint."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from backcast.session import folder_tag, output_path
from backcast.sources.tables import table_path
from backcast.streaming.ingest import ingest_panel
from backcast.streaming.upsert import upsert_panel


def _feed(folder: str) -> str:
    """The feed table of ``folder`` as a pattern that matches it alone; a stream
    accepts a single file only by pattern, and a folder of part files as well."""
    return table_path(folder, "merchant_months")[:-1] + "[t]"


def stream_panel_ingest(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Stream the feed into a typed panel table, quarantining unusable rows."""
    base = root or output_path(spark, "stream-ingest-" + folder_tag(folder))
    return ingest_panel(
        spark,
        _feed(folder),
        os.path.join(base, "panel"),
        os.path.join(base, "quarantine"),
        os.path.join(base, "_checkpoints"),
    )


def stream_panel_upsert(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Keep a panel table current from the streamed feed, latest version
    winning."""
    base = root or output_path(spark, "stream-upsert-" + folder_tag(folder))
    return upsert_panel(
        spark,
        _feed(folder),
        os.path.join(base, "panel"),
        os.path.join(base, "_checkpoint"),
    )
