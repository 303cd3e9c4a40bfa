"""Readers of the panel feed, saved scores, saved forecast sheets and merchants.

Each reader takes the table's location, applies the declared schema (no
inference) and returns a lazy DataFrame, so later projections and filters are
pushed into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from backcast.sources.schemas import (
    PANEL_SCHEMA,
    SCORES_SCHEMA,
    SHEETS_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _read(spark: SparkSession, schema, path: str, fmt: str) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").csv(path)
    return reader.format(fmt).load(path)


def read_panel(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The merchant-month panel feed with its 14 declared columns."""
    return _read(spark, PANEL_SCHEMA, path, fmt)


def read_scores(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved leaderboards of earlier runs (one row per run, merchant and model)."""
    return _read(spark, SCORES_SCHEMA, path, fmt)


def read_sheets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Saved wide forecast sheets of single-merchant runs."""
    return _read(spark, SHEETS_SCHEMA, path, fmt)
