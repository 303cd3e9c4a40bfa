"""Reading corpus tables, and rows that survive a lost executor."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from backcast.session import checkpoint_dir, ship_package
from backcast.sources.tables import table_path

#: Characters of text that a Python stage works on at a time.
CHUNK_CHARS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` stored as ``<folder>/<name>.parquet``."""
    ship_package(spark)
    return spark.read.parquet(table_path(folder, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def release_memory() -> None:
    """Hand memory that Python has freed back to the machine.

    Python workers outlive a stage, and an executor's limit counts all they hold.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def text_chunks(
    frames: Iterator[pd.DataFrame], text: str = "text", chars: int = CHUNK_CHARS
) -> Iterator[pd.DataFrame]:
    """Cut Arrow batches into frames of about ``chars`` characters of text.

    A single longer text stays whole.  NULL texts become empty strings.
    """
    for frame in frames:
        frame[text] = frame[text].fillna("")
        ends = frame[text].str.len().cumsum().to_numpy()
        start = 0
        while start < len(frame):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int((ends <= done + chars).sum()))
            yield frame.iloc[start:stop].reset_index(drop=True)
            start = stop
        del frame, ends
        release_memory()
