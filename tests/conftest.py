"""Shared fixtures: one local SparkSession and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (e.g. ``sf0.01``) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("backcast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    """A fresh folder for tables a test writes."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


PANEL_COLUMNS = (
    "date date, merchant_id string, region string, vertical string, revenue double, "
    "orders bigint, avg_order_value double, marketing_spend double, promo_month int, "
    "seasonal_index double, macro_index double, mktg_rev_ratio double, "
    "cac_per_order double, loaded_at timestamp"
)


def month(i: int, day: int = 1):
    """Date of month ``i`` (0 = January 2020), on ``day``."""
    import datetime

    y, m = divmod(i, 12)
    return datetime.date(2020 + y, m + 1, day)


def panel_rows(merchant, values, start=0, day=1, drivers=None):
    """Feed rows of one merchant: ``values[i]`` is revenue of month
    ``start + i`` (``None`` skips the month).  Loaded the day after."""
    import datetime

    rows = []
    for i, v in enumerate(values):
        if v is ...:
            continue
        d = month(start + i, day)
        spend, promo, macro = drivers(i) if drivers else (100.0, 0, 1.0)
        loaded = datetime.datetime.combine(month(start + i + 1), datetime.time(12))
        rows.append((d, merchant, "EMEA", "Retail", v, 10, None, spend, promo, 1.0, macro,
                     None, None, loaded))
    return rows


def make_panel(spark, rows):
    return spark.createDataFrame(rows, PANEL_COLUMNS)
