"""Panel jobs: reading and normalising the feed, calendars, features,
series status, revisions and data-quality reports."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from backcast.config import DRIVERS, HORIZON
from backcast.functions.columns import clean_double, month_start
from backcast.operators import features, prepare, quality, revisions
from backcast.plans.common import load_panel
from backcast.session import folder_tag, output_path
from backcast.sources.panel_table import upsert_latest
from backcast.sources.sinks import write_table
from backcast.sources.schemas import PANEL_SCHEMA
from backcast.sql import load_sql

KEY = "merchant_id"
DEFAULT_MERCHANT = "M00012345"

# Reference SQL of panel jobs (see backcast.sql).
DISTINCT_SERIES_SQL = load_sql(__file__, "distinct_series")
PANEL_QUALITY_REPORT_SQL = load_sql(__file__, "panel_quality_report")
MERGE_PANEL_REVISIONS_SQL = load_sql(__file__, "merge_panel_revisions")
CLEAN_SERIES_PRELUDE = load_sql(__file__, "clean_series_prelude")
DENSE_LAGS_PRELUDE = load_sql(__file__, "dense_lags_prelude")
NORMALIZE_PANEL_SQL = load_sql(__file__, "normalize_panel")
DESIGN_MATRIX_SQL = DENSE_LAGS_PRELUDE + load_sql(__file__, "design_matrix")
SCAN_PANEL_SQL = load_sql(__file__, "scan_panel")
SERIES_STATUS_SQL = load_sql(__file__, "series_status")
FILTER_SERIES_SQL = load_sql(__file__, "filter_series")
MONTH_DUMMIES_SQL = load_sql(__file__, "month_dummies")
MIN_HISTORY_GATE_SQL = load_sql(__file__, "min_history_gate")
DENSIFY_CALENDAR_SQL = load_sql(__file__, "densify_calendar")
HOLDOUT_SPLIT_SQL = CLEAN_SERIES_PRELUDE + load_sql(__file__, "holdout_split")
ROLLING_MEAN_SQL = CLEAN_SERIES_PRELUDE + load_sql(__file__, "rolling_mean")
LAG_FEATURES_SQL = DENSE_LAGS_PRELUDE + (
    "SELECT merchant_id, date, revenue, rev_lag1, rev_lag12 FROM lagged"
)
# Back-fill: a NULL takes the nearest later non-NULL value of the merchant, else 0.
BACKFILL_FEATURES_SQL = DENSE_LAGS_PRELUDE + """
SELECT merchant_id, date,
""" + ",\n".join(
    f"""       coalesce({c}, first_value({c} IGNORE NULLS) OVER (PARTITION BY merchant_id
         ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), 0) AS {c}"""
    for c in ("marketing_spend", "promo_month", "macro_index", "rev_lag1", "rev_lag12")
) + "\nFROM lagged"


def scan_rows(panel: DataFrame) -> DataFrame:
    """The feed with NaN as NULL in every double column, ``month`` (the date
    floored) and ``valid`` (merchant, date and revenue all present)."""
    cols = []
    for f in panel.schema.fields:
        if isinstance(f.dataType, DoubleType):
            cols.append(clean_double(f.name).alias(f.name))
        else:
            cols.append(F.col(f.name))
    out = panel.select(*cols).withColumn("month", month_start("date"))
    valid = (
        F.col(KEY).isNotNull() & F.col("date").isNotNull() & F.col("revenue").isNotNull()
    )
    return out.withColumn("valid", valid).select(
        KEY,
        "date",
        "month",
        *[c for c in PANEL_SCHEMA.fieldNames() if c not in (KEY, "date", "loaded_at")],
        "loaded_at",
        "valid",
    )


def scan_panel(
    spark: SparkSession, folder: str, quarantine: str | None = None
) -> DataFrame:
    """Read the feed with its declared schema, normalise it and write the rows
    that cannot be used (``valid`` false) to a quarantine table."""
    rows = scan_rows(load_panel(spark, folder))
    target = quarantine or output_path(spark, "panel_quarantine-" + folder_tag(folder))
    bad = rows.where(~F.col("valid"))
    write_table(bad, target, bad.schema)
    return rows


def normalize_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row with its date floored to the month and clean revenue."""
    return prepare.normalize_panel(load_panel(spark, folder)).select(
        KEY, "date", "revenue", *DRIVERS
    )


def filter_series(
    spark: SparkSession, folder: str, merchant_id: str = DEFAULT_MERCHANT
) -> DataFrame:
    """Rows of one merchant (exact match), repeats kept."""
    return prepare.filter_series(load_panel(spark, folder), merchant_id).select(
        KEY, "date", "revenue", "loaded_at"
    )


def distinct_series(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct merchants in the feed with their row counts."""
    return prepare.distinct_series(load_panel(spark, folder))


def min_history_gate(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """Prepared rows of merchants spanning at least max(24, H+6) months."""
    prepared = prepare.prepare_panel(load_panel(spark, folder))
    return prepare.min_history_gate(prepared, horizon)


def month_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Month-of-year flags of every prepared row."""
    return features.month_dummies(prepare.prepare_panel(load_panel(spark, folder)))


def densify_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows plus an empty row for each missing month in a span."""
    return prepare.densify_calendar(prepare.prepare_panel(load_panel(spark, folder)))


def clean_months(
    spark: SparkSession, folder: str, horizon: int = HORIZON, carry=()
) -> DataFrame:
    return prepare.clean_series(
        prepare.prepare_panel(load_panel(spark, folder)), horizon, tuple(carry)
    )


def holdout_split(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """Months of every clean series with ``t``, ``step`` and ``is_test``."""
    return prepare.holdout_split(clean_months(spark, folder, horizon))


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue one and twelve months earlier on each dense series."""
    return features.lag_features(prepare.prepare_panel(load_panel(spark, folder)))


def backfill_features(spark: SparkSession, folder: str) -> DataFrame:
    """Back-filled drivers and revenue lags of each dense series."""
    return features.backfill_features(prepare.prepare_panel(load_panel(spark, folder)))


def rolling_mean(spark: SparkSession, folder: str, window: int = 3) -> DataFrame:
    """Trailing mean of revenue over ``window`` months of each clean series."""
    return features.rolling_mean(clean_months(spark, folder), window)


def design_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Regression inputs per month of each clean series."""
    clean = clean_months(spark, folder, HORIZON, DRIVERS)
    return features.design_matrix(clean).drop("t", "n_train", "first_month")


def series_status(spark: SparkSession, folder: str) -> DataFrame:
    """Status (ok or the first failing reason) of every merchant's series."""
    return prepare.series_status(prepare.prepare_panel(load_panel(spark, folder)))


def merge_panel_revisions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Latest delivered version of each merchant month, upserted into a panel
    table keyed by merchant and month and read back.  Without a ``target`` the
    table is a new one, so it holds the feed alone."""
    latest = revisions.latest_versions(load_panel(spark, folder))
    path = target or output_path(spark, f"panel_latest-{uuid.uuid4().hex}")
    return upsert_latest(spark, latest, path)


def panel_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of data problems per merchant in the raw feed."""
    return quality.panel_quality_report(load_panel(spark, folder))


def approx_merchant_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct merchants per region and month."""
    return quality.approx_merchant_counts(load_panel(spark, folder))
