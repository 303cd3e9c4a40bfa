"""Put the raw feed on a monthly calendar and decide which series are usable.

Skew: one merchant may re-send its history many times and so hold a large
share of all rows.  Nothing here windows or collects raw rows by merchant.
Raw rows are first reduced to one *cell* per (merchant, month) with a partial
(map-side) aggregate, so a hot merchant costs one row per month after the
first exchange; per-series logic then runs on the cells, whose count per
merchant is bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.config import HORIZON, MIN_SPAN
from backcast.functions.columns import clean_double, month_start, months_apart

KEY = "merchant_id"


def normalize_panel(panel: DataFrame) -> DataFrame:
    """Every row of the feed with ``date`` floored to its month start and
    ``revenue`` a double whose NaN became NULL.  Other columns are unchanged."""
    return panel.withColumn("date", month_start("date")).withColumn(
        "revenue", clean_double("revenue")
    )


def prepare_panel(panel: DataFrame) -> DataFrame:
    """Rows that belong to a series: non-null merchant, normalised as
    :func:`normalize_panel`."""
    return normalize_panel(panel.where(F.col(KEY).isNotNull()))


def filter_series(panel: DataFrame, merchant_id: str) -> DataFrame:
    """Rows of one merchant, compared exactly; NULL never matches.  The
    predicate reaches the Parquet scan as a pushed filter."""
    return panel.where(F.col(KEY) == F.lit(merchant_id))


def distinct_series(panel: DataFrame) -> DataFrame:
    """Distinct non-null merchants and their row counts (repeats included)."""
    return (
        panel.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def month_cells(prepared: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per (merchant, month) of prepared rows.

    ``n_rows`` counts the rows in the month and ``n_revenue`` those with a
    revenue.  ``revenue`` and every ``carry`` column hold the month's value
    when the month has a single row (the only case later jobs use).
    """
    aggs = [
        F.count(F.lit(1)).alias("n_rows"),
        F.count("revenue").alias("n_revenue"),
        F.max("revenue").alias("revenue"),
    ] + [F.max(c).alias(c) for c in carry]
    return prepared.groupBy(KEY, "date").agg(*aggs)


def profile_cells(cells: DataFrame, min_span: int = MIN_SPAN) -> DataFrame:
    """Add per-merchant span statistics to every cell.

    ``first_month``/``last_month`` bound the series, ``n_months`` is its span
    (gaps counted), ``n_present`` the months that hold a row and ``clean`` is
    true when the span is at least ``min_span`` and every month in it holds
    exactly one row with a revenue.
    """
    w = Window.partitionBy(KEY)
    out = (
        cells.withColumn("first_month", F.min("date").over(w))
        .withColumn("last_month", F.max("date").over(w))
        .withColumn("n_present", F.count(F.lit(1)).over(w))
        .withColumn("max_rows", F.max("n_rows").over(w))
        .withColumn(
            "n_gappy",
            F.sum(F.when(F.col("n_revenue") < F.col("n_rows"), 1).otherwise(0)).over(w),
        )
        .withColumn("n_months", months_apart("last_month", "first_month") + 1)
    )
    return out.withColumn(
        "clean",
        (F.col("max_rows") == 1)
        & (F.col("n_present") == F.col("n_months"))
        & (F.col("n_gappy") == 0)
        & (F.col("n_months") >= min_span),
    )


def clean_series(
    prepared: DataFrame,
    horizon: int = HORIZON,
    carry: tuple[str, ...] = (),
    min_span: int = MIN_SPAN,
) -> DataFrame:
    """Months of every clean series, numbered and split.

    A series is clean when its span is at least ``min_span`` months and every
    month in it holds exactly one row with a revenue.  ``t`` numbers the months
    1..n, ``n_train = n - horizon`` is the training length T, ``step = t - T`` on the
    last ``horizon`` months (NULL on training rows) and ``is_test`` marks them.
    The result stays hash-partitioned by merchant.
    """
    prof = profile_cells(month_cells(prepared, carry), min_span).where("clean")
    t = months_apart("date", "first_month") + 1
    n_train = F.col("n_months") - F.lit(horizon)
    return prof.select(
        KEY,
        "date",
        "revenue",
        *carry,
        t.alias("t"),
        F.col("n_months").alias("n"),
        n_train.alias("n_train"),
        F.when(t > n_train, t - n_train).cast("int").alias("step"),
        (t > n_train).alias("is_test"),
        "first_month",
    )


def holdout_split(clean: DataFrame) -> DataFrame:
    """Each clean series' months with ``t``, ``step`` and ``is_test``."""
    return clean.select(KEY, "date", "revenue", "t", "step", "is_test")


def spans(prepared: DataFrame) -> DataFrame:
    """Per merchant, first and last month and the span between them."""
    return (
        prepared.groupBy(KEY)
        .agg(F.min("date").alias("first_month"), F.max("date").alias("last_month"))
        .withColumn("n_months", months_apart("last_month", "first_month") + 1)
    )


def min_history_gate(
    prepared: DataFrame, horizon: int = HORIZON, min_span: int = MIN_SPAN
) -> DataFrame:
    """Prepared rows (repeats kept) of merchants whose calendar span is at
    least ``max(min_span, horizon + 6)`` months.

    The spans are a partial aggregate (one row per merchant); joining them back
    lets adaptive execution broadcast them when small or split a hot merchant's
    partition when not, instead of windowing raw rows by merchant.
    """
    need = max(min_span, horizon + 6)
    keep = spans(prepared).where(F.col("n_months") >= need).select(KEY, "n_months")
    return prepared.join(keep, KEY, "inner").select(
        KEY, "date", "revenue", "n_months"
    )


def densify_calendar(prepared: DataFrame) -> DataFrame:
    """All prepared rows (``is_added`` false) plus one empty row for each month
    missing between a merchant's own first and last month (``is_added`` true).
    """
    gaps = missing_months(prepared.select(KEY, "date").distinct())
    added = gaps.select(
        KEY, "date", F.lit(None).cast("double").alias("revenue"), F.lit(True).alias("is_added")
    )
    return prepared.select(KEY, "date", "revenue", F.lit(False).alias("is_added")).unionByName(
        added
    )


def missing_months(cells: DataFrame) -> DataFrame:
    """Months absent between each merchant's first and last month, one row each."""
    prev = F.lag("date").over(Window.partitionBy(KEY).orderBy("date"))
    return (
        cells.select(KEY, "date")
        .withColumn("prev", prev)
        .where(F.col("prev").isNotNull() & (months_apart("date", "prev") > 1))
        .select(
            KEY,
            F.explode(
                F.sequence(
                    F.add_months("prev", 1),
                    F.add_months("date", -1),
                    F.expr("INTERVAL 1 MONTH"),
                )
            ).alias("date"),
        )
    )


def series_status(
    prepared: DataFrame, horizon: int = HORIZON, min_span: int = MIN_SPAN,
    need_seasonal_fit: bool = True, season: int = 12,
) -> DataFrame:
    """Status of every merchant's series: ``ok`` or the first reason it cannot
    be backtested, in this order: ``duplicate_period`` (a month holds two or
    more rows), ``too_short`` (span under ``min_span``), ``missing_target`` (a
    month in the span has no row or no revenue), ``fit_failed`` (Holt-Winters
    needs two full training seasons of positive revenue).  ``reason`` names the
    month or model at fault.
    """
    cells = month_cells(prepared)
    w_ord = Window.partitionBy(KEY).orderBy("date")
    w_all = Window.partitionBy(KEY)
    first = F.min("date").over(w_all)
    last = F.max("date").over(w_all)
    span = months_apart(last, first) + 1
    c = (
        cells.withColumn("prev", F.lag("date").over(w_ord))
        .withColumn("first_month", first)
        .withColumn("n_months", span)
        .withColumn("t", months_apart("date", "first_month") + 1)
    )
    n_train = F.col("n_months") - F.lit(horizon)
    gap_start = F.when(
        F.col("prev").isNotNull() & (months_apart("date", "prev") > 1),
        F.add_months("prev", 1),
    )
    null_month = F.when(F.col("n_revenue") < F.col("n_rows"), F.col("date"))
    nonpos_month = F.when(
        (F.col("t") <= n_train) & (F.col("revenue") <= 0), F.col("date")
    )
    per = c.groupBy(KEY).agg(
        F.sum("n_rows").alias("n_rows"),
        F.first("n_months").alias("n_months"),
        # earliest repeated month with its own row count
        F.min(
            F.when(
                F.col("n_rows") > 1,
                F.struct(F.col("date").alias("d"), F.col("n_rows").alias("c")),
            )
        ).alias("dup"),
        F.min(gap_start).alias("gap_month"),
        F.min(null_month).alias("null_month"),
        F.min(nonpos_month).alias("nonpos_month"),
    )
    per = per.withColumn("dup_month", F.col("dup.d")).withColumn("dup_rows", F.col("dup.c"))
    n_train = F.col("n_months") - F.lit(horizon)
    need_train = 2 * season
    missing = F.least("gap_month", "null_month")
    status = (
        F.when(F.col("dup_month").isNotNull(), "duplicate_period")
        .when(F.col("n_months") < min_span, "too_short")
        .when(missing.isNotNull(), "missing_target")
    )
    reason = (
        F.when(
            F.col("dup_month").isNotNull(),
            F.format_string("month %s holds %d rows", F.col("dup_month").cast("string"),
                            F.col("dup_rows")),
        )
        .when(
            F.col("n_months") < min_span,
            F.format_string("span of %d months is under %d", F.col("n_months"),
                            F.lit(min_span)),
        )
        .when(
            F.col("gap_month").isNotNull()
            & (F.col("null_month").isNull() | (F.col("gap_month") <= F.col("null_month"))),
            F.format_string("month %s has no row", F.col("gap_month").cast("string")),
        )
        .when(
            F.col("null_month").isNotNull(),
            F.format_string("month %s has no revenue", F.col("null_month").cast("string")),
        )
    )
    if need_seasonal_fit:
        status = status.when(
            (n_train < need_train) | F.col("nonpos_month").isNotNull(), "fit_failed"
        )
        reason = reason.when(
            n_train < need_train,
            F.format_string(
                "Holt-Winters needs %d training months, has %d", F.lit(need_train), n_train
            ),
        ).when(
            F.col("nonpos_month").isNotNull(),
            F.format_string(
                "Holt-Winters needs positive training revenue; month %s is not",
                F.col("nonpos_month").cast("string"),
            ),
        )
    return per.select(
        KEY,
        status.otherwise("ok").alias("status"),
        reason.alias("reason"),
        F.col("n_months").cast("int").alias("n_months"),
        F.col("n_rows").cast("long").alias("n_rows"),
    )
