"""Per-month features of dense series: lags, back-fill, rolling mean, month
flags and the regression design matrix.

All of them are window functions over one merchant's months.  They run on
month cells or clean series (one row per month), never on raw rows, so the
window partitions are bounded by the calendar span of a series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backcast.config import DRIVERS, LAGS, MONTH_FLAGS
from backcast.functions.columns import clean_double
from backcast.operators.prepare import month_cells

KEY = "merchant_id"


def month_flags(date: str | Column = "date") -> list[Column]:
    """Eleven 0/1 flags ``m_2`` .. ``m_12``; January is the dropped level."""
    d = F.col(date) if isinstance(date, str) else date
    return [(F.month(d) == j).cast("int").alias(f"m_{j}") for j in range(2, 13)]


def month_dummies(prepared: DataFrame) -> DataFrame:
    """Every prepared row with its month-of-year flags."""
    return prepared.select(KEY, "date", *month_flags("date"))


def dense_months(prepared: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per calendar month of every merchant whose months each hold at
    most one row, from its first to its last month.  Missing months get NULL
    values and ``is_added`` true.

    Each month cell emits itself plus the months missing since the previous
    cell, so densifying needs no join against a calendar.
    """
    cells = month_cells(prepared, carry)
    w_all = Window.partitionBy(KEY)
    w_ord = Window.partitionBy(KEY).orderBy("date")
    c = cells.withColumn("_max_rows", F.max("n_rows").over(w_all)).withColumn(
        "_prev", F.lag("date").over(w_ord)
    )
    c = c.where(F.col("_max_rows") <= 1)
    start = F.coalesce(F.add_months("_prev", 1), F.col("date"))
    months = F.sequence(start, F.col("date"), F.expr("INTERVAL 1 MONTH"))
    values = ["revenue", *carry]
    entries = F.transform(
        months,
        lambda m: F.struct(
            m.alias("date"),
            (m != F.col("date")).alias("is_added"),
            *[F.when(m == F.col("date"), F.col(v)).alias(v) for v in values],
        ),
    )
    return c.select(KEY, F.inline(entries))


def add_lags(df: DataFrame, col: str = "revenue") -> DataFrame:
    """``rev_lag1`` and ``rev_lag12``: ``col`` one and twelve months earlier
    on a dense, one-row-per-month series."""
    w = Window.partitionBy(KEY).orderBy("date")
    return df.withColumn("rev_lag1", F.lag(col, 1).over(w)).withColumn(
        "rev_lag12", F.lag(col, 12).over(w)
    )


def backfill(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill each NULL of ``cols`` with the nearest later value of the same
    merchant, else 0.  Non-null values are unchanged."""
    w = Window.partitionBy(KEY).orderBy("date").rowsBetween(0, Window.unboundedFollowing)
    out = df
    for c in cols:
        filled = F.coalesce(F.first(F.col(c), ignorenulls=True).over(w), F.lit(0))
        out = out.withColumn(c, filled.cast(df.schema[c].dataType))
    return out


def lag_features(prepared: DataFrame) -> DataFrame:
    """Revenue one and twelve months earlier on each merchant's dense months."""
    return add_lags(dense_months(prepared)).select(
        KEY, "date", "revenue", "rev_lag1", "rev_lag12"
    )


def _clean_drivers(df: DataFrame) -> DataFrame:
    return df.withColumn("marketing_spend", clean_double("marketing_spend")).withColumn(
        "macro_index", clean_double("macro_index")
    )


def backfill_features(prepared: DataFrame) -> DataFrame:
    """Drivers and revenue lags of the dense months, back-filled."""
    dense = add_lags(dense_months(_clean_drivers(prepared), tuple(DRIVERS)))
    return backfill(dense, DRIVERS + LAGS).select(KEY, "date", *DRIVERS, *LAGS)


def rolling_mean(clean: DataFrame, window: int = 3) -> DataFrame:
    """Mean revenue of each month and the ``window - 1`` before it; NULL
    until the window is full."""
    w = Window.partitionBy(KEY).orderBy("date").rowsBetween(1 - window, 0)
    full = F.count("revenue").over(w) == window
    return clean.select(
        KEY, "date", F.when(full, F.avg("revenue").over(w)).alias("rolling_mean")
    )


def design_matrix(clean: DataFrame) -> DataFrame:
    """Regression inputs per month of each clean series: three drivers, two
    revenue lags (taken over the whole series, holdout included) back-filled,
    eleven month flags, the target ``y`` and ``is_test``.

    ``clean`` must carry the driver columns (see ``clean_series(carry=...)``).
    """
    dense = add_lags(_clean_drivers(clean))
    filled = backfill(dense, DRIVERS + LAGS)
    return filled.select(
        KEY,
        "date",
        F.col("revenue").alias("y"),
        *DRIVERS,
        *LAGS,
        *month_flags("date"),
        "is_test",
        "t",
        "n_train",
        "first_month",
    )


def design_columns() -> list[str]:
    """The 16 regression features in design-matrix order."""
    return DRIVERS + LAGS + MONTH_FLAGS


