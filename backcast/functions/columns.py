"""Scalar column expressions used across jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(F.col(col) if isinstance(col, str) else col), "month")


def clean_double(col: str | Column) -> Column:
    """A double with NaN turned into NULL, so that NaN means missing."""
    c = F.col(col) if isinstance(col, str) else col
    c = c.cast("double")
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def months_apart(later: str | Column, earlier: str | Column) -> Column:
    """Whole months from ``earlier`` to ``later`` (both month starts)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (
        (F.year(a) - F.year(b)) * 12 + (F.month(a) - F.month(b))
    ).cast("int")


def tie_key(col: str | Column) -> Column:
    """A double rounded to 12 significant digits, for ordering candidates.

    Forecasts that are equal in exact arithmetic (for example the naive and
    moving-average forecasts of a flat tail) can score a few units in the last
    place apart.  Ordering on this key makes such values tie, so the declared
    tie-breaker (the model order) decides instead of rounding noise.  NULL
    stays NULL; NaN stays NaN.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNotNull(), F.format_string("%.11e", c).try_cast("double"))
