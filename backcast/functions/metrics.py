"""The scale of the mean absolute scaled error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from backcast.config import EPS


def mase_scale_expr(d: Column) -> Column:
    """The MASE denominator: ``d``, or ``EPS`` when it is NULL, NaN or zero."""
    return F.when(d.isNull() | F.isnan(d) | (d == 0), F.lit(EPS)).otherwise(d)
