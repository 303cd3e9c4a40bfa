"""Column expressions: calendar helpers and null handling."""

from backcast.functions.columns import (
    clean_double,
    month_start,
    months_apart,
)

__all__ = ["clean_double", "month_start", "months_apart"]
