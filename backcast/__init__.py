"""backcast: forecast backtesting over large panels of monthly series, on Spark.

Every job is a function from DataFrames (or a folder of Parquet tables) to a
DataFrame.  Work is expressed with the DataFrame API so Catalyst can prune
columns, push filters into the scan and plan the shuffles; only the iterative
model fits run in Python, batched over Arrow with NumPy.
"""

from backcast.config import (
    BASELINE_MODELS,
    EPS,
    HORIZON,
    METRICS,
    MODEL_ORDER,
    PORTFOLIO_MODELS,
    SEASON,
    SERIES_MODELS,
)

__all__ = [
    "BASELINE_MODELS",
    "EPS",
    "HORIZON",
    "METRICS",
    "MODEL_ORDER",
    "PORTFOLIO_MODELS",
    "SEASON",
    "SERIES_MODELS",
]
