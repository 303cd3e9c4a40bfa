"""Constants shared by every job: horizon, season, model labels and metrics."""

from __future__ import annotations

# Months held out at the end of every series, and the season length.
HORIZON = 12
SEASON = 12

# Lower clip of denominators in MAPE, sMAPE and the MASE scale.
EPS = 1e-8

# Shortest calendar span (in months) a series needs to be backtested.
MIN_SPAN = 24

# Model labels in their fixed order; the order breaks ties between models.
MODEL_ORDER = {
    "Naive": 1,
    "Seasonal Naive": 2,
    "SMA(3)": 3,
    "WMA(1,2,3)": 4,
    "SES": 5,
    "Holt": 6,
    "Holt-Winters": 7,
    "SARIMA": 8,
    "Linear Regression": 9,
}

BASELINE_MODELS = ["Naive", "Seasonal Naive", "SMA(3)", "WMA(1,2,3)"]
SMOOTHING_MODELS = ["SES", "Holt", "Holt-Winters"]
SERIES_MODELS = BASELINE_MODELS + SMOOTHING_MODELS + ["SARIMA"]
PORTFOLIO_MODELS = SERIES_MODELS + ["Linear Regression"]

# Error metrics, in output column order.
METRICS = ["MAPE", "sMAPE", "MAE", "RMSE", "MASE"]

# Metrics reported with a percent sign in display labels.
PERCENT_METRICS = ("MAPE", "sMAPE")

# Model column names of a saved wide forecast sheet and their labels, in sheet order.
SHEET_MODEL_COLUMNS = [
    ("naive", "Naive"),
    ("seasonal_naive", "Seasonal Naive"),
    ("sma_3", "SMA(3)"),
    ("wma", "WMA"),
    ("ses", "SES"),
    ("holt", "Holt"),
    ("holt_winters", "Holt-Winters"),
    ("sarima", "SARIMA"),
]

# Driver columns used by the regression, in design-matrix order.
DRIVERS = ["marketing_spend", "promo_month", "macro_index"]
LAGS = ["rev_lag1", "rev_lag12"]
MONTH_FLAGS = [f"m_{j}" for j in range(2, 13)]


def check_metric(metric: str) -> str:
    """Return ``metric`` if it is one of the five error metrics, else raise."""
    if metric not in METRICS:
        raise ValueError(f"unknown metric {metric!r}; expected one of {METRICS}")
    return metric
