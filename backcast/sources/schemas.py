"""Declared schemas of the input tables.  Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

PANEL_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("orders", T.LongType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("marketing_spend", T.DoubleType()),
        T.StructField("promo_month", T.IntegerType()),
        T.StructField("seasonal_index", T.DoubleType()),
        T.StructField("macro_index", T.DoubleType()),
        T.StructField("mktg_rev_ratio", T.DoubleType()),
        T.StructField("cac_per_order", T.DoubleType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SCORES_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("MAPE", T.DoubleType()),
        T.StructField("sMAPE", T.DoubleType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("RMSE", T.DoubleType()),
        T.StructField("MASE", T.DoubleType()),
    ]
)

SHEETS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("actual", T.DoubleType()),
    ]
    + [
        T.StructField(c, T.DoubleType())
        for c in (
            "naive",
            "seasonal_naive",
            "sma_3",
            "wma",
            "ses",
            "holt",
            "holt_winters",
            "sarima",
        )
    ]
)

MERCHANTS_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("merchant_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("vertical", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("onboarded_on", T.DateType()),
    ]
)

# Leaderboard written by the backtest jobs.
LEADERBOARD_SCHEMA = T.StructType(
    [
        T.StructField("merchant_id", T.StringType()),
        T.StructField("Model", T.StringType()),
        T.StructField("model_order", T.IntegerType()),
        T.StructField("MAPE", T.DoubleType()),
        T.StructField("sMAPE", T.DoubleType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("RMSE", T.DoubleType()),
        T.StructField("MASE", T.DoubleType()),
    ]
)

BEST_MODEL_SCHEMA = T.StructType(
    [
        T.StructField("Model", T.StringType()),
        T.StructField("merchant_id", T.StringType()),
        T.StructField("Best_By", T.StringType()),
        T.StructField("MAPE", T.DoubleType()),
        T.StructField("sMAPE", T.DoubleType()),
        T.StructField("MAE", T.DoubleType()),
        T.StructField("RMSE", T.DoubleType()),
        T.StructField("MASE", T.DoubleType()),
    ]
)
