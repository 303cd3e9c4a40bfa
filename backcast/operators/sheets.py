"""Checks and scores of saved wide forecast sheets (one column per model).

Sheets are unpivoted to long rows first; a model column that is NULL on all of
a merchant's rows is an absent model and is skipped.  Each merchant's sheet is
a handful of rows, so per-(merchant, model) arrays are small and let the
metrics fold in date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.config import HORIZON, SEASON, SHEET_MODEL_COLUMNS
from backcast.functions.columns import months_apart
from backcast.functions.metrics import mase_scale_expr
from backcast.operators.prepare import month_cells
from backcast.operators.scoring import metric_struct
from backcast.operators.series import seasonal_diff_mean

KEY = "merchant_id"


def sheet_long(sheets: DataFrame) -> DataFrame:
    """``(merchant_id, date, actual, Model, sheet_order, f)`` for every model
    column present for the merchant (not NULL on all its rows)."""
    entries = F.array(
        *[
            F.struct(
                F.lit(label).alias("Model"),
                F.lit(i + 1).alias("sheet_order"),
                F.col(col).alias("f"),
            )
            for i, (col, label) in enumerate(SHEET_MODEL_COLUMNS)
        ]
    )
    long = sheets.select(KEY, "date", "actual", F.inline(entries))
    return long


def _present(long: DataFrame) -> DataFrame:
    """Per (merchant, model): rows as date-ordered arrays; absent models dropped."""
    grouped = long.groupBy(KEY, "Model", "sheet_order").agg(
        F.count("f").alias("_nonnull"),
        F.count(F.when(F.col("f").isNotNull() & ~F.isnan("f"), 1)).alias("got"),
        F.array_sort(F.collect_list(F.struct("date", "actual", "f"))).alias("rows"),
        F.min("date").alias("sheet_first"),
    )
    return grouped.where(F.col("_nonnull") > 0)


def validate_horizon(sheets: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Present model columns whose usable steps differ from ``horizon``."""
    present = _present(sheet_long(sheets))
    return present.where(F.col("got") != horizon).select(
        KEY,
        F.col("Model").alias("model"),
        F.lit(horizon).cast("int").alias("expected"),
        F.col("got").cast("long").alias("got"),
    )


def sheet_mase_scale(prepared: DataFrame, firsts: DataFrame, season: int = SEASON) -> DataFrame:
    """MASE scale of each merchant from its prepared panel revenue before its
    sheet's first month; NULL when such a month is missing, has no revenue or
    holds two rows."""
    merchants = firsts.select(KEY, "sheet_first")
    cells = month_cells(prepared.join(merchants.select(KEY), KEY, "left_semi"))
    before = cells.join(merchants, KEY, "inner").where(F.col("date") < F.col("sheet_first"))
    per = before.groupBy(KEY).agg(
        F.first("sheet_first").alias("sheet_first"),
        F.min("date").alias("first_month"),
        F.count(F.lit(1)).alias("n_present"),
        F.max("n_rows").alias("max_rows"),
        F.sum(F.when(F.col("n_revenue") < F.col("n_rows"), 1).otherwise(0)).alias("n_gappy"),
        F.transform(
            F.array_sort(F.collect_list(F.struct("date", "revenue"))), lambda r: r["revenue"]
        ).alias("ys"),
    )
    n_train = months_apart("sheet_first", "first_month")
    ok = (
        (F.col("n_present") == n_train)
        & (F.col("max_rows") == 1)
        & (F.col("n_gappy") == 0)
    )
    scale = mase_scale_expr(seasonal_diff_mean(F.col("ys"), n_train, season))
    return merchants.join(
        per.select(KEY, F.when(ok, scale).alias("scale")), KEY, "left"
    ).select(KEY, "scale")


def score_wide(sheets: DataFrame, prepared: DataFrame) -> DataFrame:
    """MAPE, sMAPE, MAE, RMSE and MASE of every present model column of each
    merchant's sheet against its ``actual`` column."""
    present = _present(sheet_long(sheets))
    firsts = present.groupBy(KEY).agg(F.min("sheet_first").alias("sheet_first"))
    scales = sheet_mase_scale(prepared, firsts)
    actuals = F.transform("rows", lambda r: F.when(~F.isnan(r["actual"]), r["actual"]))
    fcs = F.transform(
        "rows", lambda r: F.when(r["f"].isNotNull() & ~F.isnan(r["f"]), r["f"])
    )
    m = metric_struct(actuals, fcs, F.col("scale"))
    return (
        present.join(scales, KEY, "left")
        .select(KEY, "Model", "sheet_order", m.alias("m"))
        .select(
            KEY,
            "Model",
            "sheet_order",
            *[F.col("m")[x].alias(x) for x in ("MAPE", "sMAPE", "MAE", "RMSE", "MASE")],
        )
    )
