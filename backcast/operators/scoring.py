"""Scoring of forecasts against holdout actuals.

Works on series rows that carry ``actuals`` and ``scale`` (see
:func:`backcast.operators.series.with_holdout`) plus one forecast array per
model.  Models are exploded to rows and every metric is a fold over the
(actual, forecast) pairs of that row, so scores come out in step order with no
join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from backcast.config import EPS, METRICS, MODEL_ORDER

KEY = "merchant_id"


def _clean_array(arr: Column) -> Column:
    """Forecast array with NaN and infinities turned into NULL."""
    return F.transform(
        arr,
        lambda x: F.when(
            x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x
        ),
    )


def metric_struct(actuals: Column, forecasts: Column, scale: Column) -> Column:
    """``struct(MAPE, sMAPE, MAE, RMSE, MASE)`` of one forecast array.

    Every metric is NULL when the forecast is absent or any pair is missing.
    MAPE clips the signed actual at ``EPS``; sMAPE is on a 0..200 scale.

    One left fold over the (actual, forecast) pairs in step order carries all
    four error sums and a count of missing pairs, so the array is walked once
    (array lambdas are interpreted, not compiled, so passes are what cost).
    """
    pairs = F.arrays_zip(actuals.alias("y"), forecasts.alias("f"))
    zero = F.lit(0.0)
    start = F.struct(
        zero.alias("ape"), zero.alias("sape"), zero.alias("ae"), zero.alias("se"),
        F.lit(0).alias("missing"),
    )

    def step(acc, p):
        y, f = p["y"], p["f"]
        gone = y.isNull() | f.isNull()
        err = y - f
        return F.struct(
            (acc["ape"] + F.abs(err / F.greatest(y, F.lit(EPS)))).alias("ape"),
            (
                acc["sape"]
                + F.lit(2.0) * F.abs(f - y) / F.greatest(F.abs(y) + F.abs(f), F.lit(EPS))
            ).alias("sape"),
            (acc["ae"] + F.abs(err)).alias("ae"),
            (acc["se"] + err * err).alias("se"),
            (acc["missing"] + F.when(gone, 1).otherwise(0)).alias("missing"),
        )

    def finish(acc):
        n = F.size(pairs).cast("double")
        complete = (
            forecasts.isNotNull()
            & (F.size(forecasts) == F.size(actuals))
            & (acc["missing"] == 0)
        )
        mae = acc["ae"] / n
        return F.struct(
            F.when(complete, F.lit(100.0) * (acc["ape"] / n)).alias("MAPE"),
            F.when(complete, F.lit(100.0) * (acc["sape"] / n)).alias("sMAPE"),
            F.when(complete, mae).alias("MAE"),
            F.when(complete, F.sqrt(acc["se"] / n)).alias("RMSE"),
            F.when(complete, mae / scale).alias("MASE"),
        )

    return F.aggregate(pairs, start, step, finish)


def model_entries(models: Mapping[str, Column]) -> Column:
    """Array of ``struct(Model, model_order, forecasts)`` in model order."""
    return F.array(
        *[
            F.struct(
                F.lit(label).alias("Model"),
                F.lit(MODEL_ORDER[label]).alias("model_order"),
                _clean_array(arr).alias("forecasts"),
            )
            for label, arr in sorted(models.items(), key=lambda kv: MODEL_ORDER[kv[0]])
        ]
    )


def explode_models(
    series: DataFrame, models: Mapping[str, Column], drop_absent: bool = False
) -> DataFrame:
    """One row per series and model with its cleaned forecast array; with
    ``drop_absent`` a model that gave no forecast (NULL array) has no row."""
    out = series.select("*", F.inline(model_entries(models)))
    return out.where(F.col("forecasts").isNotNull()) if drop_absent else out


def score_models(
    series: DataFrame, models: Mapping[str, Column], drop_absent: bool = False
) -> DataFrame:
    """Leaderboard rows ``(merchant_id, Model, model_order, MAPE..MASE)``."""
    exploded = explode_models(series, models, drop_absent)
    m = metric_struct(F.col("actuals"), F.col("forecasts"), F.col("scale"))
    return exploded.select(
        KEY, "Model", "model_order", m.alias("m")
    ).select(KEY, "Model", "model_order", *[F.col("m")[x].alias(x) for x in METRICS])


def long_forecasts(
    series: DataFrame, models: Mapping[str, Column], drop_absent: bool = False
) -> DataFrame:
    """One row per series, model and step:
    ``(merchant_id, Model, model_order, step, date, actual, forecast)``."""
    exploded = explode_models(series, models, drop_absent)
    steps = F.transform(
        F.sequence(F.lit(1), F.size("actuals")),
        lambda k: F.struct(
            k.alias("step"),
            F.element_at("dates", k).alias("date"),
            F.element_at("actuals", k).alias("actual"),
            F.try_element_at("forecasts", k).alias("forecast"),
        ),
    )
    return exploded.select(KEY, "Model", "model_order", F.inline(steps))
