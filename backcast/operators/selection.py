"""Choosing a merchant's model by the errors it made from earlier starting points.

A series is forecast from several origins, each knowing only the months before
it.  Every origin of a series is a row of its own, so all fits run in one Python
stage, and a model competes only if it gives finite forecasts from all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.config import HORIZON, SERIES_MODELS
from backcast.functions.columns import tie_key
from backcast.operators.baselines import baseline_arrays
from backcast.operators.fitted import FITTED, fit_models, model_columns
from backcast.operators.scoring import explode_models, metric_struct
from backcast.session import saved_once

KEY = "merchant_id"


def forecasts_by_origin(
    spark: SparkSession,
    series: DataFrame,
    months_back: Sequence[int],
    models: Sequence[str] = tuple(SERIES_MODELS),
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecasts of every series from each origin, one row per series and model.

    ``series`` has ``merchant_id``, ``first_month``, ``n`` and ``ys`` (revenue in
    month order).  An origin ``b`` of ``months_back`` forecasts the ``horizon``
    months after the first ``n - b``.  The result has, for each of them,
    ``MAPE_<b>`` (NULL where the months have not come yet) and ``forecasts_<b>``,
    besides ``Model``, ``model_order``, ``first_month``, ``n`` and ``last_year``, the
    latest 12 months of revenue.  Models without finite forecasts from every
    origin have no row.  The fits are kept in the checkpoint folder.
    """
    origins = F.explode(F.array(*[F.lit(b) for b in months_back])).alias("back")
    rows = series.select(KEY, "first_month", "n", "ys", origins)
    rows = rows.withColumn("n_train", F.col("n") - F.col("back"))
    fits = [m for m in models if m in FITTED]
    fitted = saved_once(fit_models(spark, rows, fits, horizon))
    known = baseline_arrays(F.col("ys"), F.col("n_train"), horizon) | model_columns(fits)
    forecasts = explode_models(fitted, {m: known[m] for m in models}, drop_absent=True)
    forecasts = forecasts.where(F.forall("forecasts", lambda x: x.isNotNull()))
    actuals = F.slice("ys", F.col("n_train") + 1, F.lit(horizon))
    forecasts = forecasts.withColumn("MAPE", metric_struct(actuals, F.col("forecasts"), F.lit(1.0))["MAPE"])
    by_origin = [
        F.max(F.when(F.col("back") == b, F.col(name))).alias(f"{name}_{b}")
        for b in months_back
        for name in ("MAPE", "forecasts")
    ]
    every = forecasts.groupBy(KEY, "Model", "model_order").agg(
        F.count(F.lit(1)).alias("n_origins"),
        F.first("first_month").alias("first_month"),
        F.first("n").alias("n"),
        F.first(F.slice("ys", -12, 12)).alias("last_year"),
        *by_origin,
    )
    return every.where(F.col("n_origins") == len(months_back)).drop("n_origins")


def lowest(error: str, *columns: str):
    """Aggregate: ``columns`` of the model with the lowest ``error``.

    Errors that differ only by rounding tie, and ties go to the lower model order.
    """
    ranked = F.struct(tie_key(error).alias("error"), F.col("model_order"))
    return F.min_by(F.struct(*columns), ranked)
