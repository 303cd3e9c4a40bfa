"""Fitted forecasters on Spark: SES, Holt, Holt-Winters, SARIMA and the
driver regression.

Series rows (one per clean merchant, values as arrays) are spread evenly over
tasks and handed to NumPy fits in Arrow batches with ``mapInArrow``.  A batch is
fitted as a whole (vectorised across series), so Python cost per series is small;
each task only ever holds its own batch.
The stage passes every input column through and adds one forecast array per
model, so scoring needs no join back to the series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backcast.config import HORIZON, SEASON
from backcast.operators import regression_fit, sarima_fit, smoothing_fit
from backcast.operators.level_fit import add_level_fit, fit_level
from backcast.session import saved, ship_package

KEY = "merchant_id"
FITTED = ("SES", "Holt", "Holt-Winters", "SARIMA", "Linear Regression")


def forecast_column(model: str) -> str:
    """Name of the forecast-array column a model adds."""
    return "fc_" + model.replace(" ", "_").replace("-", "_")


def fit_parallelism(spark: SparkSession) -> int:
    """Tasks for the CPU-bound fit stage: at least one per core, and at least
    the configured shuffle partitions so large panels stay in small batches."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(spark.sparkContext.defaultParallelism, shuffle)


def _seasonal(train: list[np.ndarray]) -> np.ndarray:
    """Which series Holt-Winters applies to: two seasons of positive values."""
    return np.array([len(y) >= 2 * SEASON and bool(np.all(y > 0)) for y in train], dtype=bool)


def _rows(lists: pa.ListArray) -> list[np.ndarray]:
    """The numbers of each row of a column of arrays."""
    ends = np.cumsum(lists.value_lengths().to_numpy())
    return np.split(lists.flatten().to_numpy(zero_copy_only=False).astype(float), ends[:-1])


def _regression(X: list[np.ndarray], ys: list[np.ndarray], n_train: np.ndarray, horizon: int) -> list[np.ndarray]:
    """Forecasts of each series' regression; series of one length are solved together."""
    out: list = [None] * len(ys)
    sizes = np.array([len(y) for y in ys])
    for n, t in sorted(set(zip(sizes.tolist(), n_train.tolist()))):
        alike = np.flatnonzero((sizes == n) & (n_train == t))
        for some in np.array_split(alike, -(-len(alike) // smoothing_fit.CHUNK)):
            design = np.stack([X[i] for i in some]).reshape(len(some), n, -1)
            found = regression_fit.fit_predict(design, np.stack([ys[i] for i in some]), t)
            for i, forecast in zip(some, found[:, :horizon]):
                out[i] = forecast
    return out


def _fit_batch(batch: pa.RecordBatch, models: Sequence[str], horizon: int) -> list[pa.Array]:
    """Forecasts of each of ``models`` for the series of ``batch``."""
    n_train = batch["n_train"].to_numpy().astype(int)
    ys = _rows(batch["ys"])
    train = [y[:t] for y, t in zip(ys, n_train)]

    def fitted(fit, applies: np.ndarray) -> list:
        out: list = [None] * len(train)
        chosen = np.flatnonzero(applies)
        if chosen.size:
            forecasts, *_ = smoothing_fit.chunked(fit, [train[i] for i in chosen], horizon)
            for i, forecast in zip(chosen, forecasts):
                out[i] = forecast
        return out

    every = np.ones(len(train), dtype=bool)
    fits = {
        "SES": lambda: fitted(fit_level, every),
        "Holt": lambda: fitted(smoothing_fit.fit_holt, every),
        "Holt-Winters": lambda: fitted(smoothing_fit.fit_holt_winters, _seasonal(train)),
        "SARIMA": lambda: fitted(sarima_fit.fit_sarima, n_train > SEASON + 1),
        "Linear Regression": lambda: _regression(_rows(batch["X"]), ys, n_train, horizon),
    }
    return [pa.array(fits[m](), pa.list_(pa.float64()), from_pandas=True) for m in models]


def fit_models(
    spark: SparkSession,
    series: DataFrame,
    models: Sequence[str],
    horizon: int = HORIZON,
) -> DataFrame:
    """Add one forecast-array column per fitted model to every series row.

    ``series`` needs ``merchant_id``, ``n_train`` and ``ys``; the regression
    also needs ``X`` (feature vectors in month order), which is dropped from
    the output.  Holt-Winters is fitted only on series with two full training
    seasons of positive values (NULL otherwise).
    """
    unknown = set(models) - set(FITTED)
    if unknown:
        raise ValueError(f"not fitted models: {sorted(unknown)}")
    keep = [f for f in series.schema.fields if f.name != "X"]
    out_schema = T.StructType(
        keep
        + [
            T.StructField(forecast_column(m), T.ArrayType(T.DoubleType()))
            for m in models
        ]
    )

    names = out_schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                passed = [batch[name] for name in names[: len(keep)]]
                yield pa.RecordBatch.from_arrays(passed + _fit_batch(batch, models, horizon), names)

    ship_package(spark)
    if "Linear Regression" in models:
        series = series.withColumn("X", F.flatten("X"))  # one array a series is quicker to hand over
    # Round-robin with an explicit count: adaptive execution keeps it (a hash
    # repartition on the merchant is dropped when the input is already
    # clustered by merchant, and the small series shuffle would then be
    # coalesced into a few CPU-bound tasks), and tasks get equal series counts.
    spread = series.repartition(fit_parallelism(spark))
    return spread.mapInArrow(run, out_schema)


def smoothing_parameters(spark: SparkSession, series: DataFrame) -> DataFrame:
    """What SES, Holt and Holt-Winters were fitted with, one row per series and model.

    ``alpha``, ``beta``, ``gamma`` are the weights, ``level_0``, ``trend_0`` and
    ``season_0`` the states before the first month (the season's factors apply to
    months 1 to 12) and ``sse`` the squared one-step errors of the training months,
    0 if they are below 1e-9 of the squared revenue.  What a model lacks is NULL,
    and Holt-Winters has rows only for series it applies to.
    """
    columns = "merchant_id string, Model string, alpha double, beta double, gamma double, " \
        "level_0 double, trend_0 double, season_0 array<double>, sse double"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            train = [np.asarray(y, float)[:n] for y, n in zip(pdf["ys"], pdf["n_train"])]
            if not train:
                continue
            _, sse, alpha, beta, level, trend = smoothing_fit.chunked(smoothing_fit.fit_holt, train, 1)
            yield pd.DataFrame({
                KEY: pdf[KEY], "Model": "Holt", "alpha": alpha, "beta": beta, "gamma": np.nan,
                "level_0": level, "trend_0": trend, "season_0": None, "sse": sse,
            })
            ok = _seasonal(train)
            if ok.any():
                chosen = [train[i] for i in np.flatnonzero(ok)]
                _, sse, P = smoothing_fit.chunked(smoothing_fit.fit_holt_winters, chosen, 1)
                alpha, beta, gamma = smoothing_fit.hw_weights(P).T
                yield pd.DataFrame({
                    KEY: pdf[KEY][ok].to_numpy(), "Model": "Holt-Winters", "alpha": alpha, "beta": beta,
                    "gamma": gamma, "level_0": P[:, 3], "trend_0": P[:, 4], "season_0": list(P[:, 5:]), "sse": sse,
                })

    ship_package(spark)
    slim = saved(series.select(KEY, "n_train", "ys").repartition(fit_parallelism(spark)))
    absent = F.lit(None).cast("double")
    level = add_level_fit(slim, "fit").select(
        KEY, F.lit("SES").alias("Model"), "fit.alpha", absent.alias("beta"), absent.alias("gamma"), "fit.level_0",
        absent.alias("trend_0"), F.lit(None).cast("array<double>").alias("season_0"), "fit.sse",
    )
    found = level.union(slim.mapInPandas(run, columns))
    train = F.slice("ys", F.lit(1), F.col("n_train"))
    size = F.aggregate(train, F.lit(0.0), lambda total, y: total + y * y)
    found = found.join(slim.select(KEY, size.alias("_size")), KEY)
    exact = F.col("sse") < 1e-9 * F.col("_size")
    return found.withColumns({
        "gamma": F.when(F.col("Model") == "Holt-Winters", F.col("gamma")), "sse": F.when(exact, 0.0).otherwise(F.col("sse")),
    }).drop("_size")


def model_columns(models: Sequence[str]) -> dict:
    """Forecast-array columns of fitted models, by label."""
    return {m: F.col(forecast_column(m)) for m in models}
