"""Exact quantiles per group without gathering any group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one task.
Here a group may be very large (one value per merchant, or a third of all
rows), so the values are instead range-partitioned and sorted on
``(group, value, tie-breaker)``: a large group, and even a long run of equal
values, spreads over many tasks.  Each row's rank in its group is then the
number of the group's rows in earlier partitions plus its position in its
own partition.  Those counts come from a small aggregate (one row per
partition and group).  Quantiles interpolate linearly between the two ranks
around ``p * (n - 1)``, the same rule and arithmetic as ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from backcast.session import saved


def group_statistics(
    values: DataFrame,
    keys: Sequence[str],
    x: str,
    probs: Sequence[float],
    names: Sequence[str],
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with ``n``, ``mean_value`` and the exact
    ``probs`` quantiles of ``x`` (NULL values ignored) in columns ``names``.

    ``tiebreak`` names columns that tell rows with equal values apart (by
    default every column of ``values``), so runs of equal values spread over
    tasks too.  ``values`` is read twice, to sample its ranges and to sort it.
    """
    keys = list(keys)
    parts = max(1, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))
    tie = F.xxhash64(*[F.col(c) for c in (tiebreak or values.columns)])
    v = values.where(F.col(x).isNotNull()).select(
        *keys, F.col(x).cast("double").alias("_x"), tie.alias("_tb")
    )
    # Saved, so that counts and ranks see the same partitions and positions
    # even if an executor is lost and a stage is computed again.
    ordered = saved(
        v.repartitionByRange(parts, *keys, "_x", "_tb")
        .sortWithinPartitions(*keys, "_x", "_tb")
        .select(
            *keys,
            "_x",
            F.spark_partition_id().alias("_pid"),
            # position within the partition, in sort order
            F.monotonically_increasing_id().alias("_id"),
        )
    )
    per_group = Window.partitionBy(*keys)
    blocks = (
        ordered.groupBy(*keys, "_pid")
        .agg(F.count(F.lit(1)).alias("_c"), F.min("_id").alias("_first"))
        .select(
            *keys,
            "_pid",
            "_first",
            (F.sum("_c").over(per_group.orderBy("_pid")) - F.col("_c")).alias("_off"),
            F.sum("_c").over(per_group).alias("_n"),
        )
    )
    rank = F.col("_id") - F.col("_first") + F.col("_off")
    ranked = ordered.join(blocks, [*keys, "_pid"]).select(*keys, "_x", "_n", rank.alias("_rank"))

    def position(p: float, n):
        return F.lit(float(p)) * (n - 1).cast("double")

    ends = []
    for i, p in enumerate(probs):
        for side, nearest in (("lo", F.floor), ("hi", F.ceil)):
            here = F.col("_rank") == nearest(position(p, F.col("_n")))
            ends.append(F.max(F.when(here, F.col("_x"))).alias(f"_{side}{i}"))
    found = ranked.groupBy(*keys).agg(F.max("_n").alias("n"), F.avg("_x").alias("mean_value"), *ends)

    def quantile(i: int, p: float):
        at, lo, hi = position(p, F.col("n")), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        between = (F.ceil(at) - at) * lo + (at - F.floor(at)) * hi
        return F.when(F.floor(at) == F.ceil(at), lo).otherwise(between)

    quantiles = [quantile(i, p).alias(name) for i, (p, name) in enumerate(zip(probs, names, strict=True))]
    return found.select(*keys, "n", "mean_value", *quantiles)


def exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    x: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    tiebreak: Sequence[str] | None = None,
) -> DataFrame:
    """The quantiles of :func:`group_statistics` alone, named ``q0``, ``q1``,
    ... by default."""
    names = list(names or [f"q{i}" for i in range(len(probs))])
    return group_statistics(values, keys, x, probs, names, tiebreak).select(*keys, *names)
