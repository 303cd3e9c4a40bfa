"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.llm.common import saved


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Link nodes to the least of their neighbourhood.

    ``edges`` has ``a`` > ``b``.  With ``larger`` each node links its larger
    neighbours to the least of all, else itself and its smaller neighbours.
    """
    if larger:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        linked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        own = least.select("a", F.col("m").alias("b"))
        linked = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(own)
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the least node reachable) for every node of
    ``edges`` (columns ``a``, ``b``).

    Large-star and small-star steps alternate until nothing changes, when every
    node is linked to the least of its component.  A step gathers no
    neighbourhood in one task, so a node may have any number of neighbours.
    """
    ordered = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = saved(ordered.where("a != b").distinct())
    state = None
    while True:
        mark = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        now = edges.agg(F.count(F.lit(1)), mark).first()
        if now == state:
            break
        state = now
        edges = saved(_stars(_stars(edges, larger=True), larger=False))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )
