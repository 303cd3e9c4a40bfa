"""Exact top-k inner-product search with the threshold algorithm.

Candidates and queries are dealt into blocks.  A block of candidates keeps one
sorted list per dimension.  A query reads the lists in step from the end that
suits its sign, scores what it meets, and stops when even an unseen vector made
of the values just read could not beat its k-th best score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.llm.common import read_table

#: Rows of every sorted list read before the first check; later rounds read four times more.
FIRST_DEPTH = 8


class SortedLists:
    """A block of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.ascending = np.argsort(vectors, axis=0)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates apart from id ``own``."""
        n, dims = self.vectors.shape
        used = np.flatnonzero(query)
        down = query[used] > 0
        seen = np.zeros(n, bool)
        best_ids, best = np.empty(0, self.ids.dtype), np.empty(0, np.int64)
        depth, done = min(FIRST_DEPTH, n), 0
        if len(used) == 0:
            depth = n
            rows = np.arange(n)
        while True:
            if len(used):
                step = np.arange(done, depth)[:, None]
                rows = self.ascending[np.where(down, n - 1 - step, step), used].ravel()
                fresh = np.zeros(n, bool)
                fresh[rows] = True
                rows = np.flatnonzero(fresh & ~seen)
                seen |= fresh
            rows = rows[self.ids[rows] != own]
            ids = np.concatenate([best_ids, self.ids[rows]])
            scores = np.concatenate([best, (self.vectors[rows] @ query).astype(np.int64)])
            if len(scores) > k:  # drop what is below the k-th score before sorting
                high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
                ids, scores = ids[high], scores[high]
            order = np.lexsort((ids, -scores))[:k]
            best_ids, best = ids[order], scores[order]
            if depth == n or seen.all():
                return best_ids, best
            edge = self.ascending[np.where(down, n - depth, depth - 1), used]
            if len(best) == k and self.vectors[edge, used] @ query[used] < best[-1]:
                return best_ids, best  # ties could still hold a smaller id, so only below
            done, depth = depth, min(n, 4 * depth)


def _block_count(rows: int, most: int) -> int:
    return max(1, -(-rows // most))


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    key: str = "vec_id",
    candidate_block: int = 20_000,
    query_block: int = 4_000,
) -> DataFrame:
    """The ``k`` best candidates of every query: ``query_id``, ``rank`` from 1,
    ``key``, ``score``; ties go to the smaller key.

    Both inputs have ``key`` and ``vector`` (array of whole numbers as double,
    inner products below 2**53).  Vectors are compared with those of the same
    length.  A candidate with the query's own key is left out.  Rows with a NULL
    key, or a vector that is NULL or holds NULL, NaN or an infinity, take no
    part.  Repeated candidate rows are candidates each; repeated queries count
    once.  Fewer than ``k`` candidates are all returned.
    """
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    slim = [F.col(key).alias("id"), "vector", F.size("vector").alias("dims")]
    candidates = vectors.where(whole & F.col(key).isNotNull()).select(*slim)
    asked = queries.where(whole & F.col(key).isNotNull()).select(*slim).dropDuplicates(["id"])
    blocks = _block_count(candidates.count(), candidate_block)
    query_blocks = _block_count(asked.count(), query_block)
    spread = F.xxhash64("id")
    left = candidates.withColumn("c", F.pmod(spread, F.lit(blocks)).cast("int"))
    right = asked.withColumn("q", F.pmod(spread, F.lit(query_blocks)).cast("int"))
    left = left.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))
    right = right.withColumn("c", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(wanted):
            lists = SortedLists(block["id"].to_numpy(), np.array(block["vector"].tolist(), np.float64))
            for own, vector in zip(wanted["id"], wanted["vector"], strict=True):
                ids, scores = lists.search(own, np.asarray(vector, np.float64), k)
                out.append(pd.DataFrame({"query_id": own, "id": ids, "score": scores}))
        empty = pd.DataFrame({"query_id": [], "id": [], "score": []})
        return pd.concat(out) if out else empty

    keys = ["c", "q", "dims"]
    kind = candidates.schema["id"].dataType.simpleString()
    found = (
        left.groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInPandas(search, f"query_id {kind}, id {kind}, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(key), "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 best matches of every 50th embedding among all others, by the inner
    product of the components in units of 1/256."""
    scaled = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    rows = read_table(spark, folder, "embeddings").where(finite).select("vec_id", scaled.alias("vector"))
    return top_k(rows, rows.where(F.col("vec_id") % 50 == 0))
