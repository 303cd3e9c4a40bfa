"""Stretches of a text that repeat a few words over and over.

The suffixes of a text, in sorted order, are united into classes by decreasing
length of their longest common prefix (LCP), as Kruskal's method unites the
nodes of a graph.  A class keeps its positions in order.  Positions ``i`` and
``i + d`` that become neighbours when classes with an LCP of ``l`` are united
start the same ``l`` words, so if ``d <= l`` the ``d + l`` words from ``i`` have
the period ``d``.  No smaller period fits: it would put another position of the
class between the two.  The leftmost of such pairs is the start of a run.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backcast.llm.common import text_chunks


def suffix_classes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of ``words`` in sorted order, and the LCP of each with the next one.

    Each class of suffixes with the same first words is split by the class that
    stands right behind those words, which doubles the words compared.  The last
    word has to be unique.  Takes 4 bytes a word for every doubling, of which
    there are as many as the longest repeated stretch needs.
    """
    order = np.argsort(words, kind="stable")
    new = np.diff(words[order], prepend=-1) != 0
    rank = np.empty(len(words), np.int32)
    rank[order] = np.flatnonzero(new)[np.cumsum(new) - 1]  # a class is named by its first place
    ranks, width = [rank], 1
    places = np.arange(len(words))
    while True:
        new = np.append(new, True)
        open_ = ~(new[:-1] & new[1:])  # in classes of two suffixes or more
        places, at = places[open_], order[places[open_]]
        if not len(places):
            break
        key = rank[at].astype(np.int64) * len(words) + rank[at + width]
        sort = np.argsort(key, kind="stable")
        key, at = key[sort], at[sort]
        order[places] = at
        new = np.diff(key, prepend=-1) != 0
        rank = rank.copy()
        rank[at] = places[np.flatnonzero(new)[np.cumsum(new) - 1]]
        ranks.append(rank)
        width *= 2
    lcp = np.zeros(max(len(words) - 1, 0), np.int64)
    for level in reversed(range(len(ranks))):
        same = ranks[level][order[:-1] + lcp] == ranks[level][order[1:] + lcp]
        lcp[same] += 1 << level
    return order, lcp


def repeating_pairs(order: np.ndarray, lcp: np.ndarray, least: int) -> np.ndarray:
    """Rows ``(i, d, l)``: positions ``i`` and ``i + d`` that become neighbours in
    their class when it is united at an LCP of ``l``, for ``least <= l >= d``."""
    joints = np.flatnonzero(lcp >= least)
    joints = joints[np.argsort(-lcp[joints], kind="stable")]
    members = np.union1d(joints, joints + 1)
    root = list(range(len(members)))
    positions = [[i] for i in order[members].tolist()]
    left = np.searchsorted(members, joints).tolist()
    found = []
    for a, level in zip(left, lcp[joints].tolist(), strict=True):
        b = a + 1  # suffixes next to each other in sorted order
        while root[a] != a:
            root[a] = a = root[root[a]]
        while root[b] != b:
            root[b] = b = root[root[b]]
        if len(positions[a]) < len(positions[b]):
            a, b = b, a
        large, small = positions[a], positions[b]
        root[b], positions[b] = a, None
        spots = [bisect(large, i) for i in small]
        for n, (i, spot) in enumerate(zip(small, spots, strict=True)):
            # a neighbour counts if it comes from the other class
            if spot and (n == 0 or spots[n - 1] < spot) and i - large[spot - 1] <= level:
                found.append((large[spot - 1], i - large[spot - 1], level))
            if spot < len(large) and (n + 1 == len(small) or spots[n + 1] > spot) and large[spot] - i <= level:
                found.append((i, large[spot] - i, level))
        if len(small) == 1:
            large.insert(spots[0], small[0])
        else:
            large += small
            large.sort()  # two sorted stretches, which are merged
    return np.array(found, np.int64).reshape(-1, 3)


def find_runs(words: np.ndarray, repeats: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start, then period.

    A run is a stretch with the smallest period ``period`` that no neighbouring
    word extends, of at least ``repeats`` periods (two or more) and ``shortest``
    words.  ``words`` are numbers from 0, the last of them unique.
    """
    order, lcp = suffix_classes(words)
    # a run of period d joins its class at an LCP of its length less d
    least = min(max(shortest, repeats * d) - d for d in range(1, shortest + 1))
    start, period, level = repeating_pairs(order, lcp, least).T
    length = period + level
    first = (start == 0) | (words[start - 1] != words[start - 1 + period])
    runs = np.column_stack([start, length, period])[first & (length >= np.maximum(shortest, repeats * period))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _text_runs(texts: list[str], repeats: int, shortest: int) -> pd.DataFrame:
    split = [text.encode().split() for text in texts]
    sizes = np.fromiter(map(len, split), np.int64, len(split))
    flat = np.array([word for own in split for word in own], dtype=object)
    numbers = pd.factorize(flat)[0] if len(flat) else np.empty(0, np.int64)
    # a word of its own behind each text, so that nothing matches across texts
    begins = np.cumsum(sizes + 1) - sizes - 1
    words = np.arange(len(flat), len(flat) + len(flat) + len(texts))
    owner = np.repeat(np.arange(len(texts)), sizes)
    words[np.arange(len(flat)) + owner] = numbers
    runs = find_runs(words, repeats, shortest)
    of = np.searchsorted(begins, runs[:, 0], "right") - 1
    found: list[list] = [[] for _ in texts]
    for text, start, length, period in np.column_stack([of, runs[:, 0] - begins[of], runs[:, 1:]]).tolist():
        found[text].append({"start": start, "length": length, "period": period})
    kept = []
    for own, repeated in zip(split, found, strict=True):
        if repeated:
            drop = np.zeros(len(own) + 1, np.int64)
            for run in repeated:
                drop[run["start"] + run["period"]] += 1
                drop[run["start"] + run["length"]] -= 1
            own = [own[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
        kept.append(b" ".join(own).decode())
    return pd.DataFrame({"n_words": sizes, "runs": found, "collapsed": kept})


def collapse_runs(
    docs: DataFrame, key: str = "doc_id", text: str = "text", repeats: int = 4, shortest: int = 6
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``runs`` and ``collapsed``.

    Words are separated by ASCII white space and numbered from 0.  ``runs`` holds
    ``start``, ``length`` and ``period`` of every run (see :func:`find_runs`) by
    start, then period.  ``collapsed`` has the words that no run repeats, joined
    by one space: of a run only its first period stays.  NULL and empty texts
    have no runs and an empty ``collapsed``.  Repeated rows and NULL keys are
    kept; other columns are ignored.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            out = _text_runs(frame["text"].tolist(), repeats, shortest)
            out.insert(0, "key", frame["key"])
            yield out

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    runs = "array<struct<start:long,length:long,period:long>>"
    found = slim.mapInPandas(run, f"key {kind}, n_words long, runs {runs}, collapsed string")
    return found.withColumnRenamed("key", key)


def run_report(collapsed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The most repetitive run of each document, and digests of all runs and of
    the collapsed text, so that results can be compared without their texts.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (1000 times length by
    period, rounded down) are those of the run with the most repeats; ties go to
    the smaller start, then period.  Without runs they are NULL.
    """
    ranked = F.transform(
        "runs", lambda r: F.struct((-r["length"] / r["period"]).alias("rank"), r["start"], r["period"], r["length"])
    )
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    lines = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    best = collapsed.withColumn("best", F.array_min(ranked))
    return best.select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        F.col("best.start").alias("start"),
        F.col("best.length").alias("length"),
        F.col("best.period").alias("period"),
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
