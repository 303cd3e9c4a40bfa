"""Near-duplicate documents by HyperMinHash signatures and exact confirmation.

The hashes of a document's word shingles are dealt into buckets.  A bucket keeps
its smallest hash as a short register: the count of leading zeros and the first
mantissa bits.  Registers are joined into bands, and documents that share a band
are candidates.  Candidates that hang together form a family.  Within a family,
pairs whose registers suggest enough similarity (corrected for registers that
agree by chance) are confirmed on their full shingle sets.

A large family is cut into blocks.  Every block is compared with the first one, which
links most members of most families.  Members that still hang apart from the rest
then meet every block by their registers, and only likely partners send their texts
again.

Texts with equal shingle sets are handled as one, and a family yields a spanning
forest of its links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, saved, text_chunks
from backcast.llm.graph import components

#: Words in a shingle.
WORDS = 5
#: Buckets of a signature.
BUCKETS = 256
#: Highest chance that two sets at the threshold share no band.
MISSED = 1 / 25_000
#: Mantissa bits of a register.
MANTISSA = 10
#: How far a register estimate may fall below the threshold before a pair is
#: dropped: over six standard errors of an estimate from ``BUCKETS`` registers.
MARGIN = 0.15
#: Sets and shingles in one block of a family.
BLOCK_SETS = 2_000
BLOCK_SHINGLES = 4_000_000
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_SPREAD2 = np.uint64(0xBF58476D1CE4E5B9)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * _SPREAD2
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text, one after the other, and their counts.

    Words are separated by ASCII white space and A-Z count as a-z.  A text with
    fewer than ``WORDS`` words has one shingle, and one without words none.
    """
    words = [text.encode().lower().split() for text in texts]
    n = np.fromiter(map(len, words), np.int64, len(words))
    flat = [w for found in words for w in found]
    if not flat:
        return np.empty(0, np.uint64), n
    hashes = pd.util.hash_array(np.array(flat, dtype=object), categorize=False)
    owner = np.repeat(np.arange(len(n)), n)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(n) - n, n)
    left = n[owner] - place  # words from here to the end of the text
    whole = (left >= WORDS) | (place == 0)
    shingles = np.zeros(len(flat), np.uint64)
    for i in range(WORDS):
        more = np.zeros(len(flat), np.uint64)
        more[: max(0, len(flat) - i)] = hashes[i:]
        shingles = np.where(left > i, _mix(shingles * _SPREAD + more), shingles)
    shingles, owner = shingles[whole], owner[whole]
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(owner), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(n))


def signatures(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of every set, one row each (no row may be empty).

    A bucket that no shingle falls into borrows the register of another one,
    tried in an order that depends on the bucket alone.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    mixed = _mix(shingles * _SPREAD)
    cell = owner * BUCKETS + (mixed % np.uint64(BUCKETS)).astype(np.int64)
    value = mixed >> np.uint64(8)
    order = np.lexsort((value, cell))
    first = order[np.flatnonzero(np.diff(cell[order], prepend=-1))]
    # the exponent of the smallest hash is its leading zeros, then come the mantissa bits
    mantissa, exponent = np.frexp(value[first].astype(np.float64) + 1)
    register = (56 - exponent) * (1 << MANTISSA) + ((2 * mantissa - 1) * (1 << MANTISSA)).astype(np.int64)
    out = np.full(len(counts) * BUCKETS, -1, np.int32)
    out[cell[first]] = register
    out = out.reshape(-1, BUCKETS)
    holes = np.argwhere(out < 0)
    tries = np.uint64(0)
    filled = out.copy()
    while len(holes):
        tries += np.uint64(1)
        other = _mix((holes[:, 1].astype(np.uint64) + tries * np.uint64(BUCKETS)) * _SPREAD)
        found = out[holes[:, 0], (other % np.uint64(BUCKETS)).astype(np.int64)]
        good = found >= 0
        filled[holes[good, 0], holes[good, 1]] = found[good]
        holes = holes[~good]
    return filled


def band_rows(threshold: float) -> int:
    """Registers in a band: the most by which few enough similar sets are missed."""
    fits = [n for n in range(1, BUCKETS + 1) if (1 - threshold**n) ** (BUCKETS // n) <= MISSED]
    return max(fits, default=1)


def register_levels(counts: np.ndarray) -> np.ndarray:
    """For sets of the given sizes, how a register's count of leading zeros is spread.

    The dot product of two rows over ``2**MANTISSA`` is the share of registers
    in which two unrelated sets agree by chance.
    """
    per_bucket = np.maximum(counts, BUCKETS)[:, None] / BUCKETS
    return np.diff(np.exp(-per_bucket * 2.0 ** -np.arange(50)), axis=1, append=1)


def likely_partners(
    i: int, others: np.ndarray, counts: np.ndarray, registers: np.ndarray, levels: np.ndarray, threshold: float
) -> np.ndarray:
    """Those of the sets ``others`` whose size and registers suggest a Jaccard index of
    ``threshold`` with set ``i``."""
    small, large = np.minimum(counts[others], counts[i]), np.maximum(counts[others], counts[i])
    others = others[small >= threshold * large - 1e-9]
    agree = (registers[others] == registers[i]).mean(axis=1)
    by_chance = levels[others] @ levels[i] / (1 << MANTISSA)
    return others[(agree - by_chance) / (1 - by_chance) >= threshold - MARGIN]


def similar_sets(shingles: np.ndarray, counts: np.ndarray, threshold: float) -> list[tuple[int, int]]:
    """A spanning forest of the links between sets with a Jaccard index of at
    least ``threshold``, as index pairs."""
    registers, levels = signatures(shingles, counts), register_levels(counts)
    _, codes = np.unique(shingles, return_inverse=True)
    starts = np.cumsum(counts) - counts
    group = np.arange(len(counts))
    marked = np.zeros(codes.max(initial=-1) + 1, bool)
    links = []
    for i in range(len(counts) - 1):
        rest = np.arange(i + 1, len(counts))
        rest = likely_partners(i, rest[group[rest] != group[i]], counts, registers, levels, threshold)
        if not len(rest):
            continue
        own = codes[starts[i] : starts[i] + counts[i]]
        marked[own] = True
        ends = np.cumsum(counts[rest])
        at = np.arange(ends[-1]) + np.repeat(starts[rest] - (ends - counts[rest]), counts[rest])
        both = np.add.reduceat(marked[codes[at]].astype(np.int64), ends - counts[rest])
        marked[own] = False
        union = counts[rest] + counts[i] - both
        for j in rest[100 * both >= round(100 * threshold) * union].tolist():
            if group[j] != group[i]:
                links.append((i, j))
                group[group == group[j]] = group[i]
    return links


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _dealt(members: DataFrame, block: str, salt: int = 0) -> DataFrame:
    """``members`` of families with the number of blocks their family is cut into
    (``<block>s``) and their own ``block``, from 0."""
    sets, shingles = F.count(F.lit(1)) / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES
    size = members.groupBy("family").agg(F.greatest(F.ceil(sets), F.ceil(shingles)).alias(f"{block}s"))
    # a saved table of sizes lets the join split a large family
    return members.join(saved(size), "family").withColumn(
        block, F.pmod(F.xxhash64("key", F.lit(salt)), F.col(f"{block}s"))
    )


def _all(blocks: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))


def first_meetings(dealt: DataFrame) -> DataFrame:
    """``key``, ``family`` and ``meet``: every block of a family meets the first one.

    There are at most about twice as many rows as members.
    """
    first = dealt.where("block = 0").select("key", "family", _all("blocks").alias("meet"))
    return first.union(dealt.where("block > 0").select("key", "family", "block"))


def _stray_meetings(slim: DataFrame, dealt: DataFrame, found: DataFrame, threshold: float) -> DataFrame:
    """Members of families with over two blocks that may have links not found yet, as
    ``key``, ``family`` and ``meet``.  ``found`` has the components known so far.

    Strays are members outside the largest component of their family.  A missing link
    has a stray at one end at least, so blocks of strays meet all blocks.
    """
    grouped = dealt.where("blocks > 2").join(found.withColumnRenamed("node", "key"), "key", "left")
    grouped = saved(grouped.withColumn("component", F.coalesce("component", "key")))
    largest = grouped.groupBy("family", "component").agg(F.count(F.lit(1)).alias("n"))
    largest = largest.groupBy("family").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
    strays = _dealt(grouped.join(largest, "family").where("component != largest").drop("largest"), "stray_block", 1)
    open_families = strays.select("family", "stray_blocks").distinct()
    members = grouped.join(open_families, "family")

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            shingles, counts = shingle_sets(frame["text"].tolist())
            registers = signatures(shingles, counts[counts > 0]).astype(np.uint16)
            yield pd.DataFrame(
                {"key": frame["key"][counts > 0].astype(object), "n": counts[counts > 0], "registers": [r.tobytes() for r in registers]}
            )

    kind = slim.schema["key"].dataType.simpleString()
    texts = slim.join(members.select("key").distinct(), "key", "left_semi")
    sketches = saved(texts.mapInPandas(sketch, f"key {kind}, n long, registers binary").dropDuplicates(["key"]))
    guests = strays.withColumns({"guest": F.lit(True), "block": _all("blocks")})
    hosts = members.withColumns({"guest": F.lit(False), "stray_block": _all("stray_blocks")})
    meet = (F.col("stray_block") * F.col("blocks") + F.col("block")).alias("meet")
    visits = [each.select("key", "family", meet, "component", "guest") for each in (guests, hosts)]

    def likely(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.reset_index(drop=True)
        counts, component = frame["n"].to_numpy(), frame["component"].to_numpy()
        registers = np.frombuffer(b"".join(frame["registers"]), np.uint16).reshape(-1, BUCKETS)
        levels, needed = register_levels(counts), np.zeros(len(frame), bool)
        hosts = np.flatnonzero(~frame["guest"])
        for i in np.flatnonzero(frame["guest"]):
            partners = likely_partners(i, hosts[component[hosts] != component[i]], counts, registers, levels, threshold)
            needed[partners] = True
            needed[i] = len(partners) > 0
        return frame.loc[needed, ["key", "family", "meet"]].drop_duplicates().astype(object)

    meetings = visits[0].union(visits[1]).join(sketches, "key").groupBy("family", "meet")
    return meetings.applyInPandas(likely, f"key {kind}, family {kind}, meet long")


def near_duplicates(docs: DataFrame, threshold: float = 0.85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets have a Jaccard index of at least
    ``threshold`` (in hundredths).  ``component_id`` is the smallest key
    reachable over links, and ``kept`` marks its document.  A text without words
    (or NULL) is linked with nothing.  A row with a NULL key is a document of
    its own that is kept and linked with nothing.  Rows of equal key are one
    node, and all of them are kept or none.
    """

    rows = band_rows(threshold)
    n_bands = BUCKETS // rows

    def sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            shingles, counts = shingle_sets(frame["text"].tolist())
            some = counts > 0
            ends = np.concatenate([[0], np.cumsum(shingles, dtype=np.uint64)])[np.concatenate([[0], np.cumsum(counts)])]
            twice = np.concatenate([[0], np.cumsum(_mix(shingles), dtype=np.uint64)])
            twice = twice[np.concatenate([[0], np.cumsum(counts)])]
            bands: list = [None] * len(frame)
            registers = signatures(shingles, counts[some]) if some.any() else np.empty((0, BUCKETS), np.int32)
            codes = np.zeros((len(registers), n_bands), np.uint64)
            for i in range(rows):
                codes = _mix(codes * _SPREAD + registers[:, i : n_bands * rows : rows].astype(np.uint64))
            codes += np.arange(n_bands, dtype=np.uint64) * _SPREAD
            for row, code in zip(np.flatnonzero(some), _signed(codes), strict=True):
                bands[row] = code
            yield pd.DataFrame(
                {
                    "key": frame["key"].astype(object),
                    "n_shingles": counts,
                    "sum1": _signed(np.diff(ends)),
                    "sum2": _signed(np.diff(twice)),
                    "bands": bands,
                }
            )

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = slim.schema["key"].dataType.simpleString()
    schema = f"key {kind}, n_shingles long, sum1 long, sum2 long, bands array<long>"
    sketches = saved(slim.mapInPandas(sketch, schema))
    known = sketches.where("key IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "sum1", "sum2"]
    first = known.groupBy(*same).agg(F.min("key").alias("first"))  # of the documents with equal sets
    copies = known.select("key", *same).join(first, same).where("key != first")

    bands = known.join(first.select(F.col("first").alias("key")).distinct(), "key", "left_semi")
    bands = bands.select("key", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("key").alias("b"), F.max("key").alias("most")).where("b != most")
    families = components(bands.join(shared, "band").select(F.col("key").alias("a"), "b"))
    families = families.select(F.col("node").alias("key"), F.col("component").alias("family"))

    def confirm(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates("key").sort_values("key", ignore_index=True)
        shingles, counts = shingle_sets(frame["text"].fillna("").tolist())
        keys = frame["key"][counts > 0].tolist()
        links = similar_sets(shingles, counts[counts > 0], threshold)
        return pd.DataFrame({"a": [keys[i] for i, _ in links], "b": [keys[j] for _, j in links]}, dtype=object)

    def confirmed(meetings: DataFrame) -> DataFrame:
        return slim.join(meetings, "key").groupBy("family", "meet").applyInPandas(confirm, f"a {kind}, b {kind}")

    dealt = _dealt(families.join(known.select("key", "n_shingles").distinct(), "key"), "block")
    links = confirmed(first_meetings(dealt)).union(copies.select(F.col("key").alias("a"), F.col("first").alias("b")))
    if not dealt.where("blocks > 2").isEmpty():  # two blocks have met each other
        joined = components(links)
        links = joined.union(confirmed(_stray_meetings(slim, dealt, joined, threshold))).toDF("a", "b")
    found = components(links).select(F.col("node").alias("key"), F.col("component").alias("component_id"))
    out = sketches.select("key", "n_shingles").join(found, "key", "left")
    out = out.withColumn("component_id", F.coalesce("component_id", "key"))
    kept = F.col("component_id").eqNullSafe(F.col("key"))
    return out.withColumn("kept", kept).withColumnRenamed("key", key)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
