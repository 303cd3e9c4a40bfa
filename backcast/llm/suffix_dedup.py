"""Removal of long repeated byte strings with a sampled suffix array.

A string of ``length`` bytes is a window.  Windows are handled by anchors: the
anchor of a window is the place of its smallest ``GRAM``-byte hash, so equal
windows have it at the same offset.  Neighbouring windows share an anchor, and
only anchors are compared.  One whose gram occurs once has no repeated window.
One whose whole surroundings occur again has only repeated windows.

The rest are suffixes that start alike.  Sampled splitters range-partition them
by their leading bytes.  Each bucket sorts its suffixes, and the bytes before
them backwards, by multikey quicksort.  Two windows are equal if both orders
keep them together for as many bytes as the window reaches to either side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, release_memory, saved, text_chunks

#: Leading bytes of a suffix that splitters compare.
LEAD = 32
#: Different surroundings of one gram beyond which its windows are counted one by one.
CROWDED = 20_000
#: Suffixes that a bucket sorts at a time (more only if they start alike).
SORTED_ROWS = 20_000
#: Window starts of a text worked on at a time.
SLICE = 1_000_000
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(0xD6E8FEB86659FD93, -1, 2**64))
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(n, base)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:n]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _SPREAD
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substrings of a byte string."""

    def __init__(self, codes: np.ndarray):
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_CODES[codes] * _power(_BASE, len(codes)), out=sums[1:])
        self.sums = sums

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * _power(_INVERSE, len(self.sums))[starts])

    def all(self, size: int) -> np.ndarray:
        """Hashes of all substrings of ``size`` bytes."""
        n = max(0, len(self.sums) - size)
        return _mix((self.sums[size:] - self.sums[:n]) * _power(_INVERSE, len(self.sums))[:n])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.uint64(2**64 - 1))
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(after[:n], before[width - 1 : width - 1 + n])


def anchors(text: np.ndarray, ends: np.ndarray, length: int, gram: int) -> dict[str, np.ndarray]:
    """Anchors of all windows in documents laid end to end in ``text``.

    ``ends`` holds where each document ends.  Returns the first and last window
    start of each anchor, its place, and hashes of its gram and surroundings.
    """
    none = np.empty(0, np.int64)
    if len(text) < length:
        return {"first": none, "last": none, "at": none, "gram": none, "around": none}
    hashes = Hashes(text)
    bits = np.uint64(int(len(text)).bit_length())
    grams = hashes.all(gram)
    ranked = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
    at = (_smallest(ranked, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    whole = np.ones(len(at) + 1, bool)  # windows within one document
    for end in ends[ends < len(text)].tolist():
        whole[max(0, end - length + 1) : end] = False
    at[~whole[:-1]] = -1
    first = np.flatnonzero(np.diff(at, prepend=-2))
    last = np.append(first[1:], len(at)) - 1
    inside = at[first] >= 0
    first, last = first[inside], last[inside]
    at = at[first]
    around = hashes.of(first, last + length) + _mix((at - first).astype(np.uint64) + _BASE)
    return {"first": first, "last": last, "at": at, "gram": grams[at].view(np.int64), "around": around.view(np.int64)}


def multikey_sort(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of byte rows, and how many leading bytes each shares with the one before.

    Rows are split by eight bytes at a time, and only ties are split further.
    """
    words = np.ascontiguousarray(rows).view(">u8").astype(np.uint64)
    order = np.arange(len(rows))
    part = np.zeros(len(rows), np.int64)  # rows at these places are equal so far
    open_ = order.copy()
    for depth in range(words.shape[1]):
        if len(open_) < 2:
            break
        value = words[order[open_], depth]
        by = np.lexsort((value, part[open_]))
        order[open_] = order[open_][by]
        value = value[by]
        new = np.diff(part[open_], prepend=-1) != 0
        new[1:] |= value[1:] != value[:-1]
        part[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
    shared = np.zeros(len(rows), np.int64)
    same = rows[order[1:]] == rows[order[:-1]]
    shared[1:] = np.where(same.all(axis=1), rows.shape[1], same.argmin(axis=1))
    return order, shared


def _padded(parts: list[np.ndarray], width: int) -> np.ndarray:
    out = np.zeros((len(parts), -(-width // 8) * 8), np.uint8)
    for row, part in zip(out, parts, strict=True):
        row[: len(part)] = part
    return out


def repeated_windows(texts: list[bytes], before: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Windows of some surroundings that occur in others of the same list.

    ``before[i]`` bytes of text i precede its anchor.  Returns text index, first
    and last window start of every run of repeated windows.
    """
    codes = [np.frombuffer(t, np.uint8) for t in texts]
    least = before - (np.fromiter(map(len, texts), np.int64, len(texts)) - length)
    width = int(before.max()) + 1
    after_order, after_shared = multikey_sort(_padded([c[b:] for c, b in zip(codes, before, strict=True)], length))
    back_order, back_shared = multikey_sort(_padded([c[:b][::-1] for c, b in zip(codes, before, strict=True)], width))
    found = np.zeros((len(texts), width + 1), bool)  # by bytes from window start to anchor
    after, back = np.empty(len(texts), np.int64), np.empty(len(texts), np.int64)
    for offset in range(int(least.min()), width):
        rows = np.flatnonzero((least <= offset) & (offset <= before))
        if len(rows) < 2:
            continue
        after[after_order] = np.cumsum(after_shared < length - offset)
        back[back_order] = np.cumsum(back_shared < offset)
        key = after[rows] * (len(texts) + 1) + back[rows]
        order = np.argsort(key)
        tie = np.flatnonzero(np.diff(key[order]) == 0)
        found[rows[order[tie]], offset] = found[rows[order[tie + 1]], offset] = True
    edges = np.diff(found.astype(np.int8), axis=1, prepend=0)
    row, low = np.nonzero(edges > 0)
    high = np.nonzero(edges < 0)[1] - 1
    return row, before[row] - high, before[row] - low


def _bytes(texts: list[str], length: int) -> Iterator[tuple[int, int, bytes]]:
    """Each text's index and bytes, long ones in overlapping slices with their start."""
    for i, text in enumerate(texts):
        raw = text.encode()
        for start in range(0, max(1, len(raw) - length + 1), SLICE):
            yield i, start, raw[start : start + SLICE + length - 1]


def repeated_spans(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """``text_key`` and ``spans`` of every text that holds a string of ``length``
    bytes which also starts anywhere else in the table.

    ``text_key`` is the text's MD5.  ``spans`` are the maximal runs of bytes
    covered by such strings, as ordered structs of ``start`` and ``end``.
    """
    gram = length // 3
    slim = docs.select(F.unhex(F.md5(F.col(text))).alias("text_key"), F.col(text).alias("text"))
    slim = slim.where(F.octet_length("text") >= length)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            owner, offset, raw = zip(*_bytes(frame["text"].tolist(), length), strict=True)
            ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
            out = anchors(np.frombuffer(b"".join(raw), np.uint8), ends, length, gram)
            piece = np.searchsorted(ends, out["first"], side="right")
            shift = np.array(offset)[piece] - np.concatenate([[0], ends])[piece]
            keys = frame["text_key"].to_numpy()[np.array(owner)[piece]]
            places = {name: out[name] + shift for name in ("first", "last", "at")}
            yield pd.DataFrame({"text_key": keys, "gram": out["gram"], "around": out["around"], **places})

    schema = "text_key binary, gram long, around long, first long, last long, at long"
    found = slim.mapInPandas(find, schema)
    grams = found.groupBy("gram").agg(
        F.count(F.lit(1)).alias("n"), (F.min("around") != F.max("around")).alias("mixed")
    )
    # saved first, so that the join can split a gram that very many places share
    often = saved(grams.where("n > 1").select("gram", "mixed"))
    repeated = saved(found.join(often, "gram"))

    # surroundings that differ though they share a gram
    kinds = repeated.where("mixed").groupBy("gram", "around").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "first", "last", "at")).alias("place")
    )
    crowded = kinds.groupBy("gram").agg((F.count(F.lit(1)) > CROWDED).alias("crowded"))
    kinds = saved(kinds.join(crowded, "gram").select("gram", "around", "n", "place.*", "crowded"))
    wanted = kinds.groupBy("text_key").agg(
        F.collect_list(F.struct("gram", "around", "n", "first", "last", "at", "crowded")).alias("wanted")
    )

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            rows = []
            for text, places in zip(frame["text"], frame["wanted"], strict=True):
                raw = text.encode()
                for p in places:
                    around = raw[p["first"] : p["last"] + length]
                    lead = raw[p["at"] : p["at"] + LEAD]
                    rows.append((p["gram"], p["around"], p["n"], lead, p["at"] - p["first"], around, p["crowded"]))
            yield pd.DataFrame(rows, columns=["gram", "around", "n", "lead", "before", "bytes", "crowded"])

    schema = "gram long, around long, n long, lead binary, before long, bytes binary, crowded boolean"
    # one copy of each text is enough, since ``n`` counts the places in all of them
    texts = slim.dropDuplicates(["text_key"])
    suffixes = texts.join(wanted, "text_key").select("text", "wanted").mapInPandas(cut, schema)
    if kinds.where("crowded").limit(1).count():
        suffixes = saved(suffixes)
        windows = _count_windows(suffixes.where("crowded"), length)
        suffixes = suffixes.where("NOT crowded")
    else:
        windows = None

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in _whole_leads(frames):
            bucket = bucket.reset_index(drop=True)
            row, first, last = repeated_windows(bucket["bytes"].tolist(), bucket["before"].to_numpy(), length)
            named = bucket[["gram", "around", "n"]].iloc[row].reset_index(drop=True)
            yield named.assign(low=first, high=last)[named["n"] == 1].drop(columns="n")
        release_memory()

    # equal windows have the same gram, so a common opening is parted by the grams behind it
    ranges = suffixes.select("gram", "around", "n", "lead", "before", "bytes").repartitionByRange("lead", "gram")
    runs = ranges.sortWithinPartitions("lead", "gram").mapInPandas(compare, "gram long, around long, low long, high long")
    runs = runs.union(windows) if windows is not None else runs

    # surroundings that occur again are repeated as a whole, so runs are those of single ones
    singles = kinds.where("n = 1").select("gram", "around")
    everything = repeated.where("mixed").join(singles, ["gram", "around"], "left_anti")
    everything = everything.union(repeated.where("NOT mixed").select(*everything.columns))
    some = repeated.where("mixed").join(runs, ["gram", "around"])
    low = F.col("first") + F.col("low")
    some = some.select("text_key", low.alias("start"), (F.col("first") + F.col("high") + length).alias("end"))
    pieces = everything.select("text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    pieces = pieces.union(some).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("pieces"))
    return pieces.select("text_key", _merged(F.array_sort("pieces")).alias("spans"))


def _merged(pieces):
    """Ordered intervals with those that touch or overlap joined."""

    def add(spans, piece):
        last = F.element_at(spans, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], piece["end"]).alias("end"))
        joined = F.concat(F.slice(spans, F.lit(1), F.size(spans) - 1), F.array(longer))
        return F.when(piece["start"] <= last["end"], joined).otherwise(F.concat(spans, F.array(piece)))

    return F.aggregate(F.slice(pieces, F.lit(2), F.size(pieces)), F.slice(pieces, 1, 1), add)


def _whole_leads(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Frames of about ``SORTED_ROWS`` ordered rows that never part equal leads of one gram."""
    kept: list[pd.DataFrame] = []
    for frame in frames:
        kept.append(frame)
        if sum(map(len, kept)) < SORTED_ROWS:
            continue
        rows = pd.concat(kept, ignore_index=True)
        last = rows.iloc[-1]
        tail = int(((rows["lead"] == last["lead"]) & (rows["gram"] == last["gram"])).to_numpy().argmax())
        if tail:
            yield rows.iloc[:tail]
        kept = [rows.iloc[tail:]]
    if kept and sum(map(len, kept)):
        yield pd.concat(kept, ignore_index=True)


def _count_windows(suffixes: DataFrame, length: int) -> DataFrame:
    """Repeated windows of grams with very many surroundings, counted by Spark
    one window at a time instead of sorted in one bucket."""

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for gram, around, before, raw in zip(
                frame["gram"], frame["around"], frame["before"], frame["bytes"], strict=True
            ):
                window = Hashes(np.frombuffer(raw, np.uint8)).all(length).view(np.int64)
                at = np.arange(len(window))
                yield pd.DataFrame({"gram": gram, "around": around, "low": at, "to": before - at, "window": window})

    windows = suffixes.mapInPandas(spread, "gram long, around long, low long, to long, window long")
    often = windows.groupBy("gram", "to", "window").count().where("count > 1").drop("count")
    single = windows.join(suffixes.where("n = 1").select("gram", "around"), ["gram", "around"], "left_semi")
    return single.join(often, ["gram", "to", "window"]).select("gram", "around", "low", F.col("low").alias("high"))


def remove_repeats(docs: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Add ``spans`` and ``kept`` to every row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes covered by a string of
    ``length`` bytes that also starts anywhere else in any text, the same one
    included; all are judged on the input.  ``kept`` (binary) is what remains.
    A NULL text counts as empty.  Strings never cross texts.  Columns that
    ``docs`` has under these names are replaced.
    """
    docs = docs.drop("spans", "kept", "text_key")
    spans = repeated_spans(docs, length, text)
    raw = F.coalesce(F.col(text), F.lit(""))
    out = docs.withColumn("text_key", F.unhex(F.md5(raw))).join(spans, "text_key", "left")
    out = out.withColumn("spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")))
    # what stands before each span, then what follows the last
    whole = raw.cast("binary")
    starts = F.concat(F.array(F.lit(0).cast("long")), F.col("spans.end"))
    ends = F.concat(F.col("spans.start"), F.array(F.octet_length(whole).cast("long")))
    gaps = F.zip_with(
        starts, ends, lambda a, b: F.substring(whole, (a + 1).cast("int"), (b - a).cast("int"))
    )
    joined = F.aggregate(gaps, F.lit("").cast("binary"), lambda kept, gap: F.concat(kept, gap))
    kept = F.when(F.size("spans") > 0, joined).otherwise(whole)
    return out.select(*docs.columns, "spans", kept.alias("kept"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is covered by 400-byte strings that occur again."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_repeats(docs).select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
