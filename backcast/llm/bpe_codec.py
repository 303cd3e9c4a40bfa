"""BPE encoding and decoding with words cut where no token can reach across.

A pair of neighbouring bytes that occurs inside no token of the vocabulary can
never be merged over.  Words are cut at such pairs, the fragments are encoded
independently, and their ids are concatenated.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, text_chunks
from backcast.llm.merges import MergeTable, byte_letters
from backcast.llm.token_counts import SPACE

#: The published split pattern of word-end BPE vocabularies; white space is dropped.
WORD = rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+"
#: Distinct words whose ids a worker remembers.
REMEMBERED = 80_000


class WordCodec:
    """Encodes and decodes texts as the vocabulary's own library does, without
    begin, end or padding tokens."""

    def __init__(self, definition: str):
        self.table = MergeTable(definition)
        added = {t["content"]: t["id"] for t in json.loads(definition)["added_tokens"]}
        longest = sorted(added, key=len, reverse=True)
        self.special = regex.compile(f"({'|'.join(map(regex.escape, longest))})" if added else r"(?!)")
        self.words = regex.compile(WORD).findall
        self.tokens = {i: t for t, i in self.table.vocabulary.items()} | {i: t for t, i in added.items()}
        self.joined = self._joined_pairs()
        self.added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self.known: dict[str, bytes] = {}

    def _joined_pairs(self) -> np.ndarray:
        """``joined[a, b]``: bytes a, b stand side by side inside some token."""
        number = {letter: b for b, letter in enumerate(byte_letters())}
        joined = np.zeros((256, 256), bool)
        for token in self.table.vocabulary:
            stem = token.removesuffix(self.table.suffix) or token
            codes = [number.get(c) for c in stem]
            for a, b in zip(codes, codes[1:], strict=False):
                if a is not None and b is not None:
                    joined[a, b] = True
        return joined

    def _encode_pieces(self, groups: list[list[str]]) -> list[bytes]:
        """Ids of each group of words: all words are cut at pairs that no token
        joins, the fragments are merged independently and their ids chained."""
        words = [word.encode() for group in groups for word in group]
        symbols, lengths = self.table.symbols(words)
        codes = np.frombuffer(b"".join(words), np.uint8)
        starts = np.zeros(len(codes) + 1, bool)
        starts[1:-1] = ~self.joined[codes[:-1], codes[1:]] if len(codes) else False
        ends = np.cumsum(lengths)
        starts[[0, *ends]] = True
        bounds = np.flatnonzero(starts)
        ids, counts = self.table.merge(symbols, np.diff(bounds))
        until = np.concatenate([[0], np.cumsum(counts)])  # ids before each fragment
        of_word = np.concatenate([[0], until[np.searchsorted(bounds, ends)]])
        stops = (4 * of_word[np.cumsum([0, *map(len, groups)])]).tolist()
        raw = ids.astype("<u4").tobytes()
        return [raw[a:b] for a, b in zip(stops, stops[1:], strict=False)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        cut = []
        for text in texts:
            parts = self.special.split(text)
            found: list[tuple[bytes, list[str]]] = []
            for i in range(0, len(parts), 2):
                plain = unicodedata.normalize("NFC", parts[i]).replace("Σ", "σ").lower()
                after = self.added[parts[i + 1]] if i + 1 < len(parts) else b""
                # separators that str.split drops but the vocabulary keeps as symbols
                odd = any(c in plain for c in "\x1c\x1d\x1e\x1f")
                found.append((after, self.words(plain) if odd else plain.split()))
            cut.append(found)
        new = list({w for found in cut for _, words in found for w in words}.difference(self.known))
        self.known.update(zip(new, self._encode_pieces([self.words(w) for w in new]), strict=True))
        get = self.known.__getitem__
        return [b"".join([b"".join(map(get, words)) + after for after, words in found]) for found in cut]

    def decode(self, ids: bytes) -> str:
        """Token strings of ``ids`` joined by blanks, special tokens kept."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def _codec(definition: str) -> WordCodec:
    return WordCodec(definition)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, text: str = "text", key: str = "doc_id", digests: bool = False, decode: bool = True
) -> DataFrame:
    """One row per input row: ``key``, ``n_tokens``, and its ``ids`` (array)
    with the ``decoded`` text, or with ``digests`` their SHA-256 instead:
    ``ids_sha256`` and ``decoded_sha256``.  Without ``decode`` there is no decoded
    text.

    A NULL or empty text has no ids and decodes to an empty text.  Repeated
    rows and NULL keys are kept; other columns are ignored.  The vocabulary
    file is read once and broadcast, its size being that of the vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = _codec(definition.value)
        for frame in text_chunks(frames):
            encoded = codec.encode(frame["text"].tolist())
            out = {"key": frame["key"], "n_tokens": [len(x) // 4 for x in encoded]}
            if digests:
                out["ids_sha256"] = [hashlib.sha256(x).hexdigest() for x in encoded]
            else:
                out["ids"] = [np.frombuffer(x, "<u4").astype(np.int32) for x in encoded]
            if decode and digests:
                out["decoded_sha256"] = [hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in encoded]
            elif decode:
                out["decoded"] = [codec.decode(x) for x in encoded]
            yield pd.DataFrame(out)

    slim = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    results = "ids_sha256 string" if digests else "ids array<int>"
    if decode:
        results += ", decoded_sha256 string" if digests else ", decoded string"
    kind = slim.schema["key"].dataType.simpleString()
    return slim.mapInPandas(run, f"key {kind}, n_tokens long, {results}").withColumnRenamed("key", key)


def document_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and decoded text of every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_texts(read_table(spark, folder, "documents"), path, digests=True)
