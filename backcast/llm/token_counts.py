"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens.  The distinct pre-tokens of a chunk of texts are
merged together as ragged arrays (see ``merges``), and the symbols that survive
are counted.  Nothing is encoded document by document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, text_chunks
from backcast.llm.merges import MergeTable

#: Unicode white space, as the split pattern means it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The published split pattern of byte-level BPE vocabularies.
PRE_TOKEN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
#: A blank with white space on both sides, which pre-tokens can reach across.
WIDE_GAP = re.compile(r"\s \s")
#: Distinct words whose counts a worker remembers.
REMEMBERED = 80_000


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, special tokens of
    the text included, without adding any."""

    def __init__(self, definition: str):
        self.table = MergeTable(definition)
        added = sorted((t["content"] for t in json.loads(definition)["added_tokens"]), key=len)
        self.special = regex.compile("|".join(map(regex.escape, reversed(added))) or r"(?!)")
        self.pieces = regex.compile(PRE_TOKEN).findall
        self.known: dict[str, int] = {}  # tokens of a word with the blank before it

    def _surviving(self, groups: list[list[str]]) -> list[int]:
        """Symbols left after merging each group's pre-tokens."""
        flat = [piece.encode() for group in groups for piece in group]
        counts = self.table.merge(*self.table.symbols(flat))[1]
        ends = np.cumsum([0, *map(len, groups)])
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[ends]).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.

        Pre-tokens never reach from a word over the blank after it, unless
        white space stands on both sides of that blank.  So other texts are
        counted from their distinct words.
        """
        words, rest, extra = [], [], []
        for text in texts:
            parts = self.special.split(text)
            extra.append(len(parts) - 1)
            led, loose = [], []
            for part in parts:
                first, *more = [part] if WIDE_GAP.search(part) else part.split(" ")
                loose += self.pieces(first)
                led += more
            words.append(led)
            rest.append(loose)
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*words).difference(self.known))
        counts = self._surviving(rest + [self.pieces(" " + word) for word in new])
        self.known.update(zip(new, counts[len(texts) :], strict=True))
        get = self.known.__getitem__
        return [n + m + sum(map(get, led)) for n, m, led in zip(extra, counts, words, strict=False)]


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 512, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """One row per input row: ``key``, UTF-8 ``n_bytes``, ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    A NULL or empty text has no bytes and no tokens.  Repeated rows and NULL
    keys are kept; other columns are ignored.  The vocabulary file is read once
    and broadcast, its size being that of the vocabulary.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(definition.value)
        for frame in text_chunks(frames):
            yield pd.DataFrame(
                {
                    "key": frame["key"],
                    "n_bytes": frame["n_bytes"],
                    "n_tokens": np.array(counter.count(frame["text"].tolist()), np.int64),
                }
            )

    slim = docs.select(
        F.col(key).alias("key"),
        F.col(text).alias("text"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
    )
    counted = slim.mapInPandas(
        run, f"key {slim.schema['key'].dataType.simpleString()}, n_bytes long, n_tokens long"
    )
    return counted.select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document, and whether each exceeds 512 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
