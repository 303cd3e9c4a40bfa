"""Token counts and the BPE codec against the vocabularies' own library."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from backcast.llm.bpe_codec import WordCodec, encode_texts
from backcast.llm.token_counts import TokenCounter, count_tokens


def _path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts() -> list[str]:
    """Invented texts with odd characters, runs, gaps and special tokens."""
    rng = random.Random(3)
    pool = "ab cdEF'sS'tΣσİé́  \x1c\x85\n\t  12½!!%%漢字ひ한ßſK​🙂aaaA"
    texts = ["".join(rng.choice(pool) for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    return [*texts, "", "a" * 5000, "ha" * 3000, "x<|endoftext|><|endoftext|> y", "a   b \n c", " "]


def test_counts_match_library():
    library = Tokenizer.from_file(_path("byte_bpe_50k.json"))
    texts = _texts()
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    with open(_path("byte_bpe_50k.json"), encoding="utf-8") as file:
        assert TokenCounter(file.read()).count(texts) == want


def test_codec_matches_library():
    library = Tokenizer.from_file(_path("word_bpe_49k.json"))
    texts = _texts()
    with open(_path("word_bpe_49k.json"), encoding="utf-8") as file:
        codec = WordCodec(file.read())
    want = library.encode_batch(texts, add_special_tokens=False)
    for ids, expected in zip(codec.encode(texts), want, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert codec.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


@pytest.fixture
def odd_rows(spark):
    rows = [(1, "Some words.", 9), (1, "Some words.", 9), (None, "x", 0), (2, None, 1), (3, "", 1), (4, "a b " * 40_000, 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")


def test_odd_rows(odd_rows):
    """Repeated rows, NULLs, empty and long texts, and a column with a clashing name."""
    counts = count_tokens(odd_rows, _path("byte_bpe_50k.json")).collect()
    got = sorted((r.doc_id or 0, r.n_bytes, r.n_tokens, r.over_limit) for r in counts)
    assert got == [(0, 1, 1, False), (1, 11, 3, False), (1, 11, 3, False), (2, 0, 0, False), (3, 0, 0, False),
                   (4, 160_000, 80_001, True)]
    codes = {r.doc_id: r for r in encode_texts(odd_rows, _path("word_bpe_49k.json"), digests=True).collect()}
    assert codes[2].n_tokens == codes[3].n_tokens == 0
    assert codes[2].ids_sha256 == codes[3].decoded_sha256 == hashlib.sha256(b"").hexdigest()
    assert codes[4].n_tokens == 80_000


def test_empty_table(odd_rows):
    none = odd_rows.where("false")
    assert count_tokens(none, _path("byte_bpe_50k.json")).count() == 0
    assert encode_texts(none, _path("word_bpe_49k.json")).columns == ["doc_id", "n_tokens", "ids", "decoded"]
