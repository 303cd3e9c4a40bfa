"""The stages that prepare documents for training, on small rows."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _documents(n: int, words: int = 150) -> list[tuple]:
    """Invented texts that share no passage."""
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("abcdeinorst", k=6)) for _ in range(words)) for _ in range(n)]
    return [(i, text, "en", "abc"[i % 3], len(text)) for i, text in enumerate(texts)]


def test_mix_keeps_documents_whole(spark):
    """Also of a source of which the mix takes less than all."""
    rows = _documents(90)
    mixed = corpus_pipeline.mix_by_source(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {tuple(r) for r in mixed} <= set(rows)
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    # 1.5 times all words by weights 5, 2 and 1, where the first source gives twice its size at most
    for source, target in (("a", 9000), ("b", 7500), ("c", 3750)):
        assert target - 64 <= words[source] < target + 64 + 150


def test_repeated_rows_leave_one_copy(spark):
    """Rows that came twice, with and without ``doc_id``, pass the stages once and whole."""
    rows = _documents(12)
    nameless = [(None, *r[1:]) for r in rows[8:]]
    other = (2, *rows[7][1:])  # another text under a number in use
    clean = [*rows[:7], other, *nameless]
    empty = [(50, "", "en", "a", 0), (50, "", "en", "a", 0), (None, None, "en", "a", None)]
    near = (60, rows[0][1] + " end", "en", "a", len(rows[0][1]) + 4)
    docs = spark.createDataFrame([*clean, *clean[1:], *nameless, near, *empty], DOCS)
    docs = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert Counter(map(tuple, docs.collect())) == Counter([*clean, *empty])
    docs = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert Counter(map(tuple, docs.collect())) == Counter([*clean, *empty])
    mixed = corpus_pipeline.mix_by_source(spark, docs, "").collect()
    assert mixed and {tuple(r) for r in mixed} <= set(clean)
