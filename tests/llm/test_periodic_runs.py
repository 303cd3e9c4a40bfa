"""Periodic runs against a search over all periods and starts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from backcast.llm.periodic_runs import collapse_runs, find_runs, run_report

DOCS = "doc_id long, text string, runs string"


def _runs(words: list, repeats: int = 4, shortest: int = 6) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(shortest, repeats * period):
                found.setdefault((start, length), period)  # a smaller period came first
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def _words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 6])) for _ in range(rng.randint(0, 70))]
    if words and rng.random() < 0.6:
        at, period = rng.randrange(len(words)), rng.randint(1, 9)
        words[at:] = [words[at + (i - at) % min(period, len(words) - at)] for i in range(at, len(words))]
    return words


@pytest.mark.parametrize(("repeats", "shortest"), [(4, 6), (2, 2), (3, 4), (2, 7)])
def test_runs_equal_brute_force(repeats, shortest):
    rng = random.Random(repeats)
    for _ in range(800):
        words = _words(rng)
        found = find_runs(np.array([*words, 99]), repeats, shortest)
        assert [tuple(r) for r in found.tolist()] == _runs(words, repeats, shortest)


def test_collapsed_documents(spark):
    rng = random.Random(8)
    texts = [" \n".join("abécde"[w] for w in _words(rng)) for _ in range(200)]
    line = "one line of a page that was sent again and again "
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    rows += [(900, None, None), (901, " \t ", None), (None, "a a a a a a a", None), (1, texts[1], "x")]
    rows += [(902, line * 20_000 + "end", None), (903, "a a " * 7, None)]
    docs = spark.createDataFrame(rows, DOCS)
    collapsed = collapse_runs(docs)
    found = {r.doc_id: r for r in collapsed.collect()}
    assert collapsed.count() == len(rows)
    for key, text, _ in rows:
        words = "".join(" " if c in " \t\n" else c for c in text or "").split(" ")
        words = [w for w in words if w]
        runs = [(0, 220_000, 11)] if key == 902 else _runs(words)
        assert [tuple(r) for r in found[key].runs] == runs and found[key].n_words == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[key].collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert found[902].collapsed == line + "end" and found[None].collapsed == "a"
    assert collapse_runs(docs.where("false")).count() == 0


def test_report_names_the_most_repetitive_run(spark):
    text = "a b a b a b a b a b x c c c c c c y d d d d d d"
    docs = spark.createDataFrame([(1, text, ""), (2, "no run", "")], DOCS)
    first, second = run_report(collapse_runs(docs)).orderBy("doc_id").collect()
    digest = hashlib.sha256(b"0,10,2\n11,6,1\n18,6,1\n").hexdigest()
    assert tuple(first)[:7] == (1, 3, 11, 6, 1, 6000, digest)
    assert first.collapsed_sha256 == hashlib.sha256(b"a b x c y d").hexdigest()
    assert tuple(second)[1:6] == (0, None, None, None, None)
    assert second.runs_sha256 == hashlib.sha256(b"").hexdigest()
