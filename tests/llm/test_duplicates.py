"""Repeated spans and near-duplicates against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from backcast.llm import near_dedup, suffix_dedup
from backcast.llm.graph import components
from backcast.llm.near_dedup import near_duplicates
from backcast.llm.suffix_dedup import multikey_sort, remove_repeats

WORDS = "stone river lamp über green quick slow seven paper wind été cloud north metal grain".split()
SCHEMA = "doc_id long, text string, kept string, source string"


def _corpus(seed: int) -> list[tuple]:
    """Invented texts: copies, edited copies, shared passages, runs and odd rows."""
    rng = random.Random(seed)

    def words(n: int) -> list[str]:
        return [rng.choice(WORDS) + str(rng.randint(0, 50)) for _ in range(n)]

    base, passage = words(120), " ".join(words(40))
    texts = [" ".join(words(rng.randint(0, 150))) for _ in range(30)]
    texts += [" ".join(base)] * 4
    for edits in range(25):
        copy = list(base)
        for _ in range(edits % 6):
            copy[rng.randrange(len(copy))] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(words(20)) + passage[i:] + " ".join(words(20)) for i in range(8)]
    texts += ["a" * 700, "ab" * 300, "one two", "ONE two", "", None, " \n", passage + passage]
    return [(i, text, "x", None) for i, text in enumerate(texts)]


def _repeated(texts: list[str | None], length: int) -> list[bytes]:
    raw = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for r in raw:
        for i in range(len(r) - length + 1):
            seen[r[i : i + length]] = seen.get(r[i : i + length], 0) + 1
    out = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append(bytes(np.frombuffer(r, np.uint8)[~gone]))
    return out


@pytest.mark.parametrize("crowded", [20_000, 3])
def test_repeats_match_brute_force(spark, monkeypatch, crowded):
    """Also when grams with more than three surroundings are counted window by window."""
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rows = _corpus(1)
    found = remove_repeats(spark.createDataFrame(rows, SCHEMA), length=60).collect()
    got = {r.doc_id: bytes(r.kept) for r in found}
    assert got == dict(enumerate(_repeated([r[1] for r in rows], 60)))
    for r in found:
        assert len((r.text or "").encode()) - len(r.kept) == sum(s.end - s.start for s in r.spans)


def test_copies_are_sorted_once(spark, monkeypatch):
    """However many copies a text has, each of its surroundings is compared once."""
    whole_leads = suffix_dedup._whole_leads

    def checked(frames):
        for bucket in whole_leads(frames):
            assert not bucket.duplicated(["gram", "around"]).any()
            yield bucket

    monkeypatch.setattr(suffix_dedup, "_whole_leads", checked)
    text = _corpus(3)[30][1]
    texts = [text] * 50 + ["start " + text[200:500] + " end"]
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(docs, length=60).collect()}
    assert got == dict(enumerate(_repeated(texts, 60)))


def test_repeats_of_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0


def test_multikey_sort():
    rng = np.random.default_rng(0)
    rows = rng.integers(0, 2, (400, 24), np.uint8)
    rows[:, :9] = 0
    rows[100:150] = rows[3]
    order, shared = multikey_sort(rows)
    ordered = [bytes(rows[i]) for i in order]
    assert ordered == sorted(map(bytes, rows))
    for a, b, n in zip(ordered, ordered[1:], shared[1:], strict=False):
        assert a[:n] == b[:n] and (n == 24 or a[n] != b[n])


def _shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize(("threshold", "block"), [(0.85, 2000), (0.8, 2000), (0.85, 3), (0.95, 3)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, threshold, block):
    """Also where families are cut into many blocks, linked as a whole or in parts."""
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", block)
    rows = _corpus(2)
    sets = {r[0]: _shingles(r[1]) for r in rows}
    component = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            both, union = len(sets[i] & sets[j]), len(sets[i] | sets[j])
            if both and 100 * both >= round(100 * threshold) * union and component[i] != component[j]:
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = {k: new if c == old else c for k, c in component.items()}
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), component[i], component[i] == i) for i in sets
    }


def test_blocks_of_a_large_family_send_each_text_about_twice(spark):
    rows = [(i, 1, i % 50, 50) for i in range(1000)]
    found = near_dedup.first_meetings(spark.createDataFrame(rows, "key long, family long, block long, blocks long"))
    meetings = found.groupBy("meet").count().collect()
    assert {r.meet: r["count"] for r in meetings} == {0: 20} | {i: 40 for i in range(1, 50)}


def test_near_duplicates_at_the_threshold(spark):
    """Of many pairs with a Jaccard index of just 0.8, none is missed."""
    rows = []
    for pair in range(1500):
        words = [f"{pair}x{i}" for i in range(1004)]
        rows += [(2 * pair, " ".join(words[:904])), (2 * pair + 1, " ".join(words[100:]))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), 0.8)
    assert found.where("kept").count() == 1500


def test_near_duplicates_odd_keys(spark):
    """NULL keys are linked with nothing; repeated rows are one node."""
    text = "one two three four five six seven"
    rows = [(None, text, "", ""), (5, text, "", ""), (5, text, "", ""), (9, text, "", "")]
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in found) == [
        (0, 0, True), (5, 5, True), (5, 5, True), (9, 5, False)
    ]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_with_text_keys(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 2)
    rows = [(f"k{i:02}", text) for i, text, *_ in _corpus(2)]
    found = near_duplicates(spark.createDataFrame(rows, "url string, body string"), key="url", text="body").collect()
    numbers = near_duplicates(spark.createDataFrame(_corpus(2), SCHEMA)).collect()
    assert {r.url: r.component_id for r in found} == {f"k{r.doc_id:02}": f"k{r.component_id:02}" for r in numbers}


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 160)}
