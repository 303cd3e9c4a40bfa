"""Quality, mixing, page text, fingerprints, search and licenses on small rows."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from backcast.llm import fingerprints as fp
from backcast.llm.html_text import extract_text, read_page
from backcast.llm.licenses import scan_licenses
from backcast.llm.mixing import apportion, mix_sources
from backcast.llm.quality import score_quality
from backcast.llm.vector_search import top_k

DOCS = "doc_id long, text string, source string, score string"


def test_quality_on_held_out_rows(spark):
    """Clean and junk texts are invented; odd rows get scores too."""
    rng = random.Random(5)
    docs, labels = [], []
    for i in range(400):
        words = ["".join(rng.choices("abcdeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 80))]
        good = i % 3 > 0
        text = " ".join(words).capitalize() + "." if good else " ".join(w + rng.choice("$%&") * 3 for w in words)
        docs.append((i, text, "s", None))
        labels.append((i, int(good)))
    docs += [(900, None, None, None), (901, "", None, None), (None, "A clean text.", None, None), (1, docs[1][1], "s", None)]
    labels = spark.createDataFrame([*labels, (5, None)], "doc_id long, quality int")
    table = spark.createDataFrame(docs, DOCS)
    found = score_quality(table, labels).collect()
    assert len(found) == len(docs) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 400]
    assert len(held) > 40
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held]) > 0.97
    assert {r.score for r in score_quality(table, labels.where("false")).collect()} == {0.5}
    assert score_quality(table.where("false"), labels).count() == 0


def _sainte_lague(votes: list[int], seats: int) -> list[int]:
    won = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_apportion_takes_highest_quotients(spark):
    rng = random.Random(1)
    rows, want = [], {}
    for group in range(30):
        votes = [rng.choice([1, 3, 10, 500, 4000]) * rng.randint(1, 9) for _ in range(rng.randint(1, 12))]
        seats = rng.randint(0, 60)
        rows += [(group, unit, v, seats) for unit, v in enumerate(votes)]
        want |= {(group, unit): n for unit, n in enumerate(_sainte_lague(votes, seats))}
    units = spark.createDataFrame(rows, "g int, unit int, votes long, all long")
    found = apportion(units, F.col("all"), "votes", ["g"], ["unit"]).collect()
    assert {(r.g, r.unit): r.seats for r in found} == want


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 300), rng.choice(["a", "b", "b", "b", "c", None]), "x") for i in range(600)]
    rows += [(7, None, "a", "x"), (None, "some words", "d", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    found = mix_sources(docs, shard_docs=50).collect()
    assert len(found) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in found)
    total = sum(r.size for r in found)
    sources = {r.source: r for r in found}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * total)
    free = {w: sources[s].target / w for s, w in (("b", 2.0), ("c", 1.0)) if sources[s].target < 2 * sources[s].source_size}
    assert len(set(np.round(list(free.values()), 6))) <= 1
    for name, r in sources.items():
        taken = sum(x.taken for x in found if x.source == name)
        assert r.target <= 2 * r.source_size + 1e-6 and abs(taken - r.target) <= 64 * 8
    again = mix_sources(docs.repartition(5), shard_docs=50).collect()
    assert sorted((r.doc_id or -1, r.taken) for r in found) == sorted((r.doc_id or -1, r.taken) for r in again)
    assert mix_sources(docs.where("false")).count() == 0


def _page(body: str) -> str:
    return f"<html><head><title>t</title></head><body>{body}</body></html>"


def test_page_text(spark):
    """Invented pages of one site: template by tag, by class and by recurrence."""
    site = "https://a.example/"
    rows = [
        (1, site, _page("<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two<p><b>Three</b>,<br>four"
                        "<aside>Side</aside><div class='comments'><p>Me too</p></div></article><footer>F</footer>"), 0),
        (2, None, None, 0), (3, site, "", 0), (4, site, "plain &lt;text&gt;", 0), (1, site, "plain &lt;text&gt;", 0),
        (5, site, _page("<main><p>Kept<script>if (a < b) '</p>'</script> here</p><form>Search</form></main><p>Out</p>"), 0),
    ]
    rows += [(10 + i, site, _page(f"<div><span>Our motto</span></div><div><p>Story {i}</p></div>"), 0) for i in range(6)]
    same = _page("<div><p>The same page</p></div>")
    rows += [(20 + i, "http://b.example", same, 0) for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host int")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_text(pages).collect()]
    texts = {(i, t) for i, t, _ in found}
    assert len(found) == len(rows) and all(n == len(t) for _, t, n in found)
    assert {(1, "A & B\nOne two\nThree, four"), (1, "plain <text>"), (2, ""), (3, ""), (4, "plain <text>"),
            (5, "Kept here")} <= texts
    assert {(10 + i, f"Story {i}") for i in range(6)} <= texts
    assert {(20 + i, "The same page") for i in range(6)} <= texts
    assert extract_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("part", ["<a ", "<div>a", "<center>", "<li>b", "<article>c", "<!-- ", "<i '>"])
def test_long_broken_pages_are_read_in_linear_time(part):
    """Made-up pages of a megabyte that never close what they open."""
    start = time.perf_counter()
    _, blocks = read_page(part * (1_000_000 // len(part))).result()
    assert time.perf_counter() - start < 60  # seconds are needed; growth with the square takes hours
    assert "".join(b["text"] for b in blocks).count("a") == (1_000_000 // len(part) if part in ("<a ", "<div>a") else 0)


def test_page_text_keeps_what_articles_share(spark):
    """Invented pages: list items, cells and quotations that many articles of a site have."""
    shared = "<ul><li>Salt</li></ul><table><tr><td>10 g</td></tr></table><blockquote>Well said</blockquote>"
    rows = [(i, "http://a.example", _page(f"<article><p>Dish {i}</p>{shared}</article>")) for i in range(8)]
    rows += [(100 + i, "http://b.example", _page("<ul><li>Home</li></ul>" + "<ul><li>Salt</li></ul>" * (i < 6)
                                                 + f"<div>Dish {i}</div>")) for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {i: f"Dish {i}\nSalt\n10 g\nWell said" for i in range(8)} | {
        100 + i: "Salt\n" * (i < 6) + f"Dish {i}" for i in range(40)
    }


@pytest.mark.parametrize("body, text", [
    ("<div class='layout has-sidebar'><article><p>Story</p></article></div>", "Story"),
    ("<article class='post category-social'><p>Story</p></article>", "Story"),
    ("<article class='post social'><p>Story</p></article><div class='sidebar'>Side</div>", "Story"),
    ("<p>Home</p><div class='page sidebar'><article><p>Story</p></article></div>", "Story"),
    ("<form id='all'><article><p>Story</p></article></form>", "Story"),
    ("<main><p>A story</p><div class='related'><article>Next</article></div></main>", "A story"),
    ("<div><p>Story</p></div><div class='comments'><article>I liked it a lot</article></div>", "Story"),
])
def test_page_text_by_names(body, text):
    """Only whole names mark what is no article, and not what holds the article."""
    assert "\n".join(b[0] for b in read_page(_page(body)).main_text()[1]) == text


def test_fingerprints_add_up(spark):
    rows = [("a b c\nsecond line\nthird", "third\na b c\nsecond line", "second line", "a b c\nthird")]
    df = spark.createDataFrame(rows, "whole string, moved string, part string, rest string")
    prints = df.select(*[fp.fingerprint(F.col(c)).alias(c) for c in df.columns])
    r = prints.select("*", fp.insert(F.col("rest"), F.col("part")).alias("more"),
                      fp.delete(F.col("whole"), F.col("part")).alias("less")).first()
    assert r.whole == r.moved == r.more and r.less == r.rest and r.whole != r.rest


@pytest.mark.parametrize("ranges", [None, 3, 1])
def test_next_document(spark, ranges):
    rows = [(i * 7 % 101, f"text {i}") for i in range(101)] + [(None, "last"), (50, "text 0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {(r.doc_id, r.text): r.next_text for r in fp.with_next(docs, ["text"], ranges=ranges).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert found == {row: order[(i + 1) % len(order)][1] for i, row in enumerate(order)}


def test_fingerprint_likeness(spark):
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(120)) for _ in range(40)]
    rows = [(i, t, None, None) for i, t in enumerate([*texts, "", None, texts[0]])]
    found = {r.doc_id: r for r in fp.compare_edited(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[0].fingerprint == found[42].fingerprint and found[40].fingerprint == found[41].fingerprint
    assert len({found[i].fingerprint for i in range(40)}) == 40
    for i in range(1, 40):
        assert found[i].near_edited > found[i].near_next
        assert 0.2 < found[i].near_edited < 0.8
    assert fp.compare_edited(spark.createDataFrame([], DOCS)).count() == 0


def test_search_matches_brute_force(spark):
    rng = np.random.default_rng(6)
    vectors = rng.integers(-6, 7, (500, 8)).astype(float)  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None] * 4), (902, [float("nan")] * 8), (903, [float("inf")] * 8), (None, [1.0] * 8),
           (904, [0.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    keys = [*range(500), 904]
    all_ = np.vstack([vectors, np.zeros(8)]).astype(int)
    want = set()
    for q in [*range(0, 500, 50), 904]:
        scores = all_ @ all_[keys.index(q)]
        order = [i for i in np.lexsort((keys, -scores)) if keys[i] != q][:5]
        want |= {(q, n + 1, keys[i], int(scores[i])) for n, i in enumerate(order)}
    queries = table.where("vec_id % 50 = 0 OR vec_id = 904")
    found = top_k(table, queries, candidate_block=120, query_block=4).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in found} == want
    assert top_k(table.where("vec_id < 3"), queries).where("query_id = 0").count() == 2
    assert top_k(table.where("false"), queries).count() == 0


def test_licenses(spark):
    rows = [
        (1, "Released under the MIT License. Again: UNDER-the mit\nlicense", None, "x"),
        (2, "Apache License, Version 2.0 and CC BY-NC", None, "x"),
        (3, "under the mit licensed", None, "x"), (4, None, None, "x"), (5, "", None, "x"), (None, "cc by nc", None, "x"),
        (6, "Redistribution and use in source and (other) binary forms, with or without modification, are permitted "
            "provided that the following conditions are met", None, "x"),
        (7, "cc by nc", None, "x"), (7, "cc by nc", None, "x"),
    ]
    found = scan_licenses(spark.createDataFrame(rows, DOCS)).collect()
    got = sorted((r.doc_id or 0, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found)
    assert got == [
        (0, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (1, 10, 2, 1, 6, "mit", "mit"),
        (2, 9, 2, 0, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc"), (3, 4, 0, None, None, "", ""),
        (4, 0, 0, None, None, "", ""), (5, 0, 0, None, None, "", ""), (6, 22, 0, None, None, "", "bsd"),
        (7, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (7, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
    ]
    assert scan_licenses(spark.createDataFrame([], DOCS)).count() == 0
