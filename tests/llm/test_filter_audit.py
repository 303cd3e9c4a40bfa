"""The filter audit against every order played through document by document."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

from backcast.llm.filter_audit import FILTERS, audit_orders, document_failures

DOCS = "doc_id long, text string, lang string, part string"
LABELS = "doc_id long, quality int, toxic int"


def _played(rows: list[tuple[str, frozenset, bool, bool]], filters: str) -> dict:
    """Rows are ``(part, failed filters, good, toxic)``."""
    out = {}
    for part in {r[0] for r in rows}:
        own = [r[1:] for r in rows if r[0] == part]
        total = Counter()
        for order in permutations(filters):
            left = own
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                total[name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    sum(name in r[0] for r in own) - len(gone),
                    sum(r[0] == {name} for r in own),
                    sum(r[1] for r in gone),
                    sum(r[2] for r in gone),
                    name,
                ]
        for (own_part, _, _), row in out.items():
            if own_part == part:
                row[-1] = total[row[-1]]
    return out


def _mask(failed: frozenset, filters: str) -> int:
    return sum(1 << i for i, name in enumerate(filters) if name in failed)


def test_orders_equal_playing_them_through(spark):
    rng = random.Random(6)
    for filters in ("X", "PQR", FILTERS):
        rows = [
            (rng.choice("ab"), frozenset(f for f in filters if rng.random() < 0.4), rng.random() < 0.5, rng.random() < 0.1)
            for _ in range(150)
        ]
        cells = [(part, _mask(failed, filters), 1, int(good), int(toxic)) for part, failed, good, toxic in rows]
        table = spark.createDataFrame(cells, "part string, mask int, docs long, good long, toxic long")
        found = audit_orders(table, filters).collect()
        assert {tuple(r)[:3]: list(r)[3:] for r in found} == _played(rows, filters)
        assert len(found) == len(_played(rows, filters))
    assert audit_orders(table.where("false"), FILTERS).count() == 0


def test_document_failures(spark):
    """Odd rows: NULL text, language and key, repeated rows, and a long text."""
    long = " ".join(f"w{i}" for i in range(300))
    rows = [
        (1, long, "en", "ABCDE", ""),
        (2, long, "de", "", "E"),
        (2, long, "de", "", "E"),
        (None, long, "en", "", ""),
        (3, None, None, "", "A"),
        (4, "", "en", "", "AE"),
        (5, "a a a b", "", "", "A"),
        (6, "a a a a b", "en", "", "AB"),
        (7, "ABC" + "x" * 97, "en", "", "A"),
        (8, "ABC" + "x" * 96, "en", "", "AC"),
        (9, "a|b", "en", "", "AD"),
        (10, "a b " * 100_000, "en", "", "B"),
    ]
    labels = [(1, 1, 0), (1, None, 1), (2, 0, 1), (None, 1, 1), (77, 1, 1)]
    docs = spark.createDataFrame([r[:4] for r in rows], DOCS)
    found = document_failures(docs, spark.createDataFrame(labels, LABELS)).collect()
    marks = {1: (1, 1), 2: (0, 1)}
    want = [(r[2] or "", _mask(frozenset(r[4]), FILTERS), 1, *marks.get(r[0], (0, 0))) for r in rows]
    assert Counter(map(tuple, found)) == Counter(want)
