"""The language of a text: first its family, then the language within it.

Texts are described by how often each sequence of three letters (bytes of the
lower-cased text) occurs.  A family is chosen by the likelihood of those counts.
Within it, languages are close relatives, so a linear support vector machine
separates each two of them, and the language that wins most of its pairs is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.common import read_table, saved, text_chunks

#: Language families by ISO 639 codes.  Any other language is a family of its own.
FAMILIES = {
    "Germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "Romance": "ca es fr gl it la oc pt ro",
    "Slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "Baltic": "lt lv",
    "Celtic": "br cy ga gd",
    "Finnic": "et fi",
    "Turkic": "az kk ky tk tr tt ug uz",
    "Iranian": "fa ku ps tg",
    "Indo-Aryan": "as bn gu hi mr ne or pa sd si ur",
    "Dravidian": "kn ml ta te",
    "Semitic": "am ar he mt",
    "Austronesian": "id jv mg mi ms su tl",
}
#: Features: sequences are dealt into so many cells.
CELLS = 4096
#: The label of texts without a letter.
UNKNOWN = "und"
_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def family_of(lang: str) -> str:
    """The family of a language code (the part before ``-`` or ``_`` counts)."""
    code = lang.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if code in codes.split()), lang)


def letter_cells(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The cells of all letter sequences of the texts, one text after the other,
    and where each text starts.  Each text has at least one."""
    # two spaces before and one behind a text: no sequence depends on the next one
    raw = [b"  " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" " for text in texts]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    codes = np.frombuffer(b"".join(raw) + b"  ", np.uint8).astype(np.uint32)
    codes = codes[:-2] | codes[1:-1] << np.uint32(8) | codes[2:] << np.uint32(16)
    return (codes * np.uint32(0x9E3779B1)) >> np.uint32(20), np.cumsum(sizes) - sizes


def separate(rows: np.ndarray, sides: np.ndarray, cost: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine through the origin.

    ``rows`` have unit length and ``sides`` are 1 or -1.  Dual coordinate
    descent on the squared hinge loss, in the same shuffled order at every run.
    """
    weights, dual = np.zeros(rows.shape[1]), np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            slope = sides[i] * (rows[i] @ weights) - 1 + dual[i] / (2 * cost)
            new = max(dual[i] - slope / (1 + 1 / (2 * cost)), 0)
            weights += (new - dual[i]) * sides[i] * rows[i]
            dual[i] = new
    return weights


@dataclass
class LanguageModel:
    """Log likelihoods of the cells per family, and weights per pair of languages."""

    families: dict[str, list[str]] = field(default_factory=dict)
    likelihoods: np.ndarray = field(default_factory=lambda: np.empty((0, CELLS)))
    pairs: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Language and certainty (0 to 1) of every text."""
        cells, starts = letter_cells(texts)
        length = np.diff(starts, append=len(cells))
        likely = np.column_stack([np.add.reduceat(row[cells], starts) for row in self.likelihoods])
        family = likely.argmax(axis=1)
        certain = 1 / np.exp(np.minimum(likely - likely.max(axis=1, keepdims=True), 0)).sum(axis=1)
        found = np.empty(len(texts), object)
        for number, langs in enumerate(self.families.values()):
            own = np.flatnonzero(family == number)
            if not len(own):
                continue
            inside = np.repeat(family == number, length)
            part, begins = cells[inside], np.cumsum(length[own]) - length[own]
            won = np.zeros((len(own), len(langs)))
            least = np.full((len(own), len(langs)), np.inf)
            for a, b in combinations(range(len(langs)), 2):
                margin = np.add.reduceat(self.pairs[langs[a], langs[b]][part], begins) / np.sqrt(length[own])
                won[:, a] += margin > 0
                won[:, b] += margin <= 0
                least[:, a] = np.minimum(least[:, a], margin)
                least[:, b] = np.minimum(least[:, b], -margin)
            # of languages that win equally many pairs, the one with the clearest worst pair
            best = np.lexsort((least, won), axis=1)[:, -1]
            found[own] = np.array(langs, object)[best]
            certain[own] /= 1 + np.exp(-4 * np.clip(least[np.arange(len(own)), best], -10, 10))
        return found, certain


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def _dense(frame: pd.DataFrame) -> np.ndarray:
    """The counts of all cells, as rows of unit length."""
    rows = np.zeros((len(frame), CELLS), np.float32)
    for row, cells, counts in zip(rows, frame["cells"], frame["counts"], strict=True):
        row[cells] = counts
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_languages(docs: DataFrame, per_language: int = 1000) -> LanguageModel | None:
    """Learn from ``text`` and ``lang`` of about ``per_language`` documents of each
    language (all, if there are fewer), chosen by a hash.

    Rows without a language or a letter count for nothing.  Without any other
    rows there is no model.
    """
    known = docs.where("lang IS NOT NULL").select("doc_id", "lang", "text")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}  # one row per language
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, per_language / n)])
    chance = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    chosen = known.where((chance < shares[F.col("lang")]) & has_letter("text"))

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_chunks(frames):
            cells, starts = letter_cells(frame["text"].tolist())
            counted = [np.unique(own, return_counts=True) for own in np.split(cells, starts[1:])]
            yield pd.DataFrame(
                {"lang": frame["lang"], "cells": [c for c, _ in counted], "counts": [n for _, n in counted]}
            )

    sample = saved(chosen.select("lang", "text").mapInPandas(describe, "lang string, cells array<int>, counts array<int>"))
    cells = sample.select("lang", F.inline(F.arrays_zip("cells", "counts"))).groupBy("lang", "cells")
    totals: dict[str, np.ndarray] = {}
    for r in cells.agg(F.sum("counts").alias("n")).collect():  # CELLS numbers per language
        totals.setdefault(r["lang"], np.zeros(CELLS))[r["cells"]] = r["n"]
    if not totals:
        return None
    families: dict[str, list[str]] = {}
    for lang in sorted(totals):
        families.setdefault(family_of(lang), []).append(lang)
    # languages of a family count alike, however much text each of them has
    seen = np.stack([sum(totals[x] / totals[x].sum() for x in langs) / len(langs) for langs in families.values()])
    model = LanguageModel(families, np.log(seen + 0.1 / CELLS))

    pairs = [(a, b) for langs in families.values() for a, b in combinations(langs, 2)]
    if not pairs:
        return model
    rivals = docs.sparkSession.createDataFrame(
        [(lang, a, b) for a, b in pairs for lang in (a, b)], "lang string, a string, b string"
    )

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        sides = np.where(frame["lang"] == frame["a"], 1.0, -1.0)
        weights = separate(_dense(frame), sides)
        return pd.DataFrame({"a": frame["a"].iloc[:1], "b": frame["b"].iloc[:1], "weights": [weights]})

    # a pair has about two times `per_language` rows
    fitted = sample.join(F.broadcast(rivals), "lang").groupBy("a", "b")
    for r in fitted.applyInPandas(fit, "a string, b string, weights array<double>").collect():
        model.pairs[r["a"], r["b"]] = np.array(r["weights"])
    return model


def has_letter(text: str) -> Column:
    """Whether a text has a letter of any script (false for NULL)."""
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1, how certain it is).

    NULL texts and those without a letter get ``und`` and 0, and so does every
    text if there is no model.
    """

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": [UNKNOWN] * len(texts), "score": 0.0})
        frame = pd.DataFrame({"text": texts, "at": np.arange(len(texts))}).dropna(ignore_index=True)
        for chunk in text_chunks([frame]) if model else ():
            found, score = model.predict(chunk["text"].tolist())
            out.loc[chunk["at"], "lang"] = found
            out.loc[chunk["at"], "score"] = score
        return out

    found = docs.withColumn("_found", predict(F.when(has_letter(text), F.col(text))))
    return found.withColumns({"lang_pred": F.col("_found.lang"), "score": F.col("_found.score")}).drop("_found")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
