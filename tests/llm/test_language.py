"""Language identification on invented texts."""

from __future__ import annotations

import random

from backcast.llm.language import family_of, fit_languages, held_out, identify_languages

DOCS = "doc_id long, text string, lang string, score string"
SYLLABLES = {
    "en": "the th ing ed her ou ght sh wh and",
    "de": "der ch ung ge ver sch ein tz ü ß",
    "nl": "het ij van aa een oo ge den sch uu",
    "fr": "le eau eux que ç é ou ment ais un",
    "xx": "zor qua kix wem pli dru yok fa bni go",  # an invented language, a family of its own
}


def _text(rng: random.Random, lang: str, words: int) -> str:
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize()


def test_languages_on_held_out_rows(spark):
    rng = random.Random(4)
    langs = sorted(SYLLABLES)
    rows = [(i, _text(rng, langs[i % 5], rng.randint(5, 60)), langs[i % 5], "x") for i in range(1000)]
    rows += [(2000, _text(rng, "de", 60_000), "de", "x"), (None, None, "fr", None), (3, "", "de", None)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_languages(docs.where(~held_out()), per_language=100)
    assert set(model.families) == {"Germanic", "Romance", "xx"}
    assert set(model.pairs) == {("de", "en"), ("de", "nl"), ("en", "nl")}
    found = identify_languages(docs.withColumn("hidden", held_out()), model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    new = [r for r in found if r.hidden and r.text]
    assert len(new) > 200 and sum(r.lang_pred == r.lang for r in new) >= 0.98 * len(new)
    assert [r.lang_pred for r in found if r.doc_id == 2000] == ["de"]
    assert {r.lang_pred for r in found if not r.text} == {"und"}


def test_texts_without_letters_and_missing_models(spark):
    rows = [(1, None, "en", ""), (2, "", "en", ""), (3, "12 $% 34\n", "en", ""), (4, "é", None, ""), (5, "Ж", None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    assert fit_languages(docs) is None and fit_languages(docs.where("false")) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    one = fit_languages(spark.createDataFrame([(1, "abc", "sv", ""), (1, "abc", "sv", "")], DOCS))
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, one).collect()}
    assert found == {1: "und", 2: "und", 3: "und", 4: "sv", 5: "sv"}
    assert identify_languages(docs.where("false"), one).count() == 0


def test_family_of_codes():
    assert [family_of(x) for x in ("de", "pt-BR", "zh_TW", "tlh")] == ["Germanic", "Romance", "zh_TW", "tlh"]
