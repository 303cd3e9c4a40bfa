"""License statements in texts, found by diagonal voting.

Every run of three words in a text is joined to the places where the same run
stands in a license template.  Matches with the same offset between text and
template lie on one diagonal.  Votes are counted per diagonal, neighbouring
diagonals are merged (a word more or less in between), and a template is found
where enough of its runs are covered.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.llm.common import read_table

#: Short phrases, each of which names its license wherever it stands.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}
#: Statements and opening sentences of common licenses: (label, text).
TEMPLATES = (
    ("mit", "released under the MIT License"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software "
            "and associated documentation files to deal in the software without restriction"),
    ("apache-2", "licensed under the Apache License, Version 2.0"),
    ("apache-2", "you may not use this file except in compliance with the license "
                 "you may obtain a copy of the license at"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4.0 international license"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4.0 international license"),
    ("cc-by", "licensed under a creative commons attribution 4.0 international license"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the GNU General Public License "
            "as published by the free software foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
            "provided that the following conditions are met"),
    ("mpl-2", "this source code form is subject to the terms of the Mozilla Public License v 2.0"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose "
            "with or without fee is hereby granted"),
)
#: Words in a run that is matched.
RUN = 3
#: Offsets between diagonals that are merged.
DRIFT = 2
#: Share of a template's runs that must be covered.
COVERED = 0.75
_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def license_words(text: str = "text") -> Column:
    """Words of a text: runs of a-z (A-Z lower-cased), digits and other letters."""
    lower = F.translate(F.coalesce(F.col(text), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lower, _SEPARATOR), "")


def _template_runs(spark: SparkSession) -> DataFrame:
    """Each run of each template with its place; a few hundred constant rows.

    Rows of template -1 match the marker that keeps every document.
    """
    rows = [(-1, "", True, 1, 0, None)]
    texts = [(label, phrase, True) for label, phrase in PHRASES.items()]
    texts += [(label, text, False) for label, text in TEMPLATES]
    for number, (label, text, phrase) in enumerate(texts):
        words = [w for w in re.split(r"[^a-z0-9]+", text.lower()) if w]
        runs = len(words) - RUN + 1
        rows += [(number, label, phrase, runs, i, words[i : i + RUN]) for i in range(runs)]
    schema = "template int, label string, phrase boolean, runs int, at int, run array<string>"
    return spark.createDataFrame(rows, schema).withColumn("code", _run_code(F.col("run"), F.lit(0)))


def _run_code(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + i) for i in range(RUN)])


def scan_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per input row: ``key``, ``n_words``; the places of ``PHRASES`` as
    ``n_base``, ``first_word``, ``last_word`` and ``base_labels``; ``labels`` of
    these and of every template found; ``score``, the largest covered share of
    a template or phrase (0 if no run matched).

    Labels are distinct, sorted and joined by commas (empty if none).  A NULL
    or empty text has no words.  Repeated rows and NULL keys are kept apart.
    """
    rows = docs.select(F.col(key).alias("key"), license_words(text).alias("words"))
    rows = rows.withColumn("row", F.monotonically_increasing_id()).withColumn("n_words", F.size("words").cast("long"))
    marker = F.array(_run_code(F.array(F.lit(None).cast("string")), F.lit(0)))
    codes = F.concat(marker, F.transform("words", lambda _, i: _run_code(F.col("words"), i)))
    runs = rows.select("*", F.posexplode(codes).alias("place", "code"))
    same = F.col("run").isNull() & (F.col("place") == 0)
    same |= F.slice("words", F.greatest(F.col("place"), F.lit(1)), F.lit(RUN)) == F.col("run")
    hits = runs.join(F.broadcast(_template_runs(docs.sparkSession)), "code").where(same)
    about = ["row", "key", "n_words"]
    template = ["template", "label", "phrase", "runs"]
    offset = (F.col("place") - 1 - F.col("at")).cast("long")
    hits = hits.select(*about, *template, offset.alias("diagonal")).repartition("row")
    votes = hits.groupBy(*about, *template, "diagonal").agg(F.count(F.lit(1)).alias("votes"))
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(-DRIFT, DRIFT)
    votes = votes.withColumn("merged", F.least(F.lit(1.0), F.sum("votes").over(near) / F.col("runs")))
    # a phrase must stand word by word; its marker row keeps the document
    real = F.col("template") >= 0
    votes = votes.withColumn("share", F.when(real, F.when(F.col("phrase"), F.col("votes") / F.col("runs")).otherwise(F.col("merged"))))
    place = F.when(real & F.col("phrase") & (F.col("votes") == F.col("runs")), F.col("diagonal"))
    votes = votes.withColumn("start", place)
    found = F.col("start").isNotNull() | (~F.col("phrase") & (F.col("share") >= COVERED))

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(labels)), ",")

    return votes.groupBy(*about).agg(
        F.count("start").alias("n_base"),
        F.min("start").alias("first_word"),
        F.max("start").alias("last_word"),
        joined(F.when(F.col("start").isNotNull(), F.col("label"))).alias("base_labels"),
        joined(F.when(found, F.col("label"))).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    ).drop("row").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License statements of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))
