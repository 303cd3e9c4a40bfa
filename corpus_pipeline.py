"""Prepare a document table for language-model training, in five stages.

Low-quality documents go, then all but one of each group of near-duplicates,
then long passages that stand in several places.  The rest is mixed from its
sources by weight and encoded to token ids.  Every stage is written as Parquet
and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backcast.llm.bpe_codec import encode_texts
from backcast.llm.common import read_table, saved
from backcast.llm.mixing import mix_sources
from backcast.llm.near_dedup import near_duplicates
from backcast.llm.quality import fit_quality, quality_score
from backcast.llm.suffix_dedup import remove_repeats
from backcast.session import checkpoint_dir

#: Lowest quality score that stays.
KEEP_SCORE = 0.3
#: Jaccard index of five-word shingles from which documents are near-duplicates.
SIMILARITY = 0.8
#: Bytes from which a repeated passage is removed; about 50 short words.
PASSAGE_BYTES = 240
#: Most bytes of rows that a Python worker is handed at a time (a longer row comes alone).
BATCH_BYTES = "8m"


def _bound_batches(spark: SparkSession) -> None:
    """Bound what Python workers hold by size: Spark's default is a number of
    rows, and 10,000 long texts take much more memory than short ones."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is high enough.  NULL texts score as empty ones."""
    _bound_batches(spark)
    model = fit_quality(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(quality_score(model) >= KEEP_SCORE)


def _document_key() -> Column:
    """A number that orders documents by ``doc_id``, NULL last, and differs
    between different texts of one ``doc_id``."""
    number = F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).cast("decimal(19,0)")
    text = F.pmod(F.xxhash64("text"), F.lit(2**62))
    return (number * F.lit(2**62).cast("decimal(19,0)") + text).cast("decimal(38,0)")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that with the smallest ``doc_id``.

    Rows with the same ``doc_id`` or none are told apart by their text, and of
    rows that repeat both one stays.  Documents without words all stay.
    """
    _bound_batches(spark)
    keyed = docs.withColumn("_key", _document_key())
    found = near_duplicates(keyed, SIMILARITY, key="_key").where("n_shingles > 0")
    found = found.groupBy("_key").agg(F.first("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows"))
    found = saved(found.where("NOT _kept OR _rows > 1"))
    single = keyed.join(found, "_key", "left_anti").select(*docs.columns)
    repeated = keyed.join(found.where("_kept"), "_key", "left_semi")
    one = repeated.groupBy("_key").agg(F.min(F.struct(*docs.columns)).alias("_row"))
    return single.union(one.select("_row.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that stand anywhere else too.

    A character that is cut in two goes as a whole, and a document of which
    nothing is left goes too.  Documents that were empty before stay.
    """
    _bound_batches(spark)
    cut = F.size("spans") > 0
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    docs_cut = remove_repeats(docs, PASSAGE_BYTES).withColumn("text", F.when(cut, whole).otherwise(F.col("text")))
    docs_cut = docs_cut.where(~cut | (F.trim("text") != ""))
    length = F.when(cut, F.length("text")).otherwise(F.col("n_chars"))
    return docs_cut.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents, each as many times as the mix takes it."""
    mixed = mix_sources(docs.drop("size"), whole=True).where("taken > 0")
    copies = F.array_repeat(F.lit(0), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.withColumn("_copy", F.explode(copies)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id``, ``n_tokens``, ``ids``."""
    _bound_batches(spark)
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), decode=False)


STAGES = [
    ("quality", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("mix", mix_by_source),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    Results are kept in a new folder under the session's checkpoint folder.
    """
    folder = os.path.join(checkpoint_dir(spark), f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
