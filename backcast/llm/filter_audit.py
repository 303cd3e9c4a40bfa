"""What each document filter removes, under every order in which they can run.

A document is known to the audit by its mask: the set of filters it fails.  In
a given order, the first filter of the mask removes it.  Orders are numbered
lexicographically, so those that share their first filters form one interval of
numbers.  For a mask, each start of an order that ends at its first failing
filter is such an interval, on which the mask's documents are removed at that
step.  Their count is added where the interval begins and taken off where it
ends, and a running sum over the order numbers gives every order's removals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.llm.common import read_table, saved

#: ASCII white space, which separates words.
SPACE = r"[\x20\x09-\x0D]+"
#: Filters of the document audit: under 200 words, under half of the words
#: distinct, over 3% capitals, markup signs, text of an earlier document.
FILTERS = "ABCDE"


def removal_intervals(filters: Sequence[str]) -> list[tuple[int, int, int, int, int]]:
    """``(mask, step, filter, start, end)``: documents of ``mask`` are removed at
    ``step`` by ``filter`` (a position in ``filters``) in the orders numbered
    ``start`` to ``end - 1``.  A mask has bit ``i`` for ``filters[i]``."""
    n = len(filters)
    found = []
    for step in range(1, n + 1):
        width = factorial(n - step)
        # the starts of this length come in lexicographic order, each with `width` orders
        for at, head in enumerate(permutations(range(n), step)):
            passed = sum(1 << i for i in head[:-1])
            for mask in range(1 << n):
                if mask >> head[-1] & 1 and not mask & passed:
                    found.append((mask, step, head[-1], at * width, (at + 1) * width))
    return found


def audit_orders(failures: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Effect of every step of every order of ``filters``, per part.

    ``failures`` has one row per document, or per group of equal ones: ``part``,
    ``mask`` (see :func:`removal_intervals`), ``docs``, ``good`` and ``toxic``
    (how many documents it stands for, and how many of them are labelled so).
    Filters have one letter each; an order is written as their sequence.

    One row per part, ``filter_order`` and ``step``, also where all is 0:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its
    filter but removed earlier), ``unique_fails`` (failing its filter only),
    ``good_lost``, ``toxic_lost``, and ``shapley`` (what the filter removes,
    summed over all orders).  Without documents there are no rows.
    """
    spark, n, orders = failures.sparkSession, len(filters), factorial(len(filters))
    counts = ["docs", "good", "toxic"]
    cells = saved(failures.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in counts]))

    # as many rows as the filters allow, whatever the input: 840 for five filters
    intervals = spark.createDataFrame(removal_intervals(filters), "mask int, step int, filter int, start int, end int")
    hits = cells.join(F.broadcast(intervals), "mask")
    ends = F.array(
        F.struct(F.col("start").alias("rank"), *[F.col(c).alias(c) for c in counts]),
        F.struct(F.col("end").alias("rank"), *[(-F.col(c)).alias(c) for c in counts]),
    )
    changes = hits.select("part", "step", F.inline(ends))
    parts = cells.select("part").distinct()
    every = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step"))
    every = every.select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(orders - 1))).alias("rank"))
    none = every.select("*", *[F.lit(0).cast("long").alias(c) for c in counts])
    changes = changes.union(none).groupBy("part", "step", "rank").agg(*[F.sum(c).alias(c) for c in counts])
    by_rank = Window.partitionBy("part", "step").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    removals = changes.select("part", "step", "rank", *[F.sum(c).over(by_rank).alias(c) for c in counts])

    fails = F.array(*[F.sum(F.when(F.col("mask").bitwiseAND(1 << i) > 0, F.col("docs")).otherwise(0)) for i in range(n)])
    alone = F.array(*[F.sum(F.when(F.col("mask") == 1 << i, F.col("docs")).otherwise(0)) for i in range(n)])
    totals = cells.groupBy("part").agg(F.sum("docs").alias("all"), fails.alias("fails"), alone.alias("alone"))
    names = [("".join(filters[i] for i in order), order, rank) for rank, order in enumerate(permutations(range(n)))]
    named = spark.createDataFrame(names, "filter_order string, order array<int>, rank int")  # one row per order

    steps = removals.join(F.broadcast(named), "rank").join(totals, "part")
    steps = steps.withColumn("filter", F.element_at("order", F.col("step")) + 1)
    so_far = Window.partitionBy("part", "rank").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("all") - F.sum("docs").over(so_far)).alias("kept"),
        F.col("docs").alias("removed"),
        (F.element_at("fails", F.col("filter")) - F.col("docs")).alias("redundant"),
        F.element_at("alone", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"),
        F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"),
    )


def document_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The filters of ``FILTERS`` that each document fails, as :func:`audit_orders` reads them.

    A NULL text counts as empty, and ``part`` is the language (NULL: empty).  A
    document fails E if any smaller ``doc_id`` has the same text; rows of one
    ``doc_id`` don't fail by each other, and rows without one never do.  A
    document has a label if any of its label rows says so.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    few = F.size("words") < 200
    repetitive = 100 * F.size(F.array_distinct("words")) < 50 * F.size("words")
    capitals = F.length("text") - F.length(F.regexp_replace("text", "[A-Z]+", ""))
    shouting = 100 * capitals.cast("long") > 3 * F.length("text")
    marked = F.col("text").rlike("[#$%&*|]")
    own = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate((few, repetitive, shouting, marked))), F.lit(0))
    # only numbers and a digest of each text go on, so a text is read once and never shuffled
    rows = saved(rows.select("doc_id", "part", own.alias("own"), F.unhex(F.sha2("text", 256)).alias("digest")))

    # copies are reduced before the shuffle; the join key holds doc_id, so they don't meet in one task
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    rows = rows.join(first.withColumn("first", F.lit(True)), ["digest", "doc_id"], "left")
    known = labels.where("doc_id IS NOT NULL").groupBy("doc_id")
    known = known.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    repeated = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return rows.join(known, "doc_id", "left").select(
        "part",
        (F.col("own") + F.when(repeated, 16).otherwise(0)).alias("mask"),
        F.lit(1).cast("long").alias("docs"),
        F.when(F.col("good"), 1).otherwise(0).cast("long").alias("good"),
        F.when(F.col("toxic"), 1).otherwise(0).cast("long").alias("toxic"),
    )


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Effect of five document filters under all 120 orders, per language."""
    failures = document_failures(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return audit_orders(failures, FILTERS)
