"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix is dealt out in blocks of equal size.  Highest quotients decide how
many blocks each source gets, and then how many each shard of the source gives.
Within a shard the documents stand in seeded order on a line of words, and the
shard's blocks are picked evenly along the line from a seeded start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.llm.common import read_table, saved

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)


def word_count(text: str = "text") -> Column:
    """Number of words separated by ASCII white space (0 for NULL)."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, share: float, repeats: float) -> DataFrame:
    """Words that the mix should take of each source.

    ``sizes`` has one row per source (``source``, ``source_size``).  The mix
    holds ``share`` times all words, dealt by weight; a source gives at most
    ``repeats`` times its size, and what it cannot give is dealt to the others
    by their weights.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weights = F.array(*map(F.lit, WEIGHTS))
    place = F.row_number().over(by_name) - 1
    rows = sizes.withColumn("weight", F.element_at(weights, (place % len(WEIGHTS) + 1).cast("int")))
    rows = rows.withColumn("most", repeats * F.col("source_size"))
    # Sources that fill up first come first.  The level is what a unit of weight
    # gets if exactly the sources before are full; it peaks where that is true.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    rows = rows.withColumn("level", left / F.sum("weight").over(after))
    level = F.greatest(F.lit(0.0), F.max("level").over(everything))
    target = F.least(F.col("most"), level * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def apportion(units: DataFrame, seats: Column, votes: str, within: list[str], ties: list[str]) -> DataFrame:
    """Add ``seats``: the share of ``seats`` that each unit gets by Sainte-Lague.

    Seat j (from 0) of a unit has the quotient votes / (2j + 1), and the highest
    quotients within a group win.  A unit's seats differ from its exact share
    by at most half a seat plus that share of half the units, so only the
    quotients near that share are compared; all before them have won.
    """
    group = Window.partitionBy(*within)
    units = units.withColumn("_all", seats).withColumn("_n", F.count(F.lit(1)).over(group))
    units = units.withColumn("_part", F.coalesce(F.col(votes) / F.sum(votes).over(group), F.lit(0.0)))
    reach = F.col("_part") * F.col("_n") / 2 + 2
    exact = F.col("_part") * F.col("_all")
    units = units.withColumn("_sure", F.greatest(F.lit(0), F.floor(exact - reach)).cast("long"))
    units = units.withColumn("_last", F.ceil(exact + reach).cast("long"))
    open_ = units.withColumn("_open", F.col("_all") - F.sum("_sure").over(group))
    open_ = open_.withColumn("_seat", F.explode(F.sequence("_sure", "_last")))
    highest = group.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), *ties, "_seat")
    won = (F.row_number().over(highest) <= F.col("_open")) & (F.col(votes) > 0)
    keys = [c for c in units.columns if not c.startswith("_")]
    counted = open_.withColumn("_won", won.cast("long")).groupBy(*keys, "_sure").agg(F.sum("_won").alias("_won"))
    return counted.select(*keys, (F.col("_sure") + F.col("_won")).alias("seats"))


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    repeats: int = 2,
    block: int = 64,
    shard_docs: int = 20_000,
    seed: int = 17,
    whole: bool = False,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to every row.

    ``taken`` counts the words that the mix takes of the document: whole passes
    over its shard, plus its part of the blocks picked from one more pass, so at
    most ``repeats`` times its size.  With ``whole`` the last pass takes whole
    documents in seeded order until the shard has given its words, so ``taken``
    is a multiple of ``size`` and a shard gives less than one document too much.
    Sources may be NULL and form one source.
    Documents of size 0 give nothing.  Equal rows are told apart only by their
    place, so reruns give equal results.  ``docs`` needs ``doc_id``, ``source``
    and its words as ``size``, or else ``text`` to count them in (0 for NULL).
    Columns that it has under the other names are replaced.
    """
    made = ["size", "source_size", "target", "taken"]
    rows = docs.drop(*made[1:]) if "size" in docs.columns else docs.drop(*made).withColumn("size", word_count())
    spread = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2**31))
    sources = saved(rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")))
    shards_of = F.ceil(F.col("_docs") / shard_docs).cast("long")
    targets = source_targets(sources.select("source", "source_size"), share, repeats)

    def same_source(a: DataFrame, b: DataFrame, *more: str) -> DataFrame:
        """Join on source, NULL included."""
        b = b.select(F.col("source").alias("_source"), *[F.col(c).alias(f"_{c}") for c in more],
                     *[c for c in b.columns if c not in ("source", *more)])
        on = F.col("source").eqNullSafe(F.col("_source"))
        for c in more:
            on &= F.col(c) == F.col(f"_{c}")
        return a.join(b, on, "left").drop("_source", *[f"_{c}" for c in more])

    rows = same_source(rows, sources.select("source", shards_of.alias("_shards")))
    rows = rows.withColumn("_shard", F.pmod(spread, F.col("_shards"))).drop("_shards")
    shards = rows.groupBy("source", "_shard").agg(F.sum("size").alias("shard_size"))
    every = F.round(F.sum("target").over(Window.partitionBy()) / block).cast("long")
    quotas = apportion(targets.withColumn("one", F.lit(1)), every, "target", ["one"], ["source"])
    quotas = quotas.select("source", "source_size", "target", F.col("seats").alias("blocks"))
    shards = same_source(shards.withColumnRenamed("_shard", "shard"), quotas)
    dealt = apportion(shards, F.col("blocks"), "shard_size", ["source"], ["shard"])
    dealt = saved(dealt.select("source", "shard", "shard_size", "source_size", "target", "seats"))

    rows = same_source(rows.withColumnRenamed("_shard", "shard"), dealt, "shard")
    order = Window.partitionBy("source", "shard").orderBy(spread, "doc_id", "size")
    end = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("_end", end).withColumn("_start", end - F.col("size"))
    # words asked of the shard: whole passes, then blocks of one more pass
    asked = F.least(F.col("seats") * block, repeats * F.col("shard_size"))
    passes = F.floor(asked / F.greatest(F.col("shard_size"), F.lit(1)))
    rows = rows.withColumn("_passes", passes).withColumn("_rest", asked - passes * F.col("shard_size"))
    blocks = F.ceil(F.col("shard_size") / block)
    rows = rows.withColumn("_blocks", blocks).withColumn("_picked", F.round(F.col("_rest") / block).cast("long"))
    shift = F.pmod(F.xxhash64(F.lit(seed + 1), "source", "shard"), F.greatest("_blocks", F.lit(1)))

    def picked(i: Column) -> Column:
        """Blocks picked among the first ``i``: every (blocks / picked)-th from the seeded start."""
        return F.floor((i * F.col("_picked") + shift) / F.greatest("_blocks", F.lit(1)))

    def words(position: Column) -> Column:
        """Words of picked blocks before ``position``."""
        i = F.floor(position / block)
        return picked(i) * block + (picked(i + 1) - picked(i)) * (position - i * block)

    if whole:
        last = F.when(F.col("_start") < F.col("_rest"), F.col("size")).otherwise(0)
    else:
        last = words(F.col("_end")) - words(F.col("_start"))
    taken = F.col("_passes") * F.col("size") + last
    rows = rows.withColumn("taken", F.coalesce(taken, F.lit(0)).cast("long"))
    return rows.select(*[c for c in docs.columns if c not in made], *made)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of all sources takes of every document."""
    docs = read_table(spark, folder, "documents")
    sizes = saved(docs.select("doc_id", "source", word_count().alias("size")))
    return mix_sources(sizes).select("doc_id", "size", "source_size", "target", "taken", "source")
