"""Document fingerprints that add up over paragraphs.

A paragraph is hashed to a wide vector, and a document's fingerprint is the sum
of its paragraphs' vectors, each number modulo a power of two.  So the order of
paragraphs does not matter, and a paragraph is inserted or deleted by adding or
subtracting its vector.

A vector has two parts.  ``EXACT`` numbers of 32 bits tell unequal documents
apart.  ``LANES`` counters of 15 bits, four to a number, count the set bits in
the hashes of the paragraph's slices.  As sums of random signs they keep angles,
so the cosine of two documents' counters estimates the share of slices in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backcast.llm.common import read_table, saved

#: Characters in a slice of a paragraph.
SLICE = 32
#: 32-bit numbers that are sums of whole-paragraph hashes.
EXACT = 8
#: Hashes of a slice; each gives 60 counters in 15 numbers.
HASHES = 2
BITS = 15
LANES = 4 * BITS * HASHES
_ONES = sum(1 << (BITS * i) for i in range(4))
_WRAP = (1 << (4 * BITS)) - 1
_HALF = (1 << 32) - 1


def _add(left: Column, right: Column, mask: int) -> Column:
    return (left + right).bitwiseAND(F.lit(mask))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as an array of numbers: ``EXACT`` sums, the
    number of slices, then the counters.  A NULL text counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def whole(total: Column, paragraph: Column) -> Column:
        hashes = [F.xxhash64(F.lit(i), paragraph) for i in range(EXACT // 2)]
        halves = [h.bitwiseAND(F.lit(_HALF)) for h in hashes]
        halves += [F.shiftrightunsigned(h, 32) for h in hashes]
        return F.array(*[_add(total[i], half, _HALF) for i, half in enumerate(halves)])

    def counters(total: Column, hashes: Column) -> Column:
        sums = [_add(total[0], F.lit(1), _HALF)]
        for i in range(HASHES):
            for shift in range(BITS):
                bits = F.shiftrightunsigned(hashes[i], shift).bitwiseAND(F.lit(_ONES))
                sums.append(_add(total[1 + i * BITS + shift], bits, _WRAP))
        return F.array(*sums)

    zeros = F.array_repeat(F.lit(0).cast("long"), EXACT)
    none = F.array_repeat(F.lit(0).cast("long"), 1 + HASHES * BITS)
    slices = F.regexp_extract_all(text, F.lit(rf"[^\n]{{1,{SLICE}}}"), F.lit(0))
    hashed = F.transform(slices, lambda s: F.array(*[F.xxhash64(F.lit(-1 - i), s) for i in range(HASHES)]))
    return F.concat(F.aggregate(F.split(text, "\n"), zeros, whole), F.aggregate(hashed, none, counters))


def _moduli() -> Column:
    masks = [_HALF] * (EXACT + 1) + [_WRAP] * (HASHES * BITS)
    return F.array(*[F.lit(m).cast("long") for m in masks])


def insert(document: Column, paragraphs: Column) -> Column:
    """Fingerprint of a document after adding paragraphs with the given fingerprint."""
    total = F.zip_with(document, paragraphs, lambda a, b: a + b)
    return F.zip_with(total, _moduli(), lambda a, m: a.bitwiseAND(m))


def delete(document: Column, paragraphs: Column) -> Column:
    """Fingerprint of a document after removing paragraphs with the given fingerprint."""
    rest = F.zip_with(document, paragraphs, lambda a, b: a - b)
    return F.zip_with(rest, _moduli(), lambda a, m: a.bitwiseAND(m))


def as_text(document: Column) -> Column:
    """A fingerprint as hexadecimal digits of fixed length."""
    digits = F.transform(document, lambda x: F.lpad(F.hex(x), 15, "0"))
    exact = F.transform(F.slice(digits, 1, EXACT + 1), lambda x: F.substring(x, 8, 8))
    return F.concat(F.array_join(exact, ""), F.array_join(F.slice(digits, EXACT + 2, HASHES * BITS), ""))


def signs(document: Column) -> Column:
    """The counters as sums of signs: twice the set bits less the slices."""
    numbers = F.slice(document, EXACT + 2, HASHES * BITS)
    slices, size = document[EXACT], 1 << (BITS + 1)
    lanes = F.flatten(
        F.transform(
            numbers,
            lambda x: F.array(
                *[F.shiftright(x, BITS * i).bitwiseAND(F.lit((1 << BITS) - 1)) for i in range(4)]
            ),
        )
    )
    half = F.lit(size // 2)
    return F.transform(lanes, lambda b: (F.pmod(2 * b - slices + half, F.lit(size)) - half).cast("double"))


def likeness(left: Column, right: Column) -> Column:
    """Cosine of two results of ``signs``, at least 0; without any slice it is
    1 for two such documents and 0 against others."""

    def dot(a: Column, b: Column) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    size = F.sqrt(dot(left, left) * dot(right, right))
    cosine = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(left, right) / size)))
    return F.coalesce(cosine, (left == right).cast("double"))


def with_next(docs: DataFrame, columns: list[str], key: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Add ``next_<column>``: the values of the following row by descending key;
    the first row follows the last.

    Rows are dealt into ranges of the key with about equal counts.  The head of
    each range is also sent to the range before it, so a window over one range
    finds every neighbour.  NULL keys come last; rows of equal key are ordered
    by the first column.
    """
    spark = docs.sparkSession
    ranges = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    steps = [i / ranges for i in range(1, ranges)] or [0.5]
    cuts = docs.select(F.percentile_approx(key, steps, 10 * ranges)).first()[0] or []  # ``ranges`` numbers
    cuts = sorted(set(cuts))
    if cuts:
        bounds = F.array(*map(F.lit, cuts))
        jumps = F.array(*[F.lit(1 << i) for i in reversed(range(len(cuts).bit_length()))])
        below = F.aggregate(  # binary search for the number of cuts up to the key
            jumps,
            F.lit(0),
            lambda at, jump: F.when(
                (at + jump <= len(cuts)) & (F.get(bounds, at + jump - 1) <= F.col(key)), at + jump
            ).otherwise(at),
        )
        part = F.when(F.col(key).isNull(), -1).otherwise(below)
    else:
        part = F.when(F.col(key).isNull(), -1).otherwise(0)
    # repeated rows of the first key of a range may all travel; the window takes the first
    heads = {r["part"]: r["head"] for r in docs.groupBy(part.alias("part")).agg(F.max(key).alias("head")).collect()}
    order = sorted(heads, reverse=True)
    before = {p: order[i - 1] for i, p in enumerate(order)}  # the last range comes before the first
    home = docs.withColumn("_part", part).withColumn("_guest", F.lit(False))
    if heads:
        head = F.create_map(*[F.lit(x) for p in order for x in (p, heads[p])])
        previous = F.create_map(*[F.lit(x) for p in order for x in (p, before[p])])
        leads = F.col(key).eqNullSafe(head[F.col("_part")])
        places = F.array(F.struct(F.col("_part").alias("p"), F.lit(False).alias("g")))
        guest = F.array(F.struct(previous[F.col("_part")].alias("p"), F.lit(True).alias("g")))
        home = home.withColumn("_at", F.explode(F.when(leads, F.concat(places, guest)).otherwise(places)))
        home = home.withColumn("_part", F.col("_at.p")).withColumn("_guest", F.col("_at.g")).drop("_at")
    window = Window.partitionBy("_part").orderBy("_guest", F.desc_nulls_last(key), columns[0])
    for column in columns:
        home = home.withColumn(f"next_{column}", F.lead(column).over(window))
    return home.where(~F.col("_guest")).drop("_part", "_guest")


def compare_edited(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text and an edited copy of it.

    The edit replaces the last half of the characters by as many from the start
    of the next document (descending key, the first after the last).  Returns
    ``key``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, and the likeness of the text's fingerprint to that of
    the edited text (``near_edited``) and of the next document (``near_next``).
    NULL texts count as empty; repeated rows and NULL keys are kept.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(rows.withColumn("print", fingerprint(F.col("text"))), ["text", "print"], "key")
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.left("text", F.length("text") - half), F.left("next_text", half))
    rows = rows.select("key", F.length("text").cast("long").alias("n_chars"), "print", "next_print", edited.alias("edited"))
    rows = rows.withColumn("edited_print", fingerprint(F.col("edited")))
    prints = ("print", "edited_print", "next_print")
    rows = rows.select("*", *[signs(F.col(name)).alias(f"{name}_signs") for name in prints])
    return rows.select(
        F.col("key").alias(key),
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print_signs"), F.col("edited_print_signs")).alias("near_edited"),
        likeness(F.col("print_signs"), F.col("next_print_signs")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and its edited copy."""
    return compare_edited(read_table(spark, folder, "documents"))
