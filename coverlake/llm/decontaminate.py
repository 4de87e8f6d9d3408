"""Find benchmark items in a corpus by fingerprints of item-sized windows.

Every document is read once and its five-word shingles are looked up among
the rarest of each item. So many are taken that a window similar enough must
hold one, so phrases that many items share lead nowhere. In the documents
found, every shared shingle says where the item would start, and a window of
the item's length there is fingerprinted: each shingle votes on 64 bits. A
window stays if its fingerprint is within ``RADIUS`` bits of the item's. Two
such fingerprints differ in at most two bits in one of their eight bytes, which
is tested first. What is left is compared exactly by the shingles both hold,
each weighted by how often it occurs.

The benchmark's shingles are broadcast while they are few; a larger benchmark
is joined by shuffling.

Odd rows: NULL and blank texts and items match nothing; items of fewer than
five words are matched only by texts of just these words; rows with a NULL id
are ignored; equal items and repeated documents are each reported. Other
columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.tables import let, run_hashes

SHINGLE = 5
RADIUS = 23
BROADCAST_SHINGLES = 2_000_000  # about 100 MB


def shingle_column(text: Column) -> Column:
    """Hashed shingles of the lower-cased words, without punctuation; short texts are one shingle."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")
    return let(words, lambda w: F.when((F.size(w) > 0) & (F.size(w) < SHINGLE), F.array(F.xxhash64(w))).otherwise(
        run_hashes(w, SHINGLE)))


def fingerprint(shingles: Column) -> Column:
    """64 bits as one number, each the majority of that bit over all shingles."""
    def with_bit(bits: Column, bit: Column) -> Column:
        ones = F.size(F.filter(shingles, lambda s: F.getbit(s, bit) == 1))
        return F.when(2 * ones > F.size(shingles), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit))
                      ).otherwise(bits)

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)


def near(a: Column, b: Column) -> Column:
    """Whether two fingerprints are within the radius: first by single bytes, then in full."""
    def within(differ: Column) -> Column:
        byte = [F.bit_count(F.shiftrightunsigned(differ, 8 * k).bitwiseAND(255)) for k in range(8)]
        return (F.least(*byte) <= RADIUS // 8) & (F.bit_count(differ) <= RADIUS)

    return let(a.bitwiseXOR(b), within)


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of shingles weighted by their number of occurrences."""
    def count(where: Column, x: Column) -> Column:
        return F.size(F.filter(where, lambda y: y == x))

    shared = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, x: total + F.least(count(a, x), count(b, x)))
    return let(shared, lambda both: both / (F.size(a) + F.size(b) - both))


def telling_shingles(items: DataFrame, similarity: float) -> DataFrame:
    """Per item its rarest shingles, one more than a similar window can lack."""
    places = items.select("item_id", F.xxhash64("item").alias("content"), F.size("item").alias("length"),
                          F.explode("item").alias("shingle"))
    spread = places.groupBy("shingle").agg(F.count("*").alias("spread"))
    rank = F.row_number().over(Window.partitionBy("item_id", "content").orderBy("spread", "shingle"))
    can_lack = F.floor(F.col("length") * (1 - similarity) + 1e-6)
    return places.join(spread, "shingle").withColumn("rank", rank).filter(F.col("rank") <= can_lack + 1).select(
        "item_id", "shingle").distinct()


def best_window(text: Column, item: Column, item_bits: Column) -> Column:
    """The ``similarity`` and negated ``start`` of the window most like the item; NULL if none is near."""
    def starts_at(shingle: Column, place: Column) -> Column:
        return F.filter(F.transform(item, lambda other, offset: F.when(other == shingle, F.greatest(place - offset, F.lit(0)))),
                        lambda start: start.isNotNull())

    shared = F.filter(F.transform(text, lambda x, i: F.when(F.array_contains(item, x), F.struct(x.alias("x"), i.alias("i")))),
                      lambda hit: hit.isNotNull())
    starts = F.array_distinct(F.flatten(F.transform(shared, lambda hit: starts_at(hit["x"], hit["i"]))))

    def measured(start: Column) -> Column:
        return let(F.slice(text, start + 1, F.size(item)), lambda window: F.when(
            near(fingerprint(window), item_bits),
            F.struct(weighted_similarity(window, item).alias("similarity"), (-start).alias("start"))))

    return F.array_max(F.transform(starts, measured))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Per document and benchmark item in it: ``doc_id``, ``item_id``, ``start`` (in words) and ``similarity``."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).filter(F.col("doc_id").isNotNull())
    items = benchmark.select("item_id", shingle_column(F.col("text")).alias("item")).filter(
        F.col("item_id").isNotNull() & (F.size("item") > 0))
    telling = telling_shingles(items, similarity)
    items = items.withColumn("item_bits", fingerprint(F.col("item")))
    if (items.agg(F.sum(F.size("item"))).first()[0] or 0) <= BROADCAST_SHINGLES:
        telling, items = F.broadcast(telling), F.broadcast(items)
    shingles = rows.select("doc_id", F.explode(shingle_column(F.col("text"))).alias("shingle"))
    pairs = shingles.join(telling, "shingle").select("doc_id", "item_id").distinct()
    found = rows.join(pairs, "doc_id").select("doc_id", "item_id", shingle_column(F.col("text")).alias("all"))
    best = found.join(items, "item_id").select(
        "doc_id", "item_id", best_window(F.col("all"), F.col("item"), F.col("item_bits")).alias("best"))
    return best.groupBy("doc_id", "item_id").agg(F.max("best").alias("best")).filter(
        F.col("best.similarity") >= similarity).select(
            "doc_id", "item_id", (-F.col("best.start")).alias("start"), F.col("best.similarity").alias("similarity"))
