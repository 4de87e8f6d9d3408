"""Mix sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, its source's
target over its size. The expected copies are summed in size order within the
source, one random offset per source is added, and a document is taken once
for every whole number its stretch of the sum crosses. Because neighbours in
the order have nearly the same size, the words taken stay within about one
document of the target.

Ranks come from a range-partitioned sort, so a source holding most rows is
spread over all tasks. Only (id, source, size) is sorted, never the text.

Odd rows: NULL or blank text has size 0 and follows the same rule; a NULL
source is a source of its own, last in order; repeated rows are separate
documents; an empty table gives an empty mix. Other columns pass through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverlake.llm.tables import words_of
from coverlake.operators.sequence import dense_positions


def source_key(source: Column) -> Column:
    """A non-NULL key that sorts like the source by code point, NULL last."""
    return F.coalesce(F.concat(F.lit("s"), source.cast("string")), F.lit("~"))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Target words per source: ``key``, ``source_size``, ``target``.

    Weights repeat over the sources in order. A target stops at ``limit`` times
    its source's size; what is cut off is shared again by weight. The table has
    one row per source.
    """
    per_source = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy("key")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = per_source.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(limit)))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "key")
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0.0)
    rows = (rows.withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("cap_before", F.coalesce(F.sum("cap").over(before), zero))
            .withColumn("weight_left", F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), zero)))
    # A source is at its limit if raising all targets to its own level would not use up the total.
    at_limit = F.col("cap_before") + F.col("cap") / F.col("weight") * F.col("weight_left") <= F.col("total")
    rows = rows.withColumn("at_limit", at_limit)
    free = F.sum(F.when(~F.col("at_limit"), F.col("weight"))).over(everything)
    used = F.coalesce(F.sum(F.when(F.col("at_limit"), F.col("cap"))).over(everything), zero)
    level = (F.col("total") - used) * F.col("weight") / free
    return rows.select("key", "source_size", F.when(F.col("at_limit"), F.col("cap")).otherwise(level).alias("target"))


def plan_mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
             weights: Sequence[float] = (3, 1, 2), share: float = 1.5, limit: float = 2.0, seed: int = 42) -> DataFrame:
    """How often each document is taken: id, ``size``, ``source_size``, ``target``, ``copies``."""
    sizes = docs.select(F.col(id_column), source_key(F.col(source_column)).alias("key"),
                        F.size(words_of(F.col(text_column))).cast("long").alias("size"))
    sizes = sizes.withColumn("_draw", F.xxhash64(F.col(id_column), F.lit(seed)))
    ranked = dense_positions(sizes, ["key", "size", "_draw"], "_rank", group="key")
    targets = source_targets(ranked, weights, share, limit)
    each = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    offset = F.pmod(F.xxhash64(F.col("key"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = F.floor((F.col("_rank") + 1) * F.col("_each") + offset) - F.floor(F.col("_rank") * F.col("_each") + offset)
    return (ranked.join(targets, "key").withColumn("_each", each)
            .withColumn("copies", F.least(crossed, F.ceil("_each")).cast("long"))
            .select(id_column, "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The mixed corpus: every row as often as it is taken, with the columns of ``docs``.

    Rows are matched by id; rows sharing an id share its largest number of copies.
    """
    taken = plan_mix(docs, id_column, **options).groupBy(F.col(id_column).alias("_mix_id")).agg(
        F.max("copies").alias("_mix_copies")).filter("_mix_copies > 0")
    rows = docs.select(F.struct("*").alias("_mix_row"), F.col(id_column).alias("_mix_key"))
    joined = rows.join(taken, F.col("_mix_key").eqNullSafe(F.col("_mix_id")))
    return joined.select("_mix_row", F.explode(F.sequence(F.lit(1), F.col("_mix_copies").cast("int")))).select("_mix_row.*")
