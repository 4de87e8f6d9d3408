"""Versioned records: current version per key, keyed upserts and change history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.operators.sequence import dense_positions


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None, count_versions: str | None = None) -> DataFrame:
    """One row per key: the row greatest in ``order`` (NULL lowest), all ``columns`` copied from it.

    A single aggregate: ``max(struct(order..., columns...))`` is computed
    partially on each map task before the shuffle, so a hot key never gathers
    its rows in one place. Columns in ``order`` travel once. ``count_versions`` adds the number of distinct rows
    per key (NULLs compare equal).
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c).alias(c) for c in cols if c not in order])
    place = {c: f"_o{i}" for i, c in enumerate(order)}
    aggs = [F.max(packed).alias("_best")]
    if count_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in df.columns])).alias(count_versions))
    out = df.groupBy(*keys).agg(*aggs)
    sel = [*keys, *[F.col("_best").getField(place.get(c, c)).alias(c) for c in cols]]
    if count_versions:
        sel.append(F.col(count_versions).cast("bigint").alias(count_versions))
    return out.select(*sel)


def current_claims(claims: DataFrame) -> DataFrame:
    """One row per claim: latest ``loaded_at``, then greatest ``batch_id``, then greatest amount.

    Rows still tied are ordered by their remaining columns (NULL lowest), so
    the choice never depends on file or partition order.
    """
    cols = ["company_ein", "service_date", "amount", "claim_type", "batch_id", "loaded_at"]
    cur = latest_per_key(claims, "claim_id", ["loaded_at", "batch_id", "amount"], cols, count_versions="versions")
    return cur.select("claim_id", *cols, "versions")


def upsert(stored: DataFrame, updates: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of ``updates`` replace stored rows with the same key; other stored rows stay."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = stored.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def change_history(df: DataFrame, key: str, order: Sequence[str], tracked: Sequence[str],
                   valid_from: str, bucket_rows: int = 1 << 20) -> DataFrame:
    """Type-2 history: a new version whenever a row's tracked values differ from the previous row of its key.

    Returns ``key, version, tracked..., valid_from, valid_to, is_current``.
    Rows get a global dense sequence in ``(key, order)`` and are windowed
    within ``(key, sequence bucket)``, so no window holds more than
    ``bucket_rows`` rows even for a key with a large share of the data. Small
    per-bucket summaries carry the previous row, the version count and the
    next version's start across bucket borders.
    """
    cur = F.struct(*[F.col(c) for c in tracked])
    rows = dense_positions(df.select(key, *order, *tracked, F.col(valid_from).alias("valid_from")),
                           [key, *order], name="_seq")
    rows = rows.withColumn("_bk", F.floor(F.col("_seq") / F.lit(bucket_rows))).withColumn("_cur", cur)
    part = [key, "_bk"]
    w = Window.partitionBy(*part).orderBy("_seq")
    by_bucket = Window.partitionBy(key).orderBy("_bk")

    # The previous row: inside the bucket, or the last row of the key's previous bucket.
    rows = rows.withColumn("_local_prev", F.lag("_cur").over(w))
    last = rows.groupBy(*part).agg(F.max_by("_cur", "_seq").alias("_last"))
    carry_prev = last.select(*part, F.lag("_last").over(by_bucket).alias("_carry_prev"))
    rows = rows.join(carry_prev, part)
    prev = F.when(F.col("_local_prev").isNull(), F.col("_carry_prev")).otherwise(F.col("_local_prev"))
    versions = rows.filter(prev.isNull() | ~prev.eqNullSafe(F.col("_cur")))

    # Number versions and find the next version's start, again bucket by bucket.
    versions = (versions.withColumn("_rank", F.row_number().over(w))
                .withColumn("_next_local", F.lead("valid_from").over(w)))
    per_bucket = versions.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"),
                                             F.min_by("valid_from", "_seq").alias("_first_from"))
    carry = per_bucket.select(
        *part, F.coalesce(F.sum("_n").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)),
                          F.lit(0)).alias("_before"),
        F.lead("_first_from").over(by_bucket).alias("_next_bucket_from"),
        F.lead(F.lit(1)).over(by_bucket).isNotNull().alias("_later_bucket"))
    out = versions.join(carry, part)
    has_next_local = F.lead(F.lit(1)).over(w).isNotNull()
    out = out.withColumn("_has_next_local", has_next_local)
    return out.select(
        key, (F.col("_before") + F.col("_rank")).cast("int").alias("version"), *tracked, "valid_from",
        F.when(F.col("_has_next_local"), F.col("_next_local")).otherwise(F.col("_next_bucket_from")).alias("valid_to"),
        ~(F.col("_has_next_local") | F.col("_later_bucket")).alias("is_current"))


def not_stored(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows of ``new`` that are not in ``stored``, compared on every column.

    A stored row equal to a new row has the same row hash, so only stored rows
    whose hash occurs in the batch take part in the exact comparison. The
    batch's hashes are the small side of a semi join, which adaptive
    execution broadcasts when they are measured to be small; the stored
    table is then scanned but not shuffled.
    """
    cols = new.columns
    row_hash = F.xxhash64(*cols)
    hashes = new.select(row_hash.alias("_h")).distinct()
    candidates = stored.select(*cols).withColumn("_h", row_hash).join(hashes, "_h", "left_semi").drop("_h")
    return new.subtract(candidates)
