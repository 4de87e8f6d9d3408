"""Row order without single-task windows: dense positions and null fills.

A window with no partition key runs in one task, and one partitioned by a hot
key runs that key in one task. The operators here split the work instead:

* ``dense_positions`` numbers rows 0..n-1 in a total order with a range-
  partitioned sort, per-partition counts and their prefix sums.
* ``fill_nulls`` carries the last (or next) non-NULL value within a key in
  bounded position buckets, then carries values across buckets through a
  small per-bucket summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverlake.session import cut_lineage

UNBOUNDED = Window.unboundedPreceding


def dense_positions(df: DataFrame, order: Sequence[str], name: str = "row_id",
                    group: str | None = None) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order`` (within ``group`` when given).

    Rows equal in ``order`` (delivered copies) get consecutive positions in an
    arbitrary but stable order. The sorted frame is checkpointed so that the
    positions stay fixed if a stage is recomputed after an executor loss.
    """
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    ordered = tagged.orderBy(*order, "_tie")
    placed = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_mono", F.monotonically_increasing_id())
    placed = cut_lineage(placed)
    local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted frame: a bounded table, safe to broadcast.
    offsets = counts.select("_pid", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(UNBOUNDED, -1)), F.lit(0)).alias("_off"))
    out = placed.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + local).cast("bigint"))
    if group is not None:
        first = out.groupBy(group).agg(F.min(name).alias("_first"))
        out = out.join(first, group).withColumn(name, F.col(name) - F.col("_first")).drop("_first")
    return out.drop("_tie", "_pid", "_mono", "_off")


def fill_nulls(df: DataFrame, value: str, position: str, keys: Sequence[str] = (), out: str | None = None,
               direction: str = "forward", bucket_rows: int = 1 << 20) -> DataFrame:
    """Fill NULL ``value`` from the nearest non-NULL row of the same ``keys`` in ``position`` order.

    ``forward`` takes the last earlier value, ``backward`` the next later one.
    ``position`` must be a dense integer order (see ``dense_positions``). Rows
    are processed in buckets of ``bucket_rows`` positions, so no window holds
    more than one bucket of one key. One aggregate per (keys, bucket), taken
    from the frame the window already partitioned, gives each bucket's edge
    value; a window over those few rows carries values across bucket borders.
    """
    out = out or value
    forward = direction == "forward"
    part = list(keys) + ["_bk"]
    d = df.withColumn("_bk", F.floor(F.col(position) / F.lit(bucket_rows)))
    present = F.col(value).isNotNull()
    # Both directions use a growing frame (Spark updates it row by row); a
    # frame that ends at the partition end would be re-aggregated for every row.
    order = F.col(position).asc() if forward else F.col(position).desc()
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(UNBOUNDED, 0)
    local = F.last(value, ignorenulls=True).over(w)
    if forward:
        edge = F.max_by(F.col(value), F.when(present, F.col(position)))
    else:
        edge = F.min_by(F.col(value), F.when(present, F.col(position)))
    d = d.withColumn("_local", local)
    per_bucket = d.groupBy(*part).agg(edge.alias("_edge"), F.max(F.col("_local").isNull()).alias("_needs"))
    w2 = Window.partitionBy(*keys).orderBy(F.col("_bk").asc() if forward else F.col("_bk").desc())
    carry = F.last("_edge", ignorenulls=True).over(w2.rowsBetween(UNBOUNDED, -1))
    carried = per_bucket.withColumn("_carry", carry).filter("_needs").select(*part, "_carry")
    filled = d.join(carried, part, "left").withColumn(out, F.coalesce(F.col("_local"), F.col("_carry")))
    return filled.drop("_bk", "_local", "_carry")
