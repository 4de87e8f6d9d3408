"""Connected components of a bipartite link table, by iterated minimum labels.

Each item (for example a person ID) starts with its own ID as label. Each
round gives every link value (for example an email) the least label of its
items, then every item the least label of its link values, then the label of
its label. Labels only go down, and the loop stops when a round changes
none. The two aggregations of a round combine partially before the shuffle,
so a link value shared by a third of all items still costs one row per map
task. The label table is written to the checkpoint folder every round, which
keeps lineage short however many rounds a long chain needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverlake.session import cut_lineage


def connected_components(links: DataFrame, item: str, via: str) -> DataFrame:
    """``item, component`` for every item in ``links``: the least item ID connected to it through ``via``.

    Each round spreads labels one hop through the link values, then lets
    every item jump to its label's own label, so long chains shorten quickly.
    Labels only decrease, so the loop ends; it runs until a round changes
    nothing.
    """
    edges = cut_lineage(links.select(item, via).filter(F.col(via).isNotNull()).distinct())
    labels = cut_lineage(links.select(item).distinct().withColumn("component", F.col(item)))
    while True:
        via_label = edges.join(labels, item).groupBy(via).agg(F.min("component").alias("_vl"))
        proposed = edges.join(via_label, via).groupBy(item).agg(F.min("_vl").alias("_new"))
        spread = labels.join(proposed, item, "left").select(
            item, F.col("component").alias("_old"),
            F.least(F.col("component"), F.coalesce(F.col("_new"), F.col("component"))).alias("component"))
        # A label is itself an item of the same component; take that item's label too.
        pointer = spread.select(F.col(item).alias("component"), F.col("component").alias("_jump"))
        jumped = spread.join(pointer, "component", "left").select(
            item, "_old", F.least(F.col("component"), F.coalesce(F.col("_jump"), F.col("component"))).alias("component"))
        updated = cut_lineage(jumped.withColumn("_changed", F.col("component") < F.col("_old")).drop("_old"))
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
