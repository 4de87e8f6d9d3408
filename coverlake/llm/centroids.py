"""Centroid clustering of integer vectors over dictionaries of subvectors.

Vectors are packed once into groups of rows. In a group, every block of
``BLOCK`` dimensions is a dictionary of its distinct subvectors and one code
per vector, which loses nothing. A round measures each dictionary entry
against each centroid once and adds the partial distances up by code. Repeated
vectors and the few values a block takes therefore cost little, and no
dictionary leaves its group: tasks share only the centroids.

All arithmetic is on integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.session import scratch_path

BLOCK = 2
LIMIT = 1 << 27  # differences of scaled components stay so small that squared distances fit 64 bits
GROUP_SCHEMA = "ids array<bigint>, dictionaries array<binary>, codes array<binary>"


def scaled_components(vector: Column, scale: int = 64, size: int = 64) -> Column:
    """``floor(scale * x)`` of each component, NULL unless there are ``size`` components, all finite.

    Results are held within 2**27 either way.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.greatest(F.lit(-float(LIMIT)), F.least(
        F.lit(float(LIMIT)), x.cast("double") * scale))).cast("int"))
    return F.when((F.size(vector) == size) & finite, whole)


def _pack(frames):
    """Task: vectors to groups of dictionaries and codes."""
    for frame in frames:
        if not len(frame):
            continue
        vectors = np.stack(frame["vector"].to_numpy()).astype("<i4")
        dictionaries, codes = [], []
        for at in range(0, vectors.shape[1], BLOCK):
            part = vectors[:, at:at + BLOCK]
            distinct, code = np.unique(part, axis=0, return_inverse=True)
            dictionaries.append(distinct.astype("<i4").tobytes())
            codes.append(code.reshape(-1).astype("<u2" if len(distinct) < 1 << 16 else "<u4").tobytes())
        yield pd.DataFrame({"ids": [frame["id"].array], "dictionaries": [dictionaries], "codes": [codes]})


def _unpacked(row, size: int):
    """The dictionary and the codes of each block of one group."""
    for at, (dictionary, code) in enumerate(zip(row.dictionaries, row.codes, strict=True)):
        width = min(BLOCK, size - at * BLOCK)
        yield (np.frombuffer(dictionary, dtype="<i4").reshape(-1, width).astype(np.int64),
               np.frombuffer(code, dtype="<u2" if len(code) == 2 * len(row.ids) else "<u4"))


def _nearest(row, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid of every vector of a group (the smaller on a tie), and the squared distance."""
    total = np.zeros((len(row.ids), len(centroids)), dtype=np.int64)
    for at, (distinct, code) in enumerate(_unpacked(row, centroids.shape[1])):
        apart = distinct[:, None, :] - centroids[None, :, at * BLOCK:at * BLOCK + distinct.shape[1]]
        total += (apart * apart).sum(axis=2)[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _sums(centroids: np.ndarray):
    """Task: how many vectors of its groups are nearest to each centroid, and the sums of their components."""

    def run(frames):
        count = np.zeros(len(centroids), dtype=np.int64)
        sums = np.zeros(centroids.shape, dtype=np.int64)
        for frame in frames:
            for row in frame.itertuples(index=False):
                cluster, _ = _nearest(row, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                for at, (distinct, code) in enumerate(_unpacked(row, centroids.shape[1])):
                    times = np.bincount(cluster * len(distinct) + code, minlength=len(centroids) * len(distinct)).reshape(len(centroids), -1)
                    sums[:, at * BLOCK:at * BLOCK + distinct.shape[1]] += times @ distinct
        yield pd.DataFrame({"cluster": np.arange(len(centroids)), "n": count, "sums": list(sums)})

    return run


def _assign(centroids: np.ndarray):
    """Task: groups to one row per vector."""

    def run(frames):
        for frame in frames:
            for row in frame.itertuples(index=False):
                cluster, distance = _nearest(row, centroids)
                yield pd.DataFrame({"id": pd.array(row.ids, dtype="Int64"), "cluster": cluster, "distance": distance})

    return run


def cluster_vectors(vectors: DataFrame, first: Column, clusters: int = 16, rounds: int = 3) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (``id bigint``, ``vector array<int>``); returns assignments and the final centroids.

    The ``clusters`` vectors smallest by ``first`` (then id, then vector) are the
    first centroids. In each round every vector joins its nearest centroid, the
    smaller number on a tie; a centroid with vectors becomes the rounded-down
    mean of each component, and one without stays. The assignments, made once
    more at the end, have the columns ``id``, ``cluster`` and ``distance`` (squared).

    Rows whose vector is NULL are left out; ids may be NULL or repeated. Fewer
    vectors than ``clusters`` give fewer centroids, none give an empty result.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col("id").cast("bigint").alias("id"), "vector").filter(F.col("vector").isNotNull())
    chosen = usable.select(first.alias("rank"), "id", "vector").orderBy("rank", "id", "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in chosen], dtype=np.int64)
    if not chosen:
        return spark.createDataFrame([], "id bigint, cluster int, distance bigint"), []
    path = scratch_path(spark, "vectors")
    usable.mapInPandas(_pack, GROUP_SCHEMA).write.parquet(path)
    groups = spark.read.parquet(path)
    for _ in range(rounds):
        found = groups.mapInPandas(_sums(centroids), "cluster int, n bigint, sums array<bigint>")
        parts = found.select("cluster", "n", F.posexplode("sums").alias("at", "part"))
        # One row per centroid and component, however many vectors there are.
        totals = parts.groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total"))
        for r in totals.filter("n > 0").collect():
            centroids[r["cluster"], r["at"]] = int(r["total"]) // r["n"]
    return groups.mapInPandas(_assign(centroids), "id bigint, cluster int, distance bigint"), centroids.tolist()
