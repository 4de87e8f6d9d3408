"""Centroid clustering against the plain algorithm on made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.llm.centroids import LIMIT, cluster_vectors, scaled_components


def plain(vectors, clusters, rounds):
    centroids = vectors[:clusters].copy()
    for at in range(rounds + 1):
        apart = ((vectors[:, None].astype(object) - centroids[None]) ** 2).sum(axis=2)
        cluster = apart.astype(np.int64).argmin(axis=1)
        for c in range(len(centroids)) if at < rounds else ():
            if (cluster == c).any():
                centroids[c] = vectors[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, apart[np.arange(len(vectors)), cluster], centroids


@pytest.mark.parametrize(("rows", "size"), [(400, 5), (400, 8), (3, 4)])
def test_clusters_match_the_plain_algorithm(spark, rows, size):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-4, 5, (rows, size)) * rng.choice([1, 1, 1, 1000], (rows, 1))
    vectors[rows // 2:] = vectors[0]  # many copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, None)], "id long, vector array<int>")
    assigned, centroids = cluster_vectors(table.repartition(7), F.col("id"), clusters=6, rounds=3)
    cluster, distance, wanted = plain(vectors, 6, 3)
    assert centroids == wanted.tolist()
    assert sorted(map(tuple, assigned.collect())) == list(zip(range(rows), cluster.tolist(), distance.tolist(), strict=True))


def test_only_full_finite_vectors_are_scaled(spark):
    rows = [([0.5, -0.01],), ([1.0],), ([1.0, None],), ([float("nan"), 1.0],), ([float("inf"), 1.0],), (None,), ([],), ([1e30, -1e30],)]
    found = spark.createDataFrame(rows, "v array<float>").select(scaled_components(F.col("v"), 64, 2)).collect()
    assert [r[0] for r in found] == [[32, -1], None, None, None, None, None, None, [LIMIT, -LIMIT]]
    assigned, centroids = cluster_vectors(spark.createDataFrame([], "id long, vector array<int>"), F.col("id"))
    assert assigned.count() == 0 and centroids == []
