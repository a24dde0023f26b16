"""Clustering by pivot distances, against comparing every vector with every centroid."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicstat.llm import centroids

SCHEMA = "vec_id long, embedding array<float>, cluster int"


def by_hash():
    return F.sha2(F.col("vec_id").cast("string"), 256)


def plain(rows, size, clusters, rounds):
    """Python integers throughout, so nothing can overflow."""
    kept = {}
    for number, vector, _ in rows:
        if vector is not None and len(vector) == size and all(x is not None and math.isfinite(x) for x in vector):
            kept[number] = [math.floor(1024 * float(np.float32(x))) for x in vector]
    order = sorted(kept, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())
    points = [kept[i] for i in order[:clusters]]
    distance = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: {i: min((distance(v, c), k) for k, c in enumerate(points)) for i, v in kept.items()}
    for _ in range(rounds):
        found = assign()
        for k in range(len(points)):
            if members := [kept[i] for i, (_, c) in found.items() if c == k]:
                points[k] = [sum(x) // len(members) for x in zip(*members, strict=True)]
    found = assign()
    inertia = [sum(d for d, c in found.values() if c == k) for k in range(len(points))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in points]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, (d, c) in found.items())


def rows(size, groups, seed):
    rng = np.random.default_rng(seed)
    middles = rng.normal(size=(groups, size))
    vectors = [(middles[i % groups] + rng.normal(scale=0.2, size=size)).tolist() for i in range(150)]
    vectors += [vectors[0]] * 20 + [[0.0] * size, [1.0] * size, [1.0 - 2.0 * (k % 2) for k in range(size)]] * 2
    odd = [None, [], [0.0] * (size - 1), [None] * size, [math.nan] + [0.0] * (size - 1), [math.inf] * size]
    return [(i, v, 7) for i, v in enumerate(vectors + odd)]


@pytest.mark.parametrize(("size", "groups", "clusters", "rounds"), [(64, 6, 8, 10), (3, 40, 5, 4), (2, 1, 300, 2)])
def test_clusters_equal_those_of_all_distances(spark, size, groups, clusters, rounds):
    given = rows(size, groups, clusters)
    frame = spark.createDataFrame(given, SCHEMA).repartition(5)
    found = centroids.cluster_vectors(frame, by_hash(), size=size, clusters=clusters, rounds=rounds)
    assert sorted(map(tuple, found.collect())) == plain(given, size, clusters, rounds)


def test_huge_components_nothing_usable_and_no_rows(spark):
    huge = spark.createDataFrame([(1, [3e38, 0.0], 0), (2, [-3e38, 0.0], 0), (2, [-3e38, 0.0], 0), (None, [1.0, 1.0], 0)], SCHEMA)
    found = centroids.cluster_vectors(huge, by_hash(), size=2, clusters=2).collect()
    assert len(found) == 4 and all(r.distance >= 0 for r in found)
    assert centroids.cluster_vectors(huge, by_hash(), size=5).collect() == []
    assert centroids.cluster_vectors(huge.limit(0), by_hash(), size=2).count() == 0


def test_pivots_rule_most_centroids_out():
    rng = np.random.default_rng(1)
    points = rng.integers(-3000, 3000, (16, 8))
    vectors = points[rng.integers(0, 16, 5000)] + rng.integers(-50, 50, (5000, 8))
    pivots = centroids.far_apart(points, 8)
    best, distance, measured = centroids.nearest(vectors, centroids.to_pivots(vectors, pivots), points, pivots)
    every = np.stack([centroids.squared(vectors, p) for p in points], axis=1)
    assert (best == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()
    assert measured < 1.5 * len(vectors)
