"""Cluster vectors around centroids, with exact whole-number distances.

Every vector's distances to a few fixed pivots are measured once and stored with
it.  In each round the same few distances are measured for the centroids.  By
the triangle inequality, the difference of two distances to one pivot is at most
the distance of vector and centroid, so most centroids are ruled out without
looking at the vector; only those left are compared with it, in integers.

Tasks return one sum of vectors for each centroid, which Spark adds up.  Nothing
else but the centroids and the pivots ever reaches the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicstat.scratch import stored

PIVOTS = 8
#: Pivots are chosen far apart among so many vectors.
PIVOT_CHOICE = 64
#: Pivot distances are rounded; a centroid is ruled out only if it is farther by more than this share.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, vector: str, size: int, scale: int) -> DataFrame:
    """``(vec_id, v)`` for the vectors of ``size`` finite components, as ``floor(scale * x)``.

    Whole numbers are held to a range in which no squared distance outgrows 64 bits.
    """
    value, most = F.col(vector), math.isqrt(((1 << 63) - 1) // size) // 2
    usable = (F.size(value) == size) & F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(value, lambda x: F.greatest(F.lit(-most), F.least(F.lit(most), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.where(F.coalesce(usable, F.lit(False))).select("vec_id", whole.alias("v"))


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors to one point."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def far_apart(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the points: the first one, then always the one farthest from those chosen."""
    chosen, nearest = [0], squared(points, points[0])
    while len(chosen) < most and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, squared(points, points[chosen[-1]]))
    return points[chosen]


def to_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared(vectors, p) for p in pivots], axis=1).astype(np.float64))


def nearest(vectors: np.ndarray, table: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector the nearest centroid, the smaller number on ties, and its squared distance.

    Also returns how many distances were measured.  ``table`` holds the vectors'
    distances to the pivots.
    """
    bound = np.zeros((len(vectors), len(centroids)))
    for p, column in enumerate(to_pivots(centroids, pivots).T):
        np.maximum(bound, np.abs(table[:, p, None] - column[None]), out=bound)
    found = np.full((len(vectors), len(centroids)), np.iinfo(np.int64).max)
    guess = bound.argmin(axis=1)
    for c in range(len(centroids)):
        rows = np.flatnonzero(guess == c)
        found[rows, c] = squared(vectors[rows], centroids[c])
    limit = np.sqrt(found.min(axis=1).astype(np.float64)) * (1 + SLACK) + SLACK * table.max(axis=1) + SLACK
    left = bound <= limit[:, None]
    left[np.arange(len(vectors)), guess] = False
    for c in range(len(centroids)):
        rows = np.flatnonzero(left[:, c])
        found[rows, c] = squared(vectors[rows], centroids[c])
    best = found.argmin(axis=1)
    return best, found[np.arange(len(vectors)), best], len(vectors) + int(left.sum())


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width).astype(kind, copy=False)


def cluster_vectors(
    vectors: DataFrame, order: Column, vector: str = "embedding", size: int = 64, scale: int = 1024, clusters: int = 8, rounds: int = 10
) -> DataFrame:
    """One row per usable vector: its cluster, squared distance, and the cluster's and the total inertia.

    The first ``clusters`` vectors by ``order`` are the first centroids.  A round
    assigns all vectors and moves each centroid to the floor of its vectors' mean;
    one without vectors stays.  Vectors with a null or non-finite component or
    another length are left out; a null ``order`` comes last.  Fewer vectors than
    ``clusters`` give fewer clusters, and none an empty result.  An inertia that
    outgrows 64 bits is null.
    """
    whole = whole_vectors(vectors, vector, size, scale)
    first = whole.orderBy(order.asc_nulls_last(), "v").limit(max(clusters, PIVOT_CHOICE)).collect()
    id_type = whole.schema["vec_id"].dataType.simpleString()
    results = "cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return vectors.sparkSession.createDataFrame([], f"vec_id {id_type}, cluster int, distance long, {results}")
    points = np.array([r.v for r in first], dtype=np.int64)
    pivots, centroids = far_apart(points, PIVOTS), points[:clusters]
    whole_of = lambda batch: _matrix(batch["v"], size, np.int64)
    table_of = lambda batch: _matrix(batch["to_pivots"], len(pivots), np.float64)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = to_pivots(whole_of(batch), pivots)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["v"], lists], ["vec_id", "v", "to_pivots"])

    table = stored(whole.mapInArrow(measured, f"vec_id {id_type}, v array<int>, to_pivots array<double>"), "pivot-distances")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for batch in batches:
            v = whole_of(batch)
            best, _, _ = nearest(v, table_of(batch), centroids, pivots)
            count += np.bincount(best, minlength=len(centroids))
            for c in np.unique(best):
                total[c] += v[best == c].sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": np.arange(len(count), dtype=np.int32), "n": count, "total": total.tolist()})

    exact = lambda value: F.sum(value.cast("decimal(38,0)"))
    for _ in range(rounds):
        parts = table.mapInArrow(sums, "cluster int, n long, total array<long>")
        columns = [exact(F.get("total", F.lit(k))).alias(f"t{k}") for k in range(size)]
        moved = centroids.copy()
        for row in parts.groupBy("cluster").agg(exact(F.col("n")).alias("n"), *columns).collect():
            if row.n:
                moved[row.cluster] = [int(t) // int(row.n) for t in row[2:]]
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, distance, _ = nearest(whole_of(batch), table_of(batch), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(best.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    found = stored(table.mapInArrow(assigned, f"vec_id {id_type}, cluster int, distance long"), "clusters")
    inertia = {r.cluster: int(r.inertia) for r in found.groupBy("cluster").agg(exact(F.col("distance")).alias("inertia")).collect()}
    fits = lambda total: total if total < 1 << 63 else None
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    of_cluster = found.sparkSession.createDataFrame(
        [(c, fits(total), fits(sum(inertia.values())), digest(c)) for c, total in inertia.items()],
        f"cluster int, {results}",
    )
    return found.join(F.broadcast(of_cluster), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
