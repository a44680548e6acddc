"""Exact k-means over integer vectors, with the nearest centroid found by the threshold algorithm.

Each dimension keeps the centroids' values as a sorted list. For a vector, every
list is walked outward from the vector's own value, one list after the other.
A centroid met for the first time gets its exact distance. One not met yet is at
least as far away in every dimension as that list's frontier, so once the sum of
the squared frontiers strictly exceeds the best distance, no other centroid can
win or tie.

Vectors stay where they are: a round broadcasts the centroids and shuffles one sum
per task, cluster and dimension. All arithmetic is in integers, so results do not
depend on the partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.plans.store import new_workspace, write_table

C = F.col
#: Components become whole multiples of one over this number.
SCALE = 1024
#: Vectors that a task walks at once.
ROWS_AT_ONCE = 4096


class Lists(NamedTuple):
    """Centroids, and for each dimension their sorted values and numbers between two sentinels."""

    centroids: np.ndarray
    values: np.ndarray
    numbers: np.ndarray


def largest_component(dimensions: int) -> int:
    """Components must be smaller than this for every squared distance to fit in 62 bits."""
    return 1 << (61 - (dimensions - 1).bit_length()) // 2


def sorted_lists(centroids: np.ndarray) -> Lists:
    order = np.argsort(centroids, axis=0, kind="stable")
    values = np.take_along_axis(centroids, order, axis=0)
    far = np.full((1, centroids.shape[1]), 4 * largest_component(centroids.shape[1]))
    none = np.zeros_like(far)
    return Lists(centroids, np.concatenate([-far, values, far]), np.concatenate([none, order, none]))


def nearest(points: np.ndarray, lists: Lists) -> tuple[np.ndarray, np.ndarray]:
    """Number of each point's nearest centroid, the smaller one of equally near ones, and the squared distance."""
    count, dimensions = lists.centroids.shape
    above = np.stack([np.searchsorted(lists.values[:, d], points[:, d]) for d in range(dimensions)], axis=1)
    below = above - 1
    each = np.arange(dimensions)
    frontier = np.minimum(points - lists.values[below, each], lists.values[above, each] - points) ** 2
    bound = frontier.sum(axis=1)
    met = np.zeros((len(points), count), bool)
    number, best = np.full(len(points), count), np.full(len(points), np.iinfo(np.int64).max)
    active, d = np.arange(len(points)), 0
    while len(active):
        value, low, high = points[active, d], below[active, d], above[active, d]
        down = value - lists.values[low, d] <= lists.values[high, d] - value
        found = lists.numbers[np.where(down, low, high), d]
        low, high = low - down, high + ~down
        below[active, d], above[active, d] = low, high
        new = ~met[active, found]
        rows, found = active[new], found[new]
        met[rows, found] = True
        distance = ((points[rows] - lists.centroids[found]) ** 2).sum(axis=1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (found < number[rows]))
        number[rows[closer]], best[rows[closer]] = found[closer], distance[closer]
        step = np.minimum(value - lists.values[low, d], lists.values[high, d] - value) ** 2
        bound[active] += step - frontier[active, d]
        frontier[active, d] = step
        active = active[(bound[active] <= best[active]) & ~met[active].all(axis=1)]
        d = (d + 1) % dimensions
    return number, best


def _points(column: pa.Array, dimensions: int) -> Iterator[np.ndarray]:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)
    for at in range(0, len(flat), ROWS_AT_ONCE):
        yield flat[at : at + ROWS_AT_ONCE]


def _sums(lists: Lists):
    """Per cluster: sum of each component and, as one more dimension, the number of vectors."""
    count, dimensions = lists.centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, dimensions + 1), np.int64)
        for batch in batches:
            for points in _points(batch.column(0), dimensions):
                number, _ = nearest(points, lists)
                for cluster in np.unique(number):
                    own = points[number == cluster]
                    totals[cluster] += np.append(own.sum(axis=0), len(own))
        cluster, dimension = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(dimension), pa.array(totals[cluster, dimension])], ["cluster", "dimension", "total"]
        )

    return run


def _assigned(lists: Lists):
    dimensions = lists.centroids.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [nearest(points, lists) for points in _points(batch.column(1), dimensions)]
            number, distance = (np.concatenate([np.zeros(0, np.int64), *part]) for part in zip(*parts, strict=True)) if parts else ([], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(number, pa.int32()), pa.array(distance, pa.int64())], ["vec_id", "cluster", "distance"]
            )

    return run


def cluster(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, seed: int = 3, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """Cluster of every vector after ``rounds`` of k-means, with its squared distance and the cluster's and total inertia.

    Components are scaled by 1024 and rounded down. Centroids start as the
    vectors whose ``<seed>:<vec_id>`` has the smallest SHA-256. Equally near
    centroids: the smaller number wins. An empty cluster keeps its centroid.

    Vectors that are NULL, have another number of components, or hold a NULL, a
    non-finite component or one too large for exact 64-bit distances (131,072 for
    64 dimensions) take no part. Repeated rows count each. With fewer vectors than clusters, each
    starts a cluster; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    limit = largest_component(dimensions) / SCALE
    fits = (F.size(vector) == dimensions) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit))
    points = vectors.filter(fits).select(
        C(vec_id).alias("vec_id"), F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("point")
    )
    points = write_table(points, new_workspace(spark, "centroid-points"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), C("vec_id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = np.array([r.point for r in first], np.int64).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        sums = points.select("point").mapInArrow(_sums(sorted_lists(centroids)), "cluster long, dimension long, total long")
        sums = sums.groupBy("cluster", "dimension").agg(F.sum(C("total").cast("decimal(38,0)")).alias("total"))
        totals = {(r.cluster, r.dimension): int(r.total) for r in sums.collect()}  # one row per cluster and dimension
        moved = centroids.copy()
        for c in range(len(centroids)):
            if size := totals.get((c, dimensions)):
                moved[c] = [totals.get((c, d), 0) // size for d in range(dimensions)]
        if (moved == centroids).all():
            break
        centroids = moved

    kind = dict(points.dtypes)["vec_id"]
    schema = f"vec_id {kind}, cluster int, distance long"
    if not len(centroids):
        found = points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    else:
        found = write_table(points.mapInArrow(_assigned(sorted_lists(centroids)), schema), new_workspace(spark, "centroid-clusters"))
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, inertia.get(c, 0), sum(inertia.values()), digest) for c, digest in enumerate(digests)]
    known = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(known), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
