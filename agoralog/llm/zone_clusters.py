"""Centroid clustering of vectors in whole numbers, with zone maps along a space-filling curve.

The vectors are stored in the order of a Hilbert curve, so that neighbours in
a file are mostly neighbours in space. Every run of them has a box with the
least and greatest value of each component. Bounds on the distances between box
and centroids leave each run a few centroids, often one, that can be nearest to
any of its vectors. Only those are compared exactly.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agoralog.llm.arrow_text import per_batch
from agoralog.session import staged

AXES = 8  # directions that the curve runs through
BITS = 7  # steps on each of them, as a power of two
ZONE = 128  # vectors to a box
SAMPLE = 4096  # vectors that fix the directions; they decide the order only, never a result


class Clusters(NamedTuple):
    """``(id, cluster, distance)`` of every vector, and ``(cluster, centroid, size, inertia)`` of every centroid."""

    vectors: DataFrame
    centroids: DataFrame


def hilbert(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of coordinates from 0 to ``2**bits - 1``.

    From the coarsest bit to the finest, each half-space a point lies in turns
    and mirrors the finer bits, as the curve's copies are turned there.
    """
    axes = [a.astype(np.int64) for a in places.T]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for i, axis in enumerate(axes):
            upper = (axis >> bit & 1).astype(bool)
            swap = np.where(upper, 0, (axes[0] ^ axis) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swap)
            axes[i] = axes[i] ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    position = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            position = position << 1 | ((axis ^ flips) >> bit & 1)
    return position


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box, the centroids that can be nearest to a point in it.

    A centroid stays if its least distance to the box is at most the least of
    all centroids' greatest distances, so ties stay as well.
    """
    under, over = low[:, None] - centroids, centroids - high[:, None]
    nearest = np.square(np.maximum(np.maximum(under, over), 0)).sum(axis=2)
    farthest = np.square(np.maximum(np.abs(under), np.abs(over))).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray, zone: int = ZONE) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each point's nearest centroid, both exact; the smaller number wins a tie.

    The points must come in an order that keeps neighbours together.
    """
    zones = np.arange(0, len(points), zone)
    can = candidates(np.minimum.reduceat(points, zones), np.maximum.reduceat(points, zones), centroids)
    number, distance = np.empty(len(points), np.int32), np.empty(len(points), np.int64)
    # Products up to 2**53 are exact as doubles, which are multiplied much faster.
    largest = max(np.abs(points).max(initial=0), np.abs(centroids).max(initial=0)) if len(points) else 0
    kind = np.float64 if 4 * points.shape[1] * int(largest) ** 2 < 1 << 53 else np.int64
    exact, middle = points.astype(kind), centroids.astype(kind)
    for at, of in zip(zones.tolist(), can):
        of = np.flatnonzero(of)
        part, near = exact[at : at + zone], middle[of]
        away = np.square(near).sum(axis=1) - 2 * part @ near.T
        best = away.argmin(axis=1)
        number[at : at + zone] = of[best]
        distance[at : at + zone] = away[np.arange(len(part)), best] + np.square(part).sum(axis=1)
    return number, distance


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(len(column), dims).astype(np.int64)


def _in_curve_order(points: DataFrame, sample: np.ndarray) -> DataFrame:
    """The points stored along a Hilbert curve through the directions in which the sample varies most."""
    middle = sample.mean(axis=0)
    _, _, turned = np.linalg.svd(sample - middle, full_matrices=False)
    axes = turned[:AXES].T
    seen = (sample - middle) @ axes
    low, width = seen.min(axis=0), np.maximum(np.ptp(seen, axis=0), 1e-9)
    dims = sample.shape[1]

    def place(batch: pa.RecordBatch):
        steps = ((_matrix(batch.column("point"), dims) - middle) @ axes - low) / width * (1 << BITS)
        at = hilbert(np.clip(steps, 0, (1 << BITS) - 1).astype(np.int64), BITS)
        yield pa.record_batch([*batch.columns, pa.array(at)], names=["id", "point", "at"])

    id_type = points.schema["id"].dataType.simpleString()
    placed = per_batch(points, place, f"id {id_type}, point array<int>, at long")
    # Equal vectors share a place; their ids spread them over partitions.
    return staged(placed.repartitionByRange("at", "id").sortWithinPartitions("at").select("id", "point"), "zones")


def _moved(zones: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each vector to its nearest centroid, each centroid to its vectors' mean, rounded down."""
    k, dims = centroids.shape

    def run(batch: pa.RecordBatch):
        points = _matrix(batch.column("point"), dims)
        number, _ = nearest_centroids(points, centroids)
        order = np.argsort(number, kind="stable")
        used, begins, count = np.unique(number[order], return_index=True, return_counts=True)
        sums = np.column_stack((np.add.reduceat(points[order], begins), count)).ravel()
        names = [pa.array(x.astype(np.int32)) for x in (np.repeat(used, dims + 1), np.tile(np.arange(dims + 1), len(used)))]
        yield pa.record_batch([*names, pa.array(sums)], names=["cluster", "part", "value"])

    parts = per_batch(zones.select("point"), run, "cluster int, part int, value long")
    total = {(r.cluster, r.part): int(r.value) for r in parts.groupBy("cluster", "part").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value")).collect()}
    return np.array([[total[i, j] // total[i, dims] for j in range(dims)] if (i, dims) in total else centroids[i] for i in range(k)], np.int64)


def cluster_vectors(
    vectors: DataFrame,
    k: int = 40,
    rounds: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    dims: int = 64,
    scale: int = 256,
    first: Column | None = None,
) -> Clusters:
    """Cluster vectors of ``dims`` components, each taken as the whole number ``floor(scale * x)``.

    The ``k`` vectors that come first by ``first`` (a hash of the id unless
    given) are the centroids at the start. Each round moves every centroid to
    the mean of its vectors, rounded down; one without vectors stays. All sums
    and distances are exact, so the result is the same at any partitioning.
    Vectors that are null, have another length or hold null, NaN or infinite
    components take no part, nor do those with components so large that a
    squared distance would not fit in 64 bits. With fewer than ``k`` vectors
    each is a centroid. Repeated rows and null ids are kept.
    """
    limit = math.isqrt(((1 << 63) - 1) // dims) // 2 // scale
    usable = (F.size(vector_col) == dims) & F.forall(vector_col, lambda x: F.abs(x.cast("double")) < limit)
    order = F.sha2(F.col(id_col).cast("string"), 256) if first is None else first
    points = vectors.filter(usable).select(
        F.col(id_col).alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point"),
        order.alias("order"),
    )
    sample = np.array([r.point for r in points.orderBy("order", "point").limit(max(k, SAMPLE)).select("point").collect()], np.int64)
    sample = sample.reshape(-1, dims)
    centroids = sample[:k]
    id_type = points.schema["id"].dataType.simpleString()
    zones = _in_curve_order(points.drop("order"), sample) if len(sample) else points.drop("order")
    for _ in range(rounds if len(sample) else 0):
        centroids = _moved(zones, centroids)

    def assign(batch: pa.RecordBatch):
        number, distance = nearest_centroids(_matrix(batch.column("point"), dims), centroids)
        yield pa.record_batch([batch.column("id"), pa.array(number), pa.array(distance)], names=["id", "cluster", "distance"])

    assigned = staged(per_batch(zones, assign, f"id {id_type}, cluster int, distance long"), "clusters")
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    rows = [(i, c) for i, c in enumerate(centroids.tolist())]
    last = vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>").join(sizes, "cluster", "left")
    return Clusters(assigned, last.fillna(0, ["size", "inertia"]))
