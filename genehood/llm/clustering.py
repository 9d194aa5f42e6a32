"""Assign vectors to centroids without measuring every pair, and move the centroids to their means.

Components are whole numbers, so sums, means and distances are exact and do not depend on
how the rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.session import materialize

#: Vectors assigned together; bounds the memory of a worker.
TOGETHER = 1024

#: Largest component, after scaling, whose squared distances fit in 64 bits for 64 dimensions.
LARGEST = 1 << 27


class SortedCentroids:
    """Centroids with, for every dimension, the list of them sorted by that component."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = centroids.argsort(axis=0, kind="stable")
        edge = np.full((1, centroids.shape[1]), 1 << 29)  # beyond every component, on either side
        self.values = np.concatenate([-edge, np.take_along_axis(centroids, self.order, 0), edge])

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of each vector and its squared distance; ties go to the smaller number.

        In every dimension the sorted list is walked outward from the vector's value.  A
        centroid is measured when it first turns up.  One that has not turned up in any
        dimension lies at least as far as the walk has come in each, so the search for a vector
        ends when the sum of those squared distances exceeds its best exact one.
        """
        n, (k, dims) = len(vectors), self.centroids.shape
        measured = np.full((n, k), np.iinfo(np.int64).max)
        column = np.arange(dims)
        right = np.stack([self.values[1:-1, d].searchsorted(vectors[:, d]) for d in column], 1) + 1
        left = right - 1
        open_rows = np.arange(n)
        for _ in range(k):
            here = vectors[open_rows]
            down, up = here - self.values[left, column], self.values[right, column] - here
            below = down <= up
            frontier = np.where(below, down, up)
            turned_up = np.zeros((len(open_rows), k), bool)
            turned_up[np.arange(len(open_rows))[:, None], self.order[np.where(below, left, right) - 1, column]] = True
            row, centroid = np.nonzero(turned_up & (measured[open_rows] == np.iinfo(np.int64).max))
            measured[open_rows[row], centroid] = ((here[row] - self.centroids[centroid]) ** 2).sum(1)
            left, right = left - below, right + ~below
            unseen = (measured[open_rows] == np.iinfo(np.int64).max).any(1)
            on = unseen & ((frontier ** 2).sum(1) <= measured[open_rows].min(1))
            open_rows, left, right = open_rows[on], left[on], right[on]
            if not len(open_rows):
                break
        best = measured.argmin(1)
        return best, measured[np.arange(n), best]


def cluster_vectors(vectors: DataFrame, k: int = 40, rounds: int = 5, dims: int = 64, scale: float = 256.0,
                    seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Cluster vectors of ``dims`` components, each turned into the whole number ``floor(scale * x)``.

    The ``k`` vectors that come first in a random order, fixed by ``seed``, are the first
    centroids.  Each round assigns all vectors to their nearest centroid and moves every
    centroid that has any to their mean, rounded down.  Returns ``id_col``, ``cluster`` (int),
    ``distance`` (squared, to the last centroid), ``cluster_inertia`` and ``inertia`` (distances
    summed over the cluster and over all) and ``centroid_sha256``, of its components as text.

    Vectors take no part if they are null, have another length, or a component that is null,
    not finite, or ``LARGEST`` after scaling.  Fewer than ``k`` vectors make as many clusters,
    none give no rows.  Repeated rows and ids count one by one.  Other columns are not read.
    """
    usable = (F.size(vector_col) == dims) & F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.floor(np.array([row.vector for row in first], np.float64).reshape(-1, dims) * scale).astype(np.int64)
    for _ in range(rounds if first else 0):
        centroids = _moved(rows, centroids, scale)
    sorted_lists = SortedCentroids(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, whole in _whole_numbers(batches, dims, scale):
            cluster, distance = sorted_lists.nearest(whole)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    kind = vectors.schema[id_col].dataType.simpleString()
    found = materialize(rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    inertia = {row.cluster: row.total for row in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    clusters = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest())
         for c, total in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _whole_numbers(batches: Iterator[pa.RecordBatch], dims: int,
                   scale: float) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of at most ``TOGETHER`` rows, with their vectors in whole numbers."""
    for batch in batches:
        for low in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(low, TOGETHER)
            values = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, dims)
            yield part, np.floor(values * scale).astype(np.int64)


def _moved(rows: DataFrame, centroids: np.ndarray, scale: float) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; without any it stays.

    A task adds up its own vectors first, so ``k`` sums a task are all that is shuffled.
    """
    k, dims = centroids.shape
    sorted_lists = SortedCentroids(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((k, dims), np.int64), np.zeros(k, np.int64)
        for _, whole in _whole_numbers(batches, dims, scale):
            cluster, _ = sorted_lists.nearest(whole)
            np.add.at(sums, cluster, whole)
            counts += np.bincount(cluster, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"])

    tasks = rows.select("vector").mapInArrow(add_up, "cluster int, n long, sums array<long>")
    totals = tasks.groupBy("cluster").agg(F.sum("n").alias("n"), *[F.sum(F.col("sums")[d]) for d in range(dims)])
    moved = centroids.copy()
    for cluster, n, *sums in totals.collect():
        moved[cluster] = [total // n for total in sums]
    return moved
