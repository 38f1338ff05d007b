"""Exact k-means over whole-number vectors, with nearest centroids found by Orchard's search.

Every centroid keeps a list of all centroids in order of their distance to it.
A vector starts at one centroid and reads its list from the front. Wherever it
meets a closer centroid it goes on with that one's list, and it never measures
a centroid twice. By the triangle inequality nothing further down a list can
be as close once the two centroids lie more than twice the vector's distance
apart, so there the search ends.

Distances are squared and compared as whole numbers, without rounding, so the
result depends on neither the order nor the layout of the rows. A round scans
the vectors once and exchanges one sum per partition, centroid and component.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.words import one_array


def squares(difference: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", difference, difference)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, ties to the smaller one, and the squared distance."""
    apart = squares(centroids[:, None] - centroids[None])
    lists = np.argsort(apart, axis=1, kind="stable")
    n, k = len(vectors), len(centroids)
    best, place, distance = np.zeros(n, np.int64), np.zeros(n, np.int64), squares(vectors - centroids[0])
    measured = np.zeros((n, k), bool)
    measured[:, 0] = True
    live = np.arange(n)
    while len(live):
        other = lists[best[live], place[live]]
        near = apart[best[live], other] <= 4 * distance[live]  # distances are squared, so twice becomes four times
        live, other = live[near], other[near]
        place[live] += 1
        new = ~measured[live, other]
        row, other = live[new], other[new]
        measured[row, other] = True
        found = squares(vectors[row] - centroids[other])
        closer = (found < distance[row]) | ((found == distance[row]) & (other < best[row]))
        row = row[closer]
        best[row], distance[row], place[row] = other[closer], found[closer], 0
        live = live[place[live] < k]
    return best, distance


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    id_type = vectors.schema["vec_id"].dataType.simpleString()

    def place(batches):
        for batch in batches:
            cluster, distance = nearest_centroids(whole_numbers(batch.column("vector")), centroids)
            yield pa.record_batch([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                  ["vec_id", "cluster", "distance"])

    return vectors.select("vec_id", "vector").mapInArrow(place, f"vec_id {id_type}, cluster int, distance long")


def whole_numbers(column) -> np.ndarray:
    lists = one_array(column)
    return lists.flatten().to_numpy().astype(np.int64).reshape(len(lists), -1) if len(lists) else np.zeros((0, 1), np.int64)


def move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid at the mean of its vectors, rounded down; one without vectors stays."""

    def add_up(batches):
        total, size = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            rows = whole_numbers(batch.column("vector"))
            if len(rows):
                cluster = nearest_centroids(rows, centroids)[0]
                size += np.bincount(cluster, minlength=len(size))
                np.add.at(total, cluster, rows)
        cluster, component = np.indices(total.shape)
        yield pa.record_batch([pa.array(x.ravel()) for x in (cluster, component, total, np.repeat(size, total.shape[1]))],
                              ["cluster", "component", "total", "size"])

    sums = (vectors.select("vector").mapInArrow(add_up, "cluster long, component long, total long, size long")
            .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size")))
    moved = centroids.copy()
    for cluster, component, total, size in sums.where("size > 0").collect():  # one row per centroid and component
        moved[cluster, component] = total // size
    return moved


def cluster_vectors(vectors: DataFrame, first: Column, k: int = 8, rounds: int = 10) -> DataFrame:
    """Cluster whole-number vectors around ``k`` centroids that move ``rounds`` times.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of one length whose
    squared distances stay below 2**61; rows with a null vector take no part.
    Centroids start as the k vectors with the smallest values of ``first``
    (equal values: the smaller vector; null: never), all of them if there are
    fewer. Repeated rows count one by one, and a null ``vec_id`` is kept.
    Returns ``vec_id``, ``cluster``, ``distance``, ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all vectors) and
    ``centroid``. A table without any start gives an empty result. Every round
    reads ``vectors`` again; save them first if they are costly to compute.
    """
    rows = vectors.where(F.col("vector").isNotNull()).select("vec_id", "vector", first.alias("first"))
    start = rows.where("first is not null").orderBy("first", "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in start], np.int64)
    for _ in range(rounds if start else 0):
        centroids = move(rows, centroids)
    clusters = vectors.sparkSession.createDataFrame(
        [(i, x.tolist()) for i, x in enumerate(centroids)], "cluster int, centroid array<long>")
    if not start:
        rows, centroids = rows.limit(0), np.zeros((1, 1), np.int64)
    placed = assign(rows, centroids)
    sums = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(Window.partitionBy()))  # k rows
    return placed.join(F.broadcast(sums.join(clusters, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

