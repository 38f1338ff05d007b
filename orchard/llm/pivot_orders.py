"""Approximate nearest vectors by inner product through a permutation index.

A bounded set of vectors serves as pivots. Every vector is represented by the
order of its nearest pivots: vectors close to each other see the pivots in
much the same order. An inverted file lists, for every pivot, the vectors that
have it among their nearest and at which place. A query reads the lists of its
own nearest pivots only and adds up the footrule distance between its order
and each vector's. The vectors of least distance are then ranked by their
exact inner products.

The largest inner product is a nearest neighbour once every vector gets one
more component that brings all to equal length, and queries get a zero there.

Vectors are dealt into shards, each with an inverted file of its own, and
queries in blocks visit all shards. A shard gives its own best of each query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.vector_search import to_matrix

PIVOTS, PLACES = 256, 64  # pivots, and how many of them an order holds
QUERIES, VECTORS = 8192, 16384  # rows of a query block and of a shard


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, all of length ``longest``."""
    rest = np.maximum(longest ** 2 - np.einsum("nd,nd->n", vectors, vectors), 0)
    return np.column_stack([vectors, np.sqrt(rest)])


def fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """Vectors with as many components as ``width``; those past a vector's end are zero."""
    return np.pad(vectors[:, :width], ((0, 0), (0, max(0, width - vectors.shape[1]))))


def pivot_orders(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first. All are equally long, so the largest product is nearest."""
    products = vectors @ pivots.T
    places = min(places, len(pivots))
    near = np.argpartition(-products, places - 1, axis=1)[:, :places]
    order = np.argsort(-np.take_along_axis(products, near, 1), axis=1, kind="stable")
    return np.take_along_axis(near, order, 1).astype(np.int16)


class InvertedFile:
    """For every pivot the vectors that have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, n_pivots: int):
        self.size, self.places = orders.shape
        by_pivot = np.argsort(orders.ravel(), kind="stable")
        self.starts = np.searchsorted(orders.ravel()[by_pivot], np.arange(n_pivots + 1))
        self.vector, self.place = np.divmod(by_pivot, self.places)

    def closeness(self, order: np.ndarray) -> np.ndarray:
        """How far below its maximum each vector's footrule distance to ``order`` lies, halved.

        A pivot missing from an order counts as standing at the first place after its end. So only shared pivots
        bring two orders closer, each by how far the later of its two places lies before that end.
        """
        parts = [slice(self.starts[p], self.starts[p + 1]) for p in order]
        vector = np.concatenate([self.vector[x] for x in parts])
        gain = np.concatenate([self.places - np.maximum(self.place[x], i) for i, x in enumerate(parts)])
        return np.bincount(vector, weights=gain, minlength=self.size)


def search_pivots(vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = PIVOTS, places: int = PLACES,
                  share: float = 0.1, at_least: int = 1000) -> DataFrame:
    """About the k highest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, arrays of finite numbers;
    shorter ones count as ending in zeros. Rows with a null id or vector take
    no part, nor do all-zero vectors. The pivots are ``pivots`` vectors drawn
    by a hash, a fixed bound; all vectors are indexed. Of each shard the
    ``share`` of vectors whose pivot orders come closest, ``at_least`` so
    many, are compared exactly, so small tables are searched whole.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the
    inner product in double precision; ties go to the smaller ``vec_id``, and
    a query has fewer rows if there are fewer vectors. Equal queries count
    once; different vectors under one id are separate, but none is a result of
    a query with that id. An empty table gives an empty result.
    """
    rows = (vectors.where("vec_id is not null and vector is not null")
            .where(F.exists("vector", lambda x: x != 0))
            .select("vec_id", F.col("vector").cast("array<double>").alias("vector"), is_query.alias("asks")))
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, asking, longest = rows.agg(F.count("*"), F.count_if("asks"), F.sqrt(F.max(squared))).first()
    spread = F.xxhash64("vec_id", "vector")
    drawn = rows.select("vector").orderBy(F.xxhash64("vector", "vec_id"), "vec_id").limit(pivots).toArrow()
    marks = lengthened(to_matrix(drawn.column("vector")), longest or 0.0)
    width = marks.shape[1] - 1
    n_left, n_right = max(1, math.ceil(asking / QUERIES)), max(1, math.ceil(n / VECTORS))

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))

    def post(batches):
        """Every vector with the order of its nearest pivots."""
        for batch in batches:
            if batch.num_rows:
                orders = pivot_orders(lengthened(fit(to_matrix(batch.column("vector")), width), longest), marks, places)
                yield pa.record_batch([batch.column("vec_id"), batch.column("vector"),
                                       pa.array([x.tobytes() for x in orders], pa.binary())],
                                      ["vec_id", "vector", "near"])

    index = rows.select("vec_id", "vector").mapInArrow(post, "vec_id long, vector array<double>, near binary").select(
        "vec_id", "vector", "near", F.pmod(spread, F.lit(n_right)).alias("right"),
        F.explode(numbers(n_left)).alias("left"))
    queries = rows.where("asks").dropDuplicates(["vec_id", "vector"]).select(
        "vec_id", "vector", spread.alias("query"), F.pmod(spread, F.lit(n_left)).alias("left"),
        F.explode(numbers(n_right)).alias("right"))

    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and shard.num_rows:
            orders = np.stack([np.frombuffer(x, np.int16) for x in shard.column("near").to_pylist()])
            file, ids = InvertedFile(orders, len(marks)), shard.column("vec_id").to_numpy()
            ask, held = to_matrix(asked.column("vector")), to_matrix(shard.column("vector"))
            wide = max(ask.shape[1], held.shape[1])
            ask, held = fit(ask, wide), fit(held, wide)
            take = min(len(ids), max(at_least, math.ceil(share * len(ids))))
            seen = pivot_orders(np.column_stack([fit(ask, width), np.zeros(len(ask))]), marks, places)
            for query, id_, vector, order in zip(asked.column("query").to_pylist(), asked.column("vec_id").to_pylist(), ask, seen):
                near = np.argpartition(-file.closeness(order), take - 1)[:take]
                near = near[ids[near] != id_]
                score = np.einsum("nd,d->n", held[near], vector)
                best = np.lexsort((ids[near], -score))[:k]
                found.append((np.full(len(best), query), np.full(len(best), id_), ids[near[best]], score[best]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 3 + [np.zeros(0)]
        return pa.table(dict(zip(("query", "query_id", "vec_id", "score"), columns)))

    near = queries.groupBy("left", "right").cogroup(index.groupBy("left", "right")).applyInArrow(
        search, "query long, query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
