"""Exact nearest vectors by inner product through a vector-approximation file.

Every component of a vector is kept a second time as the number of a cell, a
narrow range of values. A query first scans only cells: their middles give an
estimate of each inner product, and half a cell's width in every component
bounds its error. Then exact vectors are read in the order of their upper
bounds, until the k-th best exact score is above every bound still unread.

Queries and vectors meet in blocks of bounded size. A block returns its own k
best per query; the best of all blocks are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.llm.words import one_array

CELLS = 256  # per component
QUERIES, VECTORS = 4096, 16384  # rows of a block


def to_matrix(column) -> np.ndarray:
    """Lists of integers as rows of one table; shorter lists end in zeros, which add nothing to a product."""
    lists = one_array(column)
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), int(size.max(initial=0))))
    out[np.arange(out.shape[1]) < size[:, None]] = lists.flatten().to_numpy()
    return out


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, row by row."""
    return np.einsum("nd,nd->n", queries.astype(np.int64), vectors.astype(np.int64))


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors other than itself, ties to smaller ids: query row, vector row, score."""
    width = max(queries.shape[1], vectors.shape[1])
    queries, vectors = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (queries, vectors))
    low = vectors.min(0, initial=0)
    step = (vectors.max(0, initial=0) - low) / CELLS + 1e-9
    cells = np.minimum((vectors - low) / step, CELLS - 1).astype(np.uint8)
    middles = (low + (cells + 0.5) * step).T
    slack = np.abs(queries) @ (step / 2) * (1 + 1e-9) + 1e-6 * (1 + np.abs(queries).max(1, initial=0))
    found = []
    for at in range(0, len(queries), 256):
        part = queries[at:at + 256]
        bound = part @ middles + slack[at:at + 256, None]
        bound[query_ids[at:at + 256, None] == ids] = -np.inf
        take = min(len(ids), 2 * k)
        first = np.argpartition(-bound, take - 1, axis=1)[:, :take]  # the highest bounds are read first
        row = np.repeat(np.arange(len(part)), take)
        score = exact_products(part[row], vectors[first.ravel()]).astype(float)
        score[np.isneginf(np.take_along_axis(bound, first, 1).ravel())] = -np.inf
        certain = np.sort(score.reshape(len(part), take), axis=1)[:, -min(k, take)]
        np.put_along_axis(bound, first, -np.inf, 1)
        more_row, more = np.nonzero((bound >= certain[:, None]) & (bound > -np.inf))  # the k-th best may still be there
        row = np.concatenate([row, more_row])
        column = np.concatenate([first.ravel(), more])
        score = np.concatenate([score, exact_products(part[more_row], vectors[more])])
        order = np.lexsort((ids[column], -score, row))
        order = order[np.isfinite(score[order])]
        row, column = row[order], column[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((row[rank < k] + at, column[rank < k]))
    rows, columns = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int))
    return rows, columns, exact_products(queries[rows], vectors[columns])


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k highest inner products of every query with all other vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers whose
    products stay within 64 bits; rows with a null id or vector take no part.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go
    to the smaller ``vec_id``, and a query has fewer rows if there are fewer
    vectors. A vector repeated under one id counts once per row.
    """
    rows = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("asks"))
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    n_left, n_right = max(1, math.ceil(asking / QUERIES)), max(1, math.ceil(n / VECTORS))
    spread = F.xxhash64("vec_id", "vector")

    def dealt(side: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return side.select("vec_id", "vector", F.pmod(spread, F.lit(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other)
                           ).select("vec_id", "vector", "left", "right")

    left = dealt(rows.where("asks"), "left", n_left, "right", n_right)
    right = dealt(rows, "right", n_right, "left", n_left)

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        query_ids, ids = (x.column("vec_id").to_numpy() for x in (queries, block))
        row, column, score = best_in_block(to_matrix(queries.column("vector")), query_ids,
                                           to_matrix(block.column("vector")), ids, k)
        return pa.table({"query_id": query_ids[row], "vec_id": ids[column], "score": score})

    found = left.groupBy("left", "right").cogroup(right.groupBy("left", "right")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
