"""Approximate nearest neighbours by cosine with an inverted-file index.

Unit vectors are clustered with ``pyspark.ml`` k-means into about sqrt(N)
cells, trained on all of them or, in large tables, on a sample that grows with the
number of cells (``train_cells``). Every vector is stored in its nearest
cell and probes its ``n_probe`` nearest cells; candidates are the members of
the probed cells, scored exactly. Queries are sent to the cells that they probe
while that makes no more copies than the table has rows. Otherwise a task holds
a block of queries and reads the cells one after another, without copies. Cell
assignment is a NumPy product of each Arrow batch with the centroid matrix
(sqrt(N) x dim values, broadcast once). Work is about N x n_probe x N / cells
dot products instead of N^2, and a candidate list never spans more than
``n_probe`` cells.

``n_probe`` is calibrated on the data: the exact neighbours of a fixed sample
of queries (chosen by a keyed hash, about ``sample`` of them) are found with
the blocked product, and the probe count is the smallest one under which the
sample's recall reaches ``target``. Well-clustered vectors need few probes;
vectors with little structure need many, and the index then degrades towards
the exact search instead of silently losing neighbours. All-zero vectors have
no direction and no cosine; they list, and are listed, after all others.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import vectors as vx
from orchard.operators.blocks import matrix
from orchard.session import checkpoint

#: Cells are trained on so many vectors, or on so many for each cell if that is more.
TRAINING_ROWS, TRAINING_ROWS_PER_CELL = 50_000, 40
ROWS_AT_ONCE = 1024  # rows whose distances to all centres a task holds


class CellIndex(NamedTuple):
    """Unit vectors by their nearest cell: ``homes`` has id, v, dim and home, ``size`` rows."""

    centres: np.ndarray
    homes: DataFrame
    size: int


def _keyed_sample(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    if fraction >= 1.0:
        return df
    bound = int(fraction * (1 << 20))
    return df.where(F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 20)) < bound)


def train_cells(units: DataFrame, n: int, n_cells: int, seed: int) -> np.ndarray:
    """Centroid matrix (n_cells x dim) of k-means on the ``n`` unit vectors.

    Work on all of them would grow with n * sqrt(n), so larger tables give a keyed
    sample of about ``TRAINING_ROWS``, or ``TRAINING_ROWS_PER_CELL`` for each cell if
    that is more, and start from random ones of these. Every vector is indexed all the
    same, and the probe count is measured against exact neighbours afterwards.
    """
    share = max(TRAINING_ROWS, TRAINING_ROWS_PER_CELL * n_cells) / max(n, 1)
    drawn, options = units, {}
    if share < 1:
        # the block solver doesn't compare all cells with each other, but fails on fewer different vectors than cells
        drawn = checkpoint(_keyed_sample(units, share, seed).select("v").distinct())
        n_cells, options = min(n_cells, drawn.count()), {"initMode": "random", "solver": "block"}
    if n_cells < 2:  # any centre will do for a single cell
        return np.array([drawn.first()["v"]], dtype=np.float64)
    model = KMeans(k=n_cells, maxIter=5, seed=seed, featuresCol="features", **options).fit(
        drawn.select(array_to_vector("v").alias("features")))
    return np.array(model.clusterCenters(), dtype=np.float64)


def _cell_ranks(vectors: np.ndarray, centres: np.ndarray, keep: int) -> np.ndarray:
    """Indices of the ``keep`` nearest centres per row, nearest first."""
    d = (centres * centres).sum(axis=1)[None, :] - 2.0 * vectors @ centres.T
    keep = min(keep, centres.shape[0])
    if keep < centres.shape[0]:
        part = np.argpartition(d, keep - 1, axis=1)[:, :keep]
    else:
        part = np.tile(np.arange(centres.shape[0]), (len(vectors), 1))
    order = np.argsort(np.take_along_axis(d, part, axis=1), axis=1, kind="stable")
    return np.take_along_axis(part, order, axis=1)


def place(units: DataFrame, centres, keep: int) -> DataFrame:
    """id, v, dim, cells (the ``keep`` nearest cells, nearest first)."""
    bc = units.sparkSession.sparkContext.broadcast(centres)

    def run(batches):
        c = bc.value
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = pa.Table.from_batches([batch.slice(at, ROWS_AT_ONCE)])
                ranks = _cell_ranks(matrix(rows), c, keep).astype(np.int32)
                cells = pa.FixedSizeListArray.from_arrays(pa.array(ranks.ravel()), ranks.shape[1]).cast(pa.list_(pa.int32()))
                yield from rows.append_column("cells", cells).to_batches()

    return units.select("id", "v", "dim").mapInArrow(run, "id long, v array<double>, dim int, cells array<int>")


def build_index(units: DataFrame, k: int, seed: int = 11) -> CellIndex:
    """Cells over unit vectors (id, v, dim), each holding more than ``k`` of them on average."""
    n = units.count()
    n_cells = max(1, min(math.ceil(math.sqrt(n)), n // (2 * k + 1)))
    centres = train_cells(units, n, n_cells, seed)
    homes = checkpoint(place(units, centres, 1).select("id", "v", "dim", F.col("cells")[0].alias("home")))
    return CellIndex(centres, homes, n)


def calibrate_probes(index: CellIndex, queries: DataFrame, n_queries: int, k: int, target: float,
                     sample: int, seed: int) -> int:
    """Smallest probe count whose recall on a sample of the queries reaches ``target``."""
    from orchard.operators.scoring import top_k_pairs
    drawn = _keyed_sample(queries, min(1.0, sample / max(n_queries, 1)), seed + 1)
    exact = top_k_pairs(drawn, index.homes.select("id", "v", "dim"), k, exclude_self=True)
    order = place(drawn, index.centres, index.centres.shape[0]).select(
        F.col("id").alias("user_id"), F.col("cells").alias("order"))
    need = (exact.join(order, "user_id")
            .join(index.homes.select(F.col("id").alias("item_id"), "home"), "item_id")
            .select(F.array_position("order", F.col("home")).alias("p")))
    hist = sorted((r["p"], r["count"]) for r in need.groupBy("p").count().collect())
    total = sum(c for _, c in hist)
    if total == 0:
        return 1
    seen = 0
    for p, c in hist:
        seen += c
        if seen >= target * total:
            return int(p)
    return int(hist[-1][0])


def search_index(index: CellIndex, queries: DataFrame, k: int, n_probe: int, block_rows: int = 2048) -> DataFrame:
    """user_id (the query), item_id, cosine: at least the k best in the probed cells for the unit vectors (id, v, dim)."""
    from orchard.operators.scoring import best_of_blocks
    n_probe = min(max(n_probe, 1), index.centres.shape[0])
    asking = place(queries, index.centres, n_probe)
    if queries.count() * n_probe <= index.size:
        sent = checkpoint(asking.select("id", "v", "dim", F.explode("cells").alias("home")))
        return best_of_blocks(sent, index.homes, k, True, "cosine", block_rows, within="home")
    return best_of_blocks(asking, index.homes, k, True, "cosine", block_rows, near="home")


def _without_direction(vecs: DataFrame, k: int, n_units: int) -> DataFrame:
    """Pairs with null cosine: the k smallest other ids for each all-zero vector, its better
    neighbours being none; and all-zero neighbours for others that have fewer than k."""
    zero = vx.norm("v") == 0
    ids = vecs.select(F.col("id").alias("item_id"), zero.alias("item_zero"))
    some = F.broadcast(ids.orderBy("item_id").limit(k + 1))  # k + 1 rows
    pairs = vecs.where(zero).select(F.col("id").alias("user_id")).join(
        some, F.col("user_id") != F.col("item_id")).select("user_id", "item_id")
    if n_units <= k:
        few = F.broadcast(ids.where("item_zero").orderBy("item_id").limit(k))  # k rows
        pairs = pairs.unionByName(vecs.where(~zero).select(F.col("id").alias("user_id")).join(
            few, F.col("user_id") != F.col("item_id")).select("user_id", "item_id"))
    return pairs.withColumn("cosine", F.lit(None).cast("double"))


def approx_top_k(vecs: DataFrame, k: int = 10, probes: int | None = None, seed: int = 11,
                 target: float = 0.95, sample: int = 256, block_rows: int = 2048) -> DataFrame:
    """vec_id, rank, neighbour_id, cosine for vectors of one length (``dim``)."""
    units = checkpoint(unit_vectors(vecs))
    n = units.count()
    pairs = _without_direction(vecs, k, n)
    if n > 1:
        index = build_index(units, k, seed)
        n_probe = probes or calibrate_probes(index, units, n, k, target, sample, seed)
        pairs = pairs.unionByName(search_index(index, units, k, n_probe, block_rows))
    w = Window.partitionBy("user_id").orderBy(F.col("cosine").desc_nulls_last(), "item_id")
    return (pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("user_id").alias("vec_id"), F.col("rank").cast("int"),
                    F.col("item_id").alias("neighbour_id"), "cosine"))


def unit_vectors(vecs: DataFrame) -> DataFrame:
    """id, v, dim of the vectors that have a direction, at length one."""
    nrm = vx.norm("v")
    return vecs.where(nrm > 0).select("id", vx.scale("v", 1.0 / nrm).alias("v"), "dim")


def nearest_unseen(asked: DataFrame, seen: DataFrame, vecs: DataFrame, k: int = 10, first: int = 32, growth: int = 8,
                   target: float = 0.95, sample: int = 256, seed: int = 11) -> DataFrame:
    """For every user the k items nearest to one of theirs that they have not seen, with some misses.

    ``asked`` has one row per ``user_id`` with an ``item_id`` of ``vecs``
    (id, v, dim; none all zero), ``seen`` the pairs to leave out. Users who ask about the same item share one
    search: it lists the item's ``first`` nearest, and each user skips what
    they have seen. Users who are left with fewer than k ask again with a list
    ``growth`` times as long, until it holds every item; only heavy users do.
    Returns user_id, rank, liked_item_id, item_id and cosine.
    """
    index = build_index(checkpoint(unit_vectors(vecs)), k, seed)
    asked = checkpoint(asked.select("user_id", F.col("item_id").alias("liked_item_id")))
    best = Window.partitionBy("user_id").orderBy(F.desc("cosine"), "item_id")
    rounds, length = [], first
    while index.size > 1:
        length = min(length, index.size - 1)
        liked = asked.select(F.col("liked_item_id").alias("id")).distinct()
        queries = checkpoint(index.homes.join(liked, "id", "left_semi").select("id", "v", "dim"))
        n_queries = queries.count()
        if not n_queries:
            break
        every = length == index.size - 1
        n_probe = index.centres.shape[0] if every else calibrate_probes(index, queries, n_queries, length, target, sample, seed)
        near = search_index(index, queries, length, n_probe)
        near = near.withColumn("cosine", F.round("cosine", 12)).withColumn(  # equal vectors may differ in their last digits
            "rank", F.row_number().over(best)).where(F.col("rank") <= length)
        # saved, so that adaptive execution can split the users of a hot item without copies of its list
        near = checkpoint(near.select(F.col("user_id").alias("liked_item_id"), "item_id", "cosine"))
        offered = asked.join(near, "liked_item_id")
        unseen = offered.join(seen.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
        listed = checkpoint(unseen.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        full = listed.where(F.col("rank") == k).select("user_id")
        rounds.append(listed if every else listed.join(full, "user_id", "left_semi"))
        if every:
            break
        asked = checkpoint(asked.join(full, "user_id", "left_anti"))
        length *= growth
    columns = ["user_id", F.col("rank").cast("int"), "liked_item_id", "item_id", "cosine"]
    if not rounds:
        return asked.limit(0).select("user_id", F.lit(0).alias("rank"), "liked_item_id",
                                     F.col("liked_item_id").alias("item_id"), F.lit(0.0).alias("cosine"))
    return reduce(DataFrame.unionByName, rounds).select(*columns)
