"""Scoring factor and embedding vectors: dot products, cosines, top-k.

A vector table has ``id`` and ``v`` (``array<double>``). Unusable vectors
(null, or holding a null or NaN) take no part, and only vectors of equal
length are paired.

Single-query work (cosine to one item) attaches the query vector as a scalar
subquery: the vector id is unique, so the value is one row, which Spark
computes once and ships to every task.

Scores of all pairs are a blocked matrix product that shuffles no vectors: a
task holds one block and reads all blocks of the other side
(:mod:`orchard.operators.blocks`). What it finds leaves the task at once (all
scores), block by block (whole rankings) or at the end (top-k, places in rankings).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions import vectors as vx
from orchard.operators.blocks import matrix, meet_alike, meet_all
from orchard.session import checkpoint

BLOCK_ROWS = 2048
ROWS_HELD = 200_000  # results that a task keeps for its block
SCORES_HELD = 10_000_000  # scores that a task keeps to rank them


def usable(df: DataFrame, id_col: str, vec_col: str) -> DataFrame:
    """id, v (array<double>), dim for usable vectors."""
    return (df.where(vx.is_usable(vec_col))
            .select(F.col(id_col).alias("id"), vx.as_double(vec_col).alias("v"))
            .withColumn("dim", F.size("v")))


def with_norm(vecs: DataFrame) -> DataFrame:
    return vecs.withColumn("norm", vx.norm("v"))


def cosine_to_query(vecs: DataFrame, query_id) -> DataFrame:
    """id, cosine of every vector of the query's length against the query."""
    q = (vecs.where(F.col("id") == query_id)
         .select(F.struct(F.col("v").alias("v"), vx.norm("v").alias("norm")).alias("q"))
         .scalar())
    with_q = vecs.withColumn("_q", q)
    qv, qn = F.col("_q.v"), F.col("_q.norm")
    return (with_q.where(F.col("dim") == F.size(qv))
            .select("id", vx.cosine(vx.dot("v", qv), vx.norm("v"), qn).alias("cosine")))


def ranked_limit(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows in ``order`` with their rank 1..k."""
    top = df.orderBy(*order).limit(k)
    # k rows at most, so the unpartitioned window is bounded
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


# ---------------------------------------------------------------- blocked product


class EveryScore:
    """All scores of a block, handed on as it meets the other rows.

    With ``probes`` (ids and vectors), each score has as ``part`` the number of probes ahead of it in the user's ranking.
    """

    def __init__(self, mine: pa.Table, probes: list[tuple[int, np.ndarray]] | None = None):
        self.ids, self.v, self.probes = mine.column("id").to_numpy(), matrix(mine), probes

    def meet(self, others: pa.Table):
        ids, v = others.column("id").to_numpy(), matrix(others)
        for at in range(0, len(self.ids), 256):
            users, mine = self.ids[at:at + 256], self.v[at:at + 256]
            score = mine @ v.T
            columns = {"user_id": np.repeat(users, len(ids)), "item_id": np.tile(ids, len(users)), "score": score.ravel()}
            if self.probes is not None:
                part = np.zeros(score.shape, np.int64)
                for probe, vector in self.probes:
                    if len(vector) == v.shape[1]:
                        # summed row by row: a matrix product may round a user's score otherwise in another block
                        cut = np.einsum("ij,j->i", mine, vector)[:, None]
                        part += (cut > score) | ((cut == score) & (probe < ids))
                columns["part"] = part.ravel()
            yield pa.record_batch(columns)

    def result(self):
        return iter(())


def all_pair_scores(left: DataFrame, right: DataFrame,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """user_id, item_id, score for every pair of equal-length usable vectors."""
    return meet_all(left.select("dim", "id", "v"), right.select("dim", "id", "v"), EveryScore,
                    "user_id long, item_id long, score double", block_rows, block_rows)


class WholeRankings:
    """Every right row in the order of its score, for each row of a block that meets them all."""

    def __init__(self, mine: pa.Table):
        self.ids, self.v = mine.column("id").to_numpy(), matrix(mine)
        self.items, self.scores = [], []

    def meet(self, others: pa.Table) -> None:
        self.items.append(others.column("id").to_numpy())
        self.scores.append(self.v @ matrix(others).T)

    def result(self):
        items = np.concatenate(self.items)
        falling = np.argsort(items)[::-1]
        items, rank = items[falling], np.arange(1, len(items) + 1)
        for n, user in enumerate(self.ids):
            score = np.concatenate([s[n] for s in self.scores])[falling]
            order = np.argsort(score, kind="stable")[::-1]  # of equal scores the smaller id comes first
            yield pa.record_batch([np.full(len(items), user), rank, items[order], score[order]], ["user_id", "rank", "item_id", "score"])


def full_rankings(left: DataFrame, right: DataFrame, rows_per_task: int = 2_000_000,
                  block_rows: int = BLOCK_ROWS) -> DataFrame:
    """user_id, rank (long), item_id, score: each left row's ranking of all right rows, ties by item id.

    A task ranks all right rows for a few left rows, so no score is shuffled.
    Where the right side has more than ``rows_per_task`` rows, one probe for
    each further so many cuts every ranking into parts. Tasks sort parts, and a
    part's places start after the sizes of the parts ahead of it.
    """
    left, right = left.select("dim", "id", "v"), right.select("dim", "id", "v")
    n = right.count()
    order = [F.col("score").desc(), F.col("item_id")]
    if n <= rows_per_task:
        def ranked(users: DataFrame) -> DataFrame:
            return meet_all(users, right, WholeRankings, "user_id long, rank long, item_id long, score double",
                            max(1, SCORES_HELD // max(n, 1)), block_rows, whole=True)

        repeated = checkpoint(left.groupBy("id").count().where("count > 1").select("id"))
        if repeated.isEmpty():
            return ranked(left)
        # all rows of a repeated id share one ranking
        rank = F.row_number().over(Window.partitionBy("user_id").orderBy(*order)).cast("long").alias("rank")
        shared = all_pair_scores(left.join(repeated, "id", "left_semi"), right, block_rows).select("user_id", rank, "item_id", "score")
        return ranked(left.join(repeated, "id", "left_anti")).unionByName(shared)
    probes = [(r["id"], np.array(r["v"])) for r in right.orderBy(F.xxhash64("id"), "id").limit(
        math.ceil(n / rows_per_task) - 1).collect()]
    parted = meet_all(left, right, lambda mine: EveryScore(mine, probes),
                      "user_id long, item_id long, score double, part long", block_rows, block_rows)
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scores = checkpoint(parted.repartition(tasks, "user_id", "part"))
    ahead = Window.partitionBy("user_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = scores.groupBy("user_id", "part").count().select(
        "user_id", "part", F.coalesce(F.sum("count").over(ahead), F.lit(0)).alias("ahead"))
    rank = F.row_number().over(Window.partitionBy("user_id", "part").orderBy(*order))
    return scores.withColumn("nth", rank).join(sizes, ["user_id", "part"]).select(
        "user_id", (F.col("ahead") + F.col("nth")).alias("rank"), "item_id", "score")


def _places(ids: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted id stands in ``ids``, and whether it does."""
    order = np.argsort(ids)
    at = order[np.minimum(np.searchsorted(ids, wanted, sorter=order), len(ids) - 1)]
    return at, ids[at] == wanted


class BestOfBlocks:
    """The k best right rows of each left row, over all right blocks met so far.

    Left rows may have ``seen``, ids to leave out, and ``cells``: they then meet only right rows whose ``home`` is among these.
    """

    def __init__(self, mine: pa.Table, k: int, exclude_self: bool, score_name: str):
        self.k, self.exclude_self, self.score_name = k, exclude_self, score_name
        self.ids, self.v = mine.column("id").to_numpy(), matrix(mine)
        self.cut = np.full(len(self.ids), -np.inf)  # the k-th best so far
        self.best = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)  # row, id and score
        self.found = []
        self.seen = _lists(mine, "seen") if "seen" in mine.column_names else None
        self.probes = None
        if "cells" in mine.column_names:
            row, cell = _lists(mine, "cells")
            self.probes = np.zeros((len(self.ids), cell.max(initial=0) + 1), bool)
            self.probes[row, cell] = True

    def meet(self, others: pa.Table) -> None:
        others = others.sort_by("id")
        ids, v = others.column("id").to_numpy(), matrix(others)
        if self.probes is None:
            for at in range(0, len(self.ids), BLOCK_ROWS):
                self.found.append(self._find(np.arange(at, min(at + BLOCK_ROWS, len(self.ids))), ids, v))
        else:
            home = others.column("home").to_numpy()
            for cell in np.unique(home[home < self.probes.shape[1]]):
                rows, held = np.flatnonzero(self.probes[:, cell]), home == cell
                for at in range(0, len(rows), BLOCK_ROWS):
                    self.found.append(self._find(rows[at:at + BLOCK_ROWS], ids[held], v[held]))
        if sum(len(f[0]) for f in self.found) > len(self.best[0]) // 4:
            self._keep_best()

    def _keep_best(self) -> None:
        row, item, score = (np.concatenate(x) for x in zip(self.best, *self.found))
        order = np.lexsort((item, -_ranked(score), row))
        nth = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        order, nth = order[nth < self.k], nth[nth < self.k]
        self.best, self.found = (row[order], item[order], score[order]), []
        full = order[nth == self.k - 1]
        self.cut[row[full]] = _ranked(score[full])

    def _find(self, rows: np.ndarray, ids: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and score of pairs that may be among the k best: k for each row, and those that tie with them."""
        score = self.v[rows] @ v.T
        key = _ranked(score)
        hit = key >= self.cut[rows, None]
        if self.exclude_self:
            _leave_out(hit, np.arange(len(rows)), ids, self.ids[rows])
        if self.seen:
            near = (self.seen[0] >= rows[0]) & (self.seen[0] <= rows[-1])
            _leave_out(hit, self.seen[0][near] - rows[0], ids, self.seen[1][near])
        crowded = np.flatnonzero(np.count_nonzero(hit, axis=1) > self.k)
        if len(crowded):
            some = np.where(hit[crowded], key[crowded], -np.inf)
            last = -np.partition(-some, self.k - 1, axis=1)[:, self.k - 1:self.k]
            tied = (some == last) & hit[crowded]
            # ids ascend, so of equal scores the first k will do
            hit[crowded] = (some > last) | (tied & (np.cumsum(tied, axis=1) <= self.k))
        row, col = np.nonzero(hit)
        return rows[row], ids[col], score[row, col]

    def result(self):
        self._keep_best()
        row, item, score = self.best
        yield pa.record_batch([self.ids[row], item, score], ["user_id", "item_id", self.score_name])


def _leave_out(hit: np.ndarray, row: np.ndarray, ids: np.ndarray, unwanted: np.ndarray) -> None:
    """Clear each row's unwanted id, wherever it stands in the ascending ``ids``."""
    at, end = np.searchsorted(ids, unwanted), np.searchsorted(ids, unwanted, side="right")
    while (left := at < end).any():
        row, at, end = row[left], at[left], end[left]
        hit[row, at] = False
        at = at + 1


def _ranked(score: np.ndarray) -> np.ndarray:
    """Scores to order by: missing ones come last."""
    missing = np.isnan(score)
    return np.where(missing, -np.inf, score) if missing.any() else score


def _lists(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Row number and value of every entry in a column of lists."""
    lists = table.column(column).combine_chunks()
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def top_k_pairs(left: DataFrame, right: DataFrame, k: int, exclude_self: bool = False,
                score_name: str = "score", block_rows: int = BLOCK_ROWS, without: DataFrame | None = None) -> DataFrame:
    """user_id, rank, item_id, score: each left row's k best right rows, but for the pairs in ``without``
    (user_id, item_id, dim: the length of their vectors; ids of the same types as in the tables).

    Ties go to the smaller item id; NaN scores (zero-norm cosines) come last
    and are returned as null.
    """
    left = left.select("dim", "id", "v")
    if without is not None:
        seen = without.groupBy(F.col("user_id").alias("id"), "dim").agg(F.collect_set("item_id").alias("seen"))
        left = left.join(seen, ["id", "dim"], "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<long>")))
    cands = best_of_blocks(left, right.select("dim", "id", "v"), k, exclude_self, score_name, block_rows)
    cands = cands.withColumn(score_name, F.when(~F.isnan(score_name), F.col(score_name)))
    w = Window.partitionBy("user_id").orderBy(F.col(score_name).desc_nulls_last(), "item_id")
    return (cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "item_id", score_name))


def best_of_blocks(left: DataFrame, right: DataFrame, k: int, exclude_self: bool, score_name: str,
                   block_rows: int = BLOCK_ROWS, near: str | None = None, within: str | None = None) -> DataFrame:
    """user_id, item_id, score: at least each left row's k best right rows, as :class:`BestOfBlocks` finds them.

    With ``within``, only right rows that are equal to the left row in that column count.
    """
    def begin(mine: pa.Table) -> BestOfBlocks:
        return BestOfBlocks(mine, k, exclude_self, score_name)

    schema, left_rows = f"user_id long, item_id long, {score_name} double", max(1, min(4 * block_rows, ROWS_HELD // k))
    if within:
        return meet_alike(left, right, within, begin, schema, left_rows, block_rows)
    return meet_all(left, right, begin, schema, left_rows, block_rows, near)


def unit_vectors(vecs: DataFrame) -> DataFrame:
    """Vectors divided by their norm; zero vectors become all-NaN (cosine null)."""
    n = vx.norm("v")
    return vecs.withColumn("v", F.when(n > 0, vx.scale("v", 1.0 / n))
                           .otherwise(F.transform("v", lambda x: F.lit(float("nan")))))


# ---------------------------------------------------------------- positions in full rankings


class OwnScores:
    """Scores of the items that each user of a block lists in ``items``; those without a vector are left out."""

    def __init__(self, mine: pa.Table):
        self.mine, self.v = mine, matrix(mine)
        self.row, self.item = _lists(mine, "items")
        self.own, self.known = np.zeros(len(self.row)), np.zeros(len(self.row), bool)

    def meet(self, others: pa.Table) -> None:
        at, has = _places(others.column("id").to_numpy(), self.item)
        self.own[has] = np.einsum("ij,ij->i", self.v[self.row[has]], matrix(others)[at[has]])
        self.known |= has

    def result(self):
        ids = self.mine.column("id").to_numpy()
        yield pa.record_batch([ids[self.row[self.known]], self.item[self.known], self.own[self.known]], ["user_id", "item_id", "own"])


class PlacesAhead:
    """How many items stand ahead of each item that a user of the block lists, by score and then by id."""

    def __init__(self, mine: pa.Table):
        self.ids, self.v = mine.column("id").to_numpy(), matrix(mine)
        self.row, self.item = _lists(mine, "items")
        self.own = _lists(mine, "own")[1]
        self.ahead = np.zeros(len(self.row), np.int64)

    def meet(self, others: pa.Table) -> None:
        others = others.sort_by("id")
        ids, v = others.column("id").to_numpy(), matrix(others)
        at, has = _places(ids, self.item)
        ends = np.searchsorted(self.row, np.arange(len(self.ids) + 1))
        for first in range(0, len(self.ids), 256):
            scores = self.v[first:first + 256] @ v.T
            for row, ordered, a, b in zip(scores, np.sort(scores, axis=1), ends[first:], ends[first + 1:]):
                own = self.own[a:b]
                high = np.searchsorted(ordered, own, side="right")
                # the listed item itself never counts, whatever its rounding
                self.ahead[a:b] += len(row) - high - (has[a:b] & (row[at[a:b]] > own))
                # exact ties are rare: the smaller item id ranks first
                for t in np.flatnonzero(high > np.searchsorted(ordered, own, side="left")):
                    self.ahead[a + t] += np.count_nonzero(row[:np.searchsorted(ids, self.item[a + t])] == own[t])

    def result(self):
        yield pa.record_batch([self.ids[self.row], self.item, self.own, self.ahead], ["user_id", "item_id", "own", "ahead"])


def relevant_positions(users: DataFrame, items: DataFrame, relevant: DataFrame,
                       block_rows: int = 4 * BLOCK_ROWS) -> DataFrame:
    """user_id, item_id, prediction, pos: each relevant item's score and where it falls in
    its user's ranking of every item (score descending, ties by item id).

    The full rankings are never materialized. A user's relevant items stay
    beside the user's vector, in one block, which first meets all items to score
    the relevant ones and then again to count those ahead of each.
    """
    users, items = users.select("dim", "id", "v"), items.select("dim", "id", "v")
    listed = relevant.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("item_id").alias("items"))
    # saved, since the rows below are counted before they are packed
    scored = checkpoint(meet_all(users.join(listed, "id"), items, OwnScores, "user_id long, item_id long, own double", block_rows, block_rows))
    mine = scored.groupBy(F.col("user_id").alias("id")).agg(F.collect_list(F.struct("item_id", "own")).alias("mine"))
    asking = users.join(mine, "id").select("dim", "id", "v", F.col("mine.item_id").alias("items"), F.col("mine.own").alias("own"))
    counted = meet_all(asking, items, PlacesAhead, "user_id long, item_id long, own double, ahead long", block_rows, block_rows)
    return counted.groupBy("user_id", "item_id").agg(F.max("own").alias("prediction"), (F.sum("ahead") + 1).alias("pos"))


# ---------------------------------------------------------------- pair predictions


def predict_pairs(users: DataFrame, items: DataFrame, pairs: DataFrame) -> DataFrame:
    """``pairs`` (with user_id, item_id) plus ``prediction`` = user . item factors.

    Pairs whose user or item has no usable vector of equal length drop out.
    The factor tables are joined on their ids; adaptive execution broadcasts a
    factor table once it has measured it small, and splits the hot item's
    partition otherwise.
    """
    uv = users.select(F.col("id").alias("user_id"), F.col("v").alias("_uv"),
                      F.col("dim").alias("_ud"))
    iv = items.select(F.col("id").alias("item_id"), F.col("v").alias("_iv"),
                      F.col("dim").alias("_id"))
    return (pairs.join(uv, "user_id").join(iv, "item_id")
            .where(F.col("_ud") == F.col("_id"))
            .withColumn("prediction", vx.dot("_uv", "_iv"))
            .drop("_uv", "_iv", "_ud", "_id"))


def predict_rating(users: DataFrame, items: DataFrame, user_id: int, item_id: int) -> DataFrame:
    """One row (user_id, item_id, prediction), or none when a vector is missing."""
    spark = users.sparkSession
    pair = spark.range(1).select(F.lit(user_id).cast("long").alias("user_id"),
                                 F.lit(item_id).cast("long").alias("item_id"))
    return predict_pairs(users.where(F.col("id") == user_id),
                         items.where(F.col("id") == item_id), pair)


def recommend_for_user(users: DataFrame, items: DataFrame, user_id: int, k: int = 10,
                       score_name: str = "score") -> DataFrame:
    """rank, item_id, score: one user's k best items, ties by ascending item id."""
    # the user id is unique in the factor table: the subquery is one row
    q = users.where(F.col("id") == user_id).select(F.col("v")).scalar()
    scored = (items.withColumn("_q", q).where(F.col("dim") == F.size("_q"))
              .select(F.col("id").alias("item_id"), vx.dot("v", "_q").alias(score_name)))
    return ranked_limit(scored, [F.col(score_name).desc(), F.col("item_id")], k)
