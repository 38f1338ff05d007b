"""Products of vector tables whose exchanges grow with the tables, not with their blocks."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.sql import functions as F

from orchard.operators import  neighbours, scoring
from orchard.plans import vectors


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(5)
    return spark.createDataFrame([(i, x.tolist(), 4) for i, x in enumerate(rng.normal(size=(120, 4)))], "id long, v array<double>, dim int")


def copies(df) -> bool:
    """Whether rows are repeated, once for each block of the other side, before an exchange."""
    return "explode(" in df._jdf.queryExecution().optimizedPlan().toString()


def test_best_partners_need_no_copies(table):
    assert not copies(scoring.top_k_pairs(table, table, 3, block_rows=10))


def test_places_need_no_copies(table):
    pairs = table.select(F.col("id").alias("user_id"), (119 - F.col("id")).alias("item_id"))
    assert not copies(scoring.relevant_positions(table, table, pairs, block_rows=10))


def test_index_search_needs_no_copies(table):
    index = neighbours.build_index(neighbours.unit_vectors(table), 3)
    assert not copies(neighbours.search_index(index, index.homes.select("id", "v", "dim"), 3, 2, block_rows=10))


def test_few_queries_meet_only_the_cells_that_they_probe(table):
    """Each block of queries used to read the whole table, whatever they probed."""
    index = neighbours.build_index(neighbours.unit_vectors(table), 3)
    few = index.homes.where("id % 30 = 0").select("id", "v", "dim")
    found = neighbours.search_index(index, few, 3, len(index.centres), block_rows=10)
    assert "CartesianProduct" not in found._jdf.queryExecution().executedPlan().toString()
    v = np.array([r.v for r in table.orderBy("id").collect()])
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    got = {}
    for r in found.orderBy(F.desc("cosine")).collect():
        got.setdefault(r.user_id, []).append(r.item_id)
    assert {u: i[:3] for u, i in got.items()} == {u: np.argsort(-(v @ v[u]))[1:4].tolist() for u in range(0, 120, 30)}


def test_cells_of_a_large_table_are_trained_on_a_sample(table, monkeypatch):
    """Training on every vector grows faster than the table; all of them are indexed all the same."""
    trained = []

    class Counted(KMeans):
        def fit(self, dataset, params=None):
            trained.append(dataset.count())
            return super().fit(dataset, params)

    monkeypatch.setattr(neighbours, "KMeans", Counted)
    monkeypatch.setattr(neighbours, "TRAINING_ROWS", 60)
    monkeypatch.setattr(neighbours, "TRAINING_ROWS_PER_CELL", 2)
    index = neighbours.build_index(neighbours.unit_vectors(table), 3)
    assert 30 < trained[0] < 90 and index.homes.count() == index.size == 120


@pytest.mark.parametrize("different", [1, 5])
def test_a_large_table_of_copies_is_indexed(spark, monkeypatch, different):
    monkeypatch.setattr(neighbours, "TRAINING_ROWS", 60)
    monkeypatch.setattr(neighbours, "TRAINING_ROWS_PER_CELL", 2)
    copies_only = spark.createDataFrame([(i, [1.0, float(i % different)], 2) for i in range(120)], "id long, v array<double>, dim int")
    index = neighbours.build_index(neighbours.unit_vectors(copies_only), 3)
    assert len(index.centres) == different and index.homes.count() == 120


def test_many_missing_and_equal_scores(spark):
    nan = float("nan")
    rows = [(i, [nan, nan] if i % 3 == 0 else [1.0, 0.0], 2) for i in range(60)]
    vecs = spark.createDataFrame(rows, "id long, v array<double>, dim int")
    got = {}
    for r in scoring.top_k_pairs(vecs, vecs, 5, exclude_self=True, block_rows=7).orderBy("rank").collect():
        got.setdefault(r.user_id, []).append((r.item_id, r.score))
    assert got[0] == [(i, None) for i in (1, 2, 3, 4, 5)]
    assert got[1] == [(i, 1.0) for i in (2, 4, 5, 7, 8)]


def test_a_repeated_id_is_not_its_own_neighbour(table):
    got = scoring.top_k_pairs(table.union(table), table.union(table), 5, exclude_self=True, block_rows=50)
    assert got.count() == 600 and got.where("user_id = item_id").count() == 0


def test_fold_in_sends_vectors_as_stored(spark, tiny):
    assert dict(vectors.saved_item_factors(spark, tiny, as_stored=True).dtypes)["v"] == "array<float>"


def test_places_come_with_scores(table):
    """Errors are then measured on them, without sending a vector with every rating."""
    v = np.array([r.v for r in table.orderBy("id").collect()])
    pairs = table.select(F.col("id").alias("user_id"), (119 - F.col("id")).alias("item_id"))
    got = {r.user_id: r.prediction for r in scoring.relevant_positions(table, table, pairs, block_rows=10).collect()}
    assert got == pytest.approx({u: v[u] @ v[119 - u] for u in range(120)})
