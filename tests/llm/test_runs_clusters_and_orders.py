"""Periodic runs, exact clustering and the permutation index against direct computations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.llm import neighbour_lists, periodic_runs, pivot_orders


def runs_of(words):
    """All maximal runs by comparing every word with the one ``period`` words on."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(6, 4 * period):
                    found.setdefault((start, i + period), period)  # the smallest period comes first
                start = i + 1
    return sorted((a, b, p) for (a, b), p in found.items())


@pytest.mark.parametrize("seed", range(30))
def test_runs_of_random_texts(seed):
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(8):
        words = rng.integers(0, rng.integers(1, 5), rng.integers(0, 150))
        if len(words) > 20:  # repeat a stretch from some word on, perhaps with one other word in it
            at, period = rng.integers(0, len(words) // 2), rng.integers(1, len(words) // 8)
            words[at:] = np.resize(words[at:at + period], len(words) - at)
            words[rng.integers(0, len(words))] += rng.integers(0, 2)
        texts.append(words)
    starts = np.concatenate([[0], np.cumsum([len(x) for x in texts])]).astype(np.int64)
    want = [(a + at, b + at, p) for x, at in zip(texts, starts.tolist()) for a, b, p in runs_of(x.tolist())]
    assert [tuple(x) for x in periodic_runs.find_periods(np.concatenate(texts).astype(np.int64), starts).tolist()] == \
        sorted(want, key=lambda r: (r[0], r[2]))


def test_transform_finds_exact_recurrences():
    rng = np.random.default_rng(1)
    blocks, following = rng.integers(1, 3, (50, 4)), rng.integers(0, 3, (50, 8))
    want = [(i, s) for i in range(50) for s in range(4) if (blocks[i] == following[i, s:s + 4]).all()]
    assert list(zip(*(x.tolist() for x in periodic_runs.recurrences(blocks, following)))) == want and want
    large = np.full((1, 2), 2_000_000_000)  # needs more than one prime
    assert periodic_runs.recurrences(large, np.array([[0, *large[0], 0]]))[1].tolist() == [1]


def test_collapsed_texts_keep_the_first_period(spark):
    rows = [(1, "go  on\t" * 5 + "end"), (2, None), (3, ""), (4, "a b a b a b"), (5, " x" * 100_000), (5, " x" * 100_000), (None, "y " * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("runs", F.lit("clash"))
    found = sorted(((r.doc_id, r.text, [tuple(x) for x in r.runs]) for r in periodic_runs.collapse_runs(docs).collect()), key=repr)
    assert found == sorted([(1, "go  on\tend", [(0, 10, 2)]), (2, None, []), (3, "", []), (4, "a b a b a b", []),
                            *[(5, "x ", [(0, 100_000, 1)])] * 2, (None, "y ", [(0, 6, 1)])], key=repr)
    assert periodic_runs.collapse_runs(docs.limit(0)).collect() == []


def test_nearest_centroids_with_ties_and_copies():
    rng = np.random.default_rng(2)
    vectors, centroids = rng.integers(-3, 4, (3000, 3)), rng.integers(-3, 4, (20, 3))  # small numbers: many ties, equal centroids
    apart = ((vectors[:, None] - centroids) ** 2).sum(2)
    best, distance = neighbour_lists.nearest_centroids(vectors, centroids)
    assert (best == apart.argmin(1)).all() and (distance == apart.min(1)).all()


def test_clusters_move_as_in_a_direct_computation(spark):
    rng = np.random.default_rng(3)
    table = rng.integers(-50, 50, (400, 5)) + 200 * rng.integers(0, 3, (400, 1))
    rows = [(i, x.tolist()) for i, x in enumerate(table)]
    vectors = spark.createDataFrame(rows + [(7, rows[7][1]), (None, rows[8][1]), (900, None)], "vec_id long, vector array<long>")
    table = np.concatenate([table, table[7:9]])
    centroids = table[:4]
    for _ in range(5):
        owner = ((table[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.stack([table[owner == j].sum(0) // (owner == j).sum() if (owner == j).any() else centroids[j] for j in range(4)])
    apart = ((table[:, None] - centroids) ** 2).sum(2)
    start = F.when(F.col("vec_id") != 7, F.col("vec_id"))
    found = neighbour_lists.cluster_vectors(vectors, start, k=4, rounds=5).collect()
    ids = [*range(400), 7, None]
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found), key=repr) == \
        sorted(zip(ids, apart.argmin(1).tolist(), apart.min(1).tolist()), key=repr)
    assert {r.inertia for r in found} == {int(apart.min(1).sum())}
    for r in found:
        assert r.centroid == centroids[r.cluster].tolist() and r.cluster_inertia == apart.min(1)[apart.argmin(1) == r.cluster].sum()
    assert neighbour_lists.cluster_vectors(vectors.limit(0), start).collect() == []
    assert len(neighbour_lists.cluster_vectors(vectors.limit(3), F.col("vec_id"), k=8).collect()) == 3


def test_permutation_index_finds_nine_of_ten(spark):
    rng = np.random.default_rng(4)
    table = rng.normal(0, 1, (6000, 32)) * rng.uniform(0.5, 1.5, (6000, 1))  # without structure, of several lengths
    vectors = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(table)], "vec_id long, vector array<double>")
    found = pivot_orders.search_pivots(vectors, F.col("vec_id") % 100 == 0, k=10, at_least=100).collect()
    product = table[::100] @ table.T
    hits = 0
    for query in range(60):
        mine = sorted((r for r in found if r.query_id == 100 * query), key=lambda r: r["rank"])
        product[query, 100 * query] = -np.inf
        hits += len({r.vec_id for r in mine} & set(np.argsort(-product[query])[:10].tolist()))
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert np.allclose([r.score for r in mine], product[query, [r.vec_id for r in mine]], rtol=1e-12)
        assert [r.score for r in mine] == sorted((r.score for r in mine), reverse=True)
    assert hits >= 0.9 * 600


def test_permutation_index_on_odd_rows(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0]), (2, [2.0, 5.0]), (3, [0.0, 0.0]), (4, None), (None, [9.0, 9.0]), (5, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>").withColumn("query_id", F.lit(1))
    found = pivot_orders.search_pivots(vectors, F.col("vec_id") == 0, k=3).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 2.0), (0, 2, 1, 1.0), (0, 3, 5, 1.0)]
    assert pivot_orders.search_pivots(vectors.limit(0), F.lit(True)).collect() == []


def test_footrule_closeness_matches_its_definition():
    rng = np.random.default_rng(5)
    orders = np.stack([rng.permutation(12)[:5] for _ in range(40)]).astype(np.int16)
    place = np.full((40, 12), 5)
    np.put_along_axis(place, orders.astype(int), np.arange(5)[None].repeat(40, 0), 1)
    file = pivot_orders.InvertedFile(orders, 12)
    for i in range(40):
        footrule = np.abs(place - place[i]).sum(1)
        assert (footrule == 2 * sum(range(1, 6)) - 2 * file.closeness(orders[i])).all()
