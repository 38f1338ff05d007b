"""Suggested products, merged titles, tuned factors, and rankings shared by several tasks."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators import scoring as sc
from orchard.operators import shoplog
from orchard.plans import baskets, duplicates, products, vectors
from orchard.sources import tables
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_suggestions_and_masters_match_sql(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_same_rows(baskets.basket_suggestions(spark, data), baskets.BASKET_SUGGESTIONS_SQL, data)
    assert_same_rows(duplicates.merge_duplicate_titles(spark, data), duplicates.DUPLICATE_TITLES_SQL, data)


def test_ratings_of_one_film_come_together(spark):
    titles = spark.createDataFrame([(5, " The  ÉTÉ (1996)"), (3, "the été (1996)\t"), (7, "The Ete (1996)"), (8, " "), (9, " ")],
                                   "item_id long, title string")
    masters = duplicates.master_items(titles)
    assert {tuple(r) for r in masters.collect()} == {(5, 3, 2), (3, 3, 2), (7, 7, 1), (8, 8, 1), (9, 9, 1)}
    day = [dt.datetime(2020, 1, d) for d in (1, 2)]
    clean = spark.createDataFrame([(1, 3, 5.0, day[0]), (1, 5, 2.0, day[1]), (2, 5, 4.0, day[0]), (2, 3, 1.0, day[0]), (2, 99, 3.0, day[0])],
                                  "user_id long, item_id long, rating double, rated_at timestamp_ntz")
    assert {tuple(r) for r in duplicates.merge_ratings(clean, masters).collect()} == {
        (1, 3, 2.0, day[1]), (2, 3, 4.0, day[0]), (2, 99, 3.0, day[0])}


def test_products_are_new_to_the_member(spark, tiny):
    got = products.recommend_products(spark, tiny, rank=5).toPandas()
    lines = shoplog.basket_lines_of(tables.shop_log(spark, tiny)).select("member_id", "item").distinct().toPandas()
    bought, catalog = lines.groupby("member_id")["item"].agg(set), set(lines["item"])
    assert set(got["member_id"]) == {m for m, had in bought.items() if catalog - had}
    for member, rows in got.sort_values("rank").groupby("member_id"):
        left = catalog - bought[member]
        assert list(rows["rank"]) == list(range(1, min(10, len(left)) + 1))
        assert set(rows["item"]) <= left and rows["item"].is_unique and (np.diff(rows["score"]) <= 0).all()


def test_best_of_the_rest_matches_direct_search(spark):
    rng = np.random.default_rng(2)
    v = rng.integers(-2, 3, (40, 3)).astype(float)  # small whole numbers give many ties
    table = spark.createDataFrame([(i, x.tolist(), 3) for i, x in enumerate(v)], "id long, v array<double>, dim int")
    had = {(int(a), int(b)) for a, b in rng.integers(0, 45, (600, 2))}
    without = spark.createDataFrame([(a, b, 3) for a, b in had], "user_id long, item_id long, dim int")
    got = {(r.user_id, r.rank): r.item_id for r in sc.top_k_pairs(table, table, 10, block_rows=7, without=without).collect()}
    want = {}
    for u, s in enumerate(v @ v.T):
        rest = sorted((i for i in range(40) if (u, i) not in had), key=lambda i: (-s[i], i))
        want |= {(u, n + 1): i for n, i in enumerate(rest[:10])}
    assert got == want


def test_one_ranking_is_shared_by_several_tasks(spark, tiny):
    vecs = vectors.load_vectors(spark, tiny).limit(60)
    vecs = vecs.unionByName(vecs.limit(20).withColumn("id", F.col("id") + 10**9))  # repeated vectors tie
    whole, shared = sc.full_rankings(vecs, vecs), sc.full_rankings(vecs, vecs, rows_per_task=9, block_rows=25)
    key = lambda df: {(r.user_id, r.rank): (r.item_id, r.score) for r in df.collect()}
    want, got = key(whole), key(shared)
    assert got.keys() == want.keys() and len(got) > 60
    assert [got[k][1] for k in sorted(got)] == pytest.approx([want[k][1] for k in sorted(want)])
    one = shared.where(F.col("user_id") == next(iter(want))[0]).select(F.spark_partition_id().alias("task"))
    assert one.distinct().count() > 1
