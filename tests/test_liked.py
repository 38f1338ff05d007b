"""Unrated items near the one each user liked best, against an exact search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orchard.operators.neighbours import nearest_unseen
from orchard.plans.ratings import load_clean_ratings
from orchard.plans.vectors import because_you_liked, saved_item_factors


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_nine_of_ten_nearest_unrated_items_are_listed(spark, request, folder):
    data = request.getfixturevalue(folder)
    rows = [r for r in saved_item_factors(spark, data).collect() if any(r.v)]
    ids, units = np.array([r.item_id for r in rows]), np.array([r.v for r in rows])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    at = {i: n for n, i in enumerate(ids.tolist())}
    rated = {}
    for r in load_clean_ratings(spark, data).collect():
        rated.setdefault(r.user_id, []).append((r.rating, r.rated_at, -r.item_id))
    found = {}
    for r in because_you_liked(spark, data).collect():
        found.setdefault(r.user_id, []).append(r)
    hits = []
    for user, history in rated.items():
        usable = [x for x in history if -x[2] in at]
        mine = sorted(found.pop(user, []), key=lambda r: r["rank"])
        if not usable:
            assert not mine
            continue
        liked, seen = -max(usable)[2], [at[-x[2]] for x in usable]
        cosine = units @ units[at[liked]]
        assert {r.liked_item_id for r in mine} == {liked} and [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert not {r.item_id for r in mine} & {-x[2] for x in history} and len({r.item_id for r in mine}) == len(mine)
        assert np.allclose([r.cosine for r in mine], [cosine[at[r.item_id]] for r in mine], atol=1e-6)
        assert [(-r.cosine, r.item_id) for r in mine] == sorted((-r.cosine, r.item_id) for r in mine)
        cosine[seen] = -2
        want = min(10, len(ids) - len(seen))
        last = np.sort(cosine)[::-1][want - 1] if want else 0  # items of equal cosine may stand in for each other
        hits.append(sum(r.cosine >= last - 1e-9 for r in mine) / want if want else 1.0)
    assert not found and np.mean(hits) >= 0.9


def test_users_who_have_seen_much_get_longer_lists(spark):
    rng = np.random.default_rng(0)
    items = [(i, rng.normal(0, 1, 4).tolist(), 4) for i in range(300)]
    vecs = spark.createDataFrame(items, "id long, v array<double>, dim int")
    asked = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (4, 5)], "user_id long, item_id long")
    units = np.array([x[1] for x in items])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    order = np.argsort(-(units @ units[0])).tolist()
    seen = [(1, 0)] + [(2, i) for i in order[:200]] + [(3, i) for i in order[:295]] + [(4, i) for i in range(300)]
    found = {}
    for r in nearest_unseen(asked, spark.createDataFrame(seen, "user_id long, item_id long"), vecs, k=10, first=12, target=1.0).collect():
        found.setdefault(r.user_id, {})[r["rank"]] = r.item_id
    assert {u: [x[i] for i in sorted(x)] for u, x in found.items()} == {1: order[1:11], 2: order[200:210], 3: order[295:]}


def test_nobody_asks(spark, tiny):
    nobody = spark.createDataFrame([], "user_id long, item_id long")
    vecs = saved_item_factors(spark, tiny).select(F.col("item_id").alias("id"), "v", F.size("v").alias("dim")).limit(50)
    assert nearest_unseen(nobody, nobody, vecs).collect() == []
