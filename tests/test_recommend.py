import math

import numpy as np
import pytest
from orchard.plans import ratings as rplan
from orchard.plans import segments


def _matrix(df):
    rows = sorted((r.id, r.v) for r in df.collect())
    return np.array([i for i, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)


def test_segments(spark, tiny):
    ex = segments.factor_segments(spark, tiny).collect()
    by = {}
    for r in ex:
        by.setdefault(r.cluster, []).append(r)
    assert 1 <= len(by) <= 5
    for rows in by.values():
        rows.sort(key=lambda r: r.rank)
        assert len(rows) <= 20
        assert all(a.sq_dist <= b.sq_dist for a, b in zip(rows, rows[1:]))
    users = segments.user_segments(spark, tiny)
    n_users = rplan.load_clean_ratings(spark, tiny).select("user_id").distinct().count()
    assert users.count() == n_users
    cost = {r.side: r for r in segments.segment_cost(spark, tiny).collect()}
    assert set(cost) == {"item", "user"} and all(r.cost >= 0 for r in cost.values())


def test_k_sweep(spark, tiny):
    rows = segments.kmeans_k_sweep(spark, tiny).collect()
    assert len(rows) == 12
    assert {(r.side, r.k) for r in rows} == {(s, k) for s in ("item", "user")
                                             for k in (2, 3, 4, 5, 10, 20)}
    assert all(r.cost >= 0 for r in rows)
