"""Scores of all pairs and whole rankings leave a task without an exchange of vectors or scores."""

import numpy as np
import pytest

from orchard.operators import scoring
from tests.test_blocks import copies


@pytest.fixture(scope="module")
def table(spark):
    v = np.random.default_rng(8).integers(-2, 3, (90, 3)).astype(float)  # small whole numbers give many ties
    return spark.createDataFrame([(i, x.tolist(), 3) for i, x in enumerate(v)], "id long, v array<double>, dim int")


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_all_scores_need_no_copies(table):
    scores = scoring.all_pair_scores(table, table, block_rows=10)
    assert not copies(scores) and not exchanges(scores)
    v = np.array([r.v for r in table.orderBy("id").collect()])
    assert {(r.user_id, r.item_id): r.score for r in scores.collect()} == {(a, b): s for (a, b), s in np.ndenumerate(v @ v.T)}


def test_a_repeated_id_has_one_ranking(table):
    users = table.where("id < 5").union(table.where("id = 3"))
    places = {}
    for r in scoring.full_rankings(users, table).collect():
        places.setdefault(r.user_id, []).append(r.rank)
    assert {u: sorted(p) for u, p in places.items()} == {u: list(range(1, 181 if u == 3 else 91)) for u in range(5)}
