import pytest

from orchard.plans import vectors as plan
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("name,sql", [
    ("cosine_to_item", plan.COSINE_TO_ITEM_SQL),
    ("top_similar", plan.TOP_SIMILAR_SQL),
    ("similar_items", plan.SIMILAR_ITEMS_SQL),
    ("assign_clusters", plan.ASSIGN_CLUSTERS_SQL),
    ("cluster_exemplars", plan.CLUSTER_EXEMPLARS_SQL),
    ("cluster_members", plan.CLUSTER_MEMBERS_SQL),
    ("wcss", plan.WCSS_SQL),
    ("score_all_pairs", plan.SCORE_ALL_PAIRS_SQL),
    ("rank_catalog_per_user", plan.RANK_CATALOG_SQL),
    ("top_k_per_user", plan.TOP_K_PER_USER_SQL),
    ("all_items_top_similar", plan.ALL_ITEMS_TOP_SIMILAR_SQL),
    ("predict_ratings_saved_factors", plan.SAVED_FACTOR_PREDICTIONS_SQL),
    ("rating_error_saved_factors", plan.SAVED_FACTOR_ERROR_SQL),
])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_vector_jobs_match_sql(spark, request, folder, name, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plan, name)(spark, data), sql, data, digits=8)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_approx_neighbours_recall(spark, request, folder):
    data = request.getfixturevalue(folder)
    exact = {}
    for r in plan.all_items_top_similar(spark, data).collect():
        if r.cosine is not None:
            exact.setdefault(r.vec_id, set()).add(r.neighbour_id)
    got = plan.approx_similar_items(spark, data).collect()
    assert len(got) == len(plan.all_items_top_similar(spark, data).collect())
    approx = {}
    for r in got:
        assert r.vec_id != r.neighbour_id
        approx.setdefault(r.vec_id, set()).add(r.neighbour_id)
    assert all(len(v) <= 10 for v in approx.values())
    recall = sum(len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact) / len(exact)
    assert recall >= 0.9


def test_fit_kmeans_keeps_cheapest_run(spark, small):
    rows = plan.fit_kmeans(spark, small).collect()
    assert len(rows) == 5
    assert abs(sum(r.cost for r in rows) - rows[0].run_cost) <= 1e-6 * max(1.0, rows[0].run_cost)
    n = plan.load_vectors(spark, small).count()
    assert sum(r.size for r in rows) == n


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_inverted_file_path_recall(spark, request, folder):
    """The index finds at least 90% of the exact neighbours and lists every usable vector."""
    from orchard.operators.neighbours import approx_top_k
    data = request.getfixturevalue(folder)
    vecs = plan.load_vectors(spark, data)
    exact = {}
    for r in plan.all_items_top_similar(spark, data).collect():
        if r.cosine is not None:
            exact.setdefault(r.vec_id, set()).add(r.neighbour_id)
    got = approx_top_k(vecs, 10).collect()
    approx = {}
    for r in got:
        assert r.vec_id != r.neighbour_id
        approx.setdefault(r.vec_id, set()).add(r.neighbour_id)
    recall = sum(len(exact[q] & approx.get(q, set())) / len(exact[q]) for q in exact) / len(exact)
    assert recall >= 0.9
    assert set(approx) == {r.id for r in vecs.collect()}
