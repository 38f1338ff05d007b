"""Physical-plan properties the jobs rely on at scale."""

import pytest

from orchard.plans import baskets, catalog, ratings, vectors


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_user_filter_reaches_the_scan(spark, small):
    plan = plan_of(ratings.user_history(spark, small, 7))
    assert "PushedFilters: [IsNotNull(user_id), EqualTo(user_id,7)" in plan or \
        "EqualTo(user_id,7)" in plan


def test_single_item_filter_reaches_the_scan(spark, small):
    assert "EqualTo(item_id,3)" in plan_of(catalog.lookup_item(spark, small, 3))


def test_interactions_read_two_columns(spark, small):
    plan = plan_of(ratings.project_interactions(spark, small))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan


def test_latest_rating_is_a_hash_aggregate_combined_map_side(spark, small):
    plan = plan_of(ratings.load_clean_ratings(spark, small))
    assert "partial_max" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("job", [
    ratings.count_entities, ratings.titled_ratings, ratings.baseline_squared_errors,
    ratings.popularity_average_precision, catalog.ingest_catalog,
    baskets.till_time_rejections,
    vectors.assign_clusters, vectors.cluster_exemplars, vectors.cosine_to_item,
    vectors.predict_ratings_saved_factors,
])
def test_no_cartesian_products_or_sort_aggregates(spark, small, job):
    plan = plan_of(job(spark, small))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "SortAggregate"):
        assert bad not in plan
