import pytest
from pyspark.sql import functions as F

from orchard.plans import ratings as plan
from tests.conftest import assert_same_rows


def test_clean_ratings_match_sql(spark, small):
    assert_same_rows(plan.load_clean_ratings(spark, small), plan.CLEAN_RATINGS_SQL, small)


def test_clean_ratings_on_odd_rows(spark, odd):
    assert_same_rows(plan.load_clean_ratings(spark, odd), plan.CLEAN_RATINGS_SQL, odd)


@pytest.mark.parametrize("name,sql", [
    ("project_interactions", plan.INTERACTIONS_SQL),
    ("user_history", plan.USER_HISTORY_SQL),
    ("count_entities", plan.RATING_COUNTS_SQL),
    ("relevant_items", plan.RELEVANT_ITEMS_SQL),
    ("top_rated", plan.TOP_RATED_SQL),
    ("preview", plan.PREVIEW_SQL),
    ("titled_ratings", plan.TITLED_RATINGS_SQL),
    ("baseline_squared_errors", plan.ITEM_MEAN_ERRORS_SQL),
    ("baseline_rating_error", plan.ITEM_MEAN_ERROR_SUMMARY_SQL),
    ("popularity_precision_at_hits", plan.POPULARITY_PRECISION_AT_HITS_SQL),
    ("popularity_average_precision", plan.POPULARITY_AP_AT_10_SQL),
    ("popularity_map_at_k", plan.POPULARITY_MAP_AT_K_SQL),
    ("popularity_mean_average_precision", plan.POPULARITY_MAP_SQL),
])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rating_jobs_match_sql(spark, request, folder, name, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(getattr(plan, name)(spark, data), sql, data)


def test_ingest_writes_clean_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "ingest")
    clean = plan.ingest_ratings(spark, odd, out)
    rejected = spark.read.parquet(f"{out}/rejected_ratings")
    raw = spark.read.parquet(f"{odd}/ratings.parquet")
    valid = raw.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
                      & F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0)).count()
    assert rejected.count() + valid == raw.count()
    assert rejected.where("reason IS NULL").count() == 0
    assert clean.count() == clean.select("user_id", "item_id").distinct().count()


def test_latest_rating_wins_ties_by_larger_rating(spark):
    # made-up rows: a re-rating, an equal-ts pair and a verbatim repeat
    from orchard.operators.ratings import clean_ratings
    raw = spark.createDataFrame(
        [(1, 1, 3.0, 10, None), (1, 1, 4.0, 20, None), (1, 1, 2.0, 20, None),
         (2, 1, 5.0, 5, None), (2, 1, 5.0, 5, None), (3, None, 5.0, 1, None),
         (3, 2, 2.5, 1, None), (3, 3, None, 1, None)],
        "user_id long, item_id long, rating double, ts long, arrived_at timestamp")
    got = {(r.user_id, r.item_id): r.rating for r in clean_ratings(raw).collect()}
    assert got == {(1, 1): 4.0, (2, 1): 5.0}


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_rating_rejections_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(plan.rating_rejections(spark, data), plan.RATING_REJECTIONS_SQL, data)
