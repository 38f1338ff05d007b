"""Jobs on hold-out ratings, saved factors, basket rules and wide ids."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from orchard.operators import scoring
from orchard.plans import baskets, ratings, vectors
from orchard.session import exists, is_folder
from orchard.sources import text
from orchard.streaming import shop_baskets
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("folder", ["small", "odd"])
@pytest.mark.parametrize("job, sql", [
    (baskets.basket_size_profile, baskets.BASKET_SIZES_SQL),
    (baskets.basket_association_rules, baskets.ASSOCIATION_RULES_SQL),
    (vectors.cluster_membership_long, vectors.CLUSTER_MEMBERSHIP_SQL)])
def test_jobs_match_sql(spark, request, folder, job, sql):
    data = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data), sql, data)


def test_saved_prediction_matches_scored_pairs(spark, small):
    pair = vectors.predict_ratings_saved_factors(spark, small).first()
    alone = vectors.predict_rating(spark, small, pair.user_id, pair.item_id).first()
    assert alone.prediction == pytest.approx(pair.prediction)
    assert vectors.predict_rating(spark, small, -5, 1).collect() == []


def test_hot_item_is_dealt_over_several_tasks(spark, small):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (ratings.titled_ratings, ratings.baseline_squared_errors):
            plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
            assert "hashpartitioning(item_id" in plan and "_salt" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_big5_log_and_blank_lines(spark, tmp_path):
    """A made-up till export in Big5, and text with blank lines."""
    log = tmp_path / "till.csv"
    log.write_bytes("時間,店,單號,會員,商品\n2024/1/2 上午 09:05:00,1,7,3,12345\n2024/1/2 下午 12:00:01,1,7,3,\"00,1\"\n".encode("big5"))
    rows = text.read_event_log(spark, str(log), "Big5").collect()
    assert [tuple(r) for r in rows] == [("2024/1/2 上午 09:05:00", "12345"), ("2024/1/2 下午 12:00:01", "00,1")]
    plain = tmp_path / "plain.txt"
    plain.write_bytes("é\n\nb\n\n".encode("latin-1"))
    assert [r.value for r in text.scan_text(spark, str(plain), "ISO-8859-1").collect()] == ["é", "", "b", ""]


def test_paths_are_looked_up_where_spark_reads(spark, tiny, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.shop.link./out", f"file://{tmp_path}")
    assert is_folder(spark, "viewfs://shop/out") and not exists(spark, "viewfs://shop/out/none")
    local = shop_baskets.stream_shop_baskets(spark, tiny, str(tmp_path / "local"))
    mounted = shop_baskets.stream_shop_baskets(spark, tiny, "viewfs://shop/out/mounted")
    assert mounted.count() == local.count() > 0 and mounted.exceptAll(local).count() == 0


def test_top_k_keeps_ties_in_id_order(spark):
    rows = [(i, [1.0, float(i % 2)], 2) for i in range(30)]
    vecs = spark.createDataFrame(rows, "id long, v array<double>, dim int")
    got = scoring.top_k_pairs(vecs, vecs, 4, exclude_self=True).where(F.col("user_id") == 3).orderBy("rank").collect()
    assert [r.item_id for r in got] == [1, 5, 7, 9]
