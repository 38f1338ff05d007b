import pytest

from orchard.plans import baskets as plan
from tests.conftest import assert_same_rows


def test_typed_log_matches_sql(spark, small):
    got = plan.ingest_shop_log(spark, small)
    assert_same_rows(got, plan.TYPED_LOG_SQL, small)


def test_typed_log_on_odd_rows(spark, odd):
    assert_same_rows(plan.ingest_shop_log(spark, odd), plan.TYPED_LOG_SQL, odd)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_member_baskets_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(plan.member_baskets(spark, data), plan.ANCHORED_MEMBER_BASKETS_SQL, data)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_unkeyed_windows_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(plan.anchored_windows_unkeyed(spark, data),
                     plan.ANCHORED_LOG_BASKETS_SQL, data)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_basket_file_itemsets_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(plan.basket_file_itemsets(spark, data), plan.BASKET_FILE_ITEMSETS_SQL, data)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_multi_item_itemsets_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(plan.multi_item_itemsets(spark, data), plan.MULTI_ITEM_ITEMSETS_SQL, data)


def test_till_time_rejections_match_sql(spark, odd):
    assert_same_rows(plan.till_time_rejections(spark, odd), plan.TILL_TIME_REJECTIONS_SQL, odd)


def test_till_time_parsing_edges(spark):
    from pyspark.sql import functions as F
    from orchard.functions.timeparse import parse_till_time
    # made-up till texts covering both markers, midnight/noon and bad values
    cases = {
        "2015/6/11 上午 09:05:00": "2015-06-11 09:05:00",
        "2015/6/11 下午 03:00:00": "2015-06-11 15:00:00",
        "2015/6/11 上午 12:05:00": "2015-06-11 00:05:00",
        "2015/6/11 下午 12:30:00": "2015-06-11 12:30:00",
        "2015/6/11 17:30:00": "2015-06-11 17:30:00",
        "2015/6/11 下午 13:00:00": None,
        "2015/2/30 10:00:00": None,
        "2015/6/11 24:00:00": None,
        "2015/6/11 10:60:00": None,
        "N/A": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.p.strftime("%Y-%m-%d %H:%M:%S") if r.p else None)
           for r in df.select("t", parse_till_time("t").alias("p")).collect()}
    assert got == cases


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_log_to_itemsets_match_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same_rows(plan.log_to_itemsets(spark, data), plan.LOG_ITEMSETS_SQL, data)


def test_frequent_itemsets_match_brute_force(spark):
    from itertools import combinations
    from orchard.operators.itemsets import frequent_itemsets, split_basket
    # made-up basket lines: 30 lines, so a tenth is exactly 3 baskets; blanks,
    # repeated codes and double spaces included
    lines = ["a b c", "a b", "a  b c d", "", "c d", "a", "b b", "a c", "d", "e f",
             "a b c", "f", "", "b c", "a d", "c", "e", "a b d", "b", " c d ",
             "a", "b", "c", "", "g", "g h", "a b", "b c", "a c d", "f e"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "line_no long, line string")
    baskets = df.select(split_basket("line").alias("items"))
    got = {tuple(r.items): r.freq for r in frequent_itemsets(baskets, "items", 0.1).collect()}
    sets = [set(t.split()) for t in lines]
    codes = sorted(set().union(*sets))
    want = {}
    for size in range(1, len(codes) + 1):
        for combo in combinations(codes, size):
            freq = sum(1 for b in sets if set(combo) <= b)
            if freq >= 3:
                want[combo] = freq
    assert got == want


def test_item_codes_lose_unicode_white_space(spark):
    from orchard.operators.shoplog import typed_log
    # made-up till lines padded with ASCII, no-break and full-width spaces
    rows = [(1, "2024/1/1 09:00:00", "S1", "R1", 7, " 12345 ", 1, 1.0, None, None),
            (2, "2024/1/1 09:00:00", "S1", "R1", 7, " 12346　", 1, 1.0, None, None),
            (3, "2024/1/1 09:00:00", "S1", "R1", 7, " 　 ", 1, 1.0, None, None)]
    df = spark.createDataFrame(rows, "log_id long, logged_at string, store_code string, "
                               "receipt_no string, member_id long, item_code string, qty int, "
                               "unit_price double, memo string, uploaded_at timestamp")
    got = {r.log_id: r.item for r in typed_log(df).collect()}
    assert got == {1: "12345", 2: "12346", 3: None}
