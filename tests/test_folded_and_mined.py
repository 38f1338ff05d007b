"""Users folded into saved factors, segment profiles, mined till exports, and where basket rebuilds begin."""
from datetime import datetime

import numpy as np
import pytest
from orchard.plans import baskets, ratings, segments, vectors
from orchard.streaming import shop_baskets


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_folded_users_solve_their_own_least_squares(spark, request, folder):
    data = request.getfixturevalue(folder)
    items = {r.item_id: np.array(r.v) for r in vectors.saved_item_factors(spark, data).collect()}
    mine = {}
    for r in ratings.load_clean_ratings(spark, data).collect():
        if r.item_id in items:
            mine.setdefault(r.user_id, []).append((items[r.item_id], r.rating))
    got = {r.user_id: r for r in vectors.fold_in_user_factors(spark, data).collect()}
    assert got.keys() == mine.keys()
    for user, rated in mine.items():
        y, r = np.array([v for v, _ in rated]), np.array([x for _, x in rated])
        want = np.linalg.solve(y.T @ y + 0.01 * len(r) * np.eye(50), y.T @ r)
        assert got[user].n_ratings == len(r) and np.allclose(got[user].features, want, atol=1e-9)


def test_mined_export_splits_items_at_white_space(spark, tmp_path):
    """A made-up till export in Big5: one item holds a blank, one line has no readable time."""
    export = tmp_path / "till.csv"
    export.write_bytes("\n".join([
        "logged_at,store_code,receipt_no,member_id,item_code,log_id,qty,unit_price",
        "2024/1/2 上午 09:05:00,甲,7,3,茶,1,1,2.5", "2024/1/2 上午 09:05:00,甲,7,3,茶,1,1,2.5",
        "2024/1/2 上午 09:06:00,甲,7,3,a b,2,1,2.5", "2024/1/2 下午 09:06:00,甲,8,3,茶,3,1,2.5",
        "later,甲,9,3,x,4,1,2.5", ""]).encode("big5"))
    got = {tuple(r["items"]): r["freq"] for r in baskets.mine_till_export(spark, str(export), min_support=0.5).collect()}
    assert got == {("茶",): 2, ("a",): 1, ("b",): 1, ("a", "b"): 1, ("a", "茶"): 1, ("b", "茶"): 1, ("a", "b", "茶"): 1}


def test_rebuild_begins_at_the_window_of_the_earliest_new_line(spark):
    at = lambda hour, minute=0: datetime(2024, 5, 1, hour, minute)
    windows = spark.createDataFrame([(1, at(8)), (1, at(10)), (1, at(12)), (2, at(9))], "member_id long, window_start timestamp_ntz")
    new = spark.createDataFrame([(1, at(11, 30)), (2, at(7)), (3, at(6))], "member_id long, first_at timestamp_ntz")
    cuts = {r.member_id: r.cut_at for r in shop_baskets.cuts_of(new, windows).collect()}
    assert cuts == {1: at(10), 2: at(7), 3: at(6)}
