import os
import random
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from orchard.plans import baskets, ratings
from orchard.streaming import ratings_upsert, shop_baskets
from tests.conftest import assert_same_rows


def _landing(src: str, folder: str, order_col: str, parts: int) -> list[str]:
    """Cut a table into files in arrival order, as an upload folder would hold it."""
    table = pq.read_table(src).sort_by(order_col)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), name)
        names.append(name)
    return names


def test_ratings_upsert_one_batch_matches_batch_job(spark, small):
    got = ratings_upsert.stream_ratings_upsert(spark, small)
    assert_same_rows(got, ratings.CLEAN_RATINGS_SQL, small)


def test_ratings_upsert_survives_restart(spark, odd, tmp_path):
    staged = _landing(os.path.join(odd, "ratings.parquet"), str(tmp_path / "staged"),
                      "arrived_at", 4)
    landing = tmp_path / "landing"
    landing.mkdir()
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for name in staged[:2]:
        os.link(name, landing / os.path.basename(name))
    ratings_upsert.run(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    ratings_upsert.compact(spark, table)
    for name in staged[2:]:
        os.link(name, landing / os.path.basename(name))
    got = ratings_upsert.run(spark, str(landing), table, ckpt, max_files_per_trigger=1)
    assert_same_rows(got, ratings.CLEAN_RATINGS_SQL, odd)
    ratings_upsert.compact(spark, table)
    assert_same_rows(ratings_upsert.read_table(spark, table), ratings.CLEAN_RATINGS_SQL, odd)
    n_quarantined = spark.read.parquet(f"{table}/quarantine").count()
    raw = spark.read.parquet(os.path.join(odd, "ratings.parquet"))
    assert n_quarantined == raw.count() - raw.where(
        "user_id IS NOT NULL AND item_id IS NOT NULL AND rating IN (1,2,3,4,5)").count()


def test_shop_baskets_with_late_uploads_and_restart(spark, small, tmp_path):
    staged = _landing(os.path.join(small, "shop_log.parquet"), str(tmp_path / "staged"),
                      "uploaded_at", 3)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    os.link(staged[0], landing / os.path.basename(staged[0]))
    shop_baskets.run(spark, str(landing), out, ckpt, max_files_per_trigger=1)
    for name in staged[1:]:
        os.link(name, landing / os.path.basename(name))
    got = shop_baskets.run(spark, str(landing), out, ckpt, max_files_per_trigger=1)
    assert_same_rows(got, baskets.ANCHORED_MEMBER_BASKETS_SQL, small)


def test_shop_baskets_many_small_batches(spark, odd, tmp_path):
    staged = _landing(os.path.join(odd, "shop_log.parquet"), str(tmp_path / "staged"),
                      "uploaded_at", 6)
    landing = tmp_path / "landing"
    landing.mkdir()
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    for name in staged[:4]:
        os.link(name, landing / os.path.basename(name))
    shop_baskets.run(spark, str(landing), out, ckpt, max_files_per_trigger=1)
    for name in staged[4:]:
        os.link(name, landing / os.path.basename(name))
    got = shop_baskets.run(spark, str(landing), out, ckpt, max_files_per_trigger=1)
    assert_same_rows(got, baskets.ANCHORED_MEMBER_BASKETS_SQL, odd)


def test_shop_baskets_go_on_after_an_upload_of_known_lines(spark, odd, tmp_path):
    staged = _landing(os.path.join(odd, "shop_log.parquet"), str(tmp_path / "staged"), "uploaded_at", 2)
    landing = tmp_path / "landing"
    landing.mkdir()
    unreadable = pq.read_table(staged[0])
    at = unreadable.column_names.index("logged_at")
    unreadable = unreadable.set_column(at, "logged_at", [["--"] * unreadable.num_rows])  # made up: no line has a time
    for i, name in enumerate((staged[0], staged[0], None, staged[1])):
        if name:
            shutil.copy(name, landing / f"{i}.parquet")
        else:
            pq.write_table(unreadable, landing / f"{i}.parquet")
        got = shop_baskets.run(spark, str(landing), str(tmp_path / "out"), str(tmp_path / "ckpt"))
    assert_same_rows(got, baskets.ANCHORED_MEMBER_BASKETS_SQL, odd)


def test_segments_cover_all_batches_and_stay_few():
    for n in range(600):
        held = shop_baskets.segments(n)
        assert [i for a, b in held for i in range(a, b + 1)] == list(range(n)) and len(held) <= 7 * 4


def test_merged_segments_give_the_same_baskets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shop_baskets, "FAN", 2)
    rng = random.Random(0)
    rows = [(i, rng.randrange(3), datetime(2024, 1, 1) + timedelta(seconds=rng.randrange(200_000)), f"{rng.randrange(9):05d}")
            for i in range(180)]
    for n in range(5):  # members' lines arrive in no order, and every batch repeats a few of the one before
        part = spark.createDataFrame(rows[max(0, 36 * n - 9):36 * n + 36], "log_id long, member_id long, logged_at timestamp_ntz, item string")
        shop_baskets.add_batch(spark, part, n, str(tmp_path), 6000)
        shop_baskets.merge_segments(spark, n, str(tmp_path))
    want = {}
    for _, member, at, item in sorted(rows, key=lambda r: (r[1], r[2])):
        mine = want.setdefault(member, [])
        if not mine or (at - mine[-1][0]).total_seconds() >= 6000:
            mine.append((at, []))
        mine[-1][1].append(item)
    got = sorted((r.member_id, r.window_start, r.n_lines, r["items"]) for r in shop_baskets.read_table(spark, str(tmp_path)).collect())
    assert got == sorted((m, at, len(x), sorted(set(x))) for m, mine in want.items() for at, x in mine)
    assert (tmp_path / "lines" / "0-3").exists() and shop_baskets.segments(5) == [(0, 3), (4, 4)]


def test_a_batch_is_parsed_once(spark, tiny, monkeypatch):
    """Uploads are read for their earliest time and again to store them."""
    kept, add = [], shop_baskets.add_batch
    monkeypatch.setattr(shop_baskets, "add_batch", lambda spark, batch, *rest: kept.append(batch.is_cached) or add(spark, batch, *rest))
    shop_baskets.stream_shop_baskets(spark, tiny)
    assert kept == [True]
