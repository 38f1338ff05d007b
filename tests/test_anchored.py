"""Anchored windows against a direct sequential model of the rule."""

from datetime import datetime, timedelta

import numpy as np
import pytest

from orchard.operators import anchored
from orchard.operators.anchored import anchored_baskets

T = 6000
BASE = datetime(2024, 3, 1, 8, 0, 0)


def sequential(rows, keyed):
    """The rule as written: walk each key's rows in time order."""
    out = {}
    groups = {}
    for key, t, item in rows:
        groups.setdefault(key if keyed else None, []).append((t, item))
    for key, items in groups.items():
        items.sort()
        anchor = None
        for t, item in items:
            if anchor is None or (t - anchor).total_seconds() >= T:
                anchor = t
            w = out.setdefault((key, anchor), [0, set()])
            w[0] += 1
            w[1].add(item)
    return {k: (v[0], sorted(v[1])) for k, v in out.items()}


def random_rows(seed):
    """Made-up till lines: dense bursts, exact-threshold steps, ties, long gaps."""
    rng = np.random.default_rng(seed)
    rows = []
    for key in range(4):
        t = BASE + timedelta(days=int(rng.integers(0, 3)))
        for _ in range(int(rng.integers(5, 60))):
            step = rng.choice([0, 1, 59, 2999, 5999, 6000, 6001, 12000, 90000],
                              p=[.15, .2, .2, .1, .1, .1, .05, .05, .05])
            t = t + timedelta(seconds=int(step), microseconds=int(rng.integers(0, 2)) * 500)
            rows.append((key, t, f"{int(rng.integers(10000, 10020))}"))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("keyed", [True, False])
def test_matches_sequential_model(spark, seed, keyed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "member_id long, logged_at timestamp_ntz, item string")
    shuffled = df.repartition(5)
    keys = ["member_id"] if keyed else []
    out = anchored_baskets(shuffled, keys, "logged_at", "item", T)
    got = {((r.member_id if keyed else None), r.window_start): (r.n_lines, list(r.items))
           for r in out.collect()}
    assert got == sequential(rows, keyed)


def test_threshold_examples(spark):
    # made-up offsets from the rule's worked examples
    def windows(offsets):
        rows = [(1, BASE + timedelta(seconds=s), "a") for s in offsets]
        df = spark.createDataFrame(rows, "member_id long, logged_at timestamp_ntz, item string")
        out = anchored_baskets(df, ["member_id"], "logged_at", "item", T).collect()
        return sorted(int((r.window_start - BASE).total_seconds()) for r in out)

    assert windows([0, 5999, 6000]) == [0, 6000]
    assert windows([0, 4000, 8000, 12000]) == [0, 8000]
    assert windows([0, 87000]) == [0, 87000]
    assert windows([0, 0, 0]) == [0]


def test_empty_input_gives_no_windows(spark):
    df = spark.createDataFrame([], "member_id long, logged_at timestamp_ntz, item string")
    assert anchored_baskets(df, ["member_id"], "logged_at", "item", T).count() == 0


def test_jump_tables_shrink(spark, monkeypatch):
    """Only times that can still be anchors are followed further."""
    sizes, save = [], anchored._save

    def counted(table):
        saved = save(table)
        if "_n" in saved.columns:
            sizes.append(saved.count())
        return saved

    monkeypatch.setattr(anchored, "_save", counted)
    times = np.cumsum(np.random.default_rng(5).integers(1, 400, 3000))  # made-up seconds of a long busy stretch
    rows = [(1, BASE + timedelta(seconds=int(t)), "a") for t in times]
    df = spark.createDataFrame(rows, "member_id long, logged_at timestamp_ntz, item string")
    got = {(r.member_id, r.window_start): (r.n_lines, list(r.items)) for r in anchored_baskets(df, ["member_id"], "logged_at", "item", T).collect()}
    assert got == sequential(rows, True)
    assert sizes[3] < sizes[0] / 2
