"""Anchored time windows.

Rows of one key are taken in time order. The first row opens a window and
is its anchor; a later row joins the open window while it is less than
``threshold`` seconds after the anchor, otherwise it opens the next window and
becomes the anchor. Rows at equal times share a window. This is neither a
tumbling window (anchors are data-dependent) nor a gap session (the anchor
does not move with each row), and each anchor depends on the one before it.

The sequential dependency is resolved with joins only, so no key, however
hot, is gathered into one task:

1. Time is cut into buckets of ``threshold`` width. Two anchors are at least
   ``threshold`` apart, so a bucket holds at most one anchor, and a row's
   anchor lies in its own bucket or the bucket before.
2. A gap of at least ``threshold`` between neighbouring times always opens a
   window. Per-bucket minima and maxima (a table whose size depends on the
   time span, not on the row count) show where such gaps fall; they cut each
   key into independent segments whose first time is an anchor.
3. ``next(t)``, the first time at or after ``t + threshold``, is found with an
   as-of lookup inside bucket ``b + 1`` (or the start of bucket ``b + 2``): one
   running minimum over the bucket's distinct times, latest first.
   The anchors of a segment are the orbit of its first time under ``next``.
4. Orbits are expanded by pointer doubling: jump tables ``next^(2^j)`` are
   built by self-joins, then the anchor set grows as ``P | jump_j(P)`` for
   ``j`` from high to low. Times with no further window leave the tables, and so
   do times that neither start a segment nor are reached by a jump of the table
   before: orbits run together, so each table is much smaller than the one before.
   Both loops take ``log2`` of the longest segment (in buckets) rounds; every jump
   table and anchor set is checkpointed to the shared work folder, which keeps
   plans small and lets a lost executor recompute only one round. The first tables
   (distinct times, bucket summary) have a short lineage and are only persisted.
5. Each row joins the anchors of its bucket and the bucket before on equality
   keys, and windows aggregate with map-side combining.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint, work_dir

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def to_micros(ts: Column | str) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.expr(EPOCH_NTZ), c)


def from_micros(us: Column | str) -> Column:
    c = F.col(us) if isinstance(us, str) else us
    return F.timestamp_add("MICROSECOND", c, F.expr(EPOCH_NTZ))


def _floor_div(x: Column, d: int) -> Column:
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def _save(df: DataFrame) -> DataFrame:
    """Materialize a round's table in the checkpoint folder, cutting lineage."""
    return checkpoint(df)


def anchors(times: DataFrame, keys: list[str], threshold_s: int) -> DataFrame:
    """Anchor times of every key.

    ``times`` holds ``keys`` and ``_t`` (microseconds); duplicates are fine.
    Returns ``keys``, ``_b`` (bucket) and ``_a`` (anchor, microseconds).
    """
    work_dir(times.sparkSession)
    width = int(threshold_s) * 1_000_000
    # short lineage (scan, distinct): persisting is enough; recomputing is cheap
    d = (times.select(*keys, "_t").distinct()
         .withColumn("_b", _floor_div(F.col("_t"), width))).persist(StorageLevel.MEMORY_AND_DISK)

    # 2. bucket summary and segment starts
    s = d.groupBy(*keys, "_b").agg(F.min("_t").alias("_min"), F.max("_t").alias("_max"))
    prev = s.select(*keys, (F.col("_b") + 1).alias("_b"), F.col("_max").alias("_pmax"))
    s = s.join(prev, [*keys, "_b"], "left").withColumn(
        "_start", F.col("_pmax").isNull() | (F.col("_min") - F.col("_pmax") >= width))
    seg_w = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("_seg", F.max(F.when(F.col("_start"), F.col("_b"))).over(seg_w))
    s = s.select(*keys, "_b", "_min", "_start", "_seg").persist(StorageLevel.MEMORY_AND_DISK)
    longest = s.groupBy(*keys, "_seg").count().agg(F.max("count")).first()[0] or 1
    rounds = max(1, math.ceil(math.log2(longest + 1)))

    # 3. next(t): first time >= t + width, inside bucket b+1 or at the start of b+2
    cont = s.where(~F.col("_start")).select(*keys, "_b", "_min")
    probes = (d.join(cont.select(*keys, (F.col("_b") - 1).alias("_b")), [*keys, "_b"], "left_semi")
              .select(*keys, (F.col("_b") + 1).alias("_b"), F.col("_t").alias("_src"),
                      (F.col("_t") + width).alias("_time"), F.lit(0).alias("_kind")))
    targets = (d.join(cont.select(*keys, "_b"), [*keys, "_b"], "left_semi").select(
        *keys, "_b", F.lit(None).cast("long").alias("_src"), F.col("_t").alias("_time"),
        F.lit(1).alias("_kind")))
    # latest first, so that the frame grows by one row at a time; a time equal to the probe counts
    seen = (Window.partitionBy(*keys, "_b").orderBy(F.desc("_time"), F.desc("_kind"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inside = (probes.unionByName(targets)
              .withColumn("_hit", F.min(F.when(F.col("_kind") == 1, F.col("_time"))).over(seen))
              .where(F.col("_kind") == 0)
              .select(*keys, F.col("_b").alias("_pb"), "_src", "_hit"))
    after = cont.select(*keys, (F.col("_b") - 1).alias("_pb"), F.col("_min").alias("_after"))
    nxt = (inside.join(after, [*keys, "_pb"], "left")
           .select(*keys, F.col("_src").alias("_t"),
                   F.coalesce("_hit", "_after").alias("_n")).where(F.col("_n").isNotNull()))
    jump = _save(nxt)

    # 4. pointer doubling
    starts = s.where("_start").select(*keys, F.col("_min").alias("_t"))
    jumps = [jump]
    for _ in range(rounds - 1):
        reached = jumps[-1].select(*keys, F.col("_n").alias("_t")).unionByName(starts)
        a, b = jumps[-1].join(reached, [*keys, "_t"], "left_semi").alias("a"), jumps[-1].alias("b")
        cond = [F.col(f"a.{k}") == F.col(f"b.{k}") for k in keys] + [F.col("a._n") == F.col("b._t")]
        nxt2 = a.join(b, cond).select(*[F.col(f"a.{k}") for k in keys],
                                      F.col("a._t"), F.col("b._n").alias("_n"))
        jumps.append(_save(nxt2))
    found = starts
    for j in reversed(range(rounds)):
        step = (found.join(jumps[j], [*keys, "_t"])
                .select(*keys, F.col("_n").alias("_t")))
        found = _save(found.unionByName(step).distinct())
    d.unpersist()
    s.unpersist()
    return found.select(*keys, _floor_div(F.col("_t"), width).alias("_b"), F.col("_t").alias("_a"))


def assign_windows(rows: DataFrame, keys: list[str], time_col: str,
                   threshold_s: int) -> DataFrame:
    """``rows`` with ``window_start``: the anchor time of each row's window."""
    width = int(threshold_s) * 1_000_000
    timed = rows.withColumn("_t", to_micros(time_col)).withColumn(
        "_b", _floor_div(F.col("_t"), width))
    # used twice (anchors, then the row join): written once to the work folder
    timed = checkpoint(timed)
    a = anchors(timed.select(*keys, "_t"), keys, threshold_s)
    same = a.select(*keys, "_b", F.col("_a").alias("_a0"))
    before = a.select(*keys, (F.col("_b") + 1).alias("_b"), F.col("_a").alias("_a1"))
    joined = timed.join(same, [*keys, "_b"], "left").join(before, [*keys, "_b"], "left")
    start = F.when(F.col("_a0").isNotNull() & (F.col("_a0") <= F.col("_t")), F.col("_a0")) \
        .otherwise(F.col("_a1"))
    return joined.withColumn("window_start", from_micros(start)).drop("_t", "_b", "_a0", "_a1")


def anchored_baskets(rows: DataFrame, keys: list[str], time_col: str, item_col: str,
                     threshold_s: int = 6000) -> DataFrame:
    """One row per window: keys, window_start, n_lines, sorted distinct items."""
    w = assign_windows(rows.select(*keys, time_col, item_col), keys, time_col, threshold_s)
    per_item = w.groupBy(*keys, "window_start", item_col).agg(F.count(F.lit(1)).alias("_c"))
    return per_item.groupBy(*keys, "window_start").agg(
        F.sum("_c").cast("long").alias("n_lines"),
        F.sort_array(F.collect_list(item_col)).alias("items"))
