"""Global positions and ranking-quality metrics.

``global_positions`` numbers the rows of a table 1..n in a total order without
funnelling the table through one task: rows are range-partitioned on the sort
key and sorted within partitions, each partition numbers its rows, and a
per-partition offset (a table with one row per partition) shifts the local
numbers into global ones. The result is checkpointed to the
shared work folder, so a lost executor cannot re-sample different range
bounds for part of the table.

The ranking metrics are defined as:

* precision at a hit at position r = relevant items at positions 1..r, / r
* AP@k = sum of precision at hits within the first k positions, divided by
  min(number of relevant items, k); 1.0 when the user has no relevant items
* uncut AP = sum of precision at every relevant item, / number relevant
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint


def global_positions(df: DataFrame, order: list[Column], pos_col: str = "pos",
                     partitions: int | None = None) -> DataFrame:
    """``df`` with ``pos_col`` = 1..n in the given total order.

    ``order`` must be a total order (add a unique tie-breaker). After range
    partitioning and sorting within partitions, ``monotonically_increasing_id``
    holds the partition in its upper bits and the row's place in the
    partition in its lower 33 bits, which gives each row its local number
    without leaving the JVM.
    """
    spark: SparkSession = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    local_bits = (1 << 33) - 1
    ordered = (df.repartitionByRange(n_parts, *order)
               .sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    numbered = checkpoint(ordered.select(
        "*", F.shiftrightunsigned("_mid", 33).alias("_pid"),
        ((F.col("_mid").bitwiseAND(F.lit(local_bits))) + 1).alias("_local")).drop("_mid"))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: the offset table is bounded by the partition count
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")))
            .drop("_pid", "_local", "_offset"))


def running_sums(df: DataFrame, keys: list[str], order: list[Column], columns: list[str]) -> DataFrame:
    """``df`` with ``running_<column>``: sums over all rows of the same keys up to and including this one.

    ``order`` must be a total order within the keys, which take few values.
    Rows are range-partitioned by keys and order, so a key with most of the
    rows is spread over many tasks. Each partition adds up its own rows, one
    row per partition gives what lies before it, and one row per key what
    belongs to other keys.
    """
    spread = [*(F.col(k) for k in keys), *order]
    n_parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # saved, so that a lost executor can't draw other bounds for part of the table
    placed = checkpoint(df.repartitionByRange(n_parts, *spread).withColumn("_pid", F.spark_partition_id()))
    so_far = Window.partitionBy("_pid").orderBy(*spread).rowsBetween(Window.unboundedPreceding, 0)

    def before(by: list[str]) -> DataFrame:
        """What lies before each partition or key: one row for each of them."""
        earlier = Window.orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        totals = placed.groupBy(*by).agg(*(F.sum(c).alias(c) for c in columns))
        return totals.select(*by, *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{c}") for c in columns))

    rows = placed.select("*", *(F.sum(c).over(so_far).alias(f"running_{c}") for c in columns))
    for by, sign in ((["_pid"], 1), (keys, -1)):
        if by:
            rows = rows.join(F.broadcast(before(by)), by).withColumns(
                {f"running_{c}": F.col(f"running_{c}") + sign * F.col(f"_{c}") for c in columns}).drop(*(f"_{c}" for c in columns))
    return rows.drop("_pid")


def precision_at_hits(relevant: DataFrame, positions: DataFrame) -> DataFrame:
    """Per user, one row per relevant item found in the ranking.

    ``relevant``: user_id, item_id (distinct pairs). ``positions``: user_id or
    nothing, item_id, pos. When ``positions`` has no user_id the ranking is
    shared by all users. Output: user_id, pos, item_id, hits, precision.
    """
    keys = ["user_id", "item_id"] if "user_id" in positions.columns else ["item_id"]
    found = relevant.join(positions, keys)
    w = Window.partitionBy("user_id").orderBy("pos")
    return (found.withColumn("hits", F.row_number().over(w))
            .select("user_id", "pos", "item_id", "hits",
                    (F.col("hits") / F.col("pos")).alias("precision")))


def relevant_counts(relevant: DataFrame) -> DataFrame:
    return relevant.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))


def average_precision(relevant: DataFrame, positions: DataFrame,
                      k: int | None) -> DataFrame:
    """user_id, ap for every user of ``relevant``; ``k=None`` is uncut."""
    ranked = positions if k is None else positions.where(F.col("pos") <= k)
    hits = precision_at_hits(relevant, ranked)
    sums = hits.groupBy("user_id").agg(F.sum("precision").alias("_sum"))
    n_rel = relevant_counts(relevant)
    denom = F.col("n_rel") if k is None else F.least(F.col("n_rel"), F.lit(k))
    ap = (F.when(F.col("n_rel") == 0, F.lit(1.0))
          .otherwise(F.coalesce(F.col("_sum"), F.lit(0.0)) / denom))
    return n_rel.join(sums, "user_id", "left").select("user_id", ap.alias("ap"))


def mean_of(ap: DataFrame) -> DataFrame:
    return ap.agg(F.count(F.lit(1)).alias("n_users"),
                  (F.sum("ap") / F.count(F.lit(1))).alias("map"))
