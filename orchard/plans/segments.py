"""Segmentation jobs: k-means over fitted factors.

Factors come from a factorization of the clean ratings with regularization
0.1 (rank 50, 10 iterations), smoother factors for clustering, or from a
folder written by :func:`orchard.plans.recommend.fit_als` (``factors_dir``).
Segments are k-means fits of 5 clusters, 10 iterations, keeping the cheapest
of 3 seeded runs (``pyspark.ml`` has no ``runs`` parameter, so the runs are
separate fits). Costs are sums of squared distances to the nearest centre,
computed on any table with :func:`orchard.operators.clustering.cost`.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import clustering as cl
from orchard.operators.catalog import look_up
from orchard.operators.churn import split_part
from orchard.plans.catalog import load_catalog
from orchard.plans.recommend import factor_tables
from orchard.session import checkpoint

SEGMENT_REG = 0.1
K, ITERATIONS, RUNS = 5, 10, 3
SWEEP_KS = (2, 3, 4, 5, 10, 20)
SPLIT_SEED = 123


def _factors(spark: SparkSession, data_dir: str, factors_dir: str | None = None):
    # ALS keeps its final factors persisted, so the tables are cheap to reuse
    return factor_tables(spark, data_dir, factors_dir, reg=SEGMENT_REG)


def _segments(spark: SparkSession, vecs: DataFrame, k: int = K) -> DataFrame:
    model, _, _ = cl.fit_best_of(vecs, k, ITERATIONS, RUNS)
    return cl.centres_of(spark, model)


def factor_segments(spark: SparkSession, data_dir: str, n: int = 20,
                    factors_dir: str | None = None) -> DataFrame:
    """Each item segment's n items nearest the centre, with title and genres."""
    _, items = _factors(spark, data_dir, factors_dir)
    assigned = cl.assign(items, _segments(spark, items))
    top = cl.exemplars(assigned, n)
    catalog = load_catalog(spark, data_dir).select("item_id", "title", "genres")
    return look_up(top.withColumnRenamed("id", "item_id"), catalog).select(  # n rows per segment at most
        F.col("cluster").cast("int").alias("cluster"), "rank", "item_id", "title", "genres", "sq_dist")


def segment_profiles(spark: SparkSession, data_dir: str,
                     factors_dir: str | None = None) -> DataFrame:
    """Share of every genre among the listed items of each item segment, to name segments by."""
    _, items = _factors(spark, data_dir, factors_dir)
    assigned = cl.assign(items, _segments(spark, items))
    catalog = load_catalog(spark, data_dir).select(F.col("item_id").alias("id"), "genres")
    listed = checkpoint(assigned.join(catalog, "id").select(F.col("cluster").cast("int").alias("segment"), "genres"))
    size = listed.groupBy("segment").agg(F.count(F.lit(1)).alias("n_items"))  # one row per segment
    shown = (listed.select("segment", F.explode(F.array_distinct("genres")).alias("genre"))
             .groupBy("segment", "genre").agg(F.count(F.lit(1)).alias("n_genre")))
    return shown.join(F.broadcast(size), "segment").select(
        "segment", "genre", "n_items", "n_genre", (F.col("n_genre") / F.col("n_items")).alias("share"))


def user_segments(spark: SparkSession, data_dir: str,
                  factors_dir: str | None = None) -> DataFrame:
    """Every user's segment and squared distance to its centre."""
    users, _ = _factors(spark, data_dir, factors_dir)
    assigned = cl.assign(users, _segments(spark, users))
    return assigned.select(F.col("id").alias("user_id"),
                           F.col("cluster").cast("int").alias("cluster"), "sq_dist")


def segment_cost(spark: SparkSession, data_dir: str,
                 factors_dir: str | None = None) -> DataFrame:
    """Within-cluster sum of squares of item and of user factors, k = 5."""
    users, items = _factors(spark, data_dir, factors_dir)
    sides = (("item", items), ("user", users))
    with ThreadPoolExecutor(max_workers=2) as pool:
        centres = list(pool.map(lambda sv: _segments(spark, sv[1]), sides))
    parts = [cl.cost(cl.assign(vecs, c)).select(F.lit(side).alias("side"),
                                                 F.lit(K).alias("k"), "n", "cost")
             for (side, vecs), c in zip(sides, centres)]
    return parts[0].unionByName(parts[1])


def kmeans_k_sweep(spark: SparkSession, data_dir: str,
                   ks: tuple[int, ...] = SWEEP_KS,
                   factors_dir: str | None = None) -> DataFrame:
    """Fit on a seeded 60% of each side's factors, cost on the other 40%."""
    users, items = _factors(spark, data_dir, factors_dir)
    jobs, cached = [], []
    for side, vecs in (("item", items), ("user", users)):
        parted = vecs.withColumn("part", split_part("id", SPLIT_SEED)).persist(
            StorageLevel.MEMORY_AND_DISK)
        cached.append(parted)
        train, hold = parted.where("part = 'train'"), parted.where("part = 'test'")
        jobs += [(side, k, train, hold) for k in ks]

    def run(job):
        side, k, train, hold = job
        centres = _segments(spark, train, k)
        row = cl.cost(cl.assign(hold, centres)).first()
        return side, k, float(row["cost"])

    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(run, jobs))
    for df in cached:
        df.unpersist()
    return spark.createDataFrame(rows,
                                 "side string, k int, cost double")
