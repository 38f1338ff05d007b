"""Nearest-centre assignment, cluster summaries and k-means fits.

Centres form a small table (k rows). They are attached to every row as one
array through a scalar subquery, and each row picks the centre of smallest
squared distance with ``array_min`` over (distance, centre id) structs, so
ties go to the smaller id. No join and no shuffle are needed to assign.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.functions import vectors as vx


def centre_array(centres: DataFrame):
    """Scalar subquery: array of (id, v) structs of the centre table (id, v)."""
    return centres.agg(F.collect_list(F.struct(F.col("id").alias("cid"),
                                               F.col("v").alias("cv"))).alias("c")).scalar()


def assign(vecs: DataFrame, centres: DataFrame) -> DataFrame:
    """id, cluster, sq_dist: nearest centre of equal length for every vector."""
    vecs = vecs.withColumn("_centres", centre_array(centres))
    fits = F.filter(F.col("_centres"), lambda c: F.size(c.getField("cv")) == F.col("dim"))
    scored = F.transform(fits, lambda c: F.struct(
        vx.sq_dist("v", c.getField("cv")).alias("d"), c.getField("cid").alias("cid")))
    best = F.array_min(scored)
    # filter on the cheap size test so the distances are computed once
    return (vecs.where(F.exists(F.col("_centres"),
                                lambda c: F.size(c.getField("cv")) == F.col("dim")))
            .select("id", best.alias("_best"))
            .select("id", F.col("_best.cid").alias("cluster"), F.col("_best.d").alias("sq_dist")))


def exemplars(assigned: DataFrame, n: int = 20) -> DataFrame:
    """The n rows nearest each centre; the limit is applied before the shuffle."""
    w = Window.partitionBy("cluster").orderBy("sq_dist", "id")
    return (assigned.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n).withColumn("rank", F.col("rank").cast("int")))


def members(assigned: DataFrame) -> DataFrame:
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sort_array(F.collect_list("id")).alias("members"))


def cost(assigned: DataFrame) -> DataFrame:
    return assigned.agg(F.count(F.lit(1)).alias("n"),
                        F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias("cost"))


ROWS_PER_PARTITION = 50_000


def fit_best_of(vecs: DataFrame, k: int, max_iter: int = 10, runs: int = 3,
                seed: int = 7) -> tuple[KMeansModel, float, int]:
    """Fit ``runs`` seeded k-means models and keep the one of lowest cost.

    The cost is the squared distance of every row to the nearest *final*
    centre, computed with :func:`cost`; the fit summary's training cost is
    measured before the last centre update and can rank runs differently.
    Runs are fitted concurrently (each is a sequence of small jobs), and the
    input is cached in about one partition per 50,000 rows, so small tables do
    not pay for many near-empty tasks in every iteration.
    """
    spark = vecs.sparkSession
    parts = max(1, -(-vecs.count() // ROWS_PER_PARTITION))
    data = vecs.select("id", "v", "dim").repartition(parts).cache()
    feats = data.select(array_to_vector("v").alias("features"))

    def one(r: int):
        model = KMeans(k=k, maxIter=max_iter, seed=seed + r, featuresCol="features").fit(feats)
        return model, cost(assign(data, centres_of(spark, model))).first()["cost"], seed + r

    with ThreadPoolExecutor(max_workers=runs) as pool:
        fits = list(pool.map(one, range(runs)))
    data.unpersist()
    return min(fits, key=lambda f: (f[1], f[2]))


def centres_of(spark: SparkSession, model: KMeansModel) -> DataFrame:
    """The fitted centres as a table (id, v); k rows."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    return spark.createDataFrame(rows, "id long, v array<double>")
