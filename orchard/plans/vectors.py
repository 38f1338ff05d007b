"""Jobs over a saved vector table (``embeddings``: vec_id, embedding, label).

The table serves as factors for both sides (a user's vector and an item's
vector are the rows whose vec_id equals the id) and as points to cluster. The
saved cluster centres are the rows with vec_id 0..4.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import clustering as cl
from orchard.operators.factorization import fold_in
from orchard.operators.neighbours import approx_top_k, nearest_unseen
from orchard.operators.ranking import global_positions
from orchard.operators import scoring as sc
from orchard.operators.metrics import regression_metrics
from orchard.plans.ratings import CLEAN_RATINGS_CTE, load_clean_ratings
from orchard.session import checkpoint, scratch_path
from orchard.sources import tables

CENTRE_IDS = (0, 1, 2, 3, 4)
QUERY_ID = 0
TOP_K = 10
EXEMPLARS = 20

# ---------------------------------------------------------------- reference SQL

USABLE_VECTORS_CTE = """
vecs AS (
  SELECT vec_id, CAST(embedding AS DOUBLE[]) AS v, label FROM embeddings
  WHERE embedding IS NOT NULL
    AND NOT coalesce(list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x))), false)
)"""

COSINE_TO_ITEM_SQL = f"""
WITH {USABLE_VECTORS_CTE},
q AS (SELECT v AS qv, sqrt(list_dot_product(v, v)) AS qn FROM vecs WHERE vec_id = 0)
SELECT vec_id,
       CASE WHEN sqrt(list_dot_product(v, v)) * qn <> 0
            THEN list_dot_product(v, qv) / (sqrt(list_dot_product(v, v)) * qn) END AS cosine
FROM vecs, q WHERE len(v) = len(qv)"""

TOP_SIMILAR_SQL = f"""
WITH c AS ({COSINE_TO_ITEM_SQL})
SELECT CAST(rank AS INTEGER) AS rank, vec_id, cosine FROM (
  SELECT *, row_number() OVER (ORDER BY cosine DESC NULLS LAST, vec_id) AS rank FROM c)
WHERE rank <= 10"""

SIMILAR_ITEMS_SQL = f"""
WITH c AS ({COSINE_TO_ITEM_SQL})
SELECT CAST(rank AS INTEGER) AS rank, vec_id, cosine FROM (
  SELECT *, row_number() OVER (ORDER BY cosine DESC NULLS LAST, vec_id) AS rank
  FROM c WHERE vec_id <> 0)
WHERE rank <= 10"""

ASSIGNMENTS_CTE = f"""
{USABLE_VECTORS_CTE},
centres AS (SELECT vec_id AS cid, v AS cv FROM vecs WHERE vec_id IN (0, 1, 2, 3, 4)),
dists AS (SELECT vecs.vec_id, vecs.label, centres.cid,
                 list_sum(list_transform(list_zip(vecs.v, centres.cv),
                                         lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d
          FROM vecs JOIN centres ON len(vecs.v) = len(centres.cv)),
assigned AS (SELECT vec_id, label, cid AS cluster, d AS sq_dist FROM (
               SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY d, cid) AS rn FROM dists)
             WHERE rn = 1)"""

ASSIGN_CLUSTERS_SQL = f"""
WITH {ASSIGNMENTS_CTE}
SELECT vec_id, CAST(cluster AS BIGINT) AS cluster, sq_dist FROM assigned"""

CLUSTER_EXEMPLARS_SQL = f"""
WITH {ASSIGNMENTS_CTE}
SELECT CAST(cluster AS BIGINT) AS cluster, CAST(rank AS INTEGER) AS rank, vec_id, label, sq_dist
FROM (SELECT *, row_number() OVER (PARTITION BY cluster ORDER BY sq_dist, vec_id) AS rank
      FROM assigned) WHERE rank <= 20"""

CLUSTER_MEMBERS_SQL = f"""
WITH {ASSIGNMENTS_CTE}
SELECT CAST(cluster AS BIGINT) AS cluster, count(*) AS size, list_sort(list(vec_id)) AS members
FROM assigned GROUP BY cluster"""

WCSS_SQL = f"""
WITH {ASSIGNMENTS_CTE}
SELECT count(*) AS n, coalesce(sum(sq_dist), 0.0) AS cost FROM assigned"""

ALL_PAIR_SCORES_CTE = f"""
{USABLE_VECTORS_CTE},
scores AS (SELECT a.vec_id AS user_id, b.vec_id AS item_id, list_dot_product(a.v, b.v) AS score
           FROM vecs a JOIN vecs b ON len(a.v) = len(b.v))"""

SCORE_ALL_PAIRS_SQL = f"WITH {ALL_PAIR_SCORES_CTE} SELECT * FROM scores"

RANK_CATALOG_SQL = f"""
WITH {ALL_PAIR_SCORES_CTE}
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id)
                     AS INTEGER) AS rank, item_id, score
FROM scores"""

TOP_K_PER_USER_SQL = f"""
WITH r AS ({RANK_CATALOG_SQL})
SELECT user_id, rank, item_id, score FROM r WHERE rank <= 10"""

ALL_ITEMS_TOP_SIMILAR_SQL = f"""
WITH {USABLE_VECTORS_CTE},
n AS (SELECT vec_id, v, sqrt(list_dot_product(v, v)) AS norm FROM vecs),
c AS (SELECT a.vec_id, b.vec_id AS neighbour_id,
             CASE WHEN a.norm * b.norm <> 0
                  THEN list_dot_product(a.v, b.v) / (a.norm * b.norm) END AS cosine
      FROM n a JOIN n b ON len(a.v) = len(b.v) AND a.vec_id <> b.vec_id)
SELECT vec_id, CAST(rank AS INTEGER) AS rank, neighbour_id, cosine FROM (
  SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC NULLS LAST,
                                                          neighbour_id) AS rank FROM c)
WHERE rank <= 10"""

SAVED_FACTOR_PREDICTIONS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {USABLE_VECTORS_CTE}
SELECT c.user_id, c.item_id, c.rating, list_dot_product(u.v, i.v) AS prediction
FROM clean_ratings c JOIN vecs u ON u.vec_id = c.user_id JOIN vecs i ON i.vec_id = c.item_id
WHERE len(u.v) = len(i.v)"""

SAVED_FACTOR_ERROR_SQL = f"""
WITH p AS ({SAVED_FACTOR_PREDICTIONS_SQL})
SELECT count(*) AS n, avg((prediction - rating) * (prediction - rating)) AS mse,
       sqrt(avg((prediction - rating) * (prediction - rating))) AS rmse FROM p"""

# ---------------------------------------------------------------- inputs


def load_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, v, dim of the usable embedding rows."""
    return sc.usable(tables.read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]),
                     "vec_id", "embedding")


def _assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    vecs = load_vectors(spark, data_dir)
    centres = vecs.where(F.col("id").isin(*CENTRE_IDS)).select("id", "v")
    return cl.assign(vecs, centres)


# ---------------------------------------------------------------- jobs


def cosine_to_item(spark: SparkSession, data_dir: str, query_id: int = QUERY_ID) -> DataFrame:
    """Cosine of every usable vector of the query's length to the query vector."""
    return sc.cosine_to_query(load_vectors(spark, data_dir), query_id).select(
        F.col("id").alias("vec_id"), "cosine")


def _ranked_cosines(spark, data_dir, query_id, k, exclude):
    cos = cosine_to_item(spark, data_dir, query_id)
    if exclude:
        cos = cos.where(F.col("vec_id") != query_id)
    top = sc.ranked_limit(cos, [F.col("cosine").desc_nulls_last(), F.col("vec_id")], k)
    return top.select("rank", "vec_id", "cosine")


def top_similar(spark: SparkSession, data_dir: str, query_id: int = QUERY_ID,
                k: int = TOP_K) -> DataFrame:
    """The k vectors most cosine-similar to the query, the query itself included."""
    return _ranked_cosines(spark, data_dir, query_id, k, exclude=False)


def similar_items(spark: SparkSession, data_dir: str, query_id: int = QUERY_ID,
                  k: int = TOP_K) -> DataFrame:
    """The k nearest neighbours of the query by cosine, the query excluded by id."""
    return _ranked_cosines(spark, data_dir, query_id, k, exclude=True)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest saved centre (vec_id 0-4) and squared distance for every usable vector."""
    return _assigned(spark, data_dir).select(
        F.col("id").alias("vec_id"), F.col("cluster").cast("long"), "sq_dist")


def cluster_exemplars(spark: SparkSession, data_dir: str, n: int = EXEMPLARS) -> DataFrame:
    """The n vectors nearest each saved centre, with label and squared distance."""
    top = cl.exemplars(_assigned(spark, data_dir), n)
    labels = tables.read_table(spark, data_dir, "embeddings", ["vec_id", "label"])
    # at most n rows per centre: the exemplar side is bounded
    return (F.broadcast(top).join(labels, top["id"] == labels["vec_id"])
            .select(F.col("cluster").cast("long"), "rank", "vec_id", "label", "sq_dist"))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and sorted member ids of every saved centre's cluster."""
    return cl.members(_assigned(spark, data_dir)).select(
        F.col("cluster").cast("long"), "size", "members")


def wcss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of assigned vectors and their total squared distance to their centres."""
    return cl.cost(_assigned(spark, data_dir))


def score_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dot-product score of every ordered pair of usable vectors of equal length."""
    vecs = load_vectors(spark, data_dir)
    return sc.all_pair_scores(vecs, vecs)


def rank_catalog_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every user's full ranking; several tasks share the ranking of a very large catalog."""
    vecs = load_vectors(spark, data_dir)
    return sc.full_rankings(vecs, vecs).withColumn("rank", F.col("rank").cast("int"))


def top_k_per_user(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each vector's k highest-scoring partners by dot product, itself included."""
    vecs = load_vectors(spark, data_dir)
    return sc.top_k_pairs(vecs, vecs, k)


def all_items_top_similar(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Each vector's k nearest other vectors by exact cosine."""
    units = sc.unit_vectors(load_vectors(spark, data_dir))
    top = sc.top_k_pairs(units, units, k, exclude_self=True, score_name="cosine")
    return top.select(F.col("user_id").alias("vec_id"), "rank",
                      F.col("item_id").alias("neighbour_id"), "cosine")


def saved_factor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings scored by the dot product of their saved user and item vectors."""
    clean = load_clean_ratings(spark, data_dir).select("user_id", "item_id", "rating")
    vecs = load_vectors(spark, data_dir)
    return sc.predict_pairs(vecs, vecs, clean).select("user_id", "item_id", "rating", "prediction")


def predict_ratings_saved_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings scored with the saved factor vectors of their user and item."""
    return saved_factor_predictions(spark, data_dir)


def rating_error_saved_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of the saved-factor predictions over the pairs they can score."""
    return regression_metrics(saved_factor_predictions(spark, data_dir))


def fit_kmeans(spark: SparkSession, data_dir: str, k: int = 5, max_iter: int = 10,
               runs: int = 3) -> DataFrame:
    """Best of ``runs`` seeded k-means fits of the embeddings, as a centre table.

    One row per centre: cluster, centre, size and squared-distance cost of
    its members (computed on the cluster against the chosen centres), plus the
    seed and total cost of the chosen run.
    """
    vecs = load_vectors(spark, data_dir)
    model, total, seed = cl.fit_best_of(vecs, k, max_iter, runs)
    centres = cl.centres_of(spark, model)
    assigned = cl.assign(vecs, centres)
    per = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                          F.sum("sq_dist").alias("cost"))
    return (centres.join(per, centres["id"] == per["cluster"], "left")
            .select(centres["id"].cast("int").alias("cluster"), F.col("v").alias("centre"),
                    F.coalesce("size", F.lit(0)).alias("size"),
                    F.coalesce("cost", F.lit(0.0)).alias("cost"),
                    F.lit(seed).alias("seed"), F.lit(total).alias("run_cost")))


def approx_similar_items(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """About k nearest other items per item, from an inverted-file index.

    Vectors of each length are indexed separately (the set of lengths is
    small).
    """
    vecs = load_vectors(spark, data_dir)
    dims = [r["dim"] for r in vecs.select("dim").distinct().collect()]
    parts = [approx_top_k(vecs.where(F.col("dim") == d), k) for d in dims]
    if not parts:
        return spark.createDataFrame([], "vec_id long, rank int, neighbour_id long, cosine double")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def predict_rating(spark: SparkSession, data_dir: str, user_id: int = 1, item_id: int = 123) -> DataFrame:
    """One user's predicted rating of one item from the saved factor table, rated or not."""
    vecs = load_vectors(spark, data_dir)
    return sc.predict_rating(vecs, vecs, user_id, item_id)


def saved_item_factors(spark: SparkSession, data_dir: str, length: int = 50, as_stored: bool = False) -> DataFrame:
    """item_id and v of every saved item vector that holds exactly ``length`` finite numbers.

    They are widened to double, or left ``as_stored``, which is half as much to send.
    """
    finite = ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (tables.read_table(spark, data_dir, "item_factors", ["item_id", "features"])
            .select("item_id", (F.col("features") if as_stored else F.col("features").cast("array<double>")).alias("v"))
            .where((F.size("v") == length) & finite))


def fold_in_user_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None, length: int = 50) -> DataFrame:
    """Write every user's factors for their current ratings and the saved item factors, without a refit."""
    out = out_dir or scratch_path(spark, "user_factors")
    fold_in(load_clean_ratings(spark, data_dir), saved_item_factors(spark, data_dir, length, as_stored=True), length).write.mode(
        "overwrite").parquet(f"{out}/user_factors")
    return spark.read.parquet(f"{out}/user_factors")


def because_you_liked(spark: SparkSession, data_dir: str, k: int = 10, length: int = 50) -> DataFrame:
    """For every user, the k unrated items most similar to the one they liked best, with some misses.

    Liked best is the item of the highest, then latest rating among those with a usable saved vector.
    """
    items = saved_item_factors(spark, data_dir, length).where(F.exists("v", lambda x: x != 0))
    clean = checkpoint(load_clean_ratings(spark, data_dir))
    rated = clean.join(items.select("item_id"), "item_id")  # saved ratings: adaptive execution can split a hot item
    liked = rated.groupBy("user_id").agg(
        F.max(F.struct("rating", "rated_at", (-F.col("item_id")).alias("less"))).alias("best")).select(
        "user_id", (-F.col("best.less")).alias("item_id"))
    return nearest_unseen(liked, clean, items.withColumnRenamed("item_id", "id").withColumn("dim", F.size("v")), k)


def cluster_membership_long(spark: SparkSession, data_dir: str, n_centres: int = 5, length: int = 50) -> DataFrame:
    """Members of every cluster of saved item factors, one row each, numbered by distance.

    The first ``n_centres`` usable items serve as centres. Numbers come from one
    global order of all members, so no cluster is sorted in a single task.
    """
    items = saved_item_factors(spark, data_dir, length).withColumnRenamed("item_id", "id").withColumn("dim", F.size("v"))
    assigned = cl.assign(items, items.orderBy("id").limit(n_centres).select("id", "v"))
    order = [F.col("cluster"), F.col("sq_dist"), F.col("id")]
    placed = global_positions(assigned, order, "place")
    first = placed.groupBy("cluster").agg(F.min("place").alias("first"))  # one row per centre
    return placed.join(F.broadcast(first), "cluster").select(
        "cluster", (F.col("place") - F.col("first") + 1).cast("long").alias("position"),
        F.col("id").alias("item_id"), "sq_dist")


CLUSTER_MEMBERSHIP_SQL = """
WITH items AS (
  SELECT item_id, CAST(features AS DOUBLE[]) AS v FROM item_factors
  WHERE len(features) = 50 AND len(list_filter(features, lambda x: x IS NOT NULL AND isfinite(x))) = 50),
centres AS (SELECT item_id AS cluster, v AS c FROM items ORDER BY item_id LIMIT 5),
d AS (SELECT item_id, cluster, list_sum(list_transform(list_zip(v, c), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS sq_dist
      FROM items, centres),
best AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY sq_dist, cluster) = 1)
SELECT cluster, row_number() OVER (PARTITION BY cluster ORDER BY sq_dist, item_id) AS position, item_id, sq_dist FROM best"""
