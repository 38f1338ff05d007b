"""Jobs over the ratings and catalog: cleaning, lookups, baselines, popularity."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orchard.operators import catalog as cat
from orchard.operators import ranking
from orchard.operators import ratings as rt
from orchard.operators.metrics import regression_metrics
from orchard.session import scratch_path
from orchard.sources import tables

#: Tables with more ratings for each partition of an exchange get more partitions, so that a task's memory stays the same.
RATINGS_PER_TASK = 1_000_000

# ---------------------------------------------------------------- reference SQL

CLEAN_RATINGS_CTE = """
clean_ratings AS (
  SELECT user_id, item_id, rating, make_timestamp(ts * 1000000) AS rated_at
  FROM (
    SELECT user_id, item_id, rating, ts,
           row_number() OVER (PARTITION BY user_id, item_id
                              ORDER BY ts DESC, rating DESC) AS rn
    FROM ratings
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL
      AND rating IN (1, 2, 3, 4, 5)
  ) WHERE rn = 1
)"""

CURRENT_TITLES_CTE = """
current_titles AS (
  SELECT item_id, title FROM (
    SELECT item_id, title,
           row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
    FROM movies) WHERE rn = 1
)"""

CLEAN_RATINGS_SQL = f"WITH {CLEAN_RATINGS_CTE} SELECT * FROM clean_ratings"

INTERACTIONS_SQL = """
SELECT user_id, item_id FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""

USER_HISTORY_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT item_id, rating, rated_at FROM clean_ratings WHERE user_id = 1"""

RATING_COUNTS_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
valid AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL
          AND rating IN (1, 2, 3, 4, 5))
SELECT (SELECT count(*) FROM ratings) AS n_rows,
       (SELECT count(*) FROM valid) AS n_valid,
       (SELECT count(*) FROM clean_ratings) AS n_pairs,
       (SELECT count(DISTINCT user_id) FROM valid) AS n_users,
       (SELECT count(DISTINCT item_id) FROM valid) AS n_items"""

RELEVANT_ITEMS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS n_items
FROM clean_ratings GROUP BY user_id"""

TOP_RATED_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CURRENT_TITLES_CTE}
SELECT CAST(r.rank AS INTEGER) AS rank, r.item_id, r.rating, t.title
FROM (SELECT item_id, rating,
             row_number() OVER (ORDER BY rating DESC, item_id) AS rank
      FROM clean_ratings WHERE user_id = 1) r
LEFT JOIN current_titles t USING (item_id)
WHERE r.rank <= 10"""

PREVIEW_SQL = f"""
WITH {CLEAN_RATINGS_CTE}
SELECT * FROM clean_ratings ORDER BY user_id, item_id LIMIT 5"""

TITLED_RATINGS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {CURRENT_TITLES_CTE}
SELECT c.user_id, c.item_id, c.rating, t.title
FROM clean_ratings c LEFT JOIN current_titles t USING (item_id)"""

ITEM_MEAN_ERRORS_SQL = f"""
WITH {CLEAN_RATINGS_CTE},
scored AS (SELECT user_id, item_id, rating,
                  avg(rating) OVER (PARTITION BY item_id) AS prediction
           FROM clean_ratings)
SELECT user_id, item_id, rating, prediction,
       (prediction - rating) * (prediction - rating) AS sq_error
FROM scored"""

ITEM_MEAN_ERROR_SUMMARY_SQL = f"""
WITH errors AS ({ITEM_MEAN_ERRORS_SQL})
SELECT count(*) AS n, avg(sq_error) AS mse, sqrt(avg(sq_error)) AS rmse FROM errors"""

RATING_REJECTIONS_SQL = """
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE WHEN user_id IS NULL THEN 'missing user_id'
              WHEN item_id IS NULL THEN 'missing item_id'
              WHEN rating IS NULL THEN 'missing rating'
              WHEN rating NOT IN (1, 2, 3, 4, 5) THEN 'rating not a whole number 1-5'
         END AS reason
  FROM ratings) WHERE reason IS NOT NULL
GROUP BY reason"""

POPULARITY_POSITIONS_CTE = """
popularity AS (
  SELECT item_id, CAST(row_number() OVER (ORDER BY n DESC, item_id) AS INTEGER) AS pos
  FROM (SELECT item_id, count(*) AS n FROM clean_ratings GROUP BY item_id)
),
hits AS (
  SELECT c.user_id, p.pos, c.item_id,
         CAST(row_number() OVER (PARTITION BY c.user_id ORDER BY p.pos) AS INTEGER) AS hits
  FROM clean_ratings c JOIN popularity p USING (item_id)
),
n_rel AS (SELECT user_id, count(*) AS n_rel FROM clean_ratings GROUP BY user_id)"""

POPULARITY_PRECISION_AT_HITS_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {POPULARITY_POSITIONS_CTE}
SELECT user_id, pos AS rank, item_id, hits, hits / pos AS precision
FROM hits WHERE pos <= 10"""

POPULARITY_AP_AT_10_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {POPULARITY_POSITIONS_CTE}
SELECT n.user_id,
       coalesce(sum(h.hits / h.pos), 0) / least(n.n_rel, 10) AS ap
FROM n_rel n LEFT JOIN hits h ON h.user_id = n.user_id AND h.pos <= 10
GROUP BY n.user_id, n.n_rel"""

POPULARITY_MAP_AT_K_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {POPULARITY_POSITIONS_CTE},
ks AS (SELECT unnest([10, 2000]) AS k),
ap AS (
  SELECT ks.k, n.user_id,
         coalesce(sum(h.hits / h.pos), 0) / least(n.n_rel, ks.k) AS ap
  FROM ks CROSS JOIN n_rel n
  LEFT JOIN hits h ON h.user_id = n.user_id AND h.pos <= ks.k
  GROUP BY ks.k, n.user_id, n.n_rel)
SELECT CAST(k AS INTEGER) AS k, count(*) AS n_users, sum(ap) / count(*) AS map
FROM ap GROUP BY k"""

POPULARITY_MAP_SQL = f"""
WITH {CLEAN_RATINGS_CTE}, {POPULARITY_POSITIONS_CTE},
ap AS (SELECT n.user_id, sum(h.hits / h.pos) / n.n_rel AS ap
       FROM n_rel n JOIN hits h USING (user_id) GROUP BY n.user_id, n.n_rel)
SELECT (SELECT count(*) FROM n_rel) AS n_users,
       (SELECT sum(ap) FROM ap) / (SELECT count(*) FROM n_rel) AS map"""

# ---------------------------------------------------------------- shared inputs


def load_clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean ratings table computed from the raw ratings."""
    return rt.clean_ratings(tables.ratings(spark, data_dir))


def load_current_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """item_id and the title of its latest listing."""
    return cat.current_titles(tables.read_table(
        spark, data_dir, "movies", ["item_id", "title", "updated_at"]))


# ---------------------------------------------------------------- jobs


def ingest_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw ratings, quarantine invalid rows, write the clean table.

    Writes ``<out_dir>/clean_ratings`` and ``<out_dir>/rejected_ratings``
    (each invalid row with its reason) and returns the clean table as written.
    """
    out = out_dir or scratch_path(spark, "ingest_ratings")
    raw = tables.ratings(spark, data_dir)
    rt.rejected_ratings(raw).write.mode("overwrite").parquet(f"{out}/rejected_ratings")
    rt.clean_ratings(raw).write.mode("overwrite").parquet(f"{out}/clean_ratings")
    return spark.read.parquet(f"{out}/clean_ratings")


def rating_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw ratings counted by rejection reason: the quarantine at a glance."""
    raw = tables.read_table(spark, data_dir, "ratings", ["user_id", "item_id", "rating"])
    return rt.rejected_ratings(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))


def project_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (user, item) occurrence with both ids present, repeats kept."""
    return rt.interactions(tables.read_table(spark, data_dir, "ratings", ["user_id", "item_id"]))


def user_history(spark: SparkSession, data_dir: str, user_id: int = 1) -> DataFrame:
    """All clean ratings of one user; the filter reaches the Parquet scan."""
    raw = tables.ratings(spark, data_dir).where(F.col("user_id") == user_id)
    return rt.clean_ratings(raw).select("item_id", "rating", "rated_at")


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of raw rows, valid rows, distinct valid pairs, users and items."""
    return rt.count_entities(tables.read_table(
        spark, data_dir, "ratings", ["user_id", "item_id", "rating"]))


def relevant_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the sorted distinct items they rated (any rating)."""
    clean = load_clean_ratings(spark, data_dir)
    return clean.groupBy("user_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("items"),
        F.count(F.lit(1)).alias("n_items"))


def top_rated(spark: SparkSession, data_dir: str, user_id: int = 1, k: int = 10) -> DataFrame:
    """One user's k highest clean ratings, ties by item id, with current titles."""
    mine = user_history(spark, data_dir, user_id)
    top = (mine.orderBy(F.col("rating").desc(), F.col("item_id")).limit(k)
           .select("item_id", "rating"))
    # k rows at most, so the unpartitioned window is bounded
    ranked = top.select(
        F.row_number().over(
            Window.orderBy(F.col("rating").desc(), F.col("item_id"))).alias("rank"),
        "item_id", "rating")
    # at most k rows: broadcasting them keeps the catalog scan unshuffled
    titles = load_current_titles(spark, data_dir).join(
        F.broadcast(ranked.select("item_id")), "item_id", "left_semi")
    return (F.broadcast(ranked).join(titles, "item_id", "left")
            .select(F.col("rank").cast("int"), "item_id", "rating", "title"))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n clean ratings with the smallest (user_id, item_id)."""
    return load_clean_ratings(spark, data_dir).orderBy("user_id", "item_id").limit(n)


def titled_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean ratings with the current title; unlisted items keep a null title."""
    raw = tables.ratings(spark, data_dir)
    tasks = math.ceil(raw.count() / RATINGS_PER_TASK)
    if tasks <= int(spark.conf.get("spark.sql.shuffle.partitions")):
        tasks = None
    else:
        raw = raw.repartition(tasks, "user_id", "item_id")
    return cat.join_spread(rt.clean_ratings(raw), load_current_titles(spark, data_dir), "item_id", by="user_id", tasks=tasks).select(
        "user_id", "item_id", "rating", "title")


def item_mean_errors(clean: DataFrame) -> DataFrame:
    """Each clean rating against its item's mean rating.

    The per-item mean is a map-side-combined aggregate joined back on item_id;
    a window over the item would put the whole hot item into one task.
    """
    means = clean.groupBy("item_id").agg(F.avg("rating").alias("prediction"))
    return (cat.join_spread(clean, means, "item_id", by="user_id", how="inner")
            .select("user_id", "item_id", "rating", "prediction",
                    F.pow(F.col("prediction") - F.col("rating"), 2).alias("sq_error")))


def baseline_squared_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean rating against its item's mean rating, with the squared error."""
    return item_mean_errors(load_clean_ratings(spark, data_dir))


def baseline_rating_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE and RMSE of the item-mean prediction over all clean ratings."""
    return regression_metrics(item_mean_errors(load_clean_ratings(spark, data_dir)))


def _popularity_order():
    return [F.col("n_raters").desc(), F.col("item_id").asc()]


def _rater_counts(clean: DataFrame) -> DataFrame:
    return clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_raters"))


def popularity_positions(clean: DataFrame) -> DataFrame:
    """item_id, pos for every rated item: descending rater count, ties by id."""
    return ranking.global_positions(_rater_counts(clean), _popularity_order()).select("item_id", "pos")


def popularity_top(clean: DataFrame, k: int) -> DataFrame:
    """item_id, pos for the first k positions only: a distributed top-k, no global sort."""
    top = _rater_counts(clean).orderBy(*_popularity_order()).limit(k)
    # k rows at most, so the unpartitioned window is bounded
    return top.select("item_id", F.row_number().over(Window.orderBy(*_popularity_order()))
                      .cast("int").alias("pos"))


def _relevant(clean: DataFrame) -> DataFrame:
    return clean.select("user_id", "item_id")


def popularity_precision_at_hits(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user, the hits of the popularity ranking's top k with running precision."""
    clean = load_clean_ratings(spark, data_dir)
    top = popularity_top(clean, k)
    # at most k ranking rows: broadcast them instead of shuffling the ratings
    hits = ranking.precision_at_hits(_relevant(clean), F.broadcast(top))
    return hits.select("user_id", F.col("pos").alias("rank"), "item_id",
                       F.col("hits").cast("int"), "precision")


def popularity_average_precision(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per user, average precision at k of the popularity ranking."""
    clean = load_clean_ratings(spark, data_dir)
    top = popularity_top(clean, k)
    return ranking.average_precision(_relevant(clean), F.broadcast(top), k)


def popularity_map_at_k(spark: SparkSession, data_dir: str,
                        ks: tuple[int, ...] = (10, 2000)) -> DataFrame:
    """Mean average precision of the popularity ranking at each k in ``ks``."""
    clean = load_clean_ratings(spark, data_dir)
    parts = [ranking.mean_of(ranking.average_precision(
        _relevant(clean), F.broadcast(popularity_top(clean, k)), k))
             .select(F.lit(k).cast("int").alias("k"), "n_users", "map") for k in ks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def popularity_mean_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision of the full, uncut popularity ranking."""
    clean = load_clean_ratings(spark, data_dir)
    positions = popularity_positions(clean)
    return ranking.mean_of(ranking.average_precision(_relevant(clean), positions, None))
