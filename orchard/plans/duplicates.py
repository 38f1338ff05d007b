"""Films listed under several item ids, brought together under one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators.catalog import join_spread
from orchard.plans.ratings import CLEAN_RATINGS_CTE, CURRENT_TITLES_CTE, load_clean_ratings, load_current_titles
from orchard.session import checkpoint, scratch_path

DUPLICATE_TITLES_SQL = rf"""
WITH {CLEAN_RATINGS_CTE}, {CURRENT_TITLES_CTE},
keyed AS (SELECT item_id, lower(trim(regexp_replace(title, '\s+', ' ', 'g'))) AS name FROM current_titles),
rated AS (SELECT item_id, count(*) AS n FROM clean_ratings GROUP BY item_id)
SELECT item_id, CASE WHEN name = '' THEN item_id ELSE min(item_id) OVER (PARTITION BY name) END AS master_id,
       CASE WHEN name = '' THEN 1 ELSE count(*) OVER (PARTITION BY name) END AS n_ids, coalesce(n, 0) AS n_ratings
FROM keyed LEFT JOIN rated USING (item_id)"""


def comparable_title(title: str) -> Column:
    """A title in lower case, with single spaces only; null if it holds nothing else."""
    spaced = F.regexp_replace(title, r"(?U)\s+", " ")
    return F.nullif(F.lower(F.trim(spaced)), F.lit(""))


def master_items(titles: DataFrame) -> DataFrame:
    """item_id, master_id, n_ids: the smallest id among all items of the same title, and their number.

    ``titles``: one row per item_id, with title. An item without a title stands for itself.
    """
    named = titles.select("item_id", comparable_title("title").alias("name"))
    groups = named.where("name is not null").groupBy("name").agg(
        F.min("item_id").alias("master_id"), F.count(F.lit(1)).alias("n_ids"))
    return join_spread(named, groups, "name", by="item_id").select(
        "item_id", F.coalesce("master_id", "item_id").alias("master_id"), F.coalesce("n_ids", F.lit(1)).alias("n_ids"))


def merge_ratings(clean: DataFrame, masters: DataFrame) -> DataFrame:
    """Clean ratings under their master ids: per user and master the latest one, then the larger rating."""
    moved = join_spread(clean, masters.select("item_id", "master_id"), "item_id", by="user_id")
    latest = moved.groupBy("user_id", F.coalesce("master_id", "item_id").alias("item_id")).agg(
        F.max(F.struct("rated_at", "rating")).alias("last"))
    return latest.select("user_id", "item_id", "last.rating", "last.rated_at")


def merge_duplicate_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Map every listed item to the master of its title, and write the ratings brought together under the masters.

    The merged ratings go to ``<out_dir>/ratings``.
    """
    clean = checkpoint(load_clean_ratings(spark, data_dir))
    masters = checkpoint(master_items(load_current_titles(spark, data_dir)))
    merge_ratings(clean, masters).write.mode("overwrite").parquet(f"{out_dir or scratch_path(spark, 'merged')}/ratings")
    rated = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    return masters.join(rated, "item_id", "left").select(
        "item_id", "master_id", "n_ids", F.coalesce("n", F.lit(0)).alias("n_ratings"))
