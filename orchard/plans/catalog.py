"""Catalog jobs: the current listing of every item with decoded genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import catalog as cat
from orchard.session import scratch_path
from orchard.sources import tables

DECODED_CATALOG_SQL = """
WITH dict AS (
  SELECT idx, min(tag) AS tag FROM genres
  WHERE tag IS NOT NULL AND tag <> '' AND idx IS NOT NULL GROUP BY idx),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY updated_at DESC) AS rn
                 FROM movies) WHERE rn = 1),
flags AS (
  SELECT item_id, unnest(genre_flags) AS flag,
         generate_subscripts(genre_flags, 1) - 1 AS pos
  FROM latest)
SELECT l.item_id, l.title, l.release_date,
       coalesce((SELECT list(d.tag ORDER BY f.pos) FROM flags f JOIN dict d ON d.idx = f.pos
                 WHERE f.item_id = l.item_id AND f.flag = 1), []::VARCHAR[]) AS genres
FROM latest l"""

LOOKUP_ITEM_SQL = f"""
WITH catalog AS ({DECODED_CATALOG_SQL})
SELECT item_id, title, genres FROM catalog WHERE item_id = 1"""


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decoded catalog: latest listing per item with its genre names."""
    movies = tables.read_table(spark, data_dir, "movies",
                               ["item_id", "title", "release_date", "genre_flags", "updated_at"])
    return cat.decoded_catalog(movies, tables.genres(spark, data_dir))


def ingest_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the catalog table (latest listing per item, decoded genres)."""
    out = out_dir or scratch_path(spark, "ingest_catalog")
    load_catalog(spark, data_dir).write.mode("overwrite").parquet(f"{out}/catalog")
    return spark.read.parquet(f"{out}/catalog")


def lookup_item(spark: SparkSession, data_dir: str, item_id: int = 1) -> DataFrame:
    """The current entry of one item; the id filter reaches the Parquet scan."""
    movies = tables.read_table(
        spark, data_dir, "movies",
        ["item_id", "title", "release_date", "genre_flags", "updated_at"],
    ).where(F.col("item_id") == item_id)
    return cat.decoded_catalog(movies, tables.genres(spark, data_dir)).select(
        "item_id", "title", "genres")
