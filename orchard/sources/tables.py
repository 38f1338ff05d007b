"""Columnar table access.

Each raw table is one Parquet dataset named ``<name>.parquet`` inside a data
folder. Readers select only the columns a job needs so the scan's
``ReadSchema`` stays narrow, and leave filters to Catalyst, which pushes them
into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Path of a table's Parquet dataset inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    """A table, projected to ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings",
                      ["user_id", "item_id", "rating", "ts", "arrived_at"])


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genres", ["tag", "idx"])


def subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subscribers")


def shop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shop_log")


def basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines", ["line_no", "line"])


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embeddings", ["vec_id", "embedding", "label"])
