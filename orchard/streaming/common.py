"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from orchard.session import is_folder


def source_glob(spark: SparkSession, path: str) -> str:
    """A file-stream path for ``path``: a folder as is, one file as a one-name glob."""
    if is_folder(spark, path):
        return path
    head, name = path.rstrip("/").rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def source_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of the Parquet files already present at ``path``."""
    return spark.read.parquet(path).schema
