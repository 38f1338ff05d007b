"""From raw documents to packed training sequences, in stages.

Each stage takes ``(spark, docs, data_folder)`` and returns a DataFrame. All
but the last return documents with the columns they came with; the last
returns their places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import byte_language, repeated_windows, residual_packing, simhash_dedup, template_leaks
from orchard.llm.queries import byte_ranks, read_table
from orchard.session import checkpoint, scratch_path


def known_languages(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop documents in no recognisable language: those without a single letter.

    If no document names its language, none can be learned, and all with a letter stay.
    """
    found = byte_language.identify_language(docs, F.lit(True), carry=tuple(docs.columns))
    known = F.col("lang_pred") != byte_language.UNKNOWN
    return found.where(known | F.col("carried.text").rlike(r"\p{L}")).select("carried.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Different texts that share a ``doc_id`` are judged each by itself; rows without one are kept.
    """
    groups = checkpoint(simhash_dedup.near_duplicates(docs, shingle=4, max_distance=4))
    repeated = groups.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select("doc_id")
    copies = groups.where("component_id <> doc_id").select("doc_id")
    once = docs.join(copies.unionByName(repeated).distinct(), "doc_id", "left_anti").select(docs.columns)
    first = groups.where("component_id = doc_id").select("doc_id", "fingerprint", "component").distinct()
    shared = simhash_dedup.fingerprinted(docs.join(repeated, "doc_id", "left_semi"), 4, carry=tuple(docs.columns))
    kept = shared.select("doc_id", simhash_dedup.spelled("print"), "carried").join(first, ["doc_id", "fingerprint"])
    return once.unionByName(kept.dropDuplicates(["doc_id", "component"]).select("carried.*"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Cut passages of 35 words or more that occur more than once; drop documents that held nothing else."""
    kept = repeated_windows.remove_repeated_windows(docs, window=35, carry=tuple(c for c in docs.columns if c != "text"))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("n_removed") > 0, F.char_length("text").cast("long"))
           .otherwise(F.col("carried.n_chars")).alias("n_chars")}
    return kept.where("n_removed = 0 or n_removed < n_words").select(*(new.get(c, F.col(f"carried.{c}")) for c in docs.columns))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = template_leaks.find_leaks(docs, read_table(spark, data, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data: str) -> DataFrame:
    """Place every document in sequences of 2,048 tokens."""
    return residual_packing.pack_documents(docs, byte_ranks())


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("benchmark items", without_benchmark_items),
    ("packing", packed),
]


def run(spark: SparkSession, data: str) -> DataFrame:
    """All stages over ``documents``; what a stage returns is written as Parquet and read by the next."""
    docs = read_table(spark, data, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
