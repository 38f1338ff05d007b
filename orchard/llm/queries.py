"""Each operator over a data folder's whole tables, with production parameters.

Every function takes ``(spark, data_folder)``. Rows of ``documents`` that a
model must not learn from are told apart by a checksum of their ``doc_id``;
``held_out`` marks them in the result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.llm import (backoff_lm, byte_language, neighbour_lists, pivot_orders, quality_votes, repeated_windows,
                         residual_packing, simhash_dedup, template_leaks, token_counts, toxic_spans, vector_search)
from orchard.llm.words import SPACE

TOXIC_FROM, GOOD_FROM = 0.7, 0.5


def read_table(spark: SparkSession, data: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_ranks(folder: str | None = None) -> bytes:
    with open(tokenizer_file("byte_bpe_50k.tiktoken", folder), "rb") as file:
        return file.read()


def in_fold(parts: int, part: int) -> Column:
    """Whether the checksum of ``doc_id`` falls into one of ``parts`` parts."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part, F.lit(False))


def language_model_scores(spark: SparkSession, data: str) -> DataFrame:
    """Log10 probability of every document under a three-word backoff model, beside that of a one-word model."""
    scores = backoff_lm.score_texts(read_table(spark, data, "documents"), ~in_fold(7, 2), order=3)
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def repeated_passages(spark: SparkSession, data: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the words that stay."""
    kept = repeated_windows.remove_repeated_windows(read_table(spark, data, "documents"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"), "spans")


def toxicity_scores(spark: SparkSession, data: str) -> DataFrame:
    """Toxicity of every document, with the positions of offending words."""
    scores = toxic_spans.score_toxicity(read_table(spark, data, "documents"), read_table(spark, data, "labels"), ~in_fold(3, 1))
    return scores.select("doc_id", in_fold(3, 1).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "offending")


def near_duplicate_groups(spark: SparkSession, data: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near copies."""
    return simhash_dedup.near_duplicates(read_table(spark, data, "documents")).select("doc_id", "fingerprint", "component_id")


def unigram_token_counts(spark: SparkSession, data: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary."""
    pieces = token_counts.read_pieces(tokenizer_file("piece_bpe_32k.model"))
    vocabulary = token_counts.Vocabulary(token_counts.zipf_scores(pieces))
    return token_counts.count_text_tokens(read_table(spark, data, "documents"), vocabulary)


def document_languages(spark: SparkSession, data: str) -> DataFrame:
    """Language of every document."""
    found = byte_language.identify_language(read_table(spark, data, "documents"), ~in_fold(3, 1))
    return found.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the passage."""
    return template_leaks.find_leaks(read_table(spark, data, "documents"), read_table(spark, data, "benchmark"))


def finite_vectors(spark: SparkSession, data: str) -> DataFrame:
    """``vec_id`` and ``embedding`` of the vectors without a null or non-finite component."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return read_table(spark, data, "embeddings").where(F.col("embedding").isNotNull() & ~broken).select("vec_id", "embedding")


def nearest_vectors(spark: SparkSession, data: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others, in whole steps of 1/64."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, data, "embeddings").where(F.col("embedding").isNotNull() & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return vector_search.top_products(vectors, F.col("vec_id") % 20 == 0, k=20)


def packed_sequences(spark: SparkSession, data: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2,048."""
    return residual_packing.pack_documents(read_table(spark, data, "documents"), byte_ranks())


def quality_scores(spark: SparkSession, data: str) -> DataFrame:
    """Quality of every document by the votes of labelled neighbours."""
    scores = quality_votes.score_quality(read_table(spark, data, "documents"), read_table(spark, data, "labels"), ~in_fold(3, 1))
    return scores.select("doc_id", in_fold(3, 1).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def vector_clusters(spark: SparkSession, data: str) -> DataFrame:
    """Eight clusters of the vectors of 64 components, in whole steps of 1/1024, with their costs."""
    vectors = finite_vectors(spark, data).where(F.size("embedding") == 64).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    components = F.array_join(F.transform("centroid", lambda x: x.cast("string")), ",")
    return neighbour_lists.cluster_vectors(vectors, drawn, k=8, rounds=10).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(components, 256).alias("centroid_sha256"))


def vectors_of_like_order(spark: SparkSession, data: str) -> DataFrame:
    """About the 20 highest inner products of every twentieth vector with all others, from a permutation index."""
    vectors = finite_vectors(spark, data).select("vec_id", F.col("embedding").alias("vector"))
    return pivot_orders.search_pivots(vectors, F.col("vec_id") % 20 == 0, k=20)
