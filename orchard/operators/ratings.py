"""Validation and de-duplication of raw ratings.

A raw row is valid when both ids are present and the rating is exactly one of
the whole numbers 1..5. For each (user, item) the clean table keeps the row
with the largest ``ts``, and on equal ``ts`` the larger rating, so verbatim
repeats collapse and late arrival never changes the result.

The latest row is chosen by a single hash aggregation: ``ts * 8 + rating``
orders rows exactly like the pair (ts, rating) because ratings are below 8,
so ``max`` of that long needs no sort and combines map-side before the
shuffle. The key is (user, item), which spreads the hot item over all
reducers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)

EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_seconds_to_ntz(col: str) -> Column:
    """Epoch seconds as a zoneless timestamp in UTC wall-clock time."""
    return F.expr(f"timestampadd(SECOND, {col}, {EPOCH_NTZ})")


def rejection_reason() -> Column:
    """Why a raw rating row is invalid, or null when it is valid."""
    r = F.col("rating")
    return (
        F.when(F.col("user_id").isNull(), F.lit("missing user_id"))
        .when(F.col("item_id").isNull(), F.lit("missing item_id"))
        .when(r.isNull(), F.lit("missing rating"))
        .when(~r.isin(*VALID_RATINGS), F.lit("rating not a whole number 1-5"))
    )


def is_valid() -> Column:
    return (F.col("user_id").isNotNull() & F.col("item_id").isNotNull()
            & F.col("rating").isin(*VALID_RATINGS))


def valid_ratings(raw: DataFrame) -> DataFrame:
    return raw.where(is_valid())


def rejected_ratings(raw: DataFrame) -> DataFrame:
    """Invalid rows with their reason, for the quarantine table."""
    return (raw.withColumn("reason", rejection_reason())
            .where(F.col("reason").isNotNull()))


def latest_per_pair(valid: DataFrame) -> DataFrame:
    """One row per (user_id, item_id): the largest ts, then the larger rating."""
    key = F.col("ts") * 8 + F.col("rating").cast("long")
    latest = (valid.groupBy("user_id", "item_id")
              .agg(F.max(key).alias("_k")))
    return latest.select(
        "user_id", "item_id",
        F.pmod(F.col("_k"), F.lit(8)).cast("double").alias("rating"),
        F.expr("(_k - pmod(_k, 8)) div 8").alias("ts"),
    )


def clean_ratings(raw: DataFrame) -> DataFrame:
    """The clean ratings table: user_id, item_id, rating, rated_at."""
    latest = latest_per_pair(valid_ratings(raw.select("user_id", "item_id", "rating", "ts")))
    return latest.select("user_id", "item_id", "rating",
                         epoch_seconds_to_ntz("ts").alias("rated_at"))


def interactions(raw: DataFrame) -> DataFrame:
    """Every (user, item) occurrence with both ids present, repeats kept."""
    return (raw.select("user_id", "item_id")
            .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull()))


def count_entities(raw: DataFrame) -> DataFrame:
    """Raw rows, valid rows, distinct valid pairs, users and items.

    Rows are first combined per (user, item) with their raw and valid counts,
    which shrinks repeats map-side; the final one-row aggregate then reads
    only that pair table.
    """
    pairs = (raw.select("user_id", "item_id", is_valid().alias("valid"))
             .groupBy("user_id", "item_id")
             .agg(F.count(F.lit(1)).alias("nr"), F.count_if("valid").alias("nv")))
    seen = F.col("nv") > 0
    return pairs.agg(
        F.coalesce(F.sum("nr"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum("nv"), F.lit(0)).cast("long").alias("n_valid"),
        F.count_if(seen).alias("n_pairs"),
        F.count_distinct(F.when(seen, F.col("user_id"))).alias("n_users"),
        F.count_distinct(F.when(seen, F.col("item_id"))).alias("n_items"),
    )
