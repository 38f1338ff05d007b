"""Catalog listings and the genre dictionary.

An item listed more than once takes its listing with the largest
``updated_at``; rows equal in (item_id, updated_at) are copies, so any of them
will do. Genre flags are decoded against the dictionary, which is reduced to a
single position-to-tag map and attached as a scalar subquery: Spark computes
it once and ships the value to every task, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orchard.session import checkpoint


def latest_listing(movies: DataFrame) -> DataFrame:
    """One row per item_id: the listing with the largest updated_at."""
    w = Window.partitionBy("item_id").orderBy(F.col("updated_at").desc())
    return (movies.withColumn("_rn", F.row_number().over(w))
            .where("_rn = 1").drop("_rn"))


def genre_dictionary(genres: DataFrame) -> DataFrame:
    """Usable dictionary rows: non-empty tag and a position."""
    return genres.where(F.col("tag").isNotNull() & (F.length("tag") > 0)
                        & F.col("idx").isNotNull())


def tag_map(genres: DataFrame) -> DataFrame:
    """One row holding ``map<int, string>`` from flag position to tag."""
    per_pos = genre_dictionary(genres).groupBy("idx").agg(F.min("tag").alias("tag"))
    return per_pos.agg(
        F.map_from_entries(F.collect_list(F.struct("idx", "tag"))).alias("tags"))


def decode_flags(flags_col: str, tags) -> "F.Column":
    """Tags at the positions whose flag is 1, in position order.

    ``tags`` is a map column (position -> tag). A null or all-zero flag list
    gives an empty array, a short list decodes only the positions it has.
    """
    picked = F.transform(
        F.col(flags_col),
        lambda x, i: F.when(x == 1, F.try_element_at(tags, i)))
    return F.coalesce(F.filter(picked, lambda t: t.isNotNull()),
                      F.array().cast("array<string>"))


def decoded_catalog(movies: DataFrame, genres: DataFrame) -> DataFrame:
    """item_id, title, release_date and decoded genres of each latest listing."""
    latest = latest_listing(movies.select("item_id", "title", "release_date",
                                          "genre_flags", "updated_at"))
    with_tags = latest.withColumn("_tags", tag_map(genres).scalar())
    return with_tags.select("item_id", "title", "release_date",
                            decode_flags("genre_flags", F.col("_tags")).alias("genres"))


def current_titles(movies: DataFrame) -> DataFrame:
    """item_id and the title of its latest listing."""
    return latest_listing(movies.select("item_id", "title", "updated_at")).select(
        "item_id", "title")


def look_up(few: DataFrame, listings: DataFrame) -> DataFrame:
    """A few rows, as many as a driver could hold, with the listing of their ``item_id``; null where there is none.

    The listings are first filtered by those ids, so the catalog itself is neither shuffled nor broadcast.
    """
    few = checkpoint(few)
    found = listings.join(F.broadcast(few.select("item_id").distinct()), "item_id", "left_semi")
    return few.join(F.broadcast(found), "item_id", "left")


def join_spread(rows: DataFrame, table: DataFrame, key: str, by: str, how: str = "left", salts: int = 16,
                tasks: int | None = None) -> DataFrame:
    """Join a table with few rows per ``key`` so that a hot key is dealt over ``salts`` tasks.

    Rows are split by a hash of the column ``by``; the table is repeated once
    per part. Adaptive execution splits hot partitions only where nothing stands
    between the join and its exchange, which does not hold after an aggregate.
    Very many rows can be given more ``tasks`` than the session's exchanges have.
    """
    parted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    if tasks:
        parted = parted.repartition(tasks, key, "_salt")
    repeated = table.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return parted.join(repeated, [key, "_salt"], how).drop("_salt")
