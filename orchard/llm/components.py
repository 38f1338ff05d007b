"""Connected components of a large graph of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id: columns ``id`` and ``component``.

    ``links`` has columns ``a`` and ``b``, each link once, in either direction.
    Rounds alternate between two rewirings that keep components whole: every
    id hands its larger neighbours, then its smaller ones, to its smallest
    neighbour. Links become stars around the smallest id of each component in
    a number of rounds that grows with the logarithm of the longest chain. The
    smallest neighbour is a map-side-combined minimum, so the neighbours of a
    hub are never gathered. Each round is checkpointed.
    """
    stars = checkpoint(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where("a <> b").distinct())
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()

        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        smaller = (joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(lowest.select("a", F.col("low").alias("b"))).distinct())
        after = checkpoint(smaller)
        same = after.count() == stars.count() and not after.join(stars, ["a", "b"], "left_anti").head(1)
        stars = after
        if same:
            ids = stars.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return ids.unionByName(stars.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
