"""Product recommendations from the till log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orchard.operators import factorization as fz
from orchard.operators import scoring as sc
from orchard.operators import shoplog
from orchard.operators.catalog import join_spread
from orchard.session import checkpoint, scratch_path
from orchard.sources import tables


def recommend_products(spark: SparkSession, data_dir: str, k: int = 10, rank: int = 50, out_dir: str | None = None) -> DataFrame:
    """Write every member's k most fitting products among those they have not bought.

    A purchase is a till line with a readable time and an item, re-sent lines
    counted once. Fewer than k products are listed only where fewer are left.
    """
    lines = shoplog.basket_lines_of(tables.shop_log(spark, data_dir))
    bought = checkpoint(lines.groupBy(F.col("member_id").alias("user_id"), F.col("item").alias("item_id"))
                        .agg(F.count(F.lit(1)).alias("rating")))
    out = out_dir or scratch_path(spark, "product_recommendations")
    if bought.isEmpty():
        top = spark.createDataFrame([], "member_id long, rank int, item string, score double")
    else:
        fitted = fz.fit(bought, rank, implicit=True)
        # items go by their numbers, which follow the order of their codes, so ties do too
        items = fitted.model.itemFactors.select(
            F.col("id").cast("long"), F.col("features").cast("array<double>").alias("v"), F.size("features").alias("dim"))
        numbers = fitted.items.select(F.col("id").alias("item_id"), "number")
        had = join_spread(bought, numbers, "item_id", by="user_id", how="inner").select(
            "user_id", F.col("number").cast("long").alias("item_id"), F.lit(rank).alias("dim"))
        best = sc.top_k_pairs(fz.factor_table(fitted, "user"), items, k, without=had)
        top = join_spread(best.withColumnRenamed("item_id", "number"), numbers, "number", by="user_id", how="inner").select(
            F.col("user_id").alias("member_id"), "rank", F.col("item_id").alias("item"), "score")
    top.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
