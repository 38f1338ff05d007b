"""Baskets and frequent itemsets.

Baskets are sets: codes are de-duplicated and sorted, empty tokens dropped.
Empty baskets stay in the table because they count in the support
denominator. Mining uses ``pyspark.ml.fpm.FPGrowth`` (parallel FP-growth:
item counts, then conditional baskets shuffled by item group), so no basket
list is ever gathered in one place.

The minimum count is ``ceil(min_support * N)`` computed exactly from the
rational support (``0.1`` means one tenth); a floating product such as
``0.1 * 30 = 3.0000000000000004`` would otherwise round one basket too high.
FPGrowth is handed a support just under that count.
"""

from __future__ import annotations

import re
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.operators.catalog import join_spread


def split_basket(line: Column | str, sep: str = " ") -> Column:
    """A text line as a sorted set of codes; empty tokens are dropped."""
    c = F.col(line) if isinstance(line, str) else line
    tokens = F.split(c, re.escape(sep), -1)
    return F.array_sort(F.array_distinct(F.filter(tokens, lambda t: F.length(t) > 0)))


def min_count(n_baskets: int, min_support: float) -> int:
    frac = Fraction(str(min_support))
    total = frac * n_baskets
    return int(-(-total.numerator // total.denominator))


def frequent_itemsets(baskets: DataFrame, items_col: str = "items",
                      min_support: float = 0.1,
                      num_partitions: int | None = None) -> DataFrame:
    """Every itemset contained in at least ceil(min_support * N) baskets.

    Output: items (sorted strings), size, freq.
    """
    n = baskets.count()
    if n == 0:
        return baskets.sparkSession.createDataFrame(
            [], "items array<string>, size int, freq bigint")
    need = max(min_count(n, min_support), 1)
    support = (need - 0.5) / n
    fp = FPGrowth(itemsCol=items_col, minSupport=support, minConfidence=1.0)
    if num_partitions:
        fp.setNumPartitions(num_partitions)
    model = fp.fit(baskets.select(items_col))
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("freq"))


def itemset_label(items: Column | str) -> Column:
    """"[a,b]" for items a, b."""
    c = F.col(items) if isinstance(items, str) else items
    return F.concat(F.lit("["), F.array_join(c, ","), F.lit("]"))


def suggestions(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """What each basket lacks according to the rules, best first: line_no, rank, item, confidence.

    ``baskets``: line_no, items (a set). A rule applies where the basket holds
    its whole antecedent but not its consequent; an item counts with the highest
    confidence among its rules. A rule meets only baskets that hold the first
    item of its antecedent; baskets with a common item are dealt over several tasks.
    """
    first = rules.select(F.col("antecedent")[0].alias("has"), "antecedent", "consequent", "confidence")
    held = baskets.select("line_no", "items", F.explode("items").alias("has"))
    applies = (F.size(F.array_except("antecedent", "items")) == 0) & ~F.array_contains("items", F.col("consequent"))
    best = (join_spread(held, first, "has", by="line_no", how="inner").where(applies)
            .groupBy("line_no", F.col("consequent").alias("item")).agg(F.max("confidence").alias("confidence")))
    rank = F.row_number().over(Window.partitionBy("line_no").orderBy(F.col("confidence").desc(), "item"))
    return best.select("line_no", rank.cast("int").alias("rank"), "item", "confidence")


def association_rules(sets: DataFrame, n_baskets: int) -> DataFrame:
    """One rule per item of every frequent set of two or more: the other items imply that one.

    Every subset of a frequent set is frequent, so both sides of a rule are
    found in ``sets`` itself. Output: antecedent, consequent, freq, support,
    confidence, lift.
    """
    rules = (sets.where("size >= 2").select("items", "freq", F.explode("items").alias("consequent"))
             .withColumn("antecedent", F.array_remove("items", F.col("consequent"))))
    left = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_left"))
    right = sets.where("size = 1").select(F.col("items")[0].alias("consequent"), F.col("freq").alias("_right"))
    confidence = F.col("freq") / F.col("_left")
    return rules.join(left, "antecedent").join(right, "consequent").select(
        "antecedent", "consequent", "freq", (F.col("freq") / n_baskets).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("_right") / n_baskets)).alias("lift"))
