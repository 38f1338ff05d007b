"""Every shallower tree from one deep fit.

A tree grows from the root down, and a split does not depend on how deep the
tree may become. So the tree of depth d is the deep one read for d steps at
most: where reading stops, the share of class 1 among the node's training rows
decides. One fit and one pass over the rows serve all depths.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.session import scratch_path


class Nodes(NamedTuple):
    """A binary tree by node number. Leaves are their own children."""

    positive: np.ndarray  # whether more than half of the training rows have class 1
    feature: np.ndarray
    threshold: np.ndarray  # values up to it go left
    left: np.ndarray
    right: np.ndarray


def node_table(model: DecisionTreeClassificationModel, spark) -> Nodes:
    """The nodes of a fitted tree over numeric features, as its saved form lists them. Its depth bounds their number."""
    path = scratch_path(spark, "tree")
    model.write().save(path)
    rows = spark.read.parquet(f"{path}/data").select(
        "id", F.col("impurityStats")[1] > F.col("impurityStats")[0], F.greatest("split.featureIndex", F.lit(0)),
        F.coalesce(F.get("split.leftCategoriesOrThreshold", F.lit(0)), F.lit(0.0)), "leftChild", "rightChild").orderBy("id").collect()
    number, positive, feature, threshold, left, right = (np.array(x) for x in zip(*rows))
    return Nodes(positive, feature, threshold, np.where(left < 0, number, left), np.where(right < 0, number, right))


def counts_by_depth(rows: DataFrame, trees: dict[str, Nodes], depths: tuple[int, ...], name: str) -> DataFrame:
    """Confusion counts of every tree cut at every depth: ``name``, max_depth, tp, fp, fn, tn.

    ``rows`` has ``label`` (0 or 1) and ``features``, an array of numbers.
    """
    def walk(batches):
        counts = np.zeros((len(trees), len(depths), 4), np.int64)
        for batch in batches:
            label = batch.column("label").to_numpy() == 1
            features = batch.column("features").flatten().to_numpy().reshape(len(label), -1)
            for i, tree in enumerate(trees.values()):
                at = np.zeros(len(label), np.int64)
                for depth in range(max(depths) + 1):
                    if depth in depths:
                        guess = tree.positive[at]
                        counts[i, depths.index(depth)] += [(guess & label).sum(), (guess & ~label).sum(),
                                                           (~guess & label).sum(), (~guess & ~label).sum()]
                    value = features[np.arange(len(at)), tree.feature[at]]
                    at = np.where(value <= tree.threshold[at], tree.left[at], tree.right[at])
        flat = counts.reshape(-1, 4).T
        yield pa.record_batch([pa.array(np.repeat(list(trees), len(depths))), pa.array(np.tile(depths, len(trees)).astype(np.int32)),
                               *(pa.array(x) for x in flat)], [name, "max_depth", "tp", "fp", "fn", "tn"])

    found = rows.select("label", "features").mapInArrow(walk, f"{name} string, max_depth int, tp long, fp long, fn long, tn long")
    return found.groupBy(name, "max_depth").agg(*(F.sum(c).alias(c) for c in ("tp", "fp", "fn", "tn")))
