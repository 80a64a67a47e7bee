"""Gradient-boosted trees: fitted by Spark ML, scored on NumPy rows inside tasks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Trees:
    """Nodes of all trees in one table; a leaf has feature -1 and its value. ``roots``: where trees begin."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    prior: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """Of the label 1, for rows of features."""
        total = np.full(len(rows), self.prior)
        every = np.arange(len(rows))
        for root in self.roots:
            at = np.full(len(rows), root)
            while (inner := self.feature[at] >= 0).any():
                low = rows[every, np.maximum(self.feature[at], 0)] <= self.threshold[at]
                at = np.where(inner, np.where(low, self.left[at], self.right[at]), at)
            total += self.value[at]
        return total


def fit_trees(examples: DataFrame, rounds: int = 12, depth: int = 4) -> Trees:
    """Learn from ``features`` (array<double>) and ``label`` (0 or 1).

    With one label only, every row gets odds of 1000 to 1 for it; without rows, odds are even.
    """
    labels = {r["label"] for r in examples.select("label").distinct().collect()}
    nodes: list[list[float]] = []
    roots = []
    if len(labels) == 2:
        rows = examples.select(array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
        model = GBTClassifier(maxIter=rounds, maxDepth=depth, stepSize=0.3, seed=5).fit(rows)

        def add(node, weight: float) -> int:
            place = len(nodes)
            nodes.append([-1, 0.0, 0, 0, 2 * weight * node.prediction()])
            if node.subtreeDepth():
                split = node.split()
                nodes[place][:2] = [split.featureIndex(), split.threshold()]
                nodes[place][2] = add(node.leftChild(), weight)
                nodes[place][3] = add(node.rightChild(), weight)
            return place

        roots = [add(tree._java_obj.rootNode(), weight) for tree, weight in zip(model.trees, model.treeWeights, strict=True)]
    table = np.array(nodes or [[-1, 0.0, 0, 0, 0.0]])
    whole = table[:, [0, 2, 3]].astype(np.int64)
    prior = 0.0 if len(labels) != 1 else 6.9 * (1 if max(labels) else -1)
    return Trees(whole[:, 0], table[:, 1], whole[:, 1], whole[:, 2], table[:, 4], np.array(roots, np.int64), prior)
