"""Reasons for the scores of boosted trees: exact Shapley values of their features.

The score of a customer when only some features are known is the sum of all
leaves, each weighted by how much of the customer arrives there: a split on a
known feature sends all of it one way, a split on an unknown one divides it like
the training rows.  For one leaf that weight is a product with one factor per
feature, so the scores of all sets of known features follow from a table of
leaves, without walking the trees again.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import factorial

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Log odds for each unit of a boosted model's margin, whose labels are -1 and 1.
LOG_ODDS_PER_MARGIN = 2.0
CUSTOMERS_AT_ONCE = 256


@dataclass
class Leaves:
    """All leaves of a model: their log odds and, per feature, the range ``low < x <= high``
    that leads there and the share of training rows that the feature's splits send there."""
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    share: np.ndarray


def tree_leaves(nodes: Iterable, tree_weights: list[float], n_features: int) -> Leaves:
    """The leaves of trees given as rows ``(treeID, nodeData)`` of a saved model."""
    trees: dict[int, dict] = {}
    for row in nodes:
        trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
    value, low, high, share = [], [], [], []
    for tree, weight in enumerate(tree_weights):
        waiting = [(0, np.full(n_features, -np.inf), np.full(n_features, np.inf), np.ones(n_features))]
        while waiting:
            at, lo, hi, part = waiting.pop()
            node = trees[tree][at]
            if node["leftChild"] < 0:
                value.append(LOG_ODDS_PER_MARGIN * weight * node["prediction"])
                low.append(lo)
                high.append(hi)
                share.append(part)
                continue
            feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
            for child, limits, tighter in ((node["leftChild"], hi, min), (node["rightChild"], lo, max)):
                narrowed, divided = limits.copy(), part.copy()
                narrowed[feature] = tighter(limits[feature], threshold)
                # The first statistic of a node is the weight of its training rows.
                divided[feature] *= trees[tree][child]["impurityStats"][0] / node["impurityStats"][0]
                waiting.append((child, lo, narrowed, divided) if tighter is min else (child, narrowed, hi, divided))
    return Leaves(np.array(value), np.array(low), np.array(high), np.array(share))


def known_scores(leaves: Leaves, x: np.ndarray) -> np.ndarray:
    """Log odds of each row of ``x`` for every set of known features; bit f of a set stands for feature f."""
    arrives = (x[:, None, :] > leaves.low) & (x[:, None, :] <= leaves.high)
    n = x.shape[1]
    scores = np.empty((len(x), 1 << n))
    for known in range(1 << n):
        weight = np.broadcast_to(leaves.value, arrives.shape[:2])
        for f in range(n):
            weight = weight * (arrives[:, :, f] if known >> f & 1 else leaves.share[:, f])
        scores[:, known] = weight.sum(axis=1)
    return scores


def shapley_values(scores: np.ndarray) -> np.ndarray:
    """What each feature adds on average over all orders in which features become known."""
    n = scores.shape[1].bit_length() - 1
    values = np.zeros((len(scores), n))
    for f in range(n):
        for known in range(1 << n):
            if not known >> f & 1:
                before = known.bit_count()
                orders = factorial(before) * factorial(n - before - 1) / factorial(n)
                values[:, f] += orders * (scores[:, known | 1 << f] - scores[:, known])
    return values


def saved_leaves(spark: SparkSession, model_dir: str) -> Leaves:
    """The leaves of a saved pipeline that ends in boosted trees.  Their number depends on the model alone."""
    *_, boosted = PipelineModel.load(model_dir).stages
    nodes = spark.read.parquet(f"{model_dir}/stages/*_{boosted.uid}/data")
    return tree_leaves(nodes.collect(), list(boosted.treeWeights), boosted.numFeatures)


def tree_reasons(df: DataFrame, inputs: list[str], leaves: Leaves) -> DataFrame:
    """``inputs``, ``base_score``, ``raw_score`` and an array ``contributions`` for each distinct row of inputs.

    ``base_score`` is the log odds with no feature known; with the contributions
    it adds up to ``raw_score``.  Inputs must be finite.  The work doubles with
    each further input, so this suits models with few of them.
    """

    @F.pandas_udf("array<double>")
    def reasons(rows: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(rows), CUSTOMERS_AT_ONCE):
            scores = known_scores(leaves, np.stack(rows.iloc[at:at + CUSTOMERS_AT_ONCE].to_numpy()))
            found += np.column_stack([scores[:, 0], scores[:, -1], shapley_values(scores)]).tolist()
        return pd.Series(found)

    x: Column = F.array(*[F.col(c).cast("double") for c in inputs])
    explained = df.select(*inputs).distinct().withColumn("_reasons", reasons(x))
    return explained.select(*inputs, F.col("_reasons")[0].alias("base_score"), F.col("_reasons")[1].alias("raw_score"),
                            F.slice("_reasons", 3, len(inputs)).alias("contributions"))
