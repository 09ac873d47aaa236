"""Explanations of boosted trees against trying every order of features on the trees themselves."""

from __future__ import annotations

import math
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import training as tr
from ledgerscore.operators.tree_reasons import saved_leaves, tree_reasons

INPUTS = ["a", "b", "c"]


def walked(nodes, at, row, known):
    """A tree's output when splits on unknown features give the mean of their branches."""
    node = nodes[at]
    if node["leftChild"] < 0:
        return node["prediction"]
    left, right, split = node["leftChild"], node["rightChild"], node["split"]
    if split["featureIndex"] in known:
        goes_left = row[split["featureIndex"]] <= split["leftCategoriesOrThreshold"][0]
        return walked(nodes, left if goes_left else right, row, known)
    rows = [nodes[i]["impurityStats"][0] for i in (left, right)]
    return sum(n * walked(nodes, i, row, known) for n, i in zip(rows, (left, right))) / sum(rows)


def test_contributions_match_every_order_of_features(spark, tmp_path):
    # Made-up customers whose label depends on two features together; some rows stand for several.
    data = spark.range(300).select(
        (F.col("id") % 5).cast("double").alias("a"), (F.col("id") % 7).cast("double").alias("b"),
        (F.col("id") % 3).cast("double").alias("c"), (F.col("id") % 4 + 1).alias(tr.ROWS))
    data = data.withColumn("label", (((F.col("a") > 2) & (F.col("b") < 4)) | (F.col("c") * F.col("b") > 8)).cast("int"))
    model = tr.fit_model(data, "boosted_trees_depth", {"n_estimators": 5, "max_depth": 3}, tr.FeatureSpec(INPUTS), "label")
    path = str(tmp_path / "model")
    model.write().save(path)

    trees: dict = {}
    for row in spark.read.parquet(f"{path}/stages/1_*/data").collect():
        trees.setdefault(row["treeID"], {})[row["nodeData"]["id"]] = row["nodeData"]
    weights = model.stages[-1].treeWeights
    score = lambda row, known: 2 * sum(w * walked(trees[i], 0, row, known) for i, w in enumerate(weights))

    probability = {tuple(r[c] for c in INPUTS): r[tr.PROBABILITY] for r in tr.predict(model, data).collect()}
    found = tree_reasons(data, INPUTS, saved_leaves(spark, path)).collect()
    assert len(found) == len(probability) == 105
    for r in found:
        row = tuple(r[c] for c in INPUTS)
        p = probability[row]
        assert r["raw_score"] == pytest.approx(math.log(p / (1 - p)))
        assert r["base_score"] + sum(r["contributions"]) == pytest.approx(r["raw_score"])
        orders = list(permutations(range(3)))
        for f in range(3):
            rises = [score(row, {*o[:o.index(f)], f}) - score(row, set(o[:o.index(f)])) for o in orders]
            assert r["contributions"][f] == pytest.approx(sum(rises) / len(orders), abs=1e-12)
