"""Evaluation metrics on the classic four-row cases and against brute force."""

from __future__ import annotations

import itertools
import random

import pytest

from ledgerscore.operators import metrics as m

SCHEMA = "run_id long, customer_id string, split string, label int, score double, prediction int"
LABELS = [0, 0, 1, 1]
CASES = {
    # scores, predictions, auc, gini, ks_roc, ks_cumulative, accuracy, precision, recall, f1
    "perfect": ([0.1, 0.2, 0.9, 0.9], [0, 0, 1, 1], 1, 1, 1, 1, 1, 1, 1, 1),
    "chance": ([0.4, 0.6, 0.4, 0.6], [0, 1, 0, 1], 0.5, 0, 0, 0.5, 0.5, 0.5, 0.5, 0.5),
    "constant": ([0.5, 0.5, 0.5, 0.5], [0, 0, 0, 0], 0.5, 0, 0, 1, 0.5, 0, 0, 0),
    "inverted": ([0.9, 0.8, 0.2, 0.1], [1, 1, 0, 0], 0, -1, 0, 1, 0, 0, 0, 0),
}


def frame(spark, scores, preds, labels=LABELS, run_id=1):
    rows = [(run_id, f"c{i}", "test", y, s, p) for i, (y, s, p) in enumerate(zip(labels, scores, preds))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.mark.parametrize("name", list(CASES))
def test_report_cases(spark, name):
    scores, preds, *expected = CASES[name]
    row = m.evaluation_report(frame(spark, scores, preds)).collect()[0]
    got = [row[c] for c in ("auc", "gini", "ks_roc", "ks_cumulative", "accuracy", "precision", "recall", "f1")]
    assert got == pytest.approx(expected, abs=1e-12)


def test_single_class_gives_null(spark):
    row = m.evaluation_report(frame(spark, [0.1, 0.2, 0.3, 0.4], [0, 0, 0, 0], labels=[0, 0, 0, 0])).collect()[0]
    assert row["auc"] is None and row["ks_roc"] is None and row["ks_cumulative"] is None


def brute_auc(labels, scores):
    pos = [s for y, s in zip(labels, scores) if y == 1]
    neg = [s for y, s in zip(labels, scores) if y == 0]
    total = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return total / (len(pos) * len(neg))


def test_auc_matches_brute_force_and_survives_repartitioning(spark):
    rng = random.Random(7)
    rows = []
    truth = {}
    for run in (1, 2, 3):
        labels = [rng.randint(0, 1) for _ in range(300)]
        scores = [round(rng.random(), 2) for _ in range(300)]  # rounding makes many ties
        truth[run] = brute_auc(labels, scores)
        rows += [(run, f"c{i}", "test", y, s, int(s > 0.5)) for i, (y, s) in enumerate(zip(labels, scores))]
    df = spark.createDataFrame(rows, SCHEMA)
    for parts in (1, 7):
        usable = m.usable_scores(df.repartition(parts))
        got = {r["run_id"]: r["auc"] for r in m.ranking_metrics(m.score_levels(usable)).collect()}
        assert got == pytest.approx(truth, abs=1e-12)
        binned = {r["run_id"]: r["auc"] for r in m.binned_auc(usable).collect()}
        assert binned == pytest.approx(truth, abs=0.01)


def test_copies_count_once(spark):
    df = frame(spark, [0.1, 0.2, 0.9, 0.9], [0, 0, 1, 1])
    twice = df.unionByName(df.limit(2))
    assert m.evaluation_report(twice).collect()[0]["n_rows"] == 4


def test_two_level_search_counts_edges_below(spark):
    from pyspark.sql import functions as F

    rng = random.Random(1)
    for size in [0, 1, 5, 31, 32, 33, 64, 100, 999]:
        edges = sorted(set(round(rng.random(), 3) for _ in range(size)))
        scores = [rng.random() for _ in range(20)] + edges
        df = spark.createDataFrame([(s, edges) for s in scores], "s double, e array<double>")
        got = [r[0] for r in df.select(m.count_below(F.col("e"), m.block_heads(F.col("e")), F.col("s"))).collect()]
        assert got == [sum(1 for e in edges if e < s) for s in scores]
