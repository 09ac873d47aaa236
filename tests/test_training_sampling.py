"""Sampling, ordering and model training properties."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from ledgerscore.operators.requests import parse_woe_requests
from ledgerscore.operators.training import penalized_logistic
from pyspark.sql import functions as F

from ledgerscore.operators import sampling as sm
from ledgerscore.operators import training as tr
from ledgerscore.operators.ordering import ordered_scan


def newton_logistic(X, y, w, C):
    """Exact solution of 0.5 * ||beta||^2 + C * sum(w * logloss) with the intercept last."""
    A = np.hstack([X, np.ones((len(X), 1))])
    beta = np.zeros(A.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-A @ beta))
        grad = beta + C * A.T @ (w * (p - y))
        hess = np.eye(len(beta)) + C * (A.T * (w * p * (1 - p))) @ A
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-14:
            break
    return beta


def test_penalized_logistic_matches_newton(spark):
    rng = np.random.default_rng(11)
    X = rng.normal(size=(300, 4))
    y = (X @ [1.0, -2.0, 0.5, 0.0] + 0.3 + rng.normal(size=300) > 0).astype(float)
    rows = [tuple(map(float, r)) + (int(t),) for r, t in zip(X, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y int")
    weighted = tr.with_balanced_weight(df, "y")
    n1 = y.sum()
    w = np.where(y == 1, 300 / (2 * n1), 300 / (2 * (300 - n1)))
    for C in (0.1, 1.0):
        fit = tr.penalized_logistic(weighted, ["a", "b", "c", "d"], "y", "_weight", C=C)
        want = newton_logistic(X, y, w, C)
        assert fit.coefficients + [fit.intercept] == pytest.approx(list(want), abs=1e-5)


def test_stratified_split_and_folds(spark):
    rows = [(f"c{i:04d}", 1 if i % 7 == 0 else 0) for i in range(1003)]
    df = spark.createDataFrame(rows, "customer_id string, default_proxy int")
    a = {r["customer_id"]: r["split"] for r in sm.stratified_split(df).collect()}
    b = {r["customer_id"]: r["split"] for r in sm.stratified_split(df.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    test = [c for c, s in a.items() if s == "test"]
    assert len(test) == math.ceil(0.2 * 1003)
    n1 = sum(1 for c, y in rows if y == 1)
    t1 = sum(1 for c, y in rows if y == 1 and a[c] == "test")
    assert abs(t1 - 0.2 * n1) <= 1
    folds = sm.stratified_folds(df, 5).groupBy("default_proxy", "fold").count().collect()
    for label in (0, 1):
        sizes = [r["count"] for r in folds if r["default_proxy"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_balanced_weights_sum(spark):
    df = spark.createDataFrame([(f"c{i}", int(i < 3)) for i in range(10)], "customer_id string, default_proxy int")
    got = sm.balanced_weights(df).groupBy("default_proxy").agg(F.sum("weight").alias("s")).collect()
    assert all(r["s"] == pytest.approx(5.0) for r in got)


def test_ordered_scan_matches_sort(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["a", "b", "c"]), rng.randint(0, 20), f"k{i:05d}", rng.randint(0, 1)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, s int, k string, v int").repartition(9)
    out = ordered_scan(df, [F.col("s").desc(), F.col("k").asc()], group_cols=["g"], sum_cols=["v"],
                       with_totals=True).collect()
    for g in "abc":
        mine = sorted((r for r in out if r["g"] == g), key=lambda r: r["position"])
        want = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        assert [r["k"] for r in mine] == [r[2] for r in want]
        assert [r["position"] for r in mine] == list(range(1, len(want) + 1))
        running = 0
        for r, w in zip(mine, want):
            running += w[3]
            assert r["cum_v"] == running and r["total_v"] == sum(x[3] for x in want)


def test_grid_search_prefers_the_informative_model(spark):
    rng = np.random.default_rng(2)
    X = rng.normal(size=(240, 2))
    y = ((X[:, 0] ** 2 + X[:, 1] ** 2) > 1.2).astype(int)  # a ring: trees beat a linear model
    df = spark.createDataFrame([(f"c{i}", float(a), float(b), int(t)) for i, ((a, b), t) in enumerate(zip(X, y))],
                               "customer_id string, a double, b double, y int")
    folds = sm.stratified_folds(df, 3, label_col="y")
    spec = tr.FeatureSpec(columns=["a", "b"])
    trees = tr.grid_search(folds, "boosted_trees_depth", {"n_estimators": [20], "max_depth": [3]}, spec, "y", "fold")
    linear = tr.grid_search(folds, "logistic", {"C": [1.0]}, spec, "y", "fold")
    assert trees.best_cv_auc > linear.best_cv_auc + 0.2


@pytest.mark.parametrize("dataset", ["sf0.01"])
def test_logistic_scorecard_query_solves_its_objective(spark, data_root, dataset):
    from ledgerscore.plans import scorecard_flow, training

    data_dir = f"{data_root}/{dataset}"
    rows = [r for r in scorecard_flow.woe_encoding_job(spark, data_dir).collect()
            if None not in (r["recency_woe"], r["frequency_woe"], r["monetary_value_woe"], r["std_deviation_woe"])]
    X = np.array([[r["recency_woe"], r["frequency_woe"], r["monetary_value_woe"], r["std_deviation_woe"]] for r in rows])
    y = np.array([r["default_proxy"] for r in rows], dtype=float)
    n, n1 = len(y), y.sum()
    w = np.where(y == 1, n / (2 * n1), n / (2 * (n - n1)))
    want = newton_logistic(X, y, w, 1.0)
    got = {r["feature"]: r["coefficient"] for r in training.logistic_scorecard(spark, data_dir).collect()}
    order = ["Recency_WoE", "Frequency_WoE", "Monetary_Value_WoE", "Std_Deviation_WoE", "Intercept"]
    assert [got[k] for k in order] == pytest.approx(list(want), abs=1e-4)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_split_and_fold_queries_keep_their_promises(spark, data_root, dataset):
    from ledgerscore.plans import modelling

    data_dir = f"{data_root}/{dataset}"
    split = {r["customer_id"]: (r["default_proxy"], r["split"]) for r in modelling.stratified_split(spark, data_dir).collect()}
    again = {r["customer_id"]: (r["default_proxy"], r["split"]) for r in modelling.stratified_split(spark, data_dir).collect()}
    assert split == again
    n = len(split)
    assert sum(1 for _, s in split.values() if s == "test") == math.ceil(0.2 * n)
    for label in (0, 1):
        members = [s for y, s in split.values() if y == label]
        assert abs(sum(1 for s in members if s == "test") - 0.2 * len(members)) <= 1
    for k in (5, 3):
        folds = modelling.stratified_folds(spark, data_dir, k=k).collect()
        assert {r["customer_id"] for r in folds} == {c for c, (_, s) in split.items() if s == "train"}
        for label in (0, 1):
            sizes = [sum(1 for r in folds if r["default_proxy"] == label and r["fold"] == f) for f in range(k)]
            assert max(sizes) - min(sizes) <= 1


def test_design_state_equals_separate_passes(spark, data_root):
    from ledgerscore.operators import preprocessing as pp
    from ledgerscore.plans.modelling import selection_features

    feats = selection_features(spark, f"{data_root}/odd")
    stats, cats = pp.design_state(feats)
    for column, values in cats.items():
        assert values == sorted(r[0] for r in feats.where(f"{column} IS NOT NULL").select(column).distinct().collect())
    separate = pp.scaling_stats(feats)
    for c in pp.NUMERIC_FEATURES:
        assert stats[c] == pytest.approx(separate[c], rel=1e-12)


def test_logistic_fit_on_few_distinct_rows(spark):
    df = spark.createDataFrame([(1.0, 1)] * 6 + [(-1.0, 0)] * 2, "x double, y int")
    fit = penalized_logistic(df, ["x"], "y")
    assert fit.coefficients[0] == pytest.approx(1.4016, abs=1e-3)
    assert fit.intercept == pytest.approx(0.3590, abs=1e-3)


def jobs_of(spark, name, action):
    """What an action returns, and how many Spark jobs it took in this thread."""
    context = spark.sparkContext
    context.setJobGroup(name, name)
    try:
        return action(), len(context.statusTracker().getJobIdsForGroup(name))
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_logistic_fit_of_nearly_separable_classes_takes_few_passes(spark):
    rng = np.random.default_rng(3)
    X = rng.normal(size=(2000, 6)) * [1, 1, 1, 1, 30, 0.01]
    y = (X @ [3.0, -2.0, 1.0, 0.0, 0.5, 0.0] > 4).astype(float)
    names = [f"x{i}" for i in range(6)]
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(X, y)], ", ".join(f"{c} double" for c in names) + ", y int")
    fit, jobs = jobs_of(spark, "few-passes", lambda: penalized_logistic(df, names, "y", C=10.0))
    assert fit.coefficients + [fit.intercept] == pytest.approx(list(newton_logistic(X, y, np.ones(2000), 10.0)), abs=1e-6)
    assert jobs < 30


def test_requests_must_be_one_whole_json_value(spark):
    good = '{"Recency_WoE": 1, "Frequency_WoE": 1, "Monetary_Value_WoE": 1, "Std_Deviation_WoE": 1}'
    bodies = [good, good + " trailing", good + good, good + "," + good, good[:-1]]
    rows = spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")
    got = {r["request_id"]: r["valid"] for r in parse_woe_requests(rows).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_equal_rows_count_as_often_as_they_occur(spark):
    from ledgerscore.operators import training as tr

    rows = [(float(i % 3), float(i % 5), int(i % 7 < 2 + i % 3)) for i in range(210)]
    single = spark.createDataFrame(rows, "a double, b double, y int")
    joined = tr.joined_rows(single, ["a", "b", "y"])
    assert joined.count() < 40
    spec = tr.FeatureSpec(columns=["a", "b"])
    for family, params, weighted in [("logistic", {"C": 1.0}, True),
                                     ("boosted_trees_depth", {"n_estimators": 3, "max_depth": 2}, False)]:
        scores = []
        for train in (single, joined):
            scored = tr.predict(tr.fit_model(train, family, params, spec, "y", weighted), joined)
            scores.append({(r["a"], r["b"]): r[tr.PROBABILITY] for r in scored.collect()})
            auc = tr.exact_auc(scored, "y")
        assert scores[0] == pytest.approx(scores[1], abs=1e-5)
        assert auc == pytest.approx(tr.exact_auc(tr.predict(tr.fit_model(joined, family, params, spec, "y", weighted),
                                                            single), "y"), abs=1e-9)


def test_first_trees_are_the_model_with_fewer_estimators(spark):
    from ledgerscore.operators import training as tr

    rows = spark.createDataFrame([(float(i % 7), float(i % 11), int(i % 13 < i % 7)) for i in range(300)],
                                 "a double, b double, y int")
    few, many = (tr.fit_model(rows, "boosted_trees_depth", {"n_estimators": n, "max_depth": 2},
                              tr.FeatureSpec(columns=["a", "b"]), "y") for n in (3, 6))
    want, got, longer = (sorted(tuple(r) for r in tr.predict(m, rows).select("a", "b", tr.PROBABILITY).distinct().collect())
                         for m in (few, tr.first_trees(many, 3), many))
    assert got == want and got != longer
