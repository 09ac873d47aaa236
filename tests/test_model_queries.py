"""Queries whose output is not fixed, checked by purpose: round trips and held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerscore.operators import metrics as m
from ledgerscore.plans import profiling, training


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_model_roundtrip_is_exact(spark, data_dir):
    rows = training.model_roundtrip(spark, data_dir).collect()
    assert rows and all(r["same"] for r in rows)


def held_out_auc(scores):
    test = scores.where(F.col("split") == "test").withColumn("run_id", F.lit(1))
    return m.ranking_metrics(m.score_levels(m.usable_scores(test))).collect()[0]["auc"]


def test_boosted_trees_learn_the_cluster_label(spark, data_dir):
    # The label is a function of the features, so held-out ranking should be near perfect.
    assert held_out_auc(training.boosted_trees_depth(spark, data_dir, n_estimators=30, max_depth=3)) > 0.95
    assert held_out_auc(training.boosted_trees_leaves(spark, data_dir, n_estimators=30, num_leaves=8)) > 0.95


def test_predictions_are_probabilities_with_a_strict_half_threshold(spark, data_dir):
    rows = training.predict_probability(spark, data_dir).collect()
    assert all(0.0 <= r["risk_probability"] <= 1.0 for r in rows)
    assert all(r["prediction"] == (1 if r["risk_probability"] > 0.5 else 0) for r in rows)


def test_riskiest_cluster_is_least_engaged(spark, data_dir):
    profile = training.cluster_profile(spark, data_dir).orderBy("cluster").collect()
    risky = training.riskiest_cluster(spark, data_dir).collect()[0]
    assert risky["cluster"] == 0
    assert risky["mean_recency_days"] == max(r["mean_recency_days"] for r in profile)


def test_profile_report_agrees_with_the_profile_queries(spark, data_dir):
    report = profiling.profiling_report_job(spark, data_dir)
    got = {(r["section"], r["item"], r["metric"]): r["value"] for r in report.collect()}
    counts = profiling.dataset_counts(spark, data_dir).collect()[0]
    assert got[("dataset_counts", "", "n_rows")] == str(counts["n_rows"])
    assert got[("dataset_counts", "", "n_customers")] == str(counts["n_customers"])
    for r in profiling.top_customers(spark, data_dir).collect():
        assert got[("top_customers", str(r["rank"]), "customer_id")] == r["customer_id"]
    span = profiling.date_span(spark, data_dir).collect()[0]
    assert got[("date_span", "", "span_days")] == str(span["span_days"])


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_shared_pass_sections_equal_the_single_queries(spark, data_root, dataset):
    from ledgerscore.operators import profiling as pr
    from ledgerscore.sources.tables import read_payments

    data_dir = f"{data_root}/{dataset}"
    payments = read_payments(spark, data_dir)
    per_customer = pr.transactions_per_customer(payments)
    sections = pr.profile_sections(payments, per_customer, pr.value_counts(payments))
    singles = {"dataset_counts": profiling.dataset_counts, "missing_profile": profiling.missing_profile,
               "top_categories": profiling.top_categories, "top_customers": profiling.top_customers,
               "frequency_histogram": profiling.frequency_histogram, "describe_amount": profiling.describe_amount,
               "boxplot_stats": profiling.boxplot_stats, "date_span": profiling.date_span}
    for name, query in singles.items():
        a = sorted(tuple(r) for r in sections[name].collect())
        b = sorted(tuple(r) for r in query(spark, data_dir).collect())
        assert len(a) == len(b), name
        for ra, rb in zip(a, b):
            for va, vb in zip(ra, rb):
                assert va == pytest.approx(vb, rel=1e-12) if isinstance(va, float) else va == vb, (name, ra, rb)
