"""Property tests over random inputs (few examples each: every example runs Spark jobs)."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerscore.operators import binning as bn
from ledgerscore.operators import metrics as m
from ledgerscore.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
values = st.lists(st.one_of(st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False)),
                  min_size=1, max_size=300)


@SETTINGS
@given(xs=values, accuracy=st.sampled_from([3, 50, 10000]))
def test_exact_quantiles_match_numpy(spark, xs, accuracy):
    df = spark.createDataFrame([(x,) for x in xs], "x double").repartition(3)
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 1.0]
    n, got = exact_quantiles(df, ["x"], probs, accuracy=accuracy)["x"]
    assert n == len(xs)
    assert got == pytest.approx(list(np.quantile(np.array(xs), probs)), rel=1e-12, abs=1e-9)


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(0, 20).map(float), st.integers(0, 1)), min_size=2, max_size=200))
def test_bins_cover_all_values_and_iv_is_not_negative(spark, data):
    df = spark.createDataFrame([(f"c{i}", x, y) for i, (x, y) in enumerate(data)],
                               "customer_id string, x double, default_proxy int")
    edges = bn.quantile_edges(df, {"X": "x"})
    counts = bn.bin_label_counts(df, edges, features={"X": "x"}).collect()
    if len(edges["X"]) >= 2:
        assert sum(r["total_count"] for r in counts) == len(data)
    woe = bn.woe_table(bn.bin_label_counts(df, edges, features={"X": "x"})).collect()
    assert sum(r["iv"] for r in woe) >= -1e-12
    assert all(r["iv"] >= -1e-12 for r in woe)


@SETTINGS
@given(data=st.lists(st.tuples(st.integers(0, 1), st.integers(0, 30)), min_size=2, max_size=200))
def test_auc_survives_increasing_transforms(spark, data):
    rows = [(1, f"c{i}", "test", y, s / 30.0, 0) for i, (y, s) in enumerate(data)]
    rows += [(2, f"c{i}", "test", y, (s / 30.0) ** 3 + 7.0, 0) for i, (y, s) in enumerate(data)]
    df = spark.createDataFrame(rows, "run_id long, customer_id string, split string, label int, score double, "
                                     "prediction int")
    got = {r["run_id"]: r["auc"] for r in m.ranking_metrics(m.score_levels(m.usable_scores(df))).collect()}
    assert got[1] == got[2]
