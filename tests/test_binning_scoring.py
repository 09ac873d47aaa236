"""Binning, weight of evidence and scorecard points on the documented small cases."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerscore.functions.scorecard import logit_expr, points_expr
from ledgerscore.operators import binning as bn
from ledgerscore.operators.coefficients import CoefficientError, coefficient_map
from ledgerscore.operators.quantiles import exact_quantiles

ONE = {"X": "x"}


def labelled(spark, xs, ys):
    return spark.createDataFrame([(f"c{i}", float(x), y) for i, (x, y) in enumerate(zip(xs, ys))],
                                 "customer_id string, x double, default_proxy int")


def test_share_floor_case(spark):
    df = labelled(spark, range(1, 9), [1, 1, 1, 0, 0, 1, 0, 0])
    edges = bn.quantile_edges(df, ONE)
    assert edges["X"] == pytest.approx([1, 2.75, 4.5, 6.25, 8])
    woe = bn.woe_table(bn.bin_label_counts(df, edges, features=ONE)).orderBy("bin").collect()
    assert [r["woe"] for r in woe] == pytest.approx([-10.819778, 0, 0, 10.819778], abs=1e-6)
    assert sum(r["iv"] for r in woe) == pytest.approx(10.819562, abs=1e-6)


def test_degenerate_inputs(spark):
    df = labelled(spark, [1, 1, 1, 1, 1, 2, 3, 4], [0, 1] * 4)
    edges = bn.quantile_edges(df, ONE)
    assert edges["X"] == pytest.approx([1, 2.25, 4])
    counts = bn.bin_label_counts(df, edges, features=ONE).orderBy("bin").collect()
    assert [r["total_count"] for r in counts] == [6, 2]
    two = labelled(spark, [0, 10], [0, 1])
    counts = bn.bin_label_counts(two, bn.quantile_edges(two, ONE), features=ONE).orderBy("bin").collect()
    assert [r["total_count"] for r in counts] == [1, 0, 0, 1]
    woe = bn.woe_table(bn.bin_label_counts(two, bn.quantile_edges(two, ONE), features=ONE)).orderBy("bin").collect()
    assert woe[1]["woe"] == 0 and woe[2]["woe"] == 0
    constant = labelled(spark, [3, 3, 3], [0, 1, 0])
    assert bn.quantile_edges(constant, ONE)["X"] == [3.0]
    single_class = labelled(spark, [1, 2, 3, 4], [0, 0, 0, 0])
    table = bn.woe_table(bn.bin_label_counts(single_class, bn.quantile_edges(single_class, ONE), features=ONE))
    assert table.count() == 0
    iv = bn.information_value(table, ["X"]).collect()[0]
    assert iv["iv"] == 0 and iv["n_bins"] == 0 and iv["strength"] == "Moderate"


def test_rounded_edges(spark):
    xs = [1.2, 2.4, 3.6, 4.8, 6.4]
    df = labelled(spark, xs, [0, 1, 0, 1, 0])
    edges = bn.quantile_edges(df, ONE)["X"]
    assert edges == pytest.approx([1.2, 2.4, 3.6, 4.8, 6.4])
    assert bn.rounded_edges(edges) == pytest.approx([0, 2, 4, 5, 6])
    exact = df.select(bn.bin_index(F.col("x"), edges).alias("b")).collect()
    assert [r["b"] for r in exact] == [0, 0, 1, 2, 3]
    lookup = spark.createDataFrame([("X", i, edges[i], edges[i + 1], 0, 0, float(i), 0.0) for i in range(4)],
                                   "feature string, bin int, lo double, hi double, total_count long, "
                                   "bad_count long, woe double, iv double")
    got = bn.woe_transform_rounded(df, lookup, ONE).orderBy("x_woe").collect()
    rounded_bins = sorted([r["x_bin"] for r in got], key=lambda b: (b is None, b))
    assert rounded_bins == [0, 1, 1, 2, None]


def test_equal_width_edges(spark):
    df = labelled(spark, [0, 10], [0, 1])
    e = bn.equal_width_edges(df, ONE)["X"]
    assert e[0] == pytest.approx(-0.01) and e[-1] == 10 and len(e) == 11
    zero = labelled(spark, [0, 0], [0, 1])
    e = bn.equal_width_edges(zero, ONE)["X"]
    assert e[0] == pytest.approx(-0.001) and e[-1] == pytest.approx(0.001)


def test_scorecard_points(spark):
    coefs = {"Recency_WoE": -1.157526, "Frequency_WoE": -1.274233, "Monetary_Value_WoE": -1.775140,
             "Std_Deviation_WoE": 1.416359, "Intercept": -0.133142}
    df = spark.createDataFrame([(1.5, 0.8, 0.2, -0.1), (0.0, 0.0, 0.0, 0.0)], "r double, f double, m double, s double")
    logit = logit_expr(coefs, {"Recency_WoE": F.col("r"), "Frequency_WoE": F.col("f"),
                               "Monetary_Value_WoE": F.col("m"), "Std_Deviation_WoE": F.col("s")})
    out = df.select(logit.alias("l"), points_expr(logit, coefs["Intercept"]).alias("p"),
                    points_expr(logit, coefs["Intercept"], anchor="intercept").alias("q")).collect()
    assert out[0]["l"] == pytest.approx(-3.3855, abs=1e-4) and out[0]["p"] == 702 and out[0]["q"] == 694
    assert out[1]["p"] == 608 and out[1]["q"] == 600


def test_points_round_half_to_even(spark):
    df = spark.createDataFrame([(600.5,), (601.5,)], "v double")
    # logit chosen so the unrounded points equal v exactly: intercept 0, factor * logit = 600 - v.
    factor = 20 / math.log(2)
    got = df.select(points_expr((F.lit(600.0) - F.col("v")) / F.lit(factor), 0.0).alias("p")).collect()
    assert [r["p"] for r in got] == [600, 602]


def test_coefficient_check(spark):
    good = spark.createDataFrame([("Intercept", 1.0), ("Recency_WoE", 2.0), ("Frequency_WoE", 3.0),
                                  ("Monetary_Value_WoE", 4.0), ("Std_Deviation_WoE", 5.0), ("Tenure_WoE", 6.0)],
                                 "feature string, coefficient double")
    assert coefficient_map(good)["Std_Deviation_WoE"] == 5.0
    with pytest.raises(CoefficientError):
        coefficient_map(good.where("feature != 'Intercept'"))
    with pytest.raises(CoefficientError):
        coefficient_map(good.unionByName(good.where("feature = 'Recency_WoE'")))
    with pytest.raises(CoefficientError):
        coefficient_map(good.withColumn("feature", F.lower("feature")))


def test_exact_quantiles_by_bracketing_equal_single_buffer(spark):
    import numpy as np
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(size=5000), np.full(2000, 0.25), rng.integers(0, 5, 1000)])
    df = spark.createDataFrame([(float(v),) for v in values], "v double").repartition(6)
    probs = [0.0, 0.2, 0.25, 0.5, 0.75, 1.0]
    n, got = exact_quantiles(df, ["v"], probs, accuracy=20)["v"]
    assert n == len(values)
    assert got == pytest.approx(list(np.quantile(values, probs)), abs=1e-12)


def test_quantiles_of_empty_and_odd_columns(spark):
    df = spark.createDataFrame([(None, float("nan"), 1.0), (None, 3.0, float("inf"))], "a double, b double, c double")
    got = exact_quantiles(df, ["a", "b", "c"], [0.5, 1.0])
    assert got == {"a": (0, [None, None]), "b": (1, [3.0, 3.0]), "c": (2, [float("inf")] * 2)}


def test_lookups_of_any_size_match_a_plain_search(spark):
    customers = [(f"c{i}", float(i) * 0.37 - 3.0) for i in range(60)] + [("none", None), ("nan", float("nan"))]
    bins = [("X", i, -3.0 + i * 0.005, -3.0 + (i + 1) * 0.005, float(i) / 7.0) for i in range(700)]
    lookup = spark.createDataFrame(bins, "feature string, bin int, lo double, hi double, woe double")
    for lowest in (False, True):
        got = bn.woe_transform(spark.createDataFrame(customers, "customer_id string, x double"), lookup, ONE,
                               include_lowest=lowest)
        for name, i, woe in got.collect():
            x = dict(customers)[name]
            fits = [(b[1], b[4]) for b in bins if x is not None and (b[2] < x <= b[3] or lowest and b[1] == 0 and x == b[2])]
            assert [(i, woe)] == (fits or [(None, None)])


def test_repeated_json_keys_keep_the_last_value(spark):
    from ledgerscore.operators import requests as rq

    # Made-up requests; some keys are repeated on purpose, on both levels.
    tx = '{"CustomerID":"a","CustomerID":"b","TransactionAmount":-1,"TransactionAmount":5,"TransactionStartTime":"2024-01-01T00:00:00"}'
    woe = '"Frequency_WoE":1,"Monetary_Value_WoE":2,"Std_Deviation_WoE":3'
    bodies = [f'{{"transactions":1,"transactions":[{tx}]}}', f'{{"transactions":[{tx}],"transactions":1}}', f'{{"transactions":[{tx}]', None,
              f'{{"transactions":[{tx}]}} x', '{"transactions":[],"x":NaN}']
    rows = rq.risk_request_validation(spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")).orderBy("request_id").collect()
    assert [(r["reason"], r["customer_id"]) for r in rows] == [
        (None, "b"), (None, "b"), ("bad json", None), ("null body", None), ("bad json", None), ("bad json", None)]
    bodies = [f'{{"Recency_WoE":"x","Recency_WoE":0.5,{woe}}}', f'{{"Recency_WoE":0.5,"Recency_WoE":null,{woe}}}', f'{{"other":1,"other":2,{woe}}}']
    rows = rq.parse_woe_requests(spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")).orderBy("request_id").collect()
    assert [(r["reason"], r["Recency_WoE"]) for r in rows] == [(None, 0.5), ("not a number", None), ("missing field", None)]
