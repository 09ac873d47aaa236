"""Behaviour features on small hand-written transaction sets."""

from __future__ import annotations

import datetime as dt
import math
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerscore.functions.dates import whole_days_between
from ledgerscore.functions.timeparse import loose_event_time, strict_event_time
from ledgerscore.operators import features as feat
from ledgerscore.operators import labels as lab

D = dt.datetime

# Payments of March 2024: two regular customers, one with a single payment, one who stopped early.
PAYMENTS = [("north", 30.0, D(2024, 3, 3, 8)), ("north", 90.0, D(2024, 3, 9, 21)), ("east", 120.0, D(2024, 3, 20, 6)),
            ("south", 8.0, D(2024, 3, 5, 7)), ("south", 12.0, D(2024, 3, 12, 7)), ("south", 16.0, D(2024, 3, 20, 6)),
            ("west", 700.0, D(2024, 3, 2, 15))]
FACT_SCHEMA = "customer_id string, amount double, event_time timestamp_ntz"


@pytest.fixture(scope="module")
def payments(spark):
    return spark.createDataFrame(PAYMENTS, FACT_SCHEMA)


def by_customer(df):
    return {r["customer_id"]: r.asDict() for r in df.collect()}


def test_snapshot_rfms(payments):
    got = by_customer(feat.rfms_snapshot(payments))
    # Days to the 21st, one day after the last payment of all.
    assert {c: r["recency"] for c, r in got.items()} == {"north": 11, "east": 1, "south": 1, "west": 18}
    assert {c: r["frequency"] for c, r in got.items()} == {"north": 2, "east": 1, "south": 3, "west": 1}
    assert {c: r["monetary_value"] for c, r in got.items()} == {"north": 60, "east": 120, "south": 12, "west": 700}
    assert got["north"]["std_deviation"] == pytest.approx(math.sqrt(2) * 30)
    assert got["south"]["std_deviation"] == pytest.approx(4.0)
    assert got["west"]["std_deviation"] == 0.0


def test_fixed_date_rfms(payments):
    got = by_customer(feat.rfms_fixed_date(payments))
    assert {c: r["recency"] for c, r in got.items()} == {"north": 297, "east": 286, "south": 286, "west": 304}


def test_per_customer_rfms_is_one(payments):
    got = by_customer(feat.rfms_per_customer(payments))
    assert {r["recency"] for r in got.values()} == {1}


def test_calendar_features(payments):
    got = by_customer(feat.last_transaction_features(payments))
    assert {c: r["transaction_hour"] for c, r in got.items()} == {"north": 21, "east": 6, "south": 6, "west": 15}
    assert {r["transaction_month"] for r in got.values()} == {3}
    # Two Saturdays and a Wednesday, counted from Monday.
    assert {c: r["transaction_day_of_week"] for c, r in got.items()} == {"north": 5, "east": 2, "south": 2, "west": 5}


def test_rfms_score_and_label(payments):
    rfms = feat.rfms_snapshot(payments)
    rows = by_customer(rfms)
    scores = {r["customer_id"]: r["rfms_score"] for r in lab.rfms_zscores(rfms).collect()}
    sign = {"recency": -1, "frequency": 1, "monetary_value": 1, "std_deviation": 1}
    for customer, row in rows.items():
        columns = {c: [r[c] for r in rows.values()] for c in sign}
        expected = sum(s * (row[c] - statistics.mean(columns[c])) / statistics.stdev(columns[c]) for c, s in sign.items())
        assert scores[customer] == pytest.approx(expected)
    labels = {r["customer_id"]: r["default_proxy"] for r in lab.quantile_proxy_label(rfms).collect()}
    assert labels == {c: int(c == min(scores, key=scores.get)) for c in rows}


def test_customers_tied_at_the_threshold_are_all_flagged(spark):
    rows = [(f"c{i}", 5, 1 + (i >= 60), 0.1 * (i >= 60), 0.0 + (i >= 60) * 0.7) for i in range(100)]
    rfms = spark.createDataFrame(rows, "customer_id string, recency int, frequency int, monetary_value double, "
                                       "std_deviation double").withColumn("recency", F.col("recency") + (F.col("frequency") == 1).cast("int"))
    labels = lab.quantile_proxy_label(rfms.repartition(7)).collect()
    assert {r["customer_id"] for r in labels if r["default_proxy"]} == {f"c{i}" for i in range(60)}


def test_single_transaction_customers_get_no_bad_label(spark):
    rows = [("a", 1.0, D(2024, 1, 1)), ("b", 2.0, D(2024, 1, 2)), ("c", 3.0, D(2024, 1, 5))]
    labels = lab.quantile_proxy_label(feat.rfms_snapshot(spark.createDataFrame(rows, FACT_SCHEMA)))
    assert {r["default_proxy"] for r in labels.collect()} == {0}


def test_elapsed_days_round_down(spark):
    df = spark.createDataFrame([(D(2025, 1, 1, 23), D(2025, 1, 2, 1)), (D(2025, 1, 2, 1), D(2025, 1, 1, 23))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [0, -1]


def test_null_time_counts_differ_between_variants(spark):
    rows = [("a", 1.0, D(2024, 1, 1)), ("a", 3.0, None), (None, 9.0, D(2024, 3, 1))]
    df = spark.createDataFrame(rows, FACT_SCHEMA)
    fixed = by_customer(feat.rfms_fixed_date(df))
    snap = by_customer(feat.rfms_snapshot(df))
    assert fixed["a"]["frequency"] == 1 and snap["a"]["frequency"] == 2
    # The null customer's later time still moves the snapshot.
    assert snap["a"]["recency"] == 61 and set(snap) == {"a"}


def test_all_null_amounts(spark):
    df = spark.createDataFrame([("a", None, D(2024, 1, 1))], FACT_SCHEMA)
    assert by_customer(feat.rfms_fixed_date(df))["a"]["monetary_value"] is None
    assert by_customer(feat.rfms_snapshot(df))["a"]["monetary_value"] == 0.0


def test_time_parsing(spark):
    texts = ["2024-02-03T10:00:00", "2024-02-03T10:00:00Z", "2024-02-03 10:00:00", "2024-02-30T10:00:00",
             "2024-01-01T10:00:60", "2024-01-01T24:00:00", "N/A", "", None, "12024-01-01T00:00:00",
             "2024-1-01T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = df.select(strict_event_time("s").alias("a"), loose_event_time("s").alias("b")).collect()
    strict = [r["a"] for r in got]
    loose = [r["b"] for r in got]
    assert strict[:3] == [D(2024, 2, 3, 10), D(2024, 2, 3, 10), None]
    assert loose[:3] == [D(2024, 2, 3, 10)] * 3
    assert strict[3:] == [None] * 8 and loose[3:] == [None] * 8


def test_elapsed_days_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on this date does not exist in New York; wall-clock arithmetic must not care.
        df = spark.createDataFrame([(D(2024, 3, 9, 12), D(2024, 3, 11, 12)), (D(2024, 3, 10, 2, 30), D(2024, 3, 11, 2, 30))],
                                   "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in df.select(whole_days_between("a", "b")).collect()] == [2, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fixed_date_recency_ignores_session_time_zone(spark, payments):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = by_customer(feat.rfms_fixed_date(payments))
        snap = by_customer(feat.rfms_snapshot(payments))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {c: r["recency"] for c, r in got.items()} == {"north": 297, "east": 286, "south": 286, "west": 304}
    assert snap["north"]["recency"] == 11


def test_signed_amounts_can_be_accepted(spark):
    from ledgerscore.operators.validation import validate_payments

    # Made-up raw records: a credit (negative amount) and a debit.
    raw = spark.createDataFrame([("TX-1", "CU-1", -5.0, "2024-01-01T00:00:00Z"), ("TX-2", "CU-1", 5.0, "2024-01-01T00:00:00Z")],
                                "transaction_id string, customer_id string, amount double, transaction_start_time string")
    strict = {r["transaction_id"]: r["reject_reason"] for r in validate_payments(raw).collect()}
    loose = {r["transaction_id"]: r["valid"] for r in validate_payments(raw, require_positive_amount=False).collect()}
    assert strict == {"TX-1": "non-positive amount", "TX-2": None} and loose == {"TX-1": True, "TX-2": True}


def test_per_customer_model_features(payments):
    got = {r["customer_id"]: r["recency_days"]
           for r in feat.model_features_per_customer(feat.customer_activity(payments)).collect()}
    assert set(got.values()) == {1}


def test_histogram_bins_agree_with_their_edges(spark):
    from ledgerscore.operators.profiling import frequency_histogram

    # Counts 0..34: at n = 17 plain division lands one bin below the emitted edges.
    counts = spark.createDataFrame([(f"c{i}", i) for i in range(35)], "customer_id string, n_rows long")
    bins = frequency_histogram(counts).collect()
    for b in bins:
        inside = [n for n in range(35) if b["lo"] <= n < b["hi"] or (b["bin"] == 49 and n == 34)]
        assert b["n_customers"] == len(inside), (b, inside)
    assert sum(b["n_customers"] for b in bins) == 35


def test_times_must_be_exact_and_of_our_era(spark):
    texts = ["2024-02-29T10:00:00", "2024-02-29T10:00:00\n", "0000-01-01T00:00:00", "0001-01-01T00:00:00", "2023-02-29T10:00:00"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strict_event_time("t").isNotNull()).collect()
    assert [r[0] for r in got] == [True, False, False, True, False]
