"""Streaming jobs fed in several micro-batches, stopped and restarted from their checkpoints."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_rows_match
from ledgerscore.operators import features as feat
from ledgerscore.operators import requests as rq
from ledgerscore.operators.scoring import score_woe_requests
from ledgerscore.operators.validation import payment_facts, validate_payments
from ledgerscore.sources.tables import PAYMENTS_SCHEMA, REQUESTS_SCHEMA
from ledgerscore.streaming import jobs

COEFS = {"Intercept": -0.2, "Recency_WoE": -0.9, "Frequency_WoE": -1.1, "Monetary_Value_WoE": -1.5,
         "Std_Deviation_WoE": 1.1}


def payment(i, customer, amount, when, loaded):
    """A made-up payment record for the test."""
    return (f"TX-{i:012d}", "BA-1", "AC-1", "SU-1", customer, "UGX", 256, "PR-1", "PD-1", "airtime", "CH-web",
            amount, abs(amount) if amount is not None else None, when, 0, 0, loaded)


def batches():
    t0 = dt.datetime(2025, 1, 1)
    first = [payment(1, "CU-1", 100.0, "2024-03-01T10:00:00Z", t0), payment(2, "CU-2", 50.0, "2024-03-02T10:00:00", t0),
             payment(3, None, 9.0, "2024-03-02T11:00:00Z", t0)]
    second = [payment(4, "CU-1", -20.0, "2024-05-01 10:00:00", t0), payment(4, "CU-1", -20.0, "2024-05-01 10:00:00", t0),
              payment(5, "CU-3", float("nan"), "N/A", t0)]
    # A late row: its event time is months before the rows already seen.
    third = [payment(6, "CU-2", 75.0, "2024-01-15T08:00:00Z", t0), payment(7, "CU-1", 0.0, "2024-06-01T00:00:00Z", t0)]
    return [first, second, third]


def land(spark, folder, rows, n):
    spark.createDataFrame(rows, PAYMENTS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{n}")


def test_rfms_state_survives_restart(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    parts = batches()
    land(spark, landing, parts[0], 0)
    land(spark, landing, parts[1], 1)
    jobs.run(jobs.rfms_state_job(spark, f"{landing}/part*", f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1))
    land(spark, landing, parts[2], 2)
    jobs.run(jobs.rfms_state_job(spark, f"{landing}/part*", f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1))
    # A restart with nothing new must not change anything.
    jobs.run(jobs.rfms_state_job(spark, f"{landing}/part*", f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1))
    got = jobs.rfms_state(spark, f"{work}/state")
    everything = spark.createDataFrame([r for p in parts for r in p], PAYMENTS_SCHEMA)
    want = feat.customer_activity(payment_facts(everything))
    assert_rows_match([tuple(r) for r in got.collect()], got.columns,
                      [tuple(r) for r in want.select(*got.columns).collect()], got.columns)
    assert got.count() == 3


def test_payments_ingest_equals_batch_validation(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    parts = batches()
    for n, p in enumerate(parts):
        land(spark, landing, p, n)
    jobs.run(jobs.payments_ingest_job(spark, f"{landing}/part*", f"{work}/clean", f"{work}/quarantine",
                                      f"{work}/ckpt", max_files_per_trigger=1))
    got = jobs.ingested(spark, f"{work}/clean", f"{work}/quarantine")
    want = validate_payments(spark.createDataFrame([r for p in parts for r in p], PAYMENTS_SCHEMA))
    assert_rows_match([tuple(r) for r in got.collect()], got.columns,
                      [tuple(r) for r in want.collect()], want.columns)
    assert spark.read.parquet(f"{work}/clean").schema["event_time"].dataType.typeName() == "timestamp_ntz"


def test_scorecard_requests_once_across_batches(spark, tmp_path):
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    t = dt.datetime(2025, 1, 2)
    body = '{"Recency_WoE":0.5,"Frequency_WoE":-0.2,"Monetary_Value_WoE":0.1,"Std_Deviation_WoE":" 0.3 "}'
    first = [(1, t, body), (2, t, '{"Recency_WoE":0.5}'), (3, t, None)]
    second = [(1, t, body), (4, t, '{"Recency_WoE":1,"Frequency_WoE":true,"Monetary_Value_WoE":0,"Std_Deviation_WoE":0}')]
    for n, rows in enumerate([first, second]):
        spark.createDataFrame(rows, REQUESTS_SCHEMA).coalesce(1).write.parquet(f"{landing}/part{n}")
    jobs.run(jobs.scorecard_scoring_job(spark, f"{landing}/part*", COEFS, f"{work}/scored", f"{work}/ckpt",
                                        max_files_per_trigger=1))
    got = {r["request_id"]: r for r in jobs.scored_requests(spark, f"{work}/scored").collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert got[1]["valid"] and got[2]["reason"] == "missing field" and got[3]["reason"] == "null body"
    assert got[4]["reason"] == "not a number"
    batch = score_woe_requests(rq.parse_woe_requests(spark.createDataFrame(first + second, REQUESTS_SCHEMA)), COEFS)
    want = {r["request_id"]: r for r in batch.collect()}
    assert {k: tuple(v) for k, v in got.items()} == {k: tuple(v) for k, v in want.items()}


def test_points_stream_with_a_large_lookup(spark, tmp_path):
    from ledgerscore.operators.scoring import score_customers

    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    parts = batches()
    for n, p in enumerate(parts):
        land(spark, landing, p, n)
    features = {"Recency": (-400.0, 0.5), "Frequency": (0.0, 0.1), "Monetary_Value": (-100.0, 1.0),
                "Std_Deviation": (-1.0, 1.0)}
    size = 65
    rows = [(name, i, lo + i * step, lo + (i + 1) * step, 1, 0, (i % 9) / 10.0, 0.0)
            for name, (lo, step) in features.items() for i in range(size)]
    lookup = spark.createDataFrame(rows, "feature string, bin int, lo double, hi double, total_count long, "
                                         "bad_count long, woe double, iv double")
    jobs.run(jobs.scorecard_points_job(spark, f"{landing}/part*", lookup, COEFS, f"{work}/points", f"{work}/ckpt",
                                       max_files_per_trigger=1))
    got = {r["customer_id"]: (r["logit"], r["points"])
           for r in jobs.KeyedChangelog(f"{work}/points", "customer_id").current(spark).collect()}
    everything = spark.createDataFrame([r for p in parts for r in p], PAYMENTS_SCHEMA)
    want = {r["customer_id"]: (r["logit"], r["points"])
            for r in score_customers(feat.rfms_fixed_date(payment_facts(everything)), lookup, COEFS).collect()}
    assert got == want and len(got) == 3


def test_snapshots_and_later_batches_give_the_latest_rows(spark, tmp_path):
    from ledgerscore.streaming.sinks import KeyedChangelog

    table, want = KeyedChangelog(str(tmp_path / "table"), "k", compact_every=2), {}
    for batch in range(7):
        rows = [(k, batch * 10 + k) for k in range(5) if (k + batch) % 3 == 0]
        want |= dict(rows)
        for _ in range(2):  # a replay changes nothing
            table.upsert(spark.createDataFrame(rows, "k long, v long"), batch)
        table = KeyedChangelog(table.path, "k", compact_every=2)  # as after a restart
        assert {r["k"]: r["v"] for r in table.current(spark).collect()} == want
    assert sorted(p.name for p in (tmp_path / "table" / "snapshots").iterdir()) == ["1", "3", "5"]
