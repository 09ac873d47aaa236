"""Points that follow the calendar: several micro-batches, restarts, rows out of order and silent customers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import compare_with_sql
from ledgerscore.operators.coefficients import CoefficientError, coefficient_map
from ledgerscore.plans import streams
from ledgerscore.sources.tables import PAYMENTS_SCHEMA, read_table
from ledgerscore.streaming.aging import AgingScores, score_aging
from ledgerscore.streaming.jobs import run


def table_at(spark, work, data_dir):
    return AgingScores(work, read_table(spark, data_dir, "bin_lookup"), coefficient_map(read_table(spark, data_dir, "coefficients")))


@pytest.mark.parametrize("by_load_time", [True, False])
def test_batches_in_any_order_give_the_same_points(spark, tmp_path, data_root, by_load_time):
    data_dir, landing, work = f"{data_root}/sf0.001", tmp_path / "landing", str(tmp_path / "work")
    payments = read_table(spark, data_dir, "payments")
    parts = payments.repartitionByRange(4, "loaded_at") if by_load_time else payments.repartition(4, F.rand(3))
    parts.write.parquet(str(tmp_path / "parts"))
    landing.mkdir()
    for number, part in enumerate(sorted((tmp_path / "parts").glob("*.parquet"))):
        part.rename(landing / f"{number}.parquet")
        if number % 2:  # two files at a time, each its own batch, then a stop
            run(score_aging(spark, f"{landing}/*.parquet", table_at(spark, work, data_dir), f"{work}/checkpoint", max_files_per_trigger=1))
    run(score_aging(spark, f"{landing}/*.parquet", table_at(spark, work, data_dir), f"{work}/checkpoint"))
    compare_with_sql(table_at(spark, work, data_dir).current(spark), streams.SCORE_AGING_SQL, data_dir)


def test_ageing_changes_points_without_payments_and_replays_change_nothing(spark, tmp_path):
    # Made-up payments and bins: points depend on recency alone, which passes its edge after 30 days.
    def payment(customer, loaded):
        return spark.createDataFrame([("TX", *[None] * 3, customer, *[None] * 6, 5.0, 5.0, "2024-03-01T10:00:00Z", 0, 0, loaded)], PAYMENTS_SCHEMA)

    bins = [(f, i, lo, hi, 1, 0, woe, 0.0) for f, edges in [("Recency", [(-1e9, 30.0, 0.0), (30.0, 1e9, 1.0)]), ("Frequency", [(0.0, 1e9, 0.0)]),
            ("Monetary_Value", [(0.0, 1e9, 0.0)]), ("Std_Deviation", [(-1.0, 1e9, 0.0)])] for i, (lo, hi, woe) in enumerate(edges)]
    lookup = spark.createDataFrame(bins, "feature string, bin int, lo double, hi double, total_count long, bad_count long, woe double, iv double")
    table = AgingScores(str(tmp_path), lookup, {"Intercept": 0.0, "Recency_WoE": 1.0, "Frequency_WoE": 1.0, "Monetary_Value_WoE": 1.0, "Std_Deviation_WoE": 1.0})
    batches = [("silent", dt.datetime(2024, 3, 1, 12)), ("other", dt.datetime(2024, 3, 20)), ("other", dt.datetime(2024, 6, 1, 1))]
    for number, (customer, loaded) in enumerate(batches):
        for _ in range(2):  # a replay after a failure
            table.take(payment(customer, loaded), number)
    emitted = {(r["batch_id"], r["customer_id"]): r for r in table.scores.changes.read(spark).collect()}
    assert set(emitted) == {(0, "silent"), (1, "other"), (2, "other"), (2, "silent")}
    assert emitted[0, "silent"]["points"] == 600 and emitted[0, "silent"]["stale_on"] == dt.date(2024, 4, 2)
    rows = {r["customer_id"]: tuple(r)[1:] for r in table.current(spark).collect()}
    assert rows["silent"] == (dt.date(2024, 6, 2), 571, dt.date(2024, 4, 2)) == rows["other"]


def test_a_missing_coefficient_stops_the_job_at_its_start(spark, tmp_path, data_root):
    read_table(spark, f"{data_root}/sf0.001", "coefficients").where("feature <> 'Intercept'").write.parquet(str(tmp_path / "coefficients.parquet"))
    with pytest.raises(CoefficientError):
        streams.stream_score_aging_job(spark, str(tmp_path))
