"""Customer features from daily sums: later and replaced days against full recomputation."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import compare_with_sql
from ledgerscore.plans import features
from ledgerscore.sources.tables import read_payments


def test_added_and_replaced_days_equal_full_recomputation(spark, data_root, tmp_path):
    table, payments = str(tmp_path / "days"), read_payments(spark, f"{data_root}/sf0.001")
    # The first delivery ends within a day, the second one has all payments.
    for name, rows in [("early", payments.where(F.col("loaded_at") < F.lit("2024-09-15 13:00:00").cast("timestamp_ntz"))), ("late", payments)]:
        rows.write.parquet(str(tmp_path / name / "payments.parquet"))
        kept = {p: p.stat().st_mtime_ns for p in (tmp_path / "days").glob("day=*/*.parquet")}
        result = features.incremental_rfms_job(spark, str(tmp_path / name), table)
        compare_with_sql(result, features.RFMS_FIXED_DATE_SQL.replace("FROM payments", f"FROM read_parquet('{tmp_path}/{name}/payments.parquet/*.parquet')"), data_root)
    unchanged = [p for p, written in kept.items() if p.exists() and p.stat().st_mtime_ns == written]
    assert len(unchanged) == len(kept) - 1 > 100
