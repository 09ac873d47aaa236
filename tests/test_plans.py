"""Physical plans: no Python UDFs, columns pruned at the scan, filters pushed down."""

from __future__ import annotations

import pytest

from ledgerscore.plans import evaluation, features, profiling, requests, woe

QUERIES = [features.rfms_fixed_date, features.rfms_snapshot, features.validate_transactions, woe.raw_to_points_scoring,
           woe.woe_transform, evaluation.roc_curve, evaluation.cumulative_class_shares, evaluation.binned_auc,
           profiling.time_ordered_payments, profiling.value_counts, requests.risk_request_validation,
           requests.request_features, requests.scorecard_request_scoring]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, data_root, query):
    plan = physical_plan(query(spark, f"{data_root}/sf0.001"))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan


def test_feature_scan_reads_three_columns_and_pushes_the_null_filter(spark, data_root):
    plan = physical_plan(features.rfms_fixed_date(spark, f"{data_root}/sf0.001"))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<customer_id:string,amount:double,transaction_start_time:string>" in scan
    assert "PushedFilters: [IsNotNull(customer_id)]" in scan
    assert plan.count("Exchange hashpartitioning") == 1


def test_hot_customer_is_combined_before_the_shuffle(spark):
    import datetime as dt

    from ledgerscore.operators import features as feat

    # Made-up activity: one customer holds a third of all rows.
    rows = [("HOT", float(i % 97), dt.datetime(2024, 1, 1) + dt.timedelta(minutes=i)) for i in range(3000)]
    rows += [(f"C{i % 600}", float(i % 13), dt.datetime(2024, 2, 1) + dt.timedelta(hours=i)) for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id string, amount double, event_time timestamp_ntz").repartition(12)
    out = feat.rfms_fixed_date(df)
    plan = physical_plan(out)
    exchange = plan.index("Exchange hashpartitioning")
    assert "partial_max" in plan[exchange:] and "partial_stddev_samp" in plan[exchange:]
    hot = out.where("customer_id = 'HOT'").collect()[0]
    amounts = [float(i % 97) for i in range(3000)]
    mean = sum(amounts) / len(amounts)
    assert hot["frequency"] == 3000 and hot["monetary_value"] == pytest.approx(mean)
    assert out.count() == 601


@pytest.mark.parametrize("query", [profiling.time_ordered_payments, evaluation.cumulative_class_shares,
                                   evaluation.roc_curve],
                         ids=["time_ordered_payments", "cumulative_class_shares", "roc_curve"])
def test_global_order_never_uses_a_single_partition(spark, data_root, query):
    df = query(spark, f"{data_root}/sf0.001")
    df.write.format("noop").mode("overwrite").save()
    assert "SinglePartition" not in physical_plan(df)


def test_validation_reads_the_payments_once(spark, data_root, tmp_path):
    """Both outputs hold all payments, and their scan is the only one of the log."""
    from ledgerscore.operators.validation import tagged_payments
    from ledgerscore.sources.tables import read_payments

    data_dir, out = f"{data_root}/sf0.001", str(tmp_path / "validated")
    rows = features.validate_transactions(spark, data_dir, out)
    assert "payments.parquet" not in "".join(rows.inputFiles())
    counts = {folder: spark.read.parquet(f"{out}/valid={folder}").count() for folder in ("true", "false")}
    assert counts["true"] + counts["false"] == read_payments(spark, data_dir).count() and min(counts.values()) > 0
    plan = tagged_payments(read_payments(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
