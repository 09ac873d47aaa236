"""Explicit schemas and readers for the workload's tables.

Every table is read with a declared schema, so a drifted file fails at the
scan instead of silently changing types downstream.  Readers take the folder
that holds ``<name>.parquet`` files; nothing here names a fixed location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("batch_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("country_code", T.IntegerType()),
    T.StructField("provider_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("channel_id", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("transaction_start_time", T.StringType()),
    T.StructField("pricing_strategy", T.IntegerType()),
    T.StructField("fraud_result", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

COEFFICIENTS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
])

BIN_LOOKUP_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("bin", T.IntegerType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("total_count", T.LongType()),
    T.StructField("bad_count", T.LongType()),
    T.StructField("woe", T.DoubleType()),
    T.StructField("iv", T.DoubleType()),
])

MODEL_RUNS_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("experiment_id", T.LongType()),
    T.StructField("flow", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("family_order", T.IntegerType()),
    T.StructField("label_definition", T.StringType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("model_uri", T.StringType()),
])

MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("prediction", T.IntegerType()),
])

LOAN_OUTCOMES_SCHEMA = T.StructType([
    T.StructField("loan_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("granted_at", T.TimestampNTZType()),
    T.StructField("observed_at", T.TimestampNTZType()),
    T.StructField("defaulted", T.IntegerType()),
])

SCHEMAS = {
    "payments": PAYMENTS_SCHEMA,
    "score_requests": REQUESTS_SCHEMA,
    "scorecard_requests": REQUESTS_SCHEMA,
    "coefficients": COEFFICIENTS_SCHEMA,
    "bin_lookup": BIN_LOOKUP_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "loan_outcomes": LOAN_OUTCOMES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the workload's Parquet tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")

