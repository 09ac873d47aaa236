"""Feature and label queries over the payment log, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.functions.dates import whole_days_between
from ledgerscore.operators import features as feat
from ledgerscore.operators import labels as lab
from ledgerscore.operators.aging import daily_activity
from ledgerscore.operators.history import RFMS, joined_parts
from ledgerscore.operators.validation import payment_facts, tagged_payments, typed_payments
from ledgerscore.plans.sqltext import (ACTIVITY, FACTS, LABELLED, RFMS_FIXED, ZSCORES, floor_days,
                                       loose_time, nan_null, strict_time)
from ledgerscore.session import path_exists, reliable_checkpoint, scratch_folder
from ledgerscore.sources.tables import read_payments


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_facts(read_payments(spark, data_dir))


def parse_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed payments: strict and loose event times, NaN amounts as null."""
    return typed_payments(read_payments(spark, data_dir))


def validate_transactions(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every payment with ``valid`` and the first failing rule.

    The payments are read once and written typed, with their time as text and the
    rule they break, to ``valid=true`` and ``valid=false`` in the output folder.
    """
    out = output_dir or scratch_folder(spark, "validated-payments")
    tagged = tagged_payments(read_payments(spark, data_dir))
    tagged.write.partitionBy("valid").parquet(out)
    return spark.read.schema(tagged.schema).parquet(out).select("transaction_id", "customer_id", "valid", "reject_reason")


def rfms_fixed_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfms_fixed_date(facts(spark, data_dir))


def incremental_rfms_job(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Fixed-date RFMS from a table of daily sums, which is brought up to date first.

    The table in ``table_dir`` has a partition per day of loading.  Only payments
    from its last day on are read - that day may have been incomplete - and their
    partitions replace the old ones; all earlier days stay as they are.
    """
    table, payments = table_dir or scratch_folder(spark, "customer-days"), read_payments(spark, data_dir)
    if path_exists(spark, table):
        last = spark.read.parquet(table).agg(F.max("day")).first()[0]
        payments = payments.where(F.col("loaded_at") >= F.lit(last).cast("timestamp_ntz")) if last else payments
    days = daily_activity(payments)
    days.repartition("day").write.partitionBy("day").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)
    parts = spark.read.schema(days.schema).parquet(table).select(
        "customer_id", "last_time", F.col("n_times").alias("n_rows"), "n", F.try_divide("total", "n").alias("mean"),
        F.try_divide("squares", "n").alias("variance"))
    return joined_parts(parts, ["customer_id"]).select(
        "customer_id", whole_days_between("last_time", feat.SCORECARD_AS_OF).alias("recency"), *RFMS[1:])


def rfms_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfms_snapshot(facts(spark, data_dir))


def rfms_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.rfms_per_customer(facts(spark, data_dir))


def last_transaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.last_transaction_features(facts(spark, data_dir))


def model_features_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat.model_features_table(facts(spark, data_dir))


def customer_rfms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-date RFMS, materialised once because labels read it several times."""
    return reliable_checkpoint(rfms_fixed_date(spark, data_dir))


def rfms_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.rfms_zscores(customer_rfms(spark, data_dir))


def score_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 0.20 quantile of the RFMS score and the number of scores."""
    scored = lab.rfms_zscores(customer_rfms(spark, data_dir))
    threshold, n = lab.score_threshold(scored)
    return lab.threshold_frame(spark, threshold, n)


def approx_score_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 0.20 quantile of the RFMS score (rank error 1e-4) with the exact count."""
    scored = lab.rfms_zscores(customer_rfms(spark, data_dir))
    threshold, n = lab.approx_score_threshold(scored)
    return lab.threshold_frame(spark, threshold, n)


def labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-date RFMS with the quantile proxy label, materialised for reuse."""
    return reliable_checkpoint(lab.quantile_proxy_label(customer_rfms(spark, data_dir)))


def quantile_proxy_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.quantile_proxy_label(customer_rfms(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab.class_balance(labelled_customers(spark, data_dir))


# ------------------------------------------------------------------ SQL of the result (DuckDB)

PARSE_PAYMENTS_SQL = f"""
SELECT transaction_id, batch_id, account_id, subscription_id, customer_id, currency_code, country_code,
       provider_id, product_id, product_category, channel_id, {nan_null('amount')} AS amount,
       {nan_null('value')} AS value, {strict_time('transaction_start_time')} AS event_time,
       {loose_time('transaction_start_time')} AS event_time_loose, pricing_strategy, fraud_result, loaded_at
FROM payments"""

VALIDATE_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, reason IS NULL AS valid, reason AS reject_reason FROM (
  SELECT transaction_id, customer_id,
    CASE WHEN customer_id IS NULL OR regexp_full_match(customer_id, '\\s*') THEN 'missing customer'
         WHEN {strict_time('transaction_start_time')} IS NULL THEN 'invalid time'
         WHEN amount IS NULL OR isnan(amount) THEN 'missing amount'
         WHEN amount <= 0 THEN 'non-positive amount' END AS reason
  FROM payments)"""

RFMS_FIXED_DATE_SQL = f"WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED} SELECT * FROM rfms"

RFMS_SNAPSHOT_SQL = f"""WITH {FACTS}, {ACTIVITY},
snap AS (SELECT max(last_time) + INTERVAL 1 DAY AS s FROM activity)
SELECT customer_id, coalesce({floor_days('last_time', 's')}, 0) AS recency, n_rows AS frequency,
       coalesce(mean_amount, 0.0) AS monetary_value, coalesce(std_amount, 0.0) AS std_deviation
FROM activity, snap WHERE customer_id IS NOT NULL"""

RFMS_PER_CUSTOMER_SQL = f"""WITH {FACTS}, {ACTIVITY}
SELECT customer_id, coalesce({floor_days('last_time', "last_time + INTERVAL 1 DAY")}, 0) AS recency,
       n_rows AS frequency, coalesce(mean_amount, 0.0) AS monetary_value,
       coalesce(std_amount, 0.0) AS std_deviation
FROM activity WHERE customer_id IS NOT NULL"""

LAST_TRANSACTION_FEATURES_SQL = f"""WITH {FACTS}, {ACTIVITY}
SELECT customer_id, last_time, CAST(hour(last_time) AS INTEGER) AS transaction_hour,
       CAST(month(last_time) AS INTEGER) AS transaction_month,
       CAST(isodow(last_time) - 1 AS INTEGER) AS transaction_day_of_week
FROM activity WHERE customer_id IS NOT NULL"""

MODEL_FEATURES_TABLE_SQL = f"""WITH {FACTS}, {ACTIVITY},
snap AS (SELECT max(last_time) + INTERVAL 1 DAY AS s FROM activity)
SELECT customer_id, coalesce({floor_days('last_time', 's')}, 0) AS recency_days, n_rows AS frequency,
       coalesce(mean_amount, 0.0) AS monetary_value, coalesce(std_amount, 0.0) AS std_deviation,
       CAST(hour(last_time) AS INTEGER) AS transaction_hour, CAST(month(last_time) AS INTEGER) AS transaction_month,
       CAST(isodow(last_time) - 1 AS INTEGER) AS transaction_day_of_week
FROM activity, snap WHERE customer_id IS NOT NULL"""

RFMS_ZSCORES_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}
SELECT customer_id, z_recency, z_frequency, z_monetary, z_std, rfms_score FROM scored"""

SCORE_QUANTILE_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}
SELECT quantile_cont(rfms_score, 0.2) AS threshold, count(rfms_score) AS n_scores FROM scored"""

QUANTILE_PROXY_LABEL_SQL = f"WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED} SELECT * FROM labelled"

CLASS_BALANCE_SQL = f"""WITH {FACTS}, {ACTIVITY}, {RFMS_FIXED}, {ZSCORES}, {LABELLED}
SELECT count(*) AS n_customers, count(*) FILTER (WHERE default_proxy = 1) AS n_bad,
       (count(*) FILTER (WHERE default_proxy = 1)) / count(*) AS bad_share FROM labelled"""
