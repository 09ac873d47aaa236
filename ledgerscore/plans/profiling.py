"""Profiling queries over the payment log, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerscore.operators import profiling as pr
from ledgerscore.operators.summaries import daily_summaries, summarized
from ledgerscore.plans.sqltext import floor_days, loose_time, strict_time
from ledgerscore.session import reliable_checkpoint, scratch_folder, stored
from ledgerscore.sources.tables import PAYMENTS_SCHEMA, read_payments


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.dataset_counts(read_payments(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.missing_profile(read_payments(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.value_counts(read_payments(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_categories(read_payments(spark, data_dir))


def transactions_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.transactions_per_customer(read_payments(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.top_customers(read_payments(spark, data_dir))


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer counts are materialised once: the range and the bins both read them."""
    return pr.frequency_histogram(reliable_checkpoint(pr.transactions_per_customer(read_payments(spark, data_dir))))


def describe_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.describe_amount(read_payments(spark, data_dir))


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.boxplot_stats(read_payments(spark, data_dir))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.approx_amount_quartiles(read_payments(spark, data_dir))


def date_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.date_span(read_payments(spark, data_dir))


def period_profile_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Payments, customers and median amount of each month and quarter, from daily summaries that are written first."""
    days = stored(daily_summaries(read_payments(spark, data_dir)), "daily-summaries", output_dir)
    periods = F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.trunc("day", kind).alias("period_start"))
                                  for kind in ("month", "quarter")]))
    return summarized(days.withColumn("period", periods), "period.kind", "period.period_start").select(
        "kind", "period_start", "n_payments", "n_customers", "median_amount")


def payments_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.payments_preview(read_payments(spark, data_dir))


def time_ordered_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pr.time_ordered_payments(read_payments(spark, data_dir))


def _as_report(section: str, df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Flatten a section into (section, item, metric, value) rows with text values."""
    metrics = [c for c in df.columns if c not in key_cols]
    item = F.concat_ws("|", *[F.col(k).cast("string") for k in key_cols]) if key_cols else F.lit("")
    pairs = F.array(*[F.struct(F.lit(c).alias("metric"), F.col(c).cast("string").alias("value")) for c in metrics])
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(pairs).alias("p")).select(
        "section", "item", "p.metric", "p.value")


REPORT_KEYS = {"dataset_counts": [], "missing_profile": ["column_name"], "value_counts": ["column_name", "value"],
               "top_categories": ["rank"], "top_customers": ["rank"], "frequency_histogram": ["bin"],
               "describe_amount": [], "boxplot_stats": [], "date_span": []}


def profiling_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every profile section as one long report table, written as JSON and returned.

    The sections share their passes over the payment log (see
    ``profile_sections``); per-customer and category counts are materialised
    once and feed several sections.
    """
    payments = read_payments(spark, data_dir)
    per_customer = reliable_checkpoint(pr.transactions_per_customer(payments))
    categories = reliable_checkpoint(pr.value_counts(payments))
    sections = pr.profile_sections(payments, per_customer, categories)
    parts = [_as_report(name, sections[name], keys) for name, keys in REPORT_KEYS.items()]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    out = output_dir or scratch_folder(spark, "profile")
    report.write.mode("overwrite").json(out)
    return spark.read.schema(report.schema).json(out)


# ------------------------------------------------------------------ SQL of the result (DuckDB)

def _missing_branch(name: str, dtype) -> str:
    cond = f"{name} IS NULL" + (f" OR isnan({name})" if isinstance(dtype, T.DoubleType) else "")
    return f"SELECT '{name}' AS column_name, count(*) FILTER (WHERE {cond}) AS n_missing, count(*) AS n FROM payments"


DATASET_COUNTS_SQL = "SELECT count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers FROM payments"

MISSING_PROFILE_SQL = ("WITH m AS (" + " UNION ALL ".join(_missing_branch(f.name, f.dataType)
                                                          for f in PAYMENTS_SCHEMA.fields) + """)
SELECT column_name, n_missing, 100.0 * n_missing / n AS pct_missing,
       CAST(row_number() OVER (ORDER BY n_missing DESC, column_name) AS INTEGER) AS rank
FROM m WHERE n_missing > 0""")

VALUE_COUNTS_SQL = """
SELECT 'product_category' AS column_name, product_category AS value, count(*) AS n_rows
FROM payments WHERE product_category IS NOT NULL GROUP BY product_category
UNION ALL
SELECT 'currency_code', currency_code, count(*) FROM payments WHERE currency_code IS NOT NULL GROUP BY currency_code"""

TOP_CATEGORIES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, product_category) AS INTEGER) AS rank, product_category, n_rows
FROM (SELECT product_category, count(*) AS n_rows FROM payments WHERE product_category IS NOT NULL
      GROUP BY product_category) ORDER BY rank LIMIT 5"""

TRANSACTIONS_PER_CUSTOMER_SQL = """
SELECT customer_id, count(*) AS n_rows FROM payments WHERE customer_id IS NOT NULL GROUP BY customer_id"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, customer_id) AS INTEGER) AS rank, customer_id, n_rows
FROM ({TRANSACTIONS_PER_CUSTOMER_SQL}) ORDER BY rank LIMIT 5"""

FREQUENCY_HISTOGRAM_SQL = f"""WITH pc AS ({TRANSACTIONS_PER_CUSTOMER_SQL}),
r AS (SELECT CASE WHEN max(n_rows) = min(n_rows) THEN min(n_rows) - 0.5 ELSE min(n_rows) END AS lo,
             CASE WHEN max(n_rows) = min(n_rows) THEN max(n_rows) + 0.5 ELSE max(n_rows) END AS hi FROM pc),
g0 AS (SELECT n_rows, lo, hi, least(CAST(floor((n_rows - lo) / ((hi - lo) / 50)) AS INTEGER), 49) AS g FROM pc, r),
b AS (SELECT CASE WHEN n_rows < lo + g * ((hi - lo) / 50) THEN g - 1
                  WHEN g < 49 AND n_rows >= lo + (g + 1) * ((hi - lo) / 50) THEN g + 1 ELSE g END AS bin FROM g0),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50) AS lo, lo + (i + 1) * ((hi - lo) / 50) AS hi,
       coalesce(c.n, 0) AS n_customers
FROM r, range(0, 50) AS g(i) LEFT JOIN c ON c.bin = g.i"""

_AMOUNTS = "a AS (SELECT amount FROM payments WHERE amount IS NOT NULL AND NOT isnan(amount))"

DESCRIBE_AMOUNT_SQL = f"""WITH {_AMOUNTS}
SELECT count(*) AS n, avg(amount) AS mean, stddev_samp(amount) AS std, min(amount) AS min,
       quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75,
       max(amount) AS max FROM a"""

BOXPLOT_STATS_SQL = f"""WITH {_AMOUNTS},
q AS (SELECT quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50,
             quantile_cont(amount, 0.75) AS q75 FROM a),
w AS (SELECT q25, q50, q75, q75 - q25 AS iqr,
             (SELECT min(amount) FROM a WHERE amount >= q25 - 1.5 * (q75 - q25)) AS lower_whisker,
             (SELECT max(amount) FROM a WHERE amount <= q75 + 1.5 * (q75 - q25)) AS upper_whisker FROM q)
SELECT w.*, (SELECT count(*) FROM a WHERE amount < lower_whisker OR amount > upper_whisker) AS n_outliers FROM w"""

DATE_SPAN_SQL = f"""WITH t AS (SELECT {loose_time('transaction_start_time')} AS t FROM payments)
SELECT CAST(min(t) AS DATE) AS first_date, CAST(max(t) AS DATE) AS last_date,
       {floor_days('min(t)', 'max(t)')} AS span_days FROM t"""

PAYMENTS_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY transaction_id) AS INTEGER) AS rank, transaction_id, customer_id, amount,
       transaction_start_time, product_category
FROM payments ORDER BY transaction_id LIMIT 5"""

TIME_ORDERED_PAYMENTS_SQL = f"""
SELECT row_number() OVER (ORDER BY t NULLS LAST, transaction_id) AS position, transaction_id, customer_id,
       t AS event_time, amount
FROM (SELECT *, {strict_time('transaction_start_time')} AS t FROM payments)"""
