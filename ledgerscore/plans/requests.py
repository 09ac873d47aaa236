"""Scoring-request queries, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscore.operators import requests as rq
from ledgerscore.operators.coefficients import coefficient_map
from ledgerscore.operators.scoring import score_record_json, score_woe_requests
from ledgerscore.plans.sqltext import floor_days, strict_time
from ledgerscore.session import scratch_folder
from ledgerscore.sources.tables import read_table


def risk_request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.risk_request_validation(read_table(spark, data_dir, "score_requests"))


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return rq.request_features(rq.parse_risk_requests(read_table(spark, data_dir, "score_requests")))


def scorecard_request_scoring(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score records of scorecard requests; rejected requests are also written with their reason."""
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    scored = score_woe_requests(rq.parse_woe_requests(read_table(spark, data_dir, "scorecard_requests")), coefs)
    out = (output_dir or scratch_folder(spark, "scorecard-requests")).rstrip("/")
    scored.write.mode("overwrite").partitionBy("valid").parquet(out)
    back = spark.read.parquet(out).withColumn("valid", F.col("valid").cast("boolean"))
    return back.select(*scored.columns)


def scorecard_score_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nested score record (score, sentence, base score, PDO, status) of each valid request as JSON."""
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    scored = score_woe_requests(rq.parse_woe_requests(read_table(spark, data_dir, "scorecard_requests")), coefs)
    return score_record_json(scored)


# ------------------------------------------------------------------ SQL of the result (DuckDB)

_REQUEST_TIME = strict_time("json_extract_string(el, '$.TransactionStartTime')", allow_z=False)

_PARSED_REQUESTS = f"""r AS (
  SELECT request_id, body,
         CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
                   AND json_type(body, '$.transactions') = 'ARRAY'
              THEN json_extract(body, '$.transactions') END AS arr
  FROM score_requests),
e AS (SELECT request_id, unnest(json_extract(arr, '$[*]')) AS el FROM r WHERE arr IS NOT NULL),
ev AS (
  SELECT request_id,
    bool_and(coalesce(json_type(el, '$.CustomerID') = 'VARCHAR'
             AND json_type(el, '$.TransactionAmount') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             AND CAST(json_extract(el, '$.TransactionAmount') AS DOUBLE) > 0
             AND json_type(el, '$.TransactionStartTime') = 'VARCHAR'
             AND {_REQUEST_TIME} IS NOT NULL, false)) AS ok,
    count(DISTINCT json_extract_string(el, '$.CustomerID')) AS n_customers,
    min(json_extract_string(el, '$.CustomerID')) AS any_customer
  FROM e GROUP BY request_id),
v AS (
  SELECT r.request_id,
    CASE WHEN r.body IS NULL THEN 'null body'
         WHEN r.arr IS NULL THEN 'bad json'
         WHEN NOT coalesce(ev.ok, true) THEN 'invalid transaction'
         WHEN coalesce(ev.n_customers, 0) <> 1 THEN 'not one customer' END AS reason,
    ev.any_customer, CAST(json_array_length(r.arr) AS INTEGER) AS n_transactions
  FROM r LEFT JOIN ev USING (request_id))"""

RISK_REQUEST_VALIDATION_SQL = f"""WITH {_PARSED_REQUESTS}
SELECT request_id, reason IS NULL AS valid, reason, CASE WHEN reason IS NULL THEN any_customer END AS customer_id,
       n_transactions FROM v"""

REQUEST_FEATURES_SQL = f"""WITH {_PARSED_REQUESTS},
tx AS (
  SELECT e.request_id, json_extract_string(el, '$.CustomerID') AS customer_id,
         CAST(json_extract(el, '$.TransactionAmount') AS DOUBLE) AS amount, {_REQUEST_TIME} AS t
  FROM e JOIN v USING (request_id) WHERE v.reason IS NULL),
f AS (
  SELECT request_id, min(customer_id) AS customer_id, max(t) AS last_t, count(*) AS frequency,
         avg(amount) AS monetary_value, coalesce(stddev_samp(amount), 0.0) AS std_deviation
  FROM tx GROUP BY request_id)
SELECT request_id, customer_id, {floor_days('last_t', "last_t + INTERVAL 1 DAY")} AS recency_days, frequency,
       monetary_value, std_deviation, CAST(hour(last_t) AS INTEGER) AS transaction_hour,
       CAST(month(last_t) AS INTEGER) AS transaction_month,
       CAST(isodow(last_t) - 1 AS INTEGER) AS transaction_day_of_week,
       coalesce(isfinite(monetary_value) AND isfinite(std_deviation), false) AS finite
FROM f"""


def _woe_value(term: str) -> str:
    path = f"'$.{term}'"
    text = f"regexp_replace(json_extract_string(body, {path}), '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN json_type(body, {path}) IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"THEN CAST(json_extract(body, {path}) AS DOUBLE) "
            f"WHEN json_type(body, {path}) = 'VARCHAR' AND regexp_full_match({text}, "
            f"'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST({text} AS DOUBLE) END")


_TERMS = ["Recency_WoE", "Frequency_WoE", "Monetary_Value_WoE", "Std_Deviation_WoE"]

SCORECARD_REQUEST_SCORING_SQL = f"""WITH d0 AS (SELECT DISTINCT request_id, body AS raw FROM scorecard_requests),
d AS (SELECT request_id, raw, CASE WHEN json_valid(raw) THEN raw END AS body FROM d0),
p AS (
  SELECT request_id, raw, CASE WHEN body IS NOT NULL AND json_type(body) = 'OBJECT' THEN 1 ELSE 0 END AS ok_json,
    {', '.join(f"json_type(body, '$.{t}') IS NULL AS m_{i}" for i, t in enumerate(_TERMS))},
    {', '.join(f"{_woe_value(t)} AS v_{i}" for i, t in enumerate(_TERMS))}
  FROM d),
c AS (SELECT max(coefficient) FILTER (WHERE feature = 'Intercept') AS i,
             max(coefficient) FILTER (WHERE feature = 'Recency_WoE') AS c0,
             max(coefficient) FILTER (WHERE feature = 'Frequency_WoE') AS c1,
             max(coefficient) FILTER (WHERE feature = 'Monetary_Value_WoE') AS c2,
             max(coefficient) FILTER (WHERE feature = 'Std_Deviation_WoE') AS c3 FROM coefficients),
q AS (
  SELECT request_id,
    CASE WHEN raw IS NULL THEN 'null body' WHEN ok_json = 0 THEN 'bad json'
         WHEN m_0 OR m_1 OR m_2 OR m_3 THEN 'missing field'
         WHEN NOT (coalesce(isfinite(v_0), false) AND coalesce(isfinite(v_1), false)
                   AND coalesce(isfinite(v_2), false) AND coalesce(isfinite(v_3), false)) THEN 'not a number' END AS reason,
    i + c0 * v_0 + c1 * v_1 + c2 * v_2 + c3 * v_3 AS lg, i
  FROM p, c),
s AS (SELECT request_id, reason, CASE WHEN reason IS NULL THEN lg END AS logit,
             CASE WHEN reason IS NULL THEN CAST(round_even(600 - (20 / ln(2)) * i - (20 / ln(2)) * lg, 0) AS INTEGER) END
               AS credit_score
      FROM q)
SELECT request_id, reason IS NULL AS valid, reason, logit, credit_score,
       CASE WHEN reason IS NULL THEN 'Score ' || credit_score || ' is derived from the highly interpretable linear scorecard model.' END
         AS interpretation,
       CASE WHEN reason IS NULL THEN 600 END AS base_score, CASE WHEN reason IS NULL THEN 20 END AS pdo,
       CASE WHEN reason IS NULL THEN 'Ready for Production' END AS model_status
FROM s"""
