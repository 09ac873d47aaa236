"""Streaming queries over the workload's tables, each taking ``(spark, data_dir)``.

A table file is watched as a file-stream source (a glob matching just that
file; a landing folder of Parquet files works the same way), processed with
``availableNow`` and checkpointed, and the query returns the final state of
its sink.  Output and checkpoint folders are fresh folders under the shared
checkpoint folder unless given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerscore.operators.coefficients import coefficient_map
from ledgerscore.plans.model_jobs import model_as_of, selected_model
from ledgerscore.plans.sqltext import ACTIVITY, FACTS, floor_days, nan_null, strict_time
from ledgerscore.plans.training import default_model_dir
from ledgerscore.plans.woe import POINTS_OF_RFMS
from ledgerscore.session import scratch_folder
from ledgerscore.sources.tables import read_table
from ledgerscore.streaming import jobs
from ledgerscore.streaming.aging import AgingScores, score_aging


def table_source(data_dir: str, name: str) -> str:
    """A file-stream source path for the table ``name`` of ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}[.]parquet"


def _folder(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    return (work_dir or scratch_folder(spark, purpose)).rstrip("/")


def stream_rfms_state(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running per-customer RFMS aggregates kept by a stream over the payment log."""
    w = _folder(spark, work_dir, "stream-rfms")
    jobs.run(jobs.rfms_state_job(spark, table_source(data_dir, "payments"), f"{w}/state", f"{w}/checkpoint"))
    return jobs.rfms_state(spark, f"{w}/state")


def stream_scorecard_points(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scorecard points rescored per customer as payments arrive; final state per customer."""
    w = _folder(spark, work_dir, "stream-points")
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    lookup = read_table(spark, data_dir, "bin_lookup")
    jobs.run(jobs.scorecard_points_job(spark, table_source(data_dir, "payments"), lookup, coefs, f"{w}/points",
                                       f"{w}/checkpoint"))
    return jobs.KeyedChangelog(f"{w}/points", "customer_id").current(spark)


def stream_risk_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                        model_dir: str | None = None) -> DataFrame:
    """Risk probability and level rescored per customer with the selected model as payments arrive."""
    w = _folder(spark, work_dir, "stream-risk")
    model_dir = model_dir or default_model_dir(spark, data_dir)
    model = selected_model(spark, data_dir, model_dir)
    jobs.run(jobs.risk_scoring_job(spark, table_source(data_dir, "payments"), model, model_as_of(spark, model_dir),
                                   f"{w}/scores", f"{w}/checkpoint"))
    return jobs.KeyedChangelog(f"{w}/scores", "customer_id").current(spark)


def stream_scorecard_scoring(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Scorecard requests scored as they arrive, each request id once."""
    w = _folder(spark, work_dir, "stream-scorecard")
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    jobs.run(jobs.scorecard_scoring_job(spark, table_source(data_dir, "scorecard_requests"), coefs, f"{w}/scored",
                                        f"{w}/checkpoint"))
    return jobs.scored_requests(spark, f"{w}/scored")


def stream_request_validation(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Risk requests validated as they arrive; accepted and rejected outputs together."""
    w = _folder(spark, work_dir, "stream-requests")
    jobs.run(jobs.request_validation_job(spark, table_source(data_dir, "score_requests"), f"{w}/accepted",
                                         f"{w}/rejected", f"{w}/checkpoint"))
    return jobs.validated_requests(spark, f"{w}/accepted", f"{w}/rejected")


def stream_payments_ingest(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Arriving payments validated into a clean table and a quarantine; both as one table."""
    w = _folder(spark, work_dir, "stream-ingest")
    jobs.run(jobs.payments_ingest_job(spark, table_source(data_dir, "payments"), f"{w}/clean", f"{w}/quarantine",
                                      f"{w}/checkpoint"))
    return jobs.ingested(spark, f"{w}/clean", f"{w}/quarantine")


def stream_score_aging_job(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Points of every customer at the last midnight of the log, kept current as days pass, and since when they hold."""
    w = _folder(spark, work_dir, "stream-aging")
    coefs = coefficient_map(read_table(spark, data_dir, "coefficients"))
    table = AgingScores(w, read_table(spark, data_dir, "bin_lookup"), coefs)
    jobs.run(score_aging(spark, table_source(data_dir, "payments"), table, f"{w}/checkpoint"))
    return table.current(spark)


# ------------------------------------------------------------------ SQL of the result (DuckDB)

RFMS_STATE_SQL = f"""WITH {FACTS}, {ACTIVITY}
SELECT customer_id, last_time, n_rows, n_times, mean_amount, std_amount FROM activity WHERE customer_id IS NOT NULL"""

# Every customer at every midnight, from the rows loaded before it.
SCORE_AGING_SQL = f"""WITH facts AS (
  SELECT customer_id, {strict_time('transaction_start_time')} AS t, {nan_null('amount')} AS amount, loaded_at FROM payments),
midnights AS (SELECT unnest(generate_series(date_trunc('day', min(loaded_at)) + INTERVAL 1 DAY,
                                            date_trunc('day', max(loaded_at)) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM facts),
history AS (
  SELECT d, customer_id, {floor_days('max(t)', 'd')} AS recency, count(t) AS frequency, avg(amount) AS monetary_value,
         coalesce(stddev_samp(amount), 0.0) AS std_deviation
  FROM midnights JOIN facts ON loaded_at < d WHERE customer_id IS NOT NULL GROUP BY d, customer_id),
rfms AS (SELECT * REPLACE ({{'d': d, 'customer': customer_id}} AS customer_id) FROM history), {POINTS_OF_RFMS},
aged AS (SELECT customer_id.d AS d, customer_id.customer AS customer, points FROM scored_points),
changed AS (SELECT *, d = min(d) OVER (PARTITION BY customer) OR points IS DISTINCT FROM
                      lag(points) OVER (PARTITION BY customer ORDER BY d) AS new FROM aged)
SELECT customer AS customer_id, CAST(max(d) AS DATE) AS as_of, arg_max({{'p': points}}, d).p AS points,
       CAST(max(d) FILTER (WHERE new) AS DATE) AS points_since
FROM changed GROUP BY customer"""
