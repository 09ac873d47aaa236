"""Streaming jobs over arriving payments and scoring requests.

Sources are file streams read with explicit schemas (new Parquet files in a
landing folder, in arrival order).  Every job checkpoints its progress and
state in ``checkpoint`` so a stopped job resumes exactly where it left off,
and writes through sinks that are idempotent by batch id.  There is no
watermark and no state expiry: a late payment still updates its customer,
as the batch features include every row.

``run`` drives a query with ``availableNow`` (process what has arrived, then
stop), which is how these jobs are scheduled; the same query objects also
run continuously with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.functions.dates import whole_days_between
from ledgerscore.functions.scorecard import risk_level
from ledgerscore.operators import requests as rq
from ledgerscore.operators.features import SCORECARD_AS_OF, customer_activity, model_features_as_of
from ledgerscore.operators.scoring import score_customers, score_woe_requests
from ledgerscore.operators.training import PROBABILITY, predict
from ledgerscore.operators.validation import payment_facts, split_valid_rejected
from ledgerscore.sources.tables import PAYMENTS_SCHEMA, REQUESTS_SCHEMA
from ledgerscore.streaming.sinks import BatchFolders, KeyedChangelog

STATE_COLUMNS = ["customer_id", "last_time", "n_rows", "n_times", "mean_amount", "std_amount"]


def read_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(df: DataFrame, handler, checkpoint: str, output_mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------------ running customer aggregates

def customer_state_stream(payments: DataFrame) -> DataFrame:
    """Streaming per-customer aggregates; ``update`` mode emits the customers a batch changed."""
    return customer_activity(payment_facts(payments))


def rfms_state_job(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep running RFMS aggregates per customer, upserted into ``state_dir`` by customer id."""
    table = KeyedChangelog(state_dir, "customer_id")
    agg = customer_state_stream(read_stream(spark, source, PAYMENTS_SCHEMA, max_files_per_trigger))
    return _start(agg, lambda df, bid: table.upsert(df.select(*STATE_COLUMNS), bid), checkpoint, "update",
                  available_now)


def rfms_state(spark: SparkSession, state_dir: str) -> DataFrame:
    return KeyedChangelog(state_dir, "customer_id").current(spark).select(*STATE_COLUMNS)


def points_from_state(state: DataFrame, lookup: DataFrame, coefficients: dict, as_of: dt.datetime = SCORECARD_AS_OF) -> DataFrame:
    """Scorecard points of customers from their running aggregates (recency to ``as_of``)."""
    rfms = state.select(
        "customer_id", whole_days_between("last_time", as_of).alias("recency"),
        F.col("n_times").alias("frequency"), F.col("mean_amount").alias("monetary_value"),
        F.coalesce("std_amount", F.lit(0.0)).alias("std_deviation"))
    return score_customers(rfms, lookup, coefficients)


def scorecard_points_job(spark: SparkSession, source: str, lookup: DataFrame, coefficients: dict, points_dir: str,
                         checkpoint: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamingQuery:
    """Rescore the customers each micro-batch touched; upsert their points by customer id."""
    table = KeyedChangelog(points_dir, "customer_id")
    agg = customer_state_stream(read_stream(spark, source, PAYMENTS_SCHEMA, max_files_per_trigger))
    return _start(agg, lambda df, bid: table.upsert(points_from_state(df, lookup, coefficients), bid), checkpoint,
                  "update", available_now)


def risk_scoring_job(spark: SparkSession, source: str, model, as_of: dt.datetime, scores_dir: str, checkpoint: str,
                     max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Rescore the customers each micro-batch touched with a fitted model; upsert by customer id."""
    table = KeyedChangelog(scores_dir, "customer_id")
    agg = customer_state_stream(read_stream(spark, source, PAYMENTS_SCHEMA, max_files_per_trigger))

    def handle(df, bid):
        scored = predict(model, model_features_as_of(df, as_of))
        p = F.col(PROBABILITY)
        table.upsert(scored.select("customer_id", p.alias("risk_probability"), risk_level(p).alias("risk_level")), bid)

    return _start(agg, handle, checkpoint, "update", available_now)


# ------------------------------------------------------------------ stateless validation streams

def payments_ingest_job(spark: SparkSession, source: str, clean_dir: str, quarantine_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate arriving payments: typed valid rows to ``clean_dir``, rejected rows with reason to quarantine."""
    clean, quarantine = BatchFolders(clean_dir), BatchFolders(quarantine_dir)
    raw = read_stream(spark, source, PAYMENTS_SCHEMA, max_files_per_trigger)

    def handle(df, bid):
        df = df.persist()
        valid, rejected = split_valid_rejected(df)
        clean.write(valid, bid)
        quarantine.write(rejected, bid)
        df.unpersist()

    return _start(raw, handle, checkpoint, "append", available_now)


def ingested(spark: SparkSession, clean_dir: str, quarantine_dir: str) -> DataFrame:
    """Both outputs of :func:`payments_ingest_job` as one validation table."""
    clean = BatchFolders(clean_dir).read(spark).select(
        "transaction_id", "customer_id", F.lit(True).alias("valid"), F.lit(None).cast("string").alias("reject_reason"))
    bad = BatchFolders(quarantine_dir).read(spark).select(
        "transaction_id", "customer_id", F.lit(False).alias("valid"), "reject_reason")
    return clean.unionByName(bad)


def request_validation_job(spark: SparkSession, source: str, accepted_dir: str, rejected_dir: str, checkpoint: str,
                           max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Validate arriving risk requests; accepted and rejected (with reason) go to separate tables."""
    accepted, rejected = BatchFolders(accepted_dir), BatchFolders(rejected_dir)
    checked = rq.risk_request_validation(read_stream(spark, source, REQUESTS_SCHEMA, max_files_per_trigger))

    def handle(df, bid):
        df = df.persist()
        accepted.write(df.where("valid"), bid)
        rejected.write(df.where("NOT valid"), bid)
        df.unpersist()

    return _start(checked, handle, checkpoint, "append", available_now)


def validated_requests(spark: SparkSession, accepted_dir: str, rejected_dir: str) -> DataFrame:
    return BatchFolders(accepted_dir).read(spark).unionByName(BatchFolders(rejected_dir).read(spark)).drop("batch_id")


def scorecard_scoring_job(spark: SparkSession, source: str, coefficients: dict, scored_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Score arriving scorecard requests; a request logged twice is scored once.

    The de-duplication keeps every seen request id in the query's state (no
    expiry), so a copy arriving in a later micro-batch is still dropped.
    """
    sink = BatchFolders(scored_dir)
    stream = read_stream(spark, source, REQUESTS_SCHEMA, max_files_per_trigger)
    scored = score_woe_requests(rq.parse_woe_requests(stream), coefficients)
    return _start(scored, lambda df, bid: sink.write(df, bid), checkpoint, "append", available_now)


def scored_requests(spark: SparkSession, scored_dir: str) -> DataFrame:
    return BatchFolders(scored_dir).read(spark).drop("batch_id")
