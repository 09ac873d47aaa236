"""Scorecard points kept current for all customers as days pass, with or without new payments.

The state is one row per customer: its payments summed up by day of loading, its
points, since when they hold, and the midnight on which ageing may change them.
A micro-batch moves the calendar to the midnight after its latest payment and
rescores two kinds of customers: those it has payments of, and those whose
midnight has come.  All others are left alone, as their points are the same.

State is upserted by batch id, and a replayed batch starts from the state before
it, so restarts change nothing.  Payments may arrive in any order: one loaded on
an earlier day than others already seen corrects the customer's past.  Every
batch reads the state once, so let a batch hold hours of payments, not seconds.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerscore.operators.aging import DAYS, joined_days, loaded_days, points_as_of
from ledgerscore.sources.tables import PAYMENTS_SCHEMA
from ledgerscore.streaming.jobs import _start, read_stream
from ledgerscore.streaming.sinks import BatchFolders, KeyedChangelog

CLOCK = "as_of date, batch_id int"
AGED = f"customer_id string, days {DAYS}, points int, points_since date, stale_on date"


class AgingScores:
    """The table of present points, and the calendar it has followed so far."""

    def __init__(self, path: str, lookup: DataFrame, coefficients: dict[str, float]):
        self.scores = KeyedChangelog(f"{path}/scores", "customer_id")
        self.clock = BatchFolders(f"{path}/clock")
        self.lookup, self.coefficients = lookup, coefficients

    def take(self, payments: DataFrame, batch_id: int) -> None:
        """Bring all points up to the midnight after the latest payment seen."""
        spark = payments.sparkSession
        arrived = payments.agg(F.date_add(F.to_date(F.max("loaded_at")), 1)).first()[0]
        known = self.clock.read(spark, CLOCK).where(F.col("batch_id") < batch_id).agg(F.max("as_of")).first()[0]
        now = max((day for day in (arrived, known) if day is not None), default=None)
        if now is None:
            return
        new = loaded_days(payments).select(F.col("customer_id").alias("_id"), F.col("days").alias("new_days"))
        both = self._before(spark, batch_id).join(new, F.col("customer_id") == F.col("_id"), "full")
        due = both.where(F.col("new_days").isNotNull() | (F.col("stale_on") <= F.lit(now))).select(
            F.coalesce("customer_id", "_id").alias("customer_id"), joined_days(F.col("days"), F.col("new_days")).alias("days"))
        self.scores.upsert(points_as_of(due, now, self.lookup, self.coefficients), batch_id)
        self.clock.write(spark.createDataFrame([(now,)], "as_of date"), batch_id)

    def _before(self, spark: SparkSession, batch_id: int) -> DataFrame:
        try:
            return self.scores.current(spark, batch_id - 1)
        except AnalysisException:
            return spark.createDataFrame([], AGED)

    def current(self, spark: SparkSession) -> DataFrame:
        """``(customer_id, as_of, points, points_since)`` of all customers."""
        as_of = self.clock.read(spark, CLOCK).agg(F.max("as_of")).first()[0]
        rows = spark.createDataFrame([], AGED) if as_of is None else self.scores.current(spark)
        return rows.select("customer_id", F.lit(as_of).cast("date").alias("as_of"), "points", "points_since")


def score_aging(spark: SparkSession, source: str, table: AgingScores, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Follow a stream of payments and keep ``table`` current."""
    stream = read_stream(spark, source, PAYMENTS_SCHEMA, max_files_per_trigger).select(
        "customer_id", "transaction_start_time", "amount", "loaded_at")

    def handle(payments: DataFrame, batch_id: int) -> None:
        payments = payments.persist()
        table.take(payments, batch_id)
        payments.unpersist()

    return _start(stream, handle, checkpoint, "append", available_now)
