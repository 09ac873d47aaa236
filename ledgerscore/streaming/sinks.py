"""Micro-batch sinks that are idempotent by batch id.

Every micro-batch writes into its own ``batch_id=<n>`` folder with overwrite
semantics.  Structured Streaming replays an unfinished batch with the same
id after a failure or restart, so a replay replaces the partial output of
its first attempt instead of adding to it: together with the query's
checkpoint this gives each input row exactly one effect.

``KeyedChangelog`` turns such batches into an upsert table: each batch
writes the new values of the keys it changed, and the current table is the
latest row per key - one grouped ``max_by`` over the changelog, with
map-side combine, so even a hot key costs one partial row per task.
Every ``compact_every`` batches the state so far is written as a snapshot;
reading takes the latest complete snapshot and the batches after it, so its
cost follows the number of keys, not the age of the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerscore.session import matching_paths


class BatchFolders:
    """An append-only table made of one folder per micro-batch."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """All batches written so far; with ``schema``, an empty table before the first batch."""
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        try:
            return reader.option("basePath", self.path).parquet(f"{self.path}/batch_id=*")
        except AnalysisException:
            if schema is None:
                raise
            return spark.createDataFrame([], schema)


class KeyedChangelog:
    """A table upserted by key from micro-batches (see the module docstring)."""

    def __init__(self, path: str, key: str, compact_every: int = 100):
        self.path = path.rstrip("/")
        self.key = key
        self.compact_every = compact_every
        self.changes = BatchFolders(f"{self.path}/changes")

    def upsert(self, changed: DataFrame, batch_id: int) -> None:
        self.changes.write(changed, batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            self.compact(changed.sparkSession, batch_id - 1)

    def compact(self, spark: SparkSession, through: int) -> None:
        """Write the state after batch ``through``, which must be complete, as a snapshot.

        The newest batch may still be replayed, so it never belongs in one.
        """
        state = self._latest(spark, through)
        state.write.mode("overwrite").parquet(f"{self.path}/snapshots/{through}")

    def current(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """The table as it is, or as it was after batch ``through``."""
        return self._latest(spark, through).drop("batch_id")

    def _latest(self, spark: SparkSession, through: int | None = None) -> DataFrame:
        """The last row per key, with its ``batch_id``, up to batch ``through``."""
        log = self.changes.read(spark)
        if through is not None:
            log = log.where(F.col("batch_id") <= through)
        complete = [int(path.split("/")[-2]) for path in matching_paths(spark, f"{self.path}/snapshots/*/_SUCCESS")]
        usable = [number for number in complete if through is None or number < through]
        if usable:
            snapshot = spark.read.schema(log.schema).parquet(f"{self.path}/snapshots/{max(usable)}")
            log = log.where(F.col("batch_id") > max(usable)).unionByName(snapshot)
        value_cols = [c for c in log.columns if c != self.key]
        latest = log.groupBy(self.key).agg(F.max_by(F.struct(*value_cols), F.col("batch_id")).alias("_v"))
        return latest.select(self.key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
