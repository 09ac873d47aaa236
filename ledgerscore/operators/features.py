"""Per-customer behaviour features: recency, frequency, monetary value, volatility.

All variants start from one grouped aggregate of the payment facts
(:func:`customer_activity`).  The aggregate is algebraic (max, counts, sum
and moments), so Spark combines it map-side before the shuffle: a customer
holding a large share of the log costs one partial row per map task, not a
hot reducer.  The variants differ only in how recency is measured and which
statistics are zero-filled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.dates import (hour_of, month_of, plus_one_day, wall_clock, weekday_of,
                                         whole_days_between)
from ledgerscore.session import reliable_checkpoint

# Recency of the scorecard flow is measured to this fixed date.
SCORECARD_AS_OF = dt.datetime(2025, 1, 1)


def customer_activity(facts: DataFrame, keep_null_customer: bool = False) -> DataFrame:
    """One row per customer: latest time, row count, timed-row count, mean and deviation of amount.

    ``facts`` has ``customer_id``, ``event_time`` and ``amount``.  A null
    customer forms no row unless ``keep_null_customer`` is set.
    """
    source = facts if keep_null_customer else facts.where(F.col("customer_id").isNotNull())
    return source.groupBy("customer_id").agg(
        F.max("event_time").alias("last_time"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count("event_time").alias("n_times"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_samp("amount").alias("std_amount"))


def rfms_fixed_date(facts: DataFrame, as_of: dt.datetime = SCORECARD_AS_OF) -> DataFrame:
    """RFMS with recency in whole days to a fixed date (negative when later).

    Frequency counts rows with a valid time; only the deviation is
    zero-filled, so a customer without amounts keeps a null mean.
    """
    act = customer_activity(facts)
    return act.select(
        "customer_id",
        whole_days_between("last_time", as_of).alias("recency"),
        F.col("n_times").alias("frequency"),
        F.col("mean_amount").alias("monetary_value"),
        F.coalesce("std_amount", F.lit(0.0)).alias("std_deviation"))


def _zero_filled(act: DataFrame, recency) -> DataFrame:
    return act.select(
        "customer_id",
        F.coalesce(recency, F.lit(0)).cast("bigint").alias("recency"),
        F.col("n_rows").alias("frequency"),
        F.coalesce("mean_amount", F.lit(0.0)).alias("monetary_value"),
        F.coalesce("std_amount", F.lit(0.0)).alias("std_deviation"))


def with_snapshot(act: DataFrame) -> DataFrame:
    """Attach the table-wide snapshot (latest time over all rows plus one day).

    The per-customer aggregate is materialised once in the shared checkpoint
    folder, so the payments are scanned a single time; the snapshot is then a
    scalar read off that small table and attached as a literal.  The
    null-customer group takes part before it is dropped.
    """
    act = reliable_checkpoint(act)
    latest = act.agg(F.max("last_time")).first()[0]
    snapshot = plus_one_day(wall_clock(latest)) if latest is not None else wall_clock(None)
    return act.where(F.col("customer_id").isNotNull()).withColumn("snapshot", snapshot)


def rfms_snapshot(facts: DataFrame) -> DataFrame:
    """RFMS measured from one day after the table's latest time; every feature zero-filled."""
    act = with_snapshot(customer_activity(facts, keep_null_customer=True))
    return _zero_filled(act, whole_days_between("last_time", "snapshot"))


def rfms_per_customer(facts: DataFrame) -> DataFrame:
    """RFMS where each customer's snapshot is its own latest time plus one day.

    This is what scoring one customer's history in isolation measures, so
    recency is 1 whenever the customer has a valid time.
    """
    act = customer_activity(facts)
    return _zero_filled(act, whole_days_between("last_time", plus_one_day("last_time")))


def calendar_columns(last_time_col: str = "last_time") -> list:
    return [hour_of(last_time_col).alias("transaction_hour"),
            month_of(last_time_col).alias("transaction_month"),
            weekday_of(last_time_col).alias("transaction_day_of_week")]


def last_transaction_features(facts: DataFrame) -> DataFrame:
    """Latest valid time per customer with its hour, month and weekday (Monday 0)."""
    act = customer_activity(facts)
    return act.select("customer_id", "last_time", *calendar_columns())


def model_features_table(facts: DataFrame) -> DataFrame:
    """Snapshot RFMS side by side with last-transaction calendar features.

    Both feature sets are functions of the same per-customer aggregate, so
    their one-to-one join on the customer key is a single projection of one
    grouped scan.
    """
    act = with_snapshot(customer_activity(facts, keep_null_customer=True))
    return act.select(
        "customer_id",
        F.coalesce(whole_days_between("last_time", "snapshot"), F.lit(0)).cast("bigint").alias("recency_days"),
        F.col("n_rows").alias("frequency"),
        F.coalesce("mean_amount", F.lit(0.0)).alias("monetary_value"),
        F.coalesce("std_amount", F.lit(0.0)).alias("std_deviation"),
        *calendar_columns())


def model_features_as_of(activity: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Model-selection features from per-customer aggregates, recency measured to ``as_of``.

    Used by batch and streaming risk scoring alike, so both measure recency to
    the same reference date (the one stored with the model).
    """
    return activity.select(
        "customer_id",
        F.coalesce(whole_days_between("last_time", wall_clock(as_of)), F.lit(0)).cast("bigint")
        .alias("recency_days"),
        F.col("n_rows").alias("frequency"), F.coalesce("mean_amount", F.lit(0.0)).alias("monetary_value"),
        F.coalesce("std_amount", F.lit(0.0)).alias("std_deviation"), *calendar_columns())


def model_features_per_customer(activity: DataFrame) -> DataFrame:
    """Model-selection features with each customer's recency measured to its own last payment plus one day."""
    return activity.select(
        "customer_id",
        F.coalesce(whole_days_between("last_time", plus_one_day("last_time")), F.lit(0)).cast("bigint")
        .alias("recency_days"),
        F.col("n_rows").alias("frequency"), F.coalesce("mean_amount", F.lit(0.0)).alias("monetary_value"),
        F.coalesce("std_amount", F.lit(0.0)).alias("std_deviation"), *calendar_columns())
