"""Customer behaviour as it was known at given moments.

Payments are first summed up into parts (a customer's month, or day), which the
moments then share.  Count, mean and spread of a part are enough to get the
exact mean and deviation of several parts together, so the payment log is
aggregated once however many moments look back on it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerscore.functions.dates import wall_clock, whole_days_between

RFMS = ["recency", "frequency", "monetary_value", "std_deviation"]


def activity_parts(facts: DataFrame, by: list[str]) -> DataFrame:
    """Latest time, rows, and count, mean and variance of the amounts per group."""
    return facts.groupBy(*by).agg(
        F.max("event_time").alias("last_time"), F.count(F.lit(1)).alias("n_rows"), F.count("amount").alias("n"),
        F.avg("amount").alias("mean"), F.var_pop("amount").alias("variance"))


def joined_parts(parts: DataFrame, by: list[str], so_far: WindowSpec | None = None) -> DataFrame:
    """The parts of each group as one: last_time, frequency, monetary_value, std_deviation.

    With ``so_far`` every part gives a row, which joins the parts of its window.
    A group has one part per month or day, so its list stays short.
    """
    filled = F.when(F.col("n") > 0, F.struct("n", "mean", "variance"))
    sums = {"last_time": F.max("last_time"), "frequency": F.sum("n_rows"), "n": F.sum("n"),
            "total": F.sum(F.col("n") * F.col("mean")), "parts": F.collect_list(filled)}
    groups = (parts.select(*by, *[value.over(so_far).alias(name) for name, value in sums.items()]) if so_far
              else parts.groupBy(*by).agg(*[value.alias(name) for name, value in sums.items()]))
    groups = groups.withColumn("monetary_value", F.col("total") / F.col("n"))
    squares = F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["n"] * (
        p["variance"] + F.pow(p["mean"] - F.col("monetary_value"), F.lit(2.0))))
    deviation = F.when(F.col("n") > 1, F.sqrt(squares / (F.col("n") - 1))).otherwise(0.0)
    return groups.select(*by, "last_time", "frequency", "monetary_value", deviation.alias("std_deviation"))


def rfms_history(facts: DataFrame, moments: list[dt.datetime]) -> DataFrame:
    """RFMS of every customer at each of the ascending ``moments``, from earlier payments only."""
    # The first moment that sees a payment; all later ones see it too.
    first = sum(((F.col("event_time") >= wall_clock(m)).cast("int") for m in moments), F.lit(0))
    # Spark runs a filter before the time is parsed and parses it there for each mention, so there is only one.
    before_last = F.col("event_time") < wall_clock(max(moments, default=None))
    seen = facts.where(F.col("customer_id").isNotNull() & before_last).withColumn("first", first)
    # A part changes the features from its first moment on, until the next part does.
    in_order = Window.partitionBy("customer_id").orderBy("first")
    parts = activity_parts(seen, ["customer_id", "first"]).withColumn("next", F.lead("first", 1, len(moments)).over(in_order))
    known = joined_parts(parts, ["customer_id", "first", "next"], in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    as_of = F.get(F.array(*[wall_clock(m) for m in moments]), F.col("number"))
    return known.withColumn("number", F.explode(F.sequence("first", F.col("next") - 1))).select(
        as_of.alias("as_of"), "customer_id", whole_days_between("last_time", as_of).alias("recency"), *RFMS[1:])


def rfms_before(events: DataFrame, key: str, moment: str, facts: DataFrame) -> DataFrame:
    """``events`` with the RFMS of their customer from payments earlier than ``moment``.

    ``key`` identifies an event.  Whole days come from daily sums, so that a busy
    customer's payments are not paired with each of its events; only payments of
    the event's own day are compared by time.  Without any earlier payment,
    frequency and deviation are 0 and the others null.
    """
    # Joins compare dates taken from the times: a joined day column would be checked for null first, which parses
    # each time once more.  Sums of payments without a valid time have no last time and precede no event.
    timed = facts.where(F.col("customer_id").isNotNull())
    wanted = events.select(F.col(key), "customer_id", F.col(moment).alias("moment"))
    days = activity_parts(timed.withColumn("day", F.to_date("event_time")), ["customer_id", "day"]).drop("day")
    earlier = wanted.join(days, "customer_id").where(F.to_date("last_time") < F.to_date("moment")).drop("customer_id", "moment")
    same_day = wanted.join(timed, "customer_id").where((F.to_date("event_time") == F.to_date("moment")) & (F.col("event_time") < F.col("moment")))
    parts = earlier.unionByName(activity_parts(same_day, [key]))
    return events.join(joined_parts(parts, [key]), key, "left").select(
        *events.columns, whole_days_between("last_time", moment).alias("recency"),
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "monetary_value",
        F.coalesce("std_deviation", F.lit(0.0)).alias("std_deviation"))


def month_starts(first: dt.date, months: int) -> list[dt.datetime]:
    numbers = range(first.year * 12 + first.month - 1, first.year * 12 + first.month - 1 + months)
    return [dt.datetime(n // 12, n % 12 + 1, 1) for n in numbers]
