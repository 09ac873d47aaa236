"""Scorecard points that follow the calendar: the present points of customers, and since when they hold.

A customer is a short list of days, each summing up the payments loaded on it.
Between two such days only recency moves, by one a day, so points can change
only when it passes an edge of its bins.  Scoring a customer at these few
midnights tells the points at all of them, and the next edge tells how long the
present points hold if no payment comes.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscore.functions.timeparse import strict_event_time
from ledgerscore.operators.scoring import score_customers
from ledgerscore.operators.validation import nan_to_null

# Latest event time, rows with one, and number, sum and squared deviations of the amounts.
DAY = "struct<day:date,last_time:timestamp_ntz,n_times:bigint,n:bigint,total:double,squares:double>"
DAYS = f"array<{DAY}>"


def daily_activity(payments: DataFrame) -> DataFrame:
    """The payments of each customer summed up by ``day``, the day they were loaded on."""
    typed = payments.where("customer_id IS NOT NULL").select(
        "customer_id", F.to_date("loaded_at").alias("day"), strict_event_time("transaction_start_time").alias("event_time"),
        nan_to_null("amount").alias("amount"))
    return typed.groupBy("customer_id", "day").agg(
        F.max("event_time").alias("last_time"), F.count("event_time").alias("n_times"), F.count("amount").alias("n"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("total"),
        F.coalesce(F.var_pop("amount") * F.count("amount"), F.lit(0.0)).alias("squares"))


def loaded_days(payments: DataFrame) -> DataFrame:
    """``(customer_id, days)``: the days of each customer as one sorted list."""
    one = F.struct("day", "last_time", "n_times", "n", "total", "squares").cast(DAY)
    return daily_activity(payments).groupBy("customer_id").agg(F.sort_array(F.collect_list(one)).alias("days"))


def _together(a: Column, b: Column) -> Column:
    """The payments of two days as one, dated like the later one."""
    apart = b["total"] / b["n"] - a["total"] / a["n"]
    between = F.when((a["n"] > 0) & (b["n"] > 0), apart * apart * a["n"] * b["n"] / (a["n"] + b["n"])).otherwise(F.lit(0.0))
    return F.struct(b["day"].alias("day"), F.greatest(a["last_time"], b["last_time"]).alias("last_time"),
                    (a["n_times"] + b["n_times"]).alias("n_times"), (a["n"] + b["n"]).alias("n"),
                    (a["total"] + b["total"]).alias("total"), (a["squares"] + b["squares"] + between).alias("squares"))


def joined_days(a: Column, b: Column) -> Column:
    """Two lists of days as one, each day once; a null list is an empty one."""
    none = F.array().cast(DAYS)

    def add(done: Column, day: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        return F.when(last["day"] == day["day"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(_together(last, day)))) \
            .otherwise(F.concat(done, F.array(day)))

    return F.aggregate(F.array_sort(F.concat(F.coalesce(a, none), F.coalesce(b, none))), none, add)


def recency_edges(lookup: DataFrame) -> list[int]:
    """The first whole number of days above each edge of the recency bins; a lookup has a few bins."""
    rows = lookup.where("feature = 'Recency'").select(F.explode(F.array("lo", "hi")).alias("edge")).distinct().collect()
    return sorted({math.floor(r["edge"]) + 1 for r in rows if r["edge"] is not None and abs(r["edge"]) < 1_000_000})


def points_as_of(customers: DataFrame, as_of: dt.date, lookup: DataFrame, coefficients: dict[str, float]) -> DataFrame:
    """Points of ``customers(customer_id, days)`` at the midnight ``as_of``, from payments loaded before it.

    Returns customer_id, days, points, points_since (the earliest midnight from
    which on the points were the same, null counting as a value) and stale_on
    (the next midnight at which ageing alone may change them, null if none).
    All days must lie before ``as_of``.
    """
    edges = F.array(*map(F.lit, recency_edges(lookup))).cast("array<int>")
    upto = F.aggregate("days", F.array().cast(DAYS), lambda done, day: F.concat(done, F.array(
        F.when(F.size(done) > 0, _together(F.try_element_at(done, F.lit(-1)), day)).otherwise(day))))
    # Payments count from the midnight after they were loaded, up to that after the next ones were.
    steps = customers.select("customer_id", "days", F.posexplode(upto).alias("place", "sums")).select(
        "customer_id", "days", "sums", F.date_add("sums.day", 1).alias("first"),
        F.coalesce(F.get("days", F.col("place") + 1)["day"], F.lit(as_of)).alias("last"))
    # Recency is 0 at the first midnight that is not before the latest payment.
    last_day = F.to_date("sums.last_time")
    zero = F.date_add(last_day, (F.col("sums.last_time") > last_day.cast("timestamp_ntz")).cast("int"))
    passed = F.coalesce(F.transform(edges, lambda n: F.date_add(zero, n)), F.array().cast("array<date>"))
    moments = F.array_distinct(F.concat(F.array("first"), F.filter(passed, lambda d: (d > F.col("first")) & (d <= F.col("last")))))
    next_edge = F.array_min(F.filter(passed, lambda d: d > F.lit(as_of)))
    rfms = steps.select("customer_id", "days", next_edge.alias("stale_on"), zero.alias("zero"), "sums", F.explode(moments).alias("at")).select(
        "customer_id", "at", "days", "stale_on", F.date_diff("at", "zero").cast("long").alias("recency"),
        F.col("sums.n_times").alias("frequency"), F.when(F.col("sums.n") > 0, F.col("sums.total") / F.col("sums.n")).alias("monetary_value"),
        F.when(F.col("sums.n") > 1, F.sqrt(F.col("sums.squares") / (F.col("sums.n") - 1))).otherwise(F.lit(0.0)).alias("std_deviation"))
    scored = score_customers(rfms, lookup, coefficients, ["at", "days", "stale_on"])
    # Days and the next edge are those of the latest midnight; the points of all of them are a short list.
    whole = scored.groupBy("customer_id").agg(
        F.max_by(F.struct("days", "stale_on"), "at").alias("latest"), F.array_sort(F.collect_list(F.struct("at", "points"))).alias("history"))
    begin = F.get("history", F.lit(0))
    held = F.aggregate("history", begin, lambda run, now: F.when(run["points"].eqNullSafe(now["points"]), run).otherwise(now))
    return whole.select("customer_id", "latest.days", held.alias("held"), "latest.stale_on").select(
        "customer_id", "days", F.col("held.points").alias("points"), F.col("held.at").alias("points_since"), "stale_on")
