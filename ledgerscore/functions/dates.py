"""Day arithmetic and calendar features on ``timestamp_ntz`` columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def wall_clock(value: dt.datetime | dt.date | None) -> Column:
    """A ``timestamp_ntz`` literal of a naive date-time.

    Built from its ISO text: a Python ``datetime`` literal would be taken as
    an instant in the session time zone, which can move the wall clock.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_column(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    if isinstance(value, (dt.datetime, dt.date)):
        return wall_clock(value)
    return F.lit(value)


def whole_days_between(start, end) -> Column:
    """Whole days from ``start`` to ``end``, rounded down (negative when ``end`` is earlier).

    ``datediff`` counts calendar-date changes and ``timestampdiff(DAY)``
    truncates toward zero; both differ from flooring the elapsed time.  The
    difference of two ``timestamp_ntz`` values is a wall-clock interval, so
    taking it in exact decimal seconds keeps the result independent of the
    session time zone (no daylight-saving shifts).
    """
    seconds = (as_column(end) - as_column(start)).cast("interval second").cast("decimal(24,6)")
    return F.floor(seconds / F.lit(SECONDS_PER_DAY)).cast("bigint")


def plus_one_day(ts) -> Column:
    return as_column(ts) + F.expr("INTERVAL 1 DAY")


def hour_of(ts) -> Column:
    return F.hour(as_column(ts)).cast("int")


def month_of(ts) -> Column:
    return F.month(as_column(ts)).cast("int")


def weekday_of(ts) -> Column:
    """Day of week with Monday 0 and Sunday 6 (``dayofweek`` starts at Sunday 1)."""
    return F.weekday(as_column(ts)).cast("int")
