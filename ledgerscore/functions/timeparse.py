"""Parsing of event-time text into wall-clock timestamps without a zone.

The payment log carries its event time as text.  The strict form is exactly
``yyyy-MM-ddTHH:mm:ss`` with an optional trailing ``Z``; the loose form also
accepts a space in place of the ``T``.  Anything else, including impossible
dates such as February 30th or a 60th second, becomes null instead of failing
the job.  The parse is a pure column expression (a regular-expression guard
and ``try_make_timestamp_ntz``), so it stays inside whole-stage code
generation and does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts: date, 'T' (or, loosely, a space), time, optional 'Z', end of text.
STRICT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"
LOOSE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def _digits(text: Column, start: int, length: int) -> Column:
    return F.substring(text, start, length).try_cast("int")


def _parse(text: Column, pattern: str) -> Column:
    second = _digits(text, 18, 2)
    stamp = F.try_make_timestamp_ntz(
        _digits(text, 1, 4), _digits(text, 6, 2), _digits(text, 9, 2),
        _digits(text, 12, 2), _digits(text, 15, 2), second)
    return F.when(text.rlike(pattern) & (second < 60) & (_digits(text, 1, 4) >= 1), stamp)


def strict_event_time(text: Column | str) -> Column:
    """Timestamp of ``yyyy-MM-ddTHH:mm:ss[Z]`` text naming a real time, else null."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(text, STRICT_TIME_PATTERN)


def loose_event_time(text: Column | str) -> Column:
    """As :func:`strict_event_time`, also accepting a space between date and time."""
    text = F.col(text) if isinstance(text, str) else text
    return _parse(text, LOOSE_TIME_PATTERN)
