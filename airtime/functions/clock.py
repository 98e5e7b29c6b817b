"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

``date_trunc``, ``date_format`` and ``timestamp_diff`` convert naive timestamps through the session
time zone, which shifts times that fall in a daylight-saving gap. This module uses interval
arithmetic from a fixed origin instead. The origin is 0001-01-01, so tick counts are never
negative and integer division is equivalent to floor division.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, for use as a run timestamp."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``F.lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    """Build an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division of two integers or two intervals, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def elapsed(
    start: Column | str, stop: Column | str, unit: timedelta = MICROSECOND
) -> Column:
    """Count the whole units from ``start`` to ``stop``, truncating toward zero."""
    return integer_divide(_to_column(stop) - _to_column(start), interval(unit))


def to_ticks(ts: Column | str, unit: timedelta) -> Column:
    """Convert a timestamp to the number of whole units since the origin."""
    return elapsed(F.expr(_ORIGIN), ts, unit)


def from_ticks(ticks: Column | str, unit: timedelta) -> Column:
    """Return the timestamp at which a tick starts; the inverse of :func:`to_ticks`."""
    return F.expr(_ORIGIN) + interval(unit) * _to_column(ticks)


def seconds_between(start: Column | str, stop: Column | str) -> Column:
    """Count the second boundaries crossed from ``start`` to ``stop``, e.g. 1 for 0.9 s to 1.1 s."""
    return to_ticks(stop, SECOND) - to_ticks(start, SECOND)


def floor_to(ts: Column | str, unit: timedelta) -> Column:
    """Truncate a timestamp to the given unit."""
    return from_ticks(to_ticks(ts, unit), unit)


def date_of(ts: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return _to_column(ts).cast("date")


def start_of_day(ts: Column | str) -> Column:
    """Return 00:00 on the day of a date or timestamp."""
    return date_of(ts).cast("timestamp_ntz")


def at_time(day: Column | str, since_midnight: Column) -> Column:
    """Build a timestamp from the date part of ``day`` and an interval since midnight."""
    return start_of_day(day) + since_midnight


def time_of_day(ts: Column | str) -> Column:
    """Return the interval since midnight, including fractional seconds."""
    return _to_column(ts) - start_of_day(ts)


def crosses_midnight(start: Column | str, stop: Column | str) -> Column:
    """Return whether ``stop`` falls on the day after ``start``, or null if either is null."""
    return F.datediff(date_of(stop), date_of(start)) == 1


def to_seconds(microseconds: Column) -> Column:
    """Convert exact microsecond totals to seconds, as doubles for display."""
    return microseconds.cast("double") / 1e6
