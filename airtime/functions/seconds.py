"""Allocate an airing's duration, in seconds, to clock minutes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from airtime.functions.clock import MINUTE, interval, integer_divide


def credited_seconds(start: Column, stop: Column, minute_start: Column) -> Column:
    """Return the whole seconds credited to the minute that begins at ``minute_start``.

    All three arguments are ticks in seconds (see ``clock.to_ticks``). An airing within one clock
    minute is credited with its duration. A longer one is credited with the aired seconds of its
    first and last minutes, and 60 for any other. A null ``minute_start`` matches neither the
    first nor the last minute, so it counts in full.
    """
    first_minute = integer_divide(start, 60)
    return (
        F.when(first_minute == integer_divide(stop, 60), stop - start)
        .when(stop - minute_start < 60, stop % 60)
        .when(minute_start == first_minute * 60, 60 - start % 60)
        .otherwise(60)
    )


def overlap_seconds(start: Column, stop: Column, minute_start: Column) -> Column:
    """Return the exact seconds of a span within a minute it overlaps. Arguments are timestamps."""
    overlap = F.least(stop, minute_start + interval(MINUTE)) - F.greatest(
        start, minute_start
    )
    return overlap.cast("decimal(9,6)")
