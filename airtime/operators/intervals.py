"""Split time intervals into fixed-size bins so that range joins become equi-joins."""

from __future__ import annotations

import operator
from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airtime.functions.clock import (
    DAY,
    MICROSECOND,
    date_of,
    from_ticks,
    interval,
    start_of_day,
    to_ticks,
)
from airtime.operators.sizing import is_small

_STEPS_PER_CHUNK = 4096
_MAX_DAY_RANGES = 32

# A bin of this width holds at most 100,000 distinct timestamps.
_TIME_EPSILON = timedelta(milliseconds=100)


def explode_range(
    df: DataFrame, output_col: str, first: Column, last: Column
) -> DataFrame:
    """Emit one row per integer from ``first`` through ``last``, or none for a null or empty range.

    Ranges are generated in chunks so that a bad interval spanning years never builds a huge array.
    """
    low = F.col("_first")
    high = F.col("_last")
    chunk_start = F.col("_chunk")
    chunk_starts = F.when(low <= high, F.sequence(low, high, F.lit(_STEPS_PER_CHUNK)))
    chunk_values = F.sequence(
        chunk_start, F.least(chunk_start + (_STEPS_PER_CHUNK - 1), high)
    )
    return (
        df.withColumns({"_first": first, "_last": last})
        .withColumn("_chunk", F.explode(chunk_starts))
        .withColumn(output_col, F.explode(chunk_values))
        .drop("_first", "_last", "_chunk")
    )


def explode_time_units(
    df: DataFrame, output_col: str, start_col: str, stop_col: str, unit: timedelta
) -> DataFrame:
    """Emit one row per time unit that a row's interval overlaps for a positive duration.

    The interval is half-open, ``[start_col, stop_col)``. ``output_col`` holds the unit's start.
    """
    non_empty = df.filter(F.col(start_col) < F.col(stop_col))
    last_tick = to_ticks(F.col(stop_col) - interval(MICROSECOND), unit)
    exploded = explode_range(
        non_empty, output_col, to_ticks(start_col, unit), last_tick
    )
    return exploded.withColumn(output_col, from_ticks(output_col, unit))


def to_disjoint_intervals(
    intervals: DataFrame, keys: Sequence[str], start_col: str, stop_col: str
) -> DataFrame:
    """Return the keys and bounds of non-overlapping intervals that cover the same time per key.

    Keys must be non-null, and each key's start times must fall within a span of minutes. Only the
    longest interval per start time is kept, and the sweep runs in time bins so that no task has
    to sort an entire hot key. Input small enough for a single task skips these extra shuffles.
    """
    preceding_frame = (Window.unboundedPreceding, -1)
    is_non_empty = F.col(start_col) < F.col(stop_col)
    if is_small(intervals):
        preceding_intervals = (
            Window.partitionBy(*keys)
            .orderBy(start_col, stop_col)
            .rowsBetween(*preceding_frame)
        )
        trimmed_start = F.greatest(
            start_col, F.max(stop_col).over(preceding_intervals)
        ).alias(start_col)
        return intervals.select(*keys, trimmed_start, stop_col).filter(is_non_empty)
    longest = (
        intervals.groupBy(start_col, *keys)
        .agg(F.max(stop_col).alias(stop_col))
        .withColumn("moment", to_ticks(start_col, _TIME_EPSILON))
    )
    bin_key = ["moment", *keys]
    preceding_bins = (
        Window.partitionBy(*keys).orderBy("moment").rowsBetween(*preceding_frame)
    )
    preceding_in_bin = (
        Window.partitionBy(*bin_key).orderBy(start_col).rowsBetween(*preceding_frame)
    )
    bin_coverage = (
        longest.groupBy(*bin_key)
        .agg(F.max(stop_col).alias(stop_col))
        .select(*bin_key, F.max(stop_col).over(preceding_bins).alias("covered"))
    )
    trimmed_start = F.greatest(
        start_col, "covered", F.max(stop_col).over(preceding_in_bin)
    ).alias(start_col)
    return (
        longest.join(bin_coverage, bin_key)
        .select(*keys, trimmed_start, stop_col)
        .filter(is_non_empty)
    )


def collect_distinct_days(df: DataFrame, time_col: str) -> list[date]:
    """Collect the distinct non-null dates in ``time_col``, in ascending order."""
    return sorted(
        day for (day,) in df.select(date_of(time_col)).dropna().distinct().collect()
    )


def prune_to_days(
    df: DataFrame, time_col: str, days: Collection[date | str]
) -> DataFrame:
    """Filter to at least the given days, using a predicate that can be pushed down to the scan.

    Each run of consecutive days becomes one range. If there are too many ranges, the closest
    ones are merged, so the result may include other days.
    """
    if not days:
        return df.limit(0)
    sorted_days = sorted({date.fromisoformat(str(day)) for day in days})
    gaps = [
        (next_day - prev_day, prev_day, next_day)
        for prev_day, next_day in pairwise(sorted_days)
    ]
    largest_gaps = sorted(gap for gap in gaps if gap[0] > DAY)[-_MAX_DAY_RANGES:]
    boundary_days = sorted(
        [
            sorted_days[0],
            sorted_days[-1],
            *(day for _, *gap_bounds in largest_gaps for day in gap_bounds),
        ]
    )
    day_starts = [start_of_day(F.lit(str(day))) for day in boundary_days]
    range_predicates = (
        (F.col(time_col) >= first) & (F.col(time_col) < last + interval(DAY))
        for first, last in zip(day_starts[::2], day_starts[1::2])
    )
    return df.filter(reduce(operator.or_, range_predicates))
