"""Time series with at most one row per channel and minute, and window functions over them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from airtime.functions.clock import (
    MICROSECOND,
    MINUTE,
    from_ticks,
    to_ticks,
    integer_divide,
)
from airtime.functions.names import normalize_columns
from airtime.operators.minutes import MINUTES_PER_DAY

RATED_SERIES_KEY = ["territory", "channel"]
AIRED_SERIES_KEY = ["market", "channel"]


def audience_series(audience: DataFrame) -> DataFrame:
    """Return the maximum non-negative audience per normalized series key and exact minute."""
    is_minute_aligned = (
        to_ticks("event_minute", MICROSECOND) % (MINUTE // MICROSECOND) == 0
    )
    return (
        audience.dropna(subset=RATED_SERIES_KEY)
        .filter(is_minute_aligned & (F.col("average_audience") >= 0))
        .groupBy(
            *normalize_columns(*RATED_SERIES_KEY),
            to_ticks("event_minute", MINUTE).alias("minute_no"),
        )
        .agg(F.max("average_audience").alias("average_audience"))
        .withColumn("event_minute", from_ticks("minute_no", MINUTE))
    )


def aired_series(fact: DataFrame, *columns: Column | str) -> DataFrame:
    """Select normalized market and channel, ``minute_no`` and ``columns``, dropping null series keys."""
    minute_no = to_ticks("event_minute", MINUTE).alias("minute_no")
    return fact.dropna(subset=AIRED_SERIES_KEY).select(
        *normalize_columns(*AIRED_SERIES_KEY), minute_no, *columns
    )


def with_series_windows(
    df: DataFrame,
    series_keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` minutes back and ``after`` minutes ahead.

    The window is partitioned by series and day, so a long series is spread across tasks. Rows
    near midnight are replicated into the adjacent day's partition to keep its frames complete.
    """
    minute = F.col("minute_no")
    first_day, last_day = (
        integer_divide(bound, MINUTES_PER_DAY)
        for bound in (minute - after, minute + before)
    )
    days = F.sequence(first_day, last_day)
    partition_cols = [*series_keys, "_day"]
    window = Window.partitionBy(F.xxhash64(*partition_cols), *partition_cols).orderBy(
        "minute_no"
    )
    return (
        df.withColumn("_day", F.explode(days))
        .withColumns(build_columns(window))
        .filter(F.col("_day") == integer_divide(minute, MINUTES_PER_DAY))
        .drop("_day")
    )
