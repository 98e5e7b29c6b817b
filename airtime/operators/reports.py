"""Aggregate the minute fact to hours aired and audience per channel, sport, discipline and event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import date_of
from airtime.functions.measures import merged_totals, minute_totals, report_measures
from airtime.functions.names import fold
from airtime.operators.joins import union_by_name
from airtime.operators.sizing import broadcast_if_tiny, repartition_by_key

# The report tables, from level 0 to level 3. Each level adds one content column.
REPORT_TABLES = ("report_channel", "report_sport", "report_discipline", "report_event")
CONTENT_COLUMNS = ("sport", "discipline", "event")
LEVELS = range(len(REPORT_TABLES))

# Maps each detection flag to the bridge that supplies its report labels.
BRIDGES = {"is_prime": "prime", "is_live": "live", "medal_ceremony": "medal"}


def channel_list(channels: Sequence[str] | None) -> list[str] | None:
    """Return the display channels as a list, or ``None`` for all channels."""
    if isinstance(channels, str):
        raise TypeError("channels must be a list of names, not one string")
    return None if channels is None else list(channels)


def filter_channels(
    fact: DataFrame, channels: Sequence[str] | None, column: str = "channel"
) -> DataFrame:
    """Filter to the given display channels. ``None`` keeps all rows."""
    if channels is None:
        return fact
    return fact.filter(
        fold(column).isin([fold(F.lit(name)) for name in channel_list(channels)])
    )


def flag_group_columns(level: int) -> list[str]:
    """Return a level's grouping columns, used before flags are mapped to labels."""
    return ["client_id", "market", "channel", *CONTENT_COLUMNS[:level], *BRIDGES]


def flag_totals(fact: DataFrame, level: int) -> DataFrame:
    """Aggregate minutes by flag combination and unnormalized names."""
    return fact.groupBy(*flag_group_columns(level)).agg(*minute_totals())


def totals_by_day(fact: DataFrame) -> DataFrame:
    """Compute daily flag totals at the finest grain, with the date aliased as ``event_minute``."""
    day = date_of("event_minute").alias("event_minute")
    return fact.groupBy(day, *flag_group_columns(max(LEVELS))).agg(*minute_totals())


def roll_up_totals(totals: DataFrame, level: int) -> DataFrame:
    """Roll up finer-grained totals to ``level``."""
    return totals.groupBy(*flag_group_columns(level)).agg(*merged_totals())


def bridge_links(bridges: DataFrame, flag: str) -> DataFrame:
    """Return one flag's bridge rows: the normalized ``link`` and its ``report_label``."""
    bridge = bridges.filter(fold("bridge") == BRIDGES[flag])
    return broadcast_if_tiny(
        bridge.select(fold("flag_link").alias("link"), "report_label")
    )


def with_labels(df: DataFrame, bridges: DataFrame) -> DataFrame:
    """Fan out each row to every combination of its flags' labels; drop rows with an unmapped flag."""
    for flag in BRIDGES:
        joined = df.join(bridge_links(bridges, flag), fold(flag) == F.col("link"))
        df = joined.withColumn(flag, F.col("report_label")).drop("link", "report_label")
    return df


def with_label_count(df: DataFrame, bridges: DataFrame) -> DataFrame:
    """Add ``label_count``: how many rows :func:`with_labels` would produce per row, possibly 0."""
    df = df.withColumn("label_count", F.lit(1))
    for flag in BRIDGES:
        label_counts = (
            bridge_links(bridges, flag)
            .groupBy("link")
            .agg(F.count("*").alias("labels"))
        )
        df = (
            df.join(label_counts, fold(flag) == F.col("link"), "left")
            .withColumn("label_count", F.col("label_count") * F.zeroifnull("labels"))
            .drop("link", "labels")
        )
    return df


def report_from_totals(
    totals: DataFrame, bridges: DataFrame, level: int, group_by: Sequence[str] = ()
) -> DataFrame:
    """Build one report level from its flag totals, using the spelling of each name that sorts first.

    The label joins multiply rows about eightfold, so they run after the last shuffle, which
    co-locates all totals for a client, market, channel and content. A separate report is
    produced for each value of the ``group_by`` columns.
    """
    dimensions = ["market", "channel", *CONTENT_COLUMNS[:level]]
    scope_cols = [*group_by, "client_id"]
    keys = {f"{name}_key": fold(name) for name in dimensions}
    # min() on strings forces a sort-based aggregation; a leading hash keeps comparisons cheap.
    hashed = totals.withColumns(keys).withColumn(
        "subject_hash", F.xxhash64(*scope_cols, *keys)
    )
    return (
        with_labels(repartition_by_key(hashed, "subject_hash"), bridges)
        .groupBy("subject_hash", *map(fold, BRIDGES), *scope_cols, *keys)
        .agg(
            *(F.min(name).alias(name) for name in (*dimensions, *BRIDGES)),
            *merged_totals(),
        )
        .select(*group_by, *flag_group_columns(level), *report_measures())
    )


def build_all_levels(
    totals: DataFrame, bridges: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Build the :func:`union_levels` output per ``group_by`` value in one pass over the finest totals."""
    level = F.col("report_level")
    finest_level = max(LEVELS)
    group_by = [*group_by, "report_level"]
    level_totals = (
        totals.groupBy(*group_by[:-1], *flag_group_columns(finest_level))
        .agg(*merged_totals())
        .withColumn("report_level", F.explode(F.lit(list(LEVELS))))
        .withColumns(
            {
                name: F.when(level > i, F.col(name))
                for i, name in enumerate(CONTENT_COLUMNS)
            }
        )
        .groupBy(*group_by, *flag_group_columns(finest_level))
        .agg(*merged_totals())
    )
    return report_from_totals(level_totals, bridges, finest_level, group_by)


def build_report(fact: DataFrame, bridges: DataFrame, level: int) -> DataFrame:
    """Build one report level directly from minute fact rows."""
    return report_from_totals(flag_totals(fact, level), bridges, level)


def union_levels(reports: Sequence[DataFrame]) -> DataFrame:
    """Union reports, given in order from level 0, and tag each with its ``report_level``."""
    finest_first = reversed(list(enumerate(reports)))
    return union_by_name(
        df.select(F.lit(level).alias("report_level"), "*") for level, df in finest_first
    )
