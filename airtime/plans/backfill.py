"""Recompute the minute fact for selected channels and days.

A change can leave a minute empty or remove its winner, promoting a runner-up that isn't stored.
Every change (to hits, ratings or the channel map) is therefore mapped to the *channel days* it
affects, and those are recomputed from all of their detections.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from airtime.functions.clock import DAY, date_of
from airtime.functions.names import fold, normalize_columns
from airtime.operators.bloom import bloom_semi_join
from airtime.operators.intervals import collect_distinct_days, prune_to_days
from airtime.operators.joins import join_by_key, diff_by_key
from airtime.operators.midnight import split_hit_ids, drop_superseded
from airtime.operators.minutes import (
    mapped_day_segments,
    rated_candidates,
    rated_minutes,
    filter_referenced_ratings,
    estimate_time_range_count,
    without_repeats,
)
from airtime.operators.overlaps import OverlapRule
from airtime.operators.sizing import broadcast_if_small, is_small, repartition_if_small
from airtime.plans.upserts import differing_slices
from airtime.scratch import materialize
from airtime.sources.catalog import Sources
from airtime.sources.schemas import TEXT, columns
from airtime.sources.store import Table

# Market and channel are normalized. The date is named event_minute to match the minute rows.
CHANNEL_DAY_SCHEMA = columns(market=TEXT, channel=TEXT, event_minute=DateType())


def channel_day_key() -> list[Column]:
    """Return the (market, channel, date) key expressions for a minute row."""
    return [fold("market"), fold("channel"), date_of("event_minute")]


def distinct_channel_days(minutes: DataFrame) -> DataFrame:
    """Return the distinct channel days in the given minute rows."""
    return minutes.select(channel_day_key()).toDF(*CHANNEL_DAY_SCHEMA.names).distinct()


def aired_channel_days(detections: DataFrame, sources: Sources) -> DataFrame:
    """Return the channel days on which the detections have candidate minutes."""
    return distinct_channel_days(dated_segments(detections, sources))


def channel_days_affected_by_hits(
    changed: DataFrame, detections: DataFrame, sources: Sources
) -> DataFrame:
    """Return the channel days of changed detections and of versions superseded by split hits.

    Superseded versions can fall on any day. Hit IDs are assigned chronologically, so filtering
    on the ID range of the split hits lets the scan skip most files.
    """
    split_ids = split_hit_ids(changed).select("hit_id")
    min_id, max_id = split_ids.agg(F.min("hit_id"), F.max("hit_id")).first()
    if min_id is not None:
        in_range = detections.filter(F.col("hit_id").between(min_id, max_id))
        versions = bloom_semi_join(
            in_range, materialize(split_ids, "split-hits"), ["hit_id"]
        )
        changed = changed.unionByName(versions, allowMissingColumns=True)
    return aired_channel_days(changed, sources)


def channel_days_affected_by_ratings(ratings: DataFrame, sources: Sources) -> DataFrame:
    """Return the channel days that use these ratings, by reverse lookup in the name maps."""
    days = distinct_channel_days(ratings.withColumnRenamed("territory", "market"))
    for column, name_map in (("market", "country_map"), ("channel", "channel_map")):
        lookup = sources[name_map].select(
            fold("audience_name").alias(column), "display_name"
        )
        days = days.join(lookup.distinct(), column).withColumn(
            column, fold("display_name")
        )
        days = days.select(*CHANNEL_DAY_SCHEMA.names)
    return days.distinct()


def recompute_channel_days(
    channel_days: DataFrame,
    detections: DataFrame | Table,
    sources: Sources,
    fact: Table,
    rule: OverlapRule,
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the minutes of the materialized ``channel_days``; return the old and new rows.

    Reads of detections, ratings and minutes are pruned to those days, plus detections that cross
    midnight. Only partitions in which a minute actually changes are rewritten.
    """
    days = collect_distinct_days(channel_days, "event_minute")
    version = fact.latest()
    if isinstance(detections, Table):
        detections = detections.read(days=days)
    pruned = prune_to_days(
        detections, "local_start", [*days, *(day - DAY for day in days)]
    )
    segments = dated_segments(drop_superseded(pruned, among=detections), sources)
    day_filter = _ChannelDayFilter(channel_days)
    segments = materialize(day_filter.inside(segments), "pieces")
    new, is_range_partitioned = resolve_winning_minutes(segments, sources, days, rule)
    existing = prune_to_days(
        fact.read(version=version, days=days), "event_minute", days
    )
    old = day_filter.inside(existing)
    if partitions := differing_slices(fact, old, new):
        updates = fact.within(new, partitions)
        # A broadcast filter doesn't shuffle, so the retained rows keep their files' grouping.
        is_grouped = day_filter.is_broadcast and not is_small(
            fact.read(partitions, version)
        )
        if is_grouped and not is_range_partitioned:
            updates = fact.grouped(updates)
        rows = day_filter.outside(fact.read(partitions, version)).unionByName(updates)
        fact.for_grouped(is_grouped).replace(rows, partitions, based_on=version)
    return old, new


class _ChannelDayFilter:
    """Filter by materialized channel days. Large sets broadcast one row per channel if it fits."""

    def __init__(self, channel_days: DataFrame):
        self._touched = channel_days
        self._by_channel = None
        if not is_small(channel_days):
            days = F.sort_array(F.collect_set(date_of("event_minute"))).alias("_days")
            channels = channel_days.groupBy(
                *normalize_columns("market", "channel")
            ).agg(days)
            channels = materialize(channels, "channels")
            self._by_channel = F.broadcast(channels) if is_small(channels) else None
        self.is_broadcast = is_small(channel_days) or self._by_channel is not None

    def inside(self, df: DataFrame) -> DataFrame:
        if self._by_channel is None:
            return bloom_semi_join(df, self._touched, channel_day_key())
        return self._where_listed(df, True)

    def outside(self, df: DataFrame) -> DataFrame:
        if self._by_channel is None:
            return join_by_key(
                df, broadcast_if_small(self._touched), channel_day_key(), "left_anti"
            )
        return self._where_listed(df, False)

    def _where_listed(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        *channel_key, day = channel_day_key()
        joined = join_by_key(df, self._by_channel, channel_key, "left", ["_days"])
        has_day = F.array_contains("_days", day).eqNullSafe(True)
        return joined.filter(has_day == keep_matches).drop("_days")


def resolve_winning_minutes(
    segments: DataFrame, sources: Sources, days: list[date], rule: OverlapRule
) -> tuple[DataFrame, bool]:
    """Resolve overlaps between materialized segments on the given days.

    Return the materialized winning minutes and whether they are partitioned by time range.
    """
    ratings = filter_referenced_ratings(
        segments, prune_to_days(sources["audience_minutes"], "event_minute", days)
    )
    ratings = without_repeats(sources.replacing(audience_minutes=ratings))[
        "audience_minutes"
    ]
    if num_ranges := estimate_time_range_count(segments, ratings):
        candidates = rated_candidates(segments, ratings, num_ranges)
    else:
        candidates = rated_minutes(repartition_if_small(segments), ratings)
    return materialize(rule.resolve(candidates), "minutes"), bool(num_ranges)


def minute_changes(
    old: DataFrame, new: DataFrame, rule: OverlapRule, with_audience: bool = False
) -> DataFrame:
    """Return the inserts, updates and deletes between two snapshots of the minute fact."""
    renames = {"detection_seconds": "seconds", "average_audience": "audience"}
    old, new = (snapshot.withColumnsRenamed(renames) for snapshot in (old, new))
    value_cols = [
        "client_id",
        "hit_id",
        "seconds",
        *(["audience"] if with_audience else []),
    ]
    client_key = [F.col("client_id").alias("owner")] if rule.per_client else []
    changes = diff_by_key(
        old,
        new,
        [*normalize_columns("market", "channel"), "event_minute", *client_key],
        value_cols,
    )
    change_type = (
        F.when(~F.col("in_old"), "insert")
        .when(~F.col("in_new"), "delete")
        .otherwise("update")
    )
    return changes.select(
        "market",
        "channel",
        "event_minute",
        change_type.alias("change_type"),
        *(f"{side}_{name}" for side in ("old", "new") for name in value_cols),
    )


def dated_segments(detections: DataFrame, sources: Sources) -> DataFrame:
    """Split detections into daily segments, with ``event_minute`` set to the segment start.

    All minutes of a segment fall on its start date, so the start determines their channel day.
    """
    deduped_sources = sources.replacing(channel_map=sources["channel_map"].distinct())
    segments = mapped_day_segments(
        detections.dropna(subset="local_start"), deduped_sources
    )
    return segments.withColumn("event_minute", F.col("local_start"))
