"""Streaming jobs over raw hits: latest versions, hourly airtime and coverage blocks."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtime.functions.clock import (
    HOUR,
    date_of,
    elapsed,
    floor_to,
    interval,
    to_seconds,
)
from airtime.operators.airings import (
    AIRING_KEY,
    BLOCK_GAP,
    extract_airings,
    split_by_time_unit,
    summarize_blocks,
    with_blocks,
)
from airtime.operators.assets import with_owner
from airtime.operators.intervals import explode_time_units
from airtime.operators.sizing import broadcast_if_small
from airtime.plans.upserts import upsert_by_rank, replace_with_diff
from airtime.scratch import materialized
from airtime.sources.catalog import Sources
from airtime.sources.store import Store, by_day
from airtime.streaming.batches import for_each_batch, append_to_journal

# Colocate ids issued around the same time while bounding the number of partitions.
BY_ID_RANGE = "pmod(hit_id DIV 1048576, 256)"

# Partition blocks by date, or by start and end date if they span multiple days.
BY_DAYS_COVERED = (
    "array_join(array_distinct(array(date(block_start), date(block_stop))), '_')"
)

_FEED_HOUR_KEYS = ["hour", "media_id"]
_INTERVAL_COLUMNS = [*_FEED_HOUR_KEYS, "since", "until"]

# Tiebreakers for versions of a hit recorded at the same time, sorted in descending order.
_VERSION_TIEBREAKERS = (
    "utc_stop",
    "utc_start",
    "local_stop",
    "local_start",
    "asset_id",
    "media_id",
)


def maintain_latest_hits(
    hits: DataFrame, store: Store, partition_by: str = BY_ID_RANGE
) -> DataStreamWriter:
    """Upsert each hit's latest version into ``latest_hits``, treating hidden ones as deletes."""
    table = store.table("latest_hits", partition_by)
    is_hidden = ~F.col("visible").eqNullSafe(True)
    newest_first = [
        F.desc("recorded_utc"),
        is_hidden.desc(),
        *map(F.desc, _VERSION_TIEBREAKERS),
    ]

    def process_batch(batch: DataFrame, _: int) -> None:
        upsert_by_rank(
            table,
            batch,
            ["hit_id"],
            newest_first,
            table.slices_of(batch),
            deleted=is_hidden,
        )

    return for_each_batch(hits, store, "latest_hits", process_batch)


def maintain_hourly_airtime(
    hits: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Maintain ``hourly_airtime``: distinct airings and seconds per client, feed and UTC hour."""
    journal = store.table("hourly_airings", by_day("hour_utc"))
    totals_table = store.table("hourly_airtime", by_day("hour_utc"))
    group_keys = ["client_id", "media_id", "hour_utc"]
    hourly_airings = split_by_time_unit(
        with_owner(extract_airings(hits), sources), "hour_utc", HOUR
    ).select(
        "client_id", "hour_utc", *AIRING_KEY, elapsed("start", "stop").alias("aired")
    )

    def aggregate_totals(airings: DataFrame) -> DataFrame:
        seconds = to_seconds(F.sum("aired")).alias("aired_seconds")
        return (
            airings.distinct()
            .groupBy(*group_keys)
            .agg(F.count("*").alias("airings"), seconds)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        airings = append_to_journal(journal, batch, batch_id)
        version = totals_table.ensure(aggregate_totals(airings.new).schema).latest()
        with materialized(
            airings.new.select(*group_keys).distinct(), "hours"
        ) as affected_hours:
            affected_airings, stale_totals = (
                df.join(broadcast_if_small(affected_hours), group_keys, "left_semi")
                for df in (airings.all, totals_table.read(airings.slices, version))
            )
            replace_with_diff(
                totals_table, stale_totals, aggregate_totals(affected_airings), version
            )

    return for_each_batch(hourly_airings, store, "hourly_airtime", process_batch)


def maintain_coverage_blocks(
    hits: DataFrame, store: Store, gap: timedelta = BLOCK_GAP
) -> DataStreamWriter:
    """Incrementally update ``coverage_blocks``, merging blocks connected by a late airing.

    Only stored blocks within ``gap`` of a new airing are recomputed, and only their date
    partitions are read.
    """
    journal = store.table("airings", by_day("utc_start"))
    blocks_table = store.table("coverage_blocks", BY_DAYS_COVERED)

    def build_blocks(airings: DataFrame) -> DataFrame:
        return summarize_blocks(
            with_blocks(airings.select(*AIRING_KEY).distinct(), gap)
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_airings = append_to_journal(journal, batch, batch_id).new
        version = blocks_table.latest()
        if not version.number:
            blocks_table.replace(build_blocks(new_airings))
            return
        with materialized(
            _explode_padded_intervals(build_blocks(new_airings), gap), "arrivals"
        ) as incoming:
            days = _days_of(incoming)
            partitions = [
                name
                for name in version.folders
                if any(_partition_covers_day(name, day) for day in days)
            ]
            overlap_condition = "block_start < until AND since < block_stop"
            existing = _explode_padded_intervals(
                blocks_table.read(partitions, version)
            ).drop("since", "until")
            affected = existing.join(
                broadcast_if_small(incoming.select(*_INTERVAL_COLUMNS)), _FEED_HOUR_KEYS
            )
            affected = (
                affected.filter(overlap_condition)
                .select(*blocks_table.read([], version).columns)
                .distinct()
            )
            with materialized(affected, "blocks") as stale_blocks:
                stale_intervals = _explode_padded_intervals(stale_blocks).select(
                    *_INTERVAL_COLUMNS
                )
                airings = journal.read(_days_of(stale_intervals)).withColumn(
                    "hour", floor_to("utc_start", HOUR)
                )
                in_interval = F.col("utc_start").between(F.col("since"), F.col("until"))
                block_airings = (
                    airings.join(stale_intervals, _FEED_HOUR_KEYS)
                    .filter(in_interval)
                    .select(*AIRING_KEY)
                )
                replace_with_diff(
                    blocks_table,
                    stale_blocks,
                    build_blocks(block_airings.union(new_airings.select(*AIRING_KEY))),
                    version,
                )

    return for_each_batch(
        extract_airings(hits), store, "coverage_blocks", process_batch
    )


def _explode_padded_intervals(
    blocks: DataFrame, padding: timedelta = timedelta(0)
) -> DataFrame:
    """Add padded bounds ``since`` and ``until``, then explode to one row per block and ``hour``."""
    padded_bounds = {
        "since": F.col("block_start") - interval(padding),
        "until": F.col("block_stop") + interval(padding),
    }
    return explode_time_units(
        blocks.withColumns(padded_bounds), "hour", "since", "until", HOUR
    )


def _days_of(intervals: DataFrame) -> list[str]:
    return [
        str(day) for (day,) in intervals.select(date_of("hour")).distinct().collect()
    ]


def _partition_covers_day(partition: str, day: str) -> bool:
    bounds = partition.split("_")
    return bounds[0] <= day <= bounds[-1]
