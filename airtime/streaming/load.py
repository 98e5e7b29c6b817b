"""Streaming load jobs for detections, the minute fact table and the channel report."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from airtime.functions.clock import HOUR, date_of, floor_to, utc_now
from airtime.functions.measures import minute_totals
from airtime.functions.names import fold
from airtime.operators.bloom import bloom_filter, bloom_split
from airtime.operators.detections import build_detections, with_audit_times, with_feed
from airtime.operators.intervals import prune_to_days
from airtime.operators.joins import join_by_key, union_by_name
from airtime.operators.midnight import split_into_day_segments
from airtime.operators.minutes import (
    FACT_COLUMNS,
    expand_minutes,
    mapped_day_segments,
    rated_candidates,
    standalone_candidates,
    estimate_time_range_count,
    without_repeats,
)
from airtime.operators.overlaps import SHARED_RULE, on_boundary
from airtime.operators.reports import (
    REPORT_TABLES,
    flag_group_columns,
    report_from_totals,
    roll_up_totals,
)
from airtime.operators.sizing import broadcast_if_allowed, broadcast_if_small
from airtime.plans.backfill import aired_channel_days, channel_day_key
from airtime.plans.derived import saved_assets_of
from airtime.plans.monthly_totals import MonthlyTotals
from airtime.plans.published import client_table
from airtime.plans.upserts import upsert_by_rank, replace_matching
from airtime.scratch import materialized
from airtime.sources.catalog import Sources
from airtime.sources.sizes import input_bytes
from airtime.sources.store import BY_CLIENT, TOMBSTONE, Store, Table, by_day
from airtime.streaming.batches import append_idempotent, for_each_batch
from airtime.threads import map_concurrently

# A large batch rewrites its date partitions if they hold at most this many bytes per incoming hit,
# about four times what the batch adds. This bounds write amplification.
_REWRITTEN_BYTES_PER_HIT = 128


def append_detections(
    hits: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Enrich and label incoming hits and append them to ``detections``."""
    table = client_table(store, "detections")
    detections = build_detections(
        sources.replacing(hits=hits), saved_assets_of(sources)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        append_idempotent(table, with_audit_times(batch, utc_now()), batch_id)

    return for_each_batch(detections, store, "detections", process_batch)


def maintain_minute_fact(
    hits: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Upsert into ``minute_fact``, preferring the longer airing regardless of arrival order.

    Hit rows are processed independently: a split version doesn't retract an unsplit one.
    """
    upsert_minutes = _make_minute_upserter(
        sources, store.table("minute_fact", by_day("event_minute"))
    )
    return for_each_batch(
        hits, store, "minute_fact", lambda batch, _: upsert_minutes(batch)
    )


def maintain_channel_report(
    hits: DataFrame, sources: Sources, store: Store
) -> DataStreamWriter:
    """Incrementally update ``minute_fact`` and ``report_channel``.

    A replaced minute can't be retracted from a max aggregate, so totals are stored per day and
    recomputed for the channel-days in each batch. The report for those channels is then rebuilt
    from the totals of closed months and of the remaining days.
    """
    fact_table = store.table("minute_fact", by_day("event_minute"))
    daily_table = store.table("daily_channel_totals", by_day("event_minute"))
    monthly_table = store.table("monthly_channel_totals", by_day("event_minute"))
    report_table = store.table(REPORT_TABLES[0], BY_CLIENT)
    upsert_minutes = _make_minute_upserter(sources, fact_table)

    def process_batch(batch: DataFrame, _: int) -> None:
        days = upsert_minutes(batch)
        aired = with_feed(batch.filter("visible").dropna(subset="local_stop"), sources)
        aired = aired_channel_days(aired.withColumnRenamed("media", "channel"), sources)
        with materialized(aired, "channel-days") as channel_days:
            affected = broadcast_if_small(channel_days)
            channel_key = channel_day_key()[:2]
            minutes = join_by_key(
                fact_table.read(days), affected, channel_day_key(), "left_semi"
            )
            daily_groups = minutes.groupBy(
                *flag_group_columns(0), date_of("event_minute").alias("event_minute")
            )
            replace_matching(
                daily_table,
                affected,
                daily_groups.agg(*minute_totals()),
                channel_day_key(),
                days,
            )
            version = daily_table.latest()
            monthly_totals = MonthlyTotals(
                monthly_table, version, version.slices(), level=0
            )
            open_day_totals = daily_table.read(monthly_totals.open_days, version)
            totals = join_by_key(
                monthly_totals.added_to(open_day_totals),
                affected,
                channel_key,
                "left_semi",
            )
            report = report_from_totals(
                roll_up_totals(totals, 0), sources["label_bridges"], 0
            )
            replace_matching(report_table, affected, report, channel_key)
            monthly_totals.keep(open_day_totals)

    return for_each_batch(hits, store, "channel_report", process_batch)


def _make_minute_upserter(
    sources: Sources, fact_table: Table
) -> Callable[[DataFrame], list[str]]:
    """Build a function that upserts hits into the minute fact and returns the affected days."""
    setup_steps = (saved_assets_of, partial(without_repeats, saved=True))
    assets, deduped_sources = map_concurrently(
        sources.spark, lambda step: step(sources), setup_steps
    )

    def upsert_minutes(hits: DataFrame) -> list[str]:
        segments = split_into_day_segments(
            hits.filter("visible").dropna(subset=["local_start", "local_stop"])
        )
        days = fact_table.slices_of(
            segments.select(F.col("local_start").alias("event_minute"))
        )
        ratings = prune_to_days(
            deduped_sources["audience_minutes"], "event_minute", days
        )
        batch_sources = deduped_sources.replacing(hits=hits, audience_minutes=ratings)
        detections = build_detections(batch_sources, broadcast_if_allowed(assets))
        version = fact_table.latest()
        num_ranges = estimate_time_range_count(hits, ratings)
        existing_dfs = (
            [fact_table.read(days, version, tombstones=True)]
            if num_ranges and version.number
            else []
        )
        if (
            num_ranges
            and sum(map(input_bytes, existing_dfs))
            <= hits.count() * _REWRITTEN_BYTES_PER_HIT
        ):
            with ExitStack() as stack:
                unaffected_dfs = []
                if existing_dfs:
                    hours = stack.enter_context(
                        materialized(_get_aired_hours(batch_sources), "hours")
                    )
                    ratings, affected, unaffected = _split_by_hours(
                        hours, ratings, *existing_dfs
                    )
                    existing_dfs, unaffected_dfs = [affected], [unaffected]
                candidates = rated_candidates(
                    mapped_day_segments(detections, batch_sources),
                    ratings,
                    num_ranges,
                    existing_dfs,
                )
                winners = union_by_name(
                    [SHARED_RULE.winners(candidates), *unaffected_dfs]
                )
                fact_rows = winners.withColumn(TOMBSTONE, on_boundary())
                fact_table.for_grouped(True).replace(fact_rows, days, based_on=version)
        else:
            new_candidates = standalone_candidates(detections, batch_sources)
            upsert_by_rank(
                fact_table,
                new_candidates,
                SHARED_RULE.slot(),
                SHARED_RULE.order(FACT_COLUMNS),
                days,
                on_boundary(),
            )
        return days

    return upsert_minutes


def _get_aired_hours(batch_sources: Sources) -> DataFrame:
    """Return the distinct hours a batch's hits can affect, per channel and rated series."""
    visible_hits = with_feed(
        batch_sources["hits"].filter("visible"), batch_sources
    ).withColumnRenamed("media", "channel")
    hour = floor_to("event_minute", HOUR).alias("event_minute")
    key_columns = ("market", "channel", "rated_territory", "rated_channel")
    return (
        expand_minutes(mapped_day_segments(visible_hits, batch_sources))
        .select(hour, *key_columns)
        .distinct()
    )


def _split_by_hours(
    hours: DataFrame, ratings: DataFrame, existing_minutes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the ratings and stored minutes that match ``hours``, then the unmatched minutes.

    ``hours`` should be materialized. Matching uses Bloom filters, so false positives are possible.
    """
    hour = floor_to("event_minute", HOUR)
    num_hours = hours.count()
    series_hours = hours.select("event_minute", "rated_territory", "rated_channel")
    series_hours = series_hours.toDF("event_minute", "territory", "channel")
    ratings = bloom_filter(
        ratings, series_hours, [hour, fold("territory"), fold("channel")], num_hours
    )
    return ratings, *bloom_split(
        existing_minutes, hours, [hour, fold("market"), fold("channel")], num_hours
    )
