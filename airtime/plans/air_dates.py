"""Reload a range of air dates for all of a store's clients, leaving other dates unchanged."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airtime.functions.clock import DAY, date_of, interval, start_of_day, utc_now
from airtime.operators.joins import union_by_name
from airtime.operators.midnight import is_split, drop_superseded
from airtime.plans.backfill import dated_segments, resolve_winning_minutes
from airtime.plans.derived import derive_assets, derive_detections
from airtime.plans.pending import publish_detection_changes
from airtime.plans.reporting import Reporting
from airtime.plans.scope import get_merge_scope
from airtime.plans.upserts import COUNT_DELTA_COLUMN, differing_slices, row_changes
from airtime.scratch import materialize
from airtime.sources.catalog import Sources
from airtime.sources.store import Store, Table, TableVersion
from airtime.threads import run_concurrently


def reload_air_dates(
    sources: Sources,
    store: Store,
    start_date: date,
    end_date: date,
    channels: Sequence[str] | None,
) -> DataFrame:
    """Reload ``start_date`` to ``end_date`` inclusive and return :func:`summarize_daily_changes`.

    Afterwards, the minutes in the range and the detections that start or stop in it match a
    full load. A hit that crosses the range boundary does not change any minute outside it.
    Only changed client-days are rewritten, and the reports are refreshed from them.
    Rerun the job to complete an interrupted run.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range of air dates ends on {end_date}, before it begins on {start_date}"
        )
    days = [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]
    fact = store.table("minute_fact")
    scope = get_merge_scope(fact)
    old_version = fact.latest()

    def in_range(time_col: str) -> Column:
        start, end = (start_of_day(F.lit(str(day))) for day in (start_date, end_date))
        return (F.col(time_col) >= start) & (F.col(time_col) < end + interval(DAY))

    # A split version of a hit supersedes the unsplit ones, even if it is outside the date range.
    aired_in_range = in_range("local_start") | in_range("local_stop")
    relevant = sources.replacing(
        hits=sources["hits"].filter(aired_in_range | is_split())
    )
    assets = derive_assets(scope.narrow(sources), scope.clients)
    relevant = materialize(derive_detections(relevant, assets), "detections")
    incoming = relevant.filter(aired_in_range)

    def reload_detections() -> None:
        existing = store.table("detections").read(days=days).filter(aired_in_range)
        changes = materialize(row_changes(existing, incoming), "detection-changes")
        publish_detection_changes(store, changes, sources, utc_now())

    def resolve_minutes() -> tuple[DataFrame, bool]:
        segments = dated_segments(drop_superseded(incoming, among=relevant), sources)
        segments = materialize(segments.filter(in_range("event_minute")), "pieces")
        return resolve_winning_minutes(segments, sources, days, scope.overlaps)

    _, (new_minutes, is_range_partitioned) = run_concurrently(
        store.spark, reload_detections, resolve_minutes
    )
    old_minutes = fact.read(version=old_version, days=days).filter(
        in_range("event_minute")
    )
    new_version = old_version
    if slices := differing_slices(fact, old_minutes, new_minutes):
        partial_slices = [] if old_version.day_by else slices
        out_of_range = fact.read(partial_slices, old_version).filter(
            ~in_range("event_minute")
        )
        table = fact.for_grouped(is_range_partitioned)
        new_version = table.replace(
            fact.within(new_minutes, slices).unionByName(out_of_range),
            slices,
            based_on=old_version,
        )
    Reporting(store, sources["label_bridges"], channels).restate()
    return summarize_daily_changes(fact, old_version, new_version)


def summarize_daily_changes(
    fact: Table, old_version: TableVersion, new_version: TableVersion
) -> DataFrame:
    """Summarize row counts and changes between two versions, per client and ``air_date``.

    Rows are compared only in the slices that changed between the versions.
    """
    changed_slices = new_version.changed_since(old_version)
    keys = ("client_id", "event_minute")
    count_delta = F.zeroifnull(COUNT_DELTA_COLUMN)
    old_minutes = fact.read(version=old_version).select(
        *keys, F.lit(True).alias("was_stored")
    )
    new_minutes = fact.read(version=new_version).select(
        *keys, F.lit(True).alias("is_stored"), "detection_seconds", "average_audience"
    )
    changes = row_changes(
        fact.read(changed_slices, old_version), fact.read(changed_slices, new_version)
    ).select(*keys, COUNT_DELTA_COLUMN)
    return (
        union_by_name([old_minutes, new_minutes, changes])
        .groupBy("client_id", date_of("event_minute").alias("air_date"))
        .agg(
            F.count("was_stored").alias("rows_before"),
            F.count("is_stored").alias("rows_after"),
            F.sum(F.greatest(count_delta, F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-count_delta, F.lit(0))).alias("rows_removed"),
            F.sum("detection_seconds").alias("seconds_total"),
            F.sum("average_audience").cast("decimal(28,4)").alias("audience_total"),
        )
    )
