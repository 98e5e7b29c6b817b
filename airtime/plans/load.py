"""Load pipeline that builds the seven published tables from hits, metadata and ratings."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext, suppress
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.clients import Clients, client_ids, filter_by_clients
from airtime.functions.clock import date_of, utc_now
from airtime.functions.labels import STANDARD_RULES, LabelRules
from airtime.functions.measures import minute_totals
from airtime.operators.assets import approved_only, build_assets, assets_with_client
from airtime.operators.bloom import bloom_filter
from airtime.operators.bucketed_ratings import BucketedRatings
from airtime.operators.codes import aggregate_by_encoded_keys, shuffled_narrow
from airtime.operators.detections import extract_hits, with_created_at, with_audit_times
from airtime.operators.joins import union_by_name
from airtime.operators.midnight import midnight_segments
from airtime.operators.minutes import (
    rate_minutes_from_buckets,
    candidate_minutes,
    candidate_minutes_for_channels,
    filter_referenced_ratings,
    estimate_time_range_count,
    without_repeats,
)
from airtime.operators.name_maps import with_mapped_names
from airtime.operators.overlaps import (
    RATED_BY_COUNTRY_RULE,
    SHARED_RULE,
    OverlapRule,
    on_boundary,
    resolve_sequentially,
)
from airtime.operators.rated_spans import join_ratings_in_span
from airtime.operators.reports import (
    LEVELS,
    REPORT_TABLES,
    channel_list,
    flag_group_columns,
    flag_totals,
    filter_channels,
    report_from_totals,
    roll_up_totals,
)
from airtime.operators.sizing import is_small, repartition_if_small
from airtime.plans.backfill import distinct_channel_days, channel_days_affected_by_hits
from airtime.plans.derived import (
    derive_assets,
    derive_detections,
    derive_time_range_count,
)
from airtime.plans.pending import ASSETS, DAYS, PendingQueue
from airtime.plans.published import PUBLISHED_TABLES, client_table
from airtime.plans.reporting import Reporting
from airtime.plans.rivals import resolve_client_conflicts, preview_changes
from airtime.plans.scope import build_load_metadata, read_load_metadata
from airtime.plans.upserts import COUNT_DELTA_COLUMN, changed_rows, row_changes
from airtime.scratch import materialize, create_scratch_store
from airtime.sources.catalog import Sources
from airtime.sources.schemas import LOAD_SOURCES
from airtime.sources.store import (
    BY_CLIENT,
    ConcurrentModificationError,
    Store,
    Table,
    TableVersion,
)
from airtime.threads import map_concurrently


class Load:
    """A pipeline run for some or all clients, with a single load timestamp.

    Each step overwrites the loaded clients' rows in one table, commits the run and its rules as
    metadata, and returns the rows read back from the table. With ``approved``, only approved assets
    are loaded. ``ratings`` is a bucketed copy of the source audience table that avoids its shuffle.
    """

    def __init__(
        self,
        sources: Sources,
        store: Store,
        clients: Clients = None,
        *,
        overlaps: OverlapRule = SHARED_RULE,
        rules: LabelRules = STANDARD_RULES,
        approved: bool = False,
        ratings: BucketedRatings | None = None,
        run_id: str | None = None,
        loaded_at: datetime | None = None,
    ):
        self.sources = sources
        self.store = store
        self.clients = client_ids(clients)
        self.overlaps = overlaps
        self.rules = rules
        self.approved = approved
        self.ratings = ratings
        self.run_id = run_id or uuid.uuid4().hex
        self._settings = {
            "clients": self.clients,
            "overlaps": asdict(overlaps),
            "labels": repr(rules),
            "approved": approved,
        }
        self.loaded_at = loaded_at or self._first_attempt_time() or utc_now()
        self._versions: dict[str, TableVersion] = {}

    def run(self, channels: Sequence[str] | None) -> None:
        """Publish all seven tables, reporting on the given display channels (``None`` for all).

        A retry with the same ``run_id`` skips the tables that the run has already published.
        """
        self.sources.check(LOAD_SOURCES)
        assets = self._published("assets") or self.assets()
        detections = self._published("detections") or self.detections(assets)
        if not self._is_published("minute_fact"):
            candidates, is_range_partitioned = self._contenders(
                repartition_if_small(detections)
            )
            self._publish_minutes(
                "minute_fact", candidates, self.overlaps, is_range_partitioned
            )
        if levels := [
            level for level in LEVELS if not self._is_published(REPORT_TABLES[level])
        ]:
            bridges = self.sources["label_bridges"]
            fact_version = self._versions["minute_fact"]
            reporting = Reporting(self.store, bridges, channels, fact_version)
            reporting.publish(self.clients, self._notes(**reporting.made_from), levels)

    def assets(self) -> DataFrame:
        """Publish one denormalized row per asset."""
        sources = approved_only(self.sources) if self.approved else self.sources
        assets = build_assets(sources, self.clients)
        self._list_as_pending(
            ASSETS, "assets", lambda existing: row_changes(existing, assets)
        )
        return self._publish("assets", with_created_at(assets, self.loaded_at))

    def detections(self, assets: DataFrame) -> DataFrame:
        """Publish the visible hits for these assets, enriched with content and labels."""
        detections = self._own(self._detections_of(assets))

        def find_affected_channel_days(existing: DataFrame) -> DataFrame:
            changes = changed_rows(self._table("detections"), existing, detections)
            return channel_days_affected_by_hits(
                materialize(changes, "changes"), existing, self.sources
            )

        self._list_as_pending(DAYS, "detections", find_affected_channel_days)
        if is_large := not is_small(detections):
            detections = shuffled_narrow(detections, self._table("detections").grouped)
        self._replace(
            "detections", with_audit_times(detections, self.loaded_at), is_large
        )
        return self._read_back("detections")

    def minute_fact(
        self,
        detections: DataFrame,
        boundary_winners: Table | None = None,
        commit_lock: AbstractContextManager | None = None,
    ) -> DataFrame:
        """Publish the minutes won by these detections and remove the rows they displace.

        Loads that share a ``boundary_winners`` table also resolve overlaps against each other's
        boundary rows. Loads that share a ``commit_lock`` compute their winners concurrently but
        commit one at a time.
        """
        candidates, is_range_partitioned = self._contenders(detections)
        self._publish_minutes(
            "minute_fact",
            candidates,
            self.overlaps,
            is_range_partitioned,
            boundary_winners,
            commit_lock,
        )
        return self._read_back("minute_fact")

    def preview(self) -> DataFrame:
        """Summarize how this load would change the minute fact, per client and day.

        This is a dry run: nothing is published. An updated row counts as both removed and added.
        """
        sources = approved_only(self.sources) if self.approved else self.sources
        detections = self._detections_of(derive_assets(sources, self.clients))
        candidates, is_range_partitioned = self._contenders(detections)
        winners = materialize(self.overlaps.winners(candidates), "winners")
        table = self.store.table("minute_fact")
        count_delta = F.col(COUNT_DELTA_COLUMN)
        audience_delta = F.zeroifnull(
            F.sum(count_delta.cast("int") * F.col("average_audience"))
        )
        return (
            preview_changes(
                table, self.clients, winners, self.overlaps, is_range_partitioned
            )
            .groupBy("client_id", date_of("event_minute").alias("air_date"))
            .agg(
                F.count_if(count_delta > 0).alias("rows_added"),
                F.count_if(count_delta < 0).alias("rows_removed"),
                F.sum(count_delta * F.col("detection_seconds")).alias("seconds_change"),
                audience_delta.cast("decimal(28,4)").alias("audience_change"),
            )
        )

    def country_minutes(self, detections: DataFrame) -> DataFrame:
        """Publish one detection per country, channel and rated minute, plus unrated detections."""
        audience = without_repeats(self.sources)["audience_minutes"]
        candidates = join_ratings_in_span(self._own(detections), audience)
        self._publish_minutes("country_minutes", candidates, RATED_BY_COUNTRY_RULE)
        return self._read_back("country_minutes")

    def reports(
        self,
        fact: DataFrame,
        channels: Sequence[str] | None,
        levels: Sequence[int] = LEVELS,
        is_materialized: bool = False,
    ) -> list[DataFrame]:
        """Publish report levels in a single pass over ``fact``, without persisting daily totals.

        If the fact is large and ``is_materialized``, its string keys are scanned first and
        dictionary-encoded for the shuffle.
        """
        finest_level = max(levels)
        bridges = self.sources["label_bridges"]
        minutes = filter_channels(self._own(fact), channels)
        if is_materialized and not is_small(minutes):
            totals = aggregate_by_encoded_keys(
                minutes, flag_group_columns(finest_level), minute_totals()
            )
        else:
            totals = flag_totals(minutes, finest_level)
        if len(levels) > 1:
            totals = materialize(totals, "totals")
        lineage = {
            "channels": channel_list(channels),
            "fact_version": self._versions.get("minute_fact", TableVersion()).number,
        }

        def publish_level(level: int) -> DataFrame:
            level_totals = (
                totals if level == finest_level else roll_up_totals(totals, level)
            )
            report = report_from_totals(level_totals, bridges, level)
            return self._publish(REPORT_TABLES[level], report, **lineage)

        return map_concurrently(self.store.spark, publish_level, levels)

    def stage_extracted(self) -> DataFrame:
        """Overwrite the staging table of visible hits with their client and location."""
        extracted = extract_hits(self.sources, self.clients)
        return self._stage("extracted", with_created_at(extracted, self.loaded_at))

    def stage_segments(self, detections: DataFrame) -> DataFrame:
        """Overwrite the staging table of detection segments before and after midnight."""
        audited = with_audit_times(self._own(detections), self.loaded_at)
        return self._stage("segments", midnight_segments(audited))

    def stage_minutes(self, detections: DataFrame) -> DataFrame:
        """Overwrite the staging table of candidate minutes."""
        return self._stage(
            "staged_minutes", candidate_minutes(self._own(detections), self.sources)
        )

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.clients is None else filter_by_clients(df, self.clients)

    def _table(self, name: str) -> Table:
        return client_table(self.store, name, anew=self.clients is None)

    def _detections_of(self, assets: DataFrame) -> DataFrame:
        """Where hits are shuffled to meet the assets, most of other clients' are dropped first."""
        sources = self.sources
        if self.clients is not None and not is_small(assets):
            hits = bloom_filter(sources["hits"], assets, ["asset_id"], assets.count())
            sources = sources.replacing(hits=hits)
        return derive_detections(sources, assets, self.rules)

    def _contenders(self, detections: DataFrame) -> tuple[DataFrame, bool]:
        """Return the candidate minutes and whether they are partitioned by time range."""
        client_detections = self._own(detections)
        sources = self.sources
        if self.ratings:
            num_ranges = estimate_time_range_count(
                client_detections, self.ratings.rows()
            )
            return rate_minutes_from_buckets(
                client_detections, sources, self.ratings, num_ranges
            ), bool(num_ranges)
        if self.clients is None:
            num_ranges = (
                None
                if is_small(client_detections)
                else derive_time_range_count(sources)
            )
        else:
            feeds = with_mapped_names(
                client_detections.select("market", "channel").distinct(), sources
            )
            referenced_ratings = filter_referenced_ratings(
                feeds, sources["audience_minutes"]
            )
            sources = sources.replacing(audience_minutes=referenced_ratings)
            num_ranges = estimate_time_range_count(
                client_detections, referenced_ratings
            )
        return candidate_minutes_for_channels(
            client_detections, sources, ranges=num_ranges
        ), bool(num_ranges)

    def _list_as_pending(
        self, queue_name: str, name: str, find_entries: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Enqueue the nightly load's follow-up work for overwriting these clients' rows."""
        if (table := self._table(name)).exists():
            PendingQueue(self.store, queue_name).add(
                lambda: find_entries(table.read(self.clients))
            )

    def _notes(self, **extra_metadata) -> dict:
        run_metadata = {"run_id": self.run_id, "loaded_at": self.loaded_at.isoformat()}
        return build_load_metadata(**self._settings, **run_metadata, **extra_metadata)

    def _own_note(self, version: TableVersion) -> dict | None:
        entries = read_load_metadata(version).values()
        return next(
            (entry for entry in entries if entry.get("run_id") == self.run_id), None
        )

    def _read_back(self, name: str) -> DataFrame:
        return self._table(name).read(self.clients, self._versions[name])

    def _is_published(self, name: str) -> bool:
        """Return whether this run, including earlier attempts, has published the table."""
        version = self._table(name).latest()
        if self._own_note(version):
            self._versions[name] = version
        return bool(self._own_note(version))

    def _published(self, name: str) -> DataFrame | None:
        return self._read_back(name) if self._is_published(name) else None

    def _first_attempt_time(self) -> datetime | None:
        if not (metadata := self._own_note(self._table("assets").latest())):
            return None
        if any(metadata[name] != value for name, value in self._settings.items()):
            raise ValueError(
                f"run {self.run_id} was started for other clients or rules"
            )
        return datetime.fromisoformat(metadata["loaded_at"])

    def _stage(self, name: str, df: DataFrame) -> DataFrame:
        table = self.store.table(name)
        return table.read(version=table.replace(df, notes=self._notes()))

    def _replace(
        self, name: str, df: DataFrame, is_grouped: bool = False, **extra_metadata
    ) -> None:
        table = self._table(name).for_grouped(is_grouped)
        metadata = self._notes(**extra_metadata)
        self._versions[name] = table.replace(self._own(df), self.clients, metadata)

    def _publish(self, name: str, df: DataFrame, **extra_metadata) -> DataFrame:
        self._replace(name, df, **extra_metadata)
        return self._read_back(name)

    def _publish_minutes(
        self,
        name: str,
        candidates: DataFrame,
        rule: OverlapRule,
        is_range_partitioned: bool = False,
        boundary_winners: Table | None = None,
        commit_lock: AbstractContextManager | None = None,
    ) -> None:
        if self.clients is None or rule.per_client:
            self._replace(name, rule.resolve(candidates), is_range_partitioned)
            return
        table = self._table(name)
        winners = materialize(rule.winners(candidates), "winners")
        if boundary_winners:
            boundary_winners.replace(winners.filter(on_boundary()), self.clients)
        while True:
            # Each conflict means another load has committed, so the retry loop terminates.
            with commit_lock or nullcontext(), suppress(ConcurrentModificationError):
                self._versions[name] = self._displace(
                    table, winners, rule, boundary_winners, is_range_partitioned
                )
                return

    def _displace(
        self,
        table: Table,
        winners: DataFrame,
        rule: OverlapRule,
        boundary_winners: Table | None,
        is_range_partitioned: bool,
    ) -> TableVersion:
        version = table.latest()
        rows, partitions = resolve_client_conflicts(
            table,
            version,
            self.clients,
            winners,
            rule,
            boundary_winners,
            is_range_partitioned,
        )
        if rule is self.overlaps and version.number:
            # Boundary winners and runners-up aren't stored, so the nightly load must recompute
            # these minutes to match the result of loading all clients.
            PendingQueue(self.store, DAYS).add(
                lambda: distinct_channel_days(
                    row_changes(table.read(partitions, version), rows)
                )
            )
        return table.for_grouped(is_range_partitioned).replace(
            rows, partitions, self._notes(), based_on=version
        )


def full_load(
    sources: Sources,
    store_path: str,
    channels: Sequence[str] | None,
    clients: Clients = None,
    **options,
) -> Store:
    """Load one, several or all clients into the store at ``store_path``; see :class:`Load`."""
    store = Store(sources.spark, store_path)
    Load(sources, store, clients, **options).run(channels)
    return store


def load_concurrently(
    sources: Sources,
    store: Store,
    channels: Sequence[str] | None,
    client_groups: Sequence[Clients],
) -> None:
    """Load client groups concurrently, with the same result as a single combined load.

    Each load publishes its own rows. With separate :func:`full_load` calls, a commit conflict on
    the minute fact forces a load to resolve overlaps and write again. Load order also affects
    minutes emptied by a boundary row and the reports of clients that lose minutes. Here the loads
    commit their winners under a lock, share their boundary winners, and publish reports only
    after all minutes are final.
    """
    loaded_at = utc_now()
    boundary_winners = create_scratch_store(store.spark).table("emptied", BY_CLIENT)
    loads = [
        Load(sources, store, group, loaded_at=loaded_at) for group in client_groups
    ]
    commit_lock = threading.Lock()
    sources.check(LOAD_SOURCES)

    def publish_minutes(load: Load) -> None:
        load.minute_fact(load.detections(load.assets()), boundary_winners, commit_lock)

    map_concurrently(store.spark, publish_minutes, loads)
    map_concurrently(store.spark, lambda load: load.run(channels), loads)


def load_sequentially(
    sources: Sources, store: Store, clients: Sequence[int | str]
) -> DataFrame:
    """Rebuild the minute fact as if ``clients`` had been loaded one at a time, in order."""
    ids = client_ids(clients)
    detections = derive_detections(sources, derive_assets(sources, ids))
    num_ranges = derive_time_range_count(sources)
    candidates = candidate_minutes_for_channels(detections, sources, ranges=num_ranges)
    table = client_table(store, "minute_fact", anew=True).for_grouped(bool(num_ranges))
    table.replace(resolve_sequentially(candidates, ids), notes=build_load_metadata(ids))
    return table.read()


def list_client_ids(sources: Sources) -> list[int]:
    """Return all client IDs in ascending order."""
    clients = (
        filter_by_clients(sources["hit_params"], None).select("client_id").distinct()
    )
    return sorted(row.client_id for row in clients.collect())


def find_median_client(sources: Sources) -> list[int]:
    """Return the median client by asset count as a list, empty if no client has assets."""
    asset_counts = (
        assets_with_client(sources)
        .groupBy("client_id")
        .count()
        .orderBy("count", "client_id")
    )
    ranked_ids = [row.client_id for row in asset_counts.collect()]
    return ranked_ids[(len(ranked_ids) - 1) // 2 :][:1]


def find_busiest_client(sources: Sources) -> list[int]:
    """Return the client with the most extracted hits as a list, empty if there are no hits."""
    hit_counts = extract_hits(sources).groupBy("client_id").count()
    return [
        row.client_id
        for row in hit_counts.orderBy(F.desc("count"), "client_id").take(1)
    ]


def summarize_load(
    sources: Sources, store: Store, with_audience: bool = False
) -> DataFrame:
    """Return row counts, total seconds and viewer hours per published table and client."""

    def read_measures(name: str) -> DataFrame:
        fact_cols = (
            ["detection_seconds", "average_audience"] if name == "minute_fact" else []
        )
        report_cols = ["viewer_hours"] if name in REPORT_TABLES else []
        rows = store.read(name).select("client_id", *fact_cols, *report_cols)
        return rows.withColumns({"table_name": F.lit(name), "stored": F.lit(True)})

    table_client_pairs = filter_by_clients(sources["hit_params"], None).select(
        F.explode(F.lit(list(PUBLISHED_TABLES))).alias("table_name"), "client_id"
    )
    rows = union_by_name([table_client_pairs, *map(read_measures, PUBLISHED_TABLES)])
    audience_total = (
        F.sum("average_audience").cast("decimal(28,4)").alias("audience_total")
    )
    return rows.groupBy("table_name", "client_id").agg(
        F.count("stored").alias("row_count"),
        F.sum("detection_seconds").alias("seconds_total"),
        F.sum("viewer_hours").cast("decimal(28,2)").alias("viewer_hours_total"),
        *([audience_total] if with_audience else []),
    )
