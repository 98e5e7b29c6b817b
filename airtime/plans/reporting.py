"""Incremental refresh of reports from the minute fact, using stored totals per client and day.

A displaced minute can't be subtracted from a maximum, so reports aren't updated in place. Instead,
the finest-grained totals are stored for each fact partition (slice) and rolled up into reports.
Each totals or report partition carries a fingerprint (stamp) of the fact folders it was built from.
Published folders are immutable, so comparing fingerprints finds stale partitions without reading
any rows, regardless of which job changed the minutes or where an earlier update stopped. Closed
months have their own totals, so a client's reports are aggregated from one partition per month plus
the daily partitions of the months that changed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.reports import (
    LEVELS,
    REPORT_TABLES,
    channel_list,
    filter_channels,
    report_from_totals,
    roll_up_totals,
    totals_by_day,
)
from airtime.plans.monthly_totals import MonthlyTotals, compute_fingerprint
from airtime.plans.scope import merge_load_metadata
from airtime.scratch import materialize
from airtime.sources.store import (
    BY_CLIENT,
    PartitionSpec,
    Store,
    TableVersion,
    by_day,
    owner_of,
)
from airtime.threads import run_concurrently

DAILY_TOTALS = "daily_totals"
MONTHLY_TOTALS = "monthly_totals"


class Reporting:
    """Maintains totals and reports for one version of a store's minute fact (default: latest).

    They cover the given display channels, or all channels if ``channels`` is ``None``.
    """

    def __init__(
        self,
        store: Store,
        bridges_df: DataFrame,
        channels: Sequence[str] | None,
        minutes: TableVersion | None = None,
    ):
        self.store = store
        self.bridges = bridges_df
        self.channels = channel_list(channels)
        self._fact = store.table("minute_fact")
        self.minutes = minutes or self._fact.latest()
        if self.minutes.slice_by != BY_CLIENT:
            raise ValueError(f"{self._fact.folder.path} doesn't hold minutes by client")
        self._totals = store.table(
            DAILY_TOTALS, PartitionSpec(BY_CLIENT, self.minutes.day_by)
        )
        self._monthly = store.table(
            MONTHLY_TOTALS, PartitionSpec(BY_CLIENT, by_day("event_minute"))
        )

    @property
    def made_from(self) -> dict:
        """The lineage metadata recorded with a report."""
        return {"channels": self.channels, "fact_version": self.minutes.number}

    def stamps(self, get_groups: Callable[[str], Iterable[str]]) -> dict[str, str]:
        """Return the expected report fingerprint for each group of fact partitions."""
        folders_by_group = defaultdict(list)
        for slice_name, folders in self.minutes.folders.items():
            for group in get_groups(slice_name):
                folders_by_group[group] += folders
        settings = self.channels, self._bridge_digest
        return {
            group: compute_fingerprint(settings, folders)
            for group, folders in folders_by_group.items()
        }

    def restate(self) -> list[int]:
        """Republish the stale reports and return their client IDs."""
        reports = [self.store.table(name).latest() for name in REPORT_TABLES]
        expected_fingerprints = self.stamps(_client_group)
        clients = sorted(
            {
                int(name)
                for report in reports
                for name in stale_slices(report, expected_fingerprints)
            }
        )
        if clients or not all(report.number for report in reports):
            self.publish(
                clients, merge_load_metadata(*reports, self.minutes, **self.made_from)
            )
        return clients

    def publish(
        self,
        clients: Collection[int] | None,
        metadata: Mapping,
        levels: Sequence[int] = LEVELS,
    ) -> None:
        """Overwrite the reports for the given clients, or for all clients if ``None``."""
        slices = self.minutes.slices(clients)
        monthly_totals = MonthlyTotals(
            self._monthly, self.minutes, slices, max(LEVELS), self.channels
        )
        fingerprints, (daily_df, save_daily_totals) = run_concurrently(
            self.store.spark,
            partial(self.stamps, _client_group),
            partial(self.totals, monthly_totals.open_days),
        )
        fingerprints = {
            client: fingerprints[client] for client in map(owner_of, slices)
        }
        totals_df = monthly_totals.added_to(daily_df)
        save_tasks = (save_daily_totals, partial(monthly_totals.keep, daily_df))

        def write_report(level: int) -> None:
            report_df = report_from_totals(
                roll_up_totals(totals_df, level), self.bridges, level
            )
            self.store.table(REPORT_TABLES[level], BY_CLIENT).replace(
                report_df, clients, metadata, stamps=fingerprints
            )

        run_concurrently(
            self.store.spark,
            *save_tasks,
            *(partial(write_report, level) for level in levels),
        )

    def totals(self, slices: Collection[str]) -> tuple[DataFrame, Callable[[], None]]:
        """Return daily totals for the given fact partitions and a callback to save recomputed ones.

        Minutes are read only for partitions whose stored totals are missing or stale.
        """
        table = self._totals
        version = self._totals.latest()
        fact_folders = self.minutes.folders
        expected_fingerprints = {
            name: compute_fingerprint(self.channels, fact_folders[name])
            for name in slices
        }
        stale = dict(expected_fingerprints.items() - version.stamps.items())
        orphaned = (
            version.folders.keys() | version.stamps.keys()
        ) - fact_folders.keys()
        minutes_df = filter_channels(
            self._fact.read(stale, self.minutes), self.channels
        )
        recomputed_df = totals_by_day(minutes_df)
        recomputed_df = (
            materialize(recomputed_df, "daily-totals") if stale else recomputed_df
        )

        def save_totals() -> None:
            if stale or orphaned:
                layout_changed = version.number and version.layout != table.layout
                table.replace(
                    recomputed_df,
                    None if layout_changed else [*stale, *orphaned],
                    stamps=stale,
                )

        up_to_date = expected_fingerprints.keys() - stale.keys()
        return (
            recomputed_df.unionByName(table.read(up_to_date, version))
            if up_to_date
            else recomputed_df
        ), save_totals

    @cached_property
    def _bridge_digest(self) -> str:
        row_hash = F.xxhash64(
            F.to_json(F.struct("bridge", "flag_link", "report_label"))
        )
        return str(self.bridges.agg(F.sum(row_hash.cast("decimal(19,0)"))).first()[0])


def stale_slices(
    version: TableVersion, expected_fingerprints: Mapping[str, str]
) -> list[str]:
    """Return a derived table's partitions that lack the expected fingerprint or are orphaned."""
    slices = (
        expected_fingerprints.keys() | version.folders.keys() | version.stamps.keys()
    )
    return sorted(
        name
        for name in slices
        if version.stamps.get(name, "") != expected_fingerprints.get(name)
    )


def _client_group(slice_name: str) -> list[str]:
    return [owner_of(slice_name)]
