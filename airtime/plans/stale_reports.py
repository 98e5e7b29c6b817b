"""Detection and refresh of reports whose underlying minutes have changed.

Each report records the minute fact version it was built from. Only the client-day partitions whose
files differ between that version and the latest are read.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.operators.reports import REPORT_TABLES, filter_channels
from airtime.plans.reporting import Reporting
from airtime.plans.scope import last_load_metadata, build_load_metadata
from airtime.plans.upserts import COUNT_DELTA_COLUMN, row_changes
from airtime.sources.store import Store, TableVersion, owner_of


def refresh_stale_reports(
    store: Store, bridges_df: DataFrame, channels: Sequence[str] | None
) -> dict[int, int]:
    """Republish the reports of clients whose stored minutes on ``channels`` have changed.

    This happens when another client's load displaces their minutes, or late hits are merged.
    Returns the number of reported minutes lost by each refreshed client. Reports built for other
    channels, or from minutes that are no longer retained, are also republished, with a count of 0.
    """
    reporting = Reporting(store, bridges_df, channels)
    metadata = {}
    lost_counts = _count_lost_minutes(store, reporting.minutes, reporting.channels)
    for client in lost_counts:
        entry = last_load_metadata(reporting.minutes, client) | reporting.made_from
        metadata |= build_load_metadata(**entry | {"clients": [client]})
    if lost_counts:
        reporting.publish(lost_counts, metadata)
    return lost_counts


def _count_lost_minutes(
    store: Store, latest_version: TableVersion, channels: list[str] | None
) -> dict[int, int]:
    fact_table = store.table("minute_fact")
    reports = [store.table(name).latest() for name in REPORT_TABLES]

    def get_fact_version(report: TableVersion, client: str) -> int:
        entry = last_load_metadata(report, client)
        return entry.get("fact_version", 0) if entry.get("channels") == channels else 0

    clients_by_version = defaultdict(list)
    for client in {
        owner_of(name)
        for version in (latest_version, *reports)
        for name in version.folders
    }:
        clients_by_version[
            min(get_fact_version(report, client) for report in reports)
        ].append(client)
    lost_counts = dict.fromkeys(map(int, clients_by_version.pop(0, [])), 0)
    for version_number, clients in clients_by_version.items():
        reported_version = fact_table.version(version_number)
        changed_slices = [
            name
            for name in latest_version.changed_since(reported_version)
            if owner_of(name) in clients
        ]
        previous_folders = [
            folder
            for name in changed_slices
            for folder in reported_version.folders.get(name, ())
        ]
        if not all(map(fact_table.folder.has, previous_folders)):
            lost_counts |= {int(owner_of(name)): 0 for name in changed_slices}
        elif changed_slices:
            old_df, new_df = (
                filter_channels(fact_table.read(changed_slices, version), channels)
                for version in (reported_version, latest_version)
            )
            changes_by_client = row_changes(old_df, new_df).groupBy("client_id")
            lost_counts |= dict(
                changes_by_client.agg(
                    F.count_if(F.col(COUNT_DELTA_COLUMN) < 0)
                ).collect()
            )
    return lost_counts
