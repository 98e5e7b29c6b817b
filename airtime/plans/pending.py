"""Queues of work that other jobs defer to the nightly load.

The nightly load detects changes by comparing the sources with the stored rows, so it misses any
change that a merge, backfill or reload has applied to one table but not propagated downstream.
Before publishing, such a job therefore enqueues the assets whose detections, and the channel days
whose minutes, may become stale. A store with no nightly load yet has no queues, because the first
nightly load is a full load.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from airtime.operators.codes import shuffled_narrow
from airtime.operators.detections import with_audit_times
from airtime.operators.sizing import is_small
from airtime.plans.backfill import CHANNEL_DAY_SCHEMA, channel_days_affected_by_hits
from airtime.plans.upserts import apply_changes
from airtime.sources.catalog import Sources
from airtime.sources.schemas import ID, columns
from airtime.sources.store import Store, TableVersion, create_empty_df

ASSETS = "pending_assets"
FEEDS = "pending_feeds"
DAYS = "pending_days"
_SCHEMAS = {
    ASSETS: columns(asset_id=ID),
    FEEDS: columns(media_id=ID),
    DAYS: CHANNEL_DAY_SCHEMA,
}

# Late-arriving hits are appended. After this many appends, compact a partition into one directory.
_FOLDERS_PER_SLICE = 16


class PendingQueue:
    """A table-backed queue of assets, feeds or channel days to reprocess."""

    def __init__(self, store: Store, name: str):
        self._store = store
        self._table = store.table(name)
        self._schema = _SCHEMAS[name]
        self._taken = TableVersion()

    @property
    def notes(self) -> dict:
        """The metadata recorded when the queue was last cleared."""
        return self._table.latest().notes

    @property
    def has_work(self) -> bool:
        """Whether the queue has any entries."""
        return bool(self._table.latest().folders)

    def add(self, find_entries: Callable[[], DataFrame]) -> None:
        """Enqueue entries. ``find_entries`` is called only if the store has queues."""
        if self._store.table(DAYS).exists():
            self._table.append(find_entries().select(*self._schema.names).distinct())

    def take(self) -> DataFrame:
        """Return the distinct pending entries, which stay queued until :meth:`clear`."""
        self._taken = self._table.ensure(self._schema).latest()
        return self._table.read(version=self._taken).distinct()

    def clear(self, metadata: Mapping | None = None) -> None:
        """Remove the entries returned by :meth:`take`. Fails if more have been added since."""
        if metadata or self.has_work:
            empty_df = create_empty_df(self._store.spark, self._schema)
            self._table.replace(empty_df, notes=metadata, based_on=self._taken)


def publish_detection_changes(
    store: Store, changes: DataFrame, sources: Sources, loaded_at: datetime
) -> None:
    """Enqueue the affected channel days, then apply materialized row changes to the detections."""
    detections = store.table("detections")
    PendingQueue(store, DAYS).add(
        lambda: channel_days_affected_by_hits(changes, detections.read(), sources)
    )
    repartition_fn = (
        None
        if is_small(changes)
        else partial(shuffled_narrow, shuffle=detections.grouped)
    )
    apply_changes(detections, with_audit_times(changes, loaded_at), repartition_fn)
    detections.compact(_FOLDERS_PER_SLICE)
