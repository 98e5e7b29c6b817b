"""Helpers for inspecting store contents and tracking the partitions that jobs read and write."""

from __future__ import annotations

from collections import Counter, defaultdict
from airtime.plans.load import Load
from airtime.plans.published import PUBLISHED_TABLES
from airtime.sources.store import Store
from airtime.threads import map_concurrently
from tests.tables import values


class PartitionAccessLog:
    """Per-table log of partitions read (``opened``) and rows written to each (``written``)."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.opened, self.written = defaultdict(set), defaultdict(Counter)


def collect_published_tables(store: Store) -> list[list[tuple]]:
    """Collect the rows of each published table, excluding the ``created_at`` load timestamp."""
    dfs = [store.read(name).drop("created_at") for name in PUBLISHED_TABLES]
    return map_concurrently(store.spark, values, dfs)
