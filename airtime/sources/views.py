"""Temporary views that track the latest version of published tables.

Each view scans the files of exactly one version, so queries never see a partial write and running
queries are unaffected by later commits. Writes from this application refresh the views before
returning. Writes from other applications are picked up by :meth:`Views.refresh` or ``follow``.

Queries that filter by client or day read only the matching partitions.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from airtime.sources.store import (
    BY_CLIENT,
    PUBLISH_LISTENERS,
    Store,
    Table,
    TableVersion,
    create_empty_df,
)

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ViewDefinition:
    """A view over ``table``, with derived columns defined by the SQL expressions in ``added``.

    ``unpublished`` is the schema to use until the table's first version is published.
    """

    table: str
    unpublished: StructType
    added: Mapping[str, str] = field(default_factory=dict)


@dataclass(eq=False)
class _View:
    name: str
    table: Table
    definition: ViewDefinition
    shown: int | None = None
    lock: threading.Lock = field(default_factory=threading.Lock)

    @property
    def key(self) -> tuple[SparkSession, str]:
        return self.table.spark, self.name.lower()

    def refresh(self) -> None:
        with self.lock:
            version = self.table.latest()
            if _registered_views.get(self.key) is self and version.number != self.shown:
                self._rows(version).createOrReplaceTempView(self.name)
                self.shown = version.number

    def _rows(self, version: TableVersion) -> DataFrame:
        derived_cols = dict(self.definition.added)
        if not version.number:
            empty_df = create_empty_df(self.table.spark, self.definition.unpublished)
            return empty_df.withColumns(
                {name: F.expr(expr) for name, expr in derived_cols.items()}
            )
        client_key = {BY_CLIENT: BY_CLIENT} if version.slice_by == BY_CLIENT else {}
        return self.table.read_keyed(client_key | derived_cols, version)

    def drop(self) -> None:
        with self.lock:
            if _registered_views.get(self.key) is self:
                del _registered_views[self.key]
                self.table.spark.catalog.dropTempView(self.name)


# The active view for each name. Registering a name again, e.g. for another store, replaces it.
_registered_views: dict[tuple[SparkSession, str], _View] = {}


class Views:
    """Temporary views over a store's tables, registered as ``prefix + name`` until closed."""

    def __init__(
        self, store: Store, views: Mapping[str, ViewDefinition], prefix: str = ""
    ):
        self._views = [
            _View(prefix + name, store.table(definition.table), definition)
            for name, definition in views.items()
        ]
        self._closed = threading.Event()
        _registered_views.update({view.key: view for view in self._views})
        self.refresh()

    def __enter__(self) -> Views:
        return self

    def __exit__(self, *_) -> None:
        self.close()

    def refresh(self) -> dict[str, int]:
        """Pick up commits from other applications and return each view's version number."""
        for view in self._views:
            view.refresh()
        return {view.name: view.shown for view in self._views}

    def follow(self, seconds: float) -> Views:
        """Refresh in the background at the given interval, retrying failures on the next poll."""

        def poll() -> None:
            while not self._closed.wait(seconds):
                try:
                    self.refresh()
                except Exception:
                    _log.exception("the views couldn't be refreshed")

        threading.Thread(target=poll, name="airtime-views", daemon=True).start()
        return self

    def close(self) -> None:
        """Stop the background refresh and drop the views."""
        self._closed.set()
        for view in self._views:
            view.drop()


def _refresh_table_views(path: str) -> None:
    for (spark, _), view in list(_registered_views.items()):
        if view.table.folder.path == path and spark.sparkContext._jsc is not None:
            view.refresh()


PUBLISH_LISTENERS.append(_refresh_table_views)
