"""Rollups of closed months, so that all-time reports don't scan every daily partition.

Each month is aggregated from its daily totals, stored under its first day, and tagged with a
fingerprint of the daily partitions' directories. A late change to any day invalidates the
fingerprint, and the month is read from its daily totals again and rewritten. The results are
identical either way.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airtime.functions.measures import merged_totals
from airtime.operators.reports import flag_group_columns
from airtime.sources.store import Table, TableVersion

# Months with fewer daily partitions than this aren't worth storing as a rollup.
MIN_DAYS = 8

_DATED_SLICE_PATTERN = re.compile(r"(?P<owner>.*/|)(?P<month>\d{4}-\d\d)-\d\d")


def compute_fingerprint(settings, directories: Iterable[str]) -> str:
    """Return a short hash of the settings and the published input directories."""
    return hashlib.sha256(
        json.dumps([settings, sorted(directories)]).encode()
    ).hexdigest()[:32]


def closed_months(partitions: Iterable[str]) -> dict[str, list[str]]:
    """Group daily partitions by month, keyed by the partition name of the month's first day.

    The latest month and months with fewer than ``MIN_DAYS`` partitions are excluded.
    """
    matches = [
        match for name in partitions if (match := _DATED_SLICE_PATTERN.fullmatch(name))
    ]
    latest_month = max((match["month"] for match in matches), default="")
    days_by_month = defaultdict(list)
    for match in matches:
        if match["month"] < latest_month:
            days_by_month[f"{match['owner']}{match['month']}-01"].append(match[0])
    return {
        month: days for month, days in days_by_month.items() if len(days) >= MIN_DAYS
    }


class MonthlyTotals:
    """Monthly rollups that substitute for the requested ``partitions`` of a date-partitioned table.

    ``table`` uses the same partitioning and holds totals at report ``level``. The rollups are
    valid only while ``settings``, such as a channel list, are unchanged.
    """

    def __init__(
        self,
        table: Table,
        days: TableVersion,
        partitions: Collection[str],
        level: int,
        settings=None,
    ):
        self._table = table
        self._stored = table.latest()
        self._level = level
        self._months, partitions = closed_months(days.folders), set(partitions)
        expected_fingerprints = {
            month: compute_fingerprint(
                settings, (path for name in month_days for path in days.folders[name])
            )
            for month, month_days in self._months.items()
            if partitions.issuperset(month_days)
        }
        self._stale = dict(expected_fingerprints.items() - self._stored.stamps.items())
        self._current = expected_fingerprints.keys() - self._stale.keys()
        self.open_days = sorted(partitions - self._days_of(self._current))

    def added_to(self, daily_totals: DataFrame) -> DataFrame:
        """Union the totals for ``open_days`` with valid rollups to cover all requested partitions."""
        if not self._current:
            return daily_totals
        return daily_totals.unionByName(self._table.read(self._current, self._stored))

    def keep(self, daily_totals: DataFrame) -> None:
        """Persist rollups for the closed months in ``open_days`` and delete obsolete ones."""
        obsolete_months = self._stored.stamps.keys() - self._months.keys()
        if self._stale:
            month = F.trunc("event_minute", "month").alias("event_minute")
            rollup_input = self._table.within(daily_totals, self._days_of(self._stale))
            rollups = rollup_input.groupBy(month, *flag_group_columns(self._level)).agg(
                *merged_totals()
            )
            self._table.replace(
                rollups, [*self._stale, *obsolete_months], stamps=self._stale
            )
        elif obsolete_months:
            self._table.replace(self._table.read([]), obsolete_months)

    def _days_of(self, months: Iterable[str]) -> set[str]:
        return {name for month in months for name in self._months[month]}
