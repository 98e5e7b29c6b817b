"""Published tables: versioned, partitioned Parquet with atomic partition-level updates.

Each write goes to a new folder under ``data/``, with one subfolder per partition (a *slice* in the
API). It becomes visible only when a numbered manifest under ``versions/`` references those
subfolders, so readers never see partial writes, a job can read the table it overwrites, and a
failed job leaves the table unchanged. Files are never deleted. Small deletes from a large partition
are merge-on-read: the rows are written to a delete folder that readers anti-join against.
"""

from __future__ import annotations

import copy
import json
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airtime.sources.folders import Folder
from airtime.sources.sizes import MEGABYTE, input_bytes

BY_CLIENT = "client_id"

# Tombstoned rows are hidden from readers but still supersede older rows that arrive late.
TOMBSTONE = "_deleted"

COMPRESSION = "zstd"

PartitionFolders = dict[str, dict[str, int]]

# Callbacks invoked with a table's path after this application commits to that table.
PUBLISH_LISTENERS: list[Callable[[str], None]] = []

_UNPARTITIONED = "'all'"
_NULL_PARTITION = "none"
_DELETES_SUFFIX = "-withdrawn"
_LARGE_FOLDER_BYTES = MEGABYTE
_SMALL_WRITE_BYTES = 32 * MEGABYTE
_BROADCAST_DELETES_BYTES = 16 * MEGABYTE

# Above this many paths, Spark runs a job to list their files.
_FOLDER_COUNT_THRESHOLD = 32

_commit_lock = threading.Lock()


def by_day(column: str) -> str:
    """Return the SQL expression that partitions by the calendar day of a column."""
    return f"CAST({column} AS DATE)"


@dataclass(frozen=True)
class PartitionSpec:
    """A table's partitioning, defined by low-cardinality SQL expressions.

    With ``day_by``, each value of ``slice_by`` is a parent partition (the *owner*) with one
    subpartition per day, named like ``41/2024-03-07``. Rows with a null ``day_by`` go to its null
    subpartition. A parent's name selects all its subpartitions. Each file is sorted by ``sort_by``.
    """

    slice_by: str = _UNPARTITIONED
    day_by: str | None = None
    sort_by: tuple[str, ...] = ()

    def rules(self) -> dict[str, str]:
        """Return the SQL expression for each partition column."""
        return {"slice": self.slice_by} | (
            {"slice_day": self.day_by} if self.day_by else {}
        )

    def partitions(self) -> dict[str, str]:
        """Return the :meth:`rules` expressions cast to the strings used in folder names."""
        template = "coalesce(CAST({} AS STRING), '{}')"
        return {
            name: template.format(expr, _NULL_PARTITION)
            for name, expr in self.rules().items()
        }

    def has_many_slices(self) -> bool:
        """Return whether there can be more partitions than clients."""
        return bool(self.day_by) or self.slice_by not in (BY_CLIENT, _UNPARTITIONED)

    def slice_name(self) -> Column:
        """Return a column with each row's partition name."""
        return F.expr(_partition_name_expr(self.partitions().values()))


class ConcurrentModificationError(RuntimeError):
    """The table was modified after a job read the version that its write is based on."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. Version 0 means the table doesn't exist yet.

    ``folders`` maps each partition to its data folders and their sizes in bytes; daily
    subpartitions are too numerous to measure and are recorded as 0. ``appended`` lists the
    partitions written by the last append. In a derived table, ``stamps`` records the inputs each
    partition was built from; any other write to a partition clears its stamp.
    """

    number: int = 0
    schema: dict | None = None
    slice_by: str = _UNPARTITIONED
    day_by: str | None = None
    sort_by: list[str] = field(default_factory=list)
    folders: PartitionFolders = field(default_factory=dict)
    appended: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)
    stamps: dict[str, str] = field(default_factory=dict)

    @property
    def layout(self) -> PartitionSpec:
        """The partition spec this version was written with."""
        return PartitionSpec(self.slice_by, self.day_by, tuple(self.sort_by))

    def slices(
        self, among: Iterable | None = None, days: Iterable[date | str] | None = None
    ) -> list[str]:
        """List partitions in ``among`` (by name or parent) that may contain rows for ``days``."""
        requested = None if among is None else set(map(str, among))
        dates = None if days is None else {None, *map(str, days)}
        return [
            name
            for name in self.folders
            if _includes_partition(requested, name)
            and (dates is None or get_partition_day(name) in dates)
        ]

    def changed_since(self, previous: TableVersion) -> list[str]:
        """List the partitions that were modified, added or emptied since a previous version."""
        names = self.folders.keys() | previous.folders.keys()
        return sorted(
            name
            for name in names
            if self.folders.get(name) != previous.folders.get(name)
        )


def owner_of(slice_name: str) -> str:
    """Return a partition's parent, or its own name if the table has no daily subpartitions."""
    return slice_name.partition("/")[0]


def get_partition_day(slice_name: str) -> str | None:
    """Return the day of a daily subpartition, or None if it has none."""
    day = slice_name.partition("/")[2]
    return None if day in ("", _NULL_PARTITION) else day


class Table:
    """A published table, partitioned by a :class:`PartitionSpec` or a single SQL expression.

    If neither is given, an existing table keeps its spec and a new one has a single partition.
    Concurrent commits from different applications are safe only if the file system rejects renames
    onto an existing file, as HDFS and ADLS do.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: PartitionSpec | str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._seen = TableVersion()
        self._is_grouped = False
        self.layout = _as_partition_spec(layout) or self.latest().layout

    def with_layout(self, layout: PartitionSpec | str | None) -> Table:
        """Return a copy that writes with the given partition spec, or the stored one if None."""
        stored_spec = self.latest().layout
        table = copy.copy(self)
        table.layout = _as_partition_spec(layout) or stored_spec
        return table

    def for_grouped(self, is_grouped: bool) -> Table:
        """Return a copy that skips the write shuffle if ``is_grouped`` (few days per task)."""
        table = copy.copy(self)
        table._is_grouped = is_grouped
        return table

    def latest(self) -> TableVersion:
        """Return the latest version. Version numbers are contiguous, so no listing is needed."""
        cached = self._seen
        number, step = cached.number, 1
        while step:
            if self.folder.has(_version_file(number + step)):
                number, step = number + step, step * 2
            else:
                step //= 2
        if number != cached.number:
            cached = self._seen = self.version(number)
        return cached

    def version(self, number: int) -> TableVersion:
        """Load a version by number. It stays readable until a retention job deletes its folders."""
        if not number:
            return TableVersion()
        return TableVersion(**json.loads(self.folder.read_text(_version_file(number))))

    def exists(self) -> bool:
        """Return whether any version has been committed, even an empty one."""
        return self.latest().number > 0

    def ensure(self, schema: StructType) -> Table:
        """Create the table with no rows if it doesn't exist."""
        if not self.exists():
            self._commit(schema, {}, set(), None, None)
        return self

    def read(
        self,
        slices: Iterable | None = None,
        version: TableVersion | None = None,
        tombstones: bool = False,
        days: Iterable[date | str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of some or all partitions. Later writes don't affect the result.

        With ``days``, subpartitions for other days are pruned without being listed or opened.
        """
        version = version or self.latest()
        df = self._scan(version.slices(slices, days), version)
        return df.drop(TOMBSTONE) if tombstones else _drop_tombstones(df)

    def read_keyed(
        self, keys: Mapping[str, str], version: TableVersion | None = None
    ) -> DataFrame:
        """Read all rows, adding a column for each SQL expression in ``keys``.

        A key that matches a partition expression is read from Spark's partition column, so filters
        and joins on it get partition pruning without the caller knowing the partition spec.
        """
        version = version or self.latest()
        df = _drop_tombstones(self._scan(version.slices(), version, True))
        partition_col_by_expr = {
            expr: name for name, expr in version.layout.rules().items()
        }
        for name, expr in keys.items():
            data_type = df.selectExpr(expr).schema[0].dataType
            df = df.withColumn(
                name, F.expr(partition_col_by_expr.get(expr, expr)).try_cast(data_type)
            )
        return df.drop(*partition_col_by_expr.values())

    def slices_of(self, df: DataFrame) -> list[str]:
        """List the distinct partitions that the rows of ``df`` belong to."""
        return sorted(
            row[0] for row in df.select(self.layout.slice_name()).distinct().collect()
        )

    def within(self, df: DataFrame, slices: Collection[str]) -> DataFrame:
        """Filter ``df`` to the rows in the given partitions."""
        return df.filter(_partition_filter(self.layout.partitions().values(), slices))

    def grouped(self, df: DataFrame) -> DataFrame:
        """Rebalance by table partition, splitting skewed ones. See :meth:`for_grouped`."""
        keyed_df = df.withColumn("_slice", self.layout.slice_name())
        return keyed_df.hint("rebalance", "_slice").drop("_slice")

    def replace(
        self,
        df: DataFrame,
        slices: Iterable | None = None,
        notes: Mapping | None = None,
        based_on: TableVersion | None = None,
        stamps: Mapping[str, str] | None = None,
    ) -> TableVersion:
        """Overwrite some partitions or the whole table. Listed partitions with no rows are emptied.

        ``notes`` and ``stamps`` are committed atomically with the data, and a full overwrite
        discards the previous ones. With ``based_on``, the commit fails if the table has changed
        since that version.
        """
        overwritten = None if slices is None else set(map(str, slices))
        written = self._write(df)
        if unexpected := sorted(
            name for name in written if not _includes_partition(overwritten, name)
        ):
            raise ValueError(f"rows lie outside the replaced slices: {unexpected}")
        return self._commit(df.schema, written, overwritten, notes, based_on, stamps)

    def append(
        self, df: DataFrame, by_position: bool = False, notes: Mapping | None = None
    ) -> None:
        """Append rows to the table. See :func:`conform_to_schema` for how columns are matched."""
        if self.exists():
            df = conform_to_schema(
                df, StructType.fromJson(self.latest().schema), by_position
            )
        self._commit(df.schema, self._write(df), set(), notes, None)

    def amend(
        self, changes_df: DataFrame, delete_col: str, based_on: TableVersion
    ) -> None:
        """Atomically delete the rows flagged by ``delete_col`` and insert the rest.

        Only the changes are written. Use this only for tables that never reinsert a deleted row.
        """
        written = self._write(changes_df, delete_col)
        self._commit(changes_df.drop(delete_col).schema, written, set(), None, based_on)

    def compact(self, max_folders: int = 1) -> None:
        """Compact each partition that has more than ``max_folders`` folders into one folder."""
        version = self.latest()
        fragmented = [
            name for name, paths in version.folders.items() if len(paths) > max_folders
        ]
        if fragmented:
            self.replace(self._scan(fragmented, version), fragmented, based_on=version)

    def superseded_folders(self) -> list[str]:
        """List the data folders that only earlier versions reference, for a retention job."""
        latest, referenced = self.latest(), set()
        for number in range(1, latest.number):
            referenced.update(*self.version(number).folders.values())
        return sorted(
            self.folder / name
            for name in referenced.difference(*latest.folders.values())
        )

    def _scan(
        self, slices: Iterable[str], version: TableVersion, keyed: bool = False
    ) -> DataFrame:
        if version.schema is None:
            raise FileNotFoundError(f"nothing is published at {self.folder.path}")
        sizes = {
            name: size
            for partition in slices
            for name, size in version.folders[partition].items()
        }
        delete_sizes = {
            name: sizes.pop(name)
            for name in list(sizes)
            if name.endswith(_DELETES_SUFFIX)
        }
        df = self._scan_folders(sizes, version, keyed)
        if not delete_sizes:
            return df
        deletes_df = self._scan_folders(delete_sizes, version, keyed=False)
        if sum(delete_sizes.values()) <= _BROADCAST_DELETES_BYTES:
            deletes_df = F.broadcast(deletes_df)
        join_condition = [
            df[name].eqNullSafe(deletes_df[name]) for name in deletes_df.columns
        ]
        return df.join(deletes_df, join_condition, "left_anti")

    def _scan_folders(
        self, sizes: Mapping[str, int], version: TableVersion, keyed: bool
    ) -> DataFrame:
        """Scan a write from its root with pruning if most of it is needed, otherwise by path.

        With ``keyed``, the partition columns are kept, so Spark must discover them across writes.
        """
        schema = StructType.fromJson(version.schema)
        partition_cols = version.layout.partitions()
        full_schema = StructType(
            [*schema, *(StructField(col, StringType()) for col in partition_cols)]
        )
        active_counts = Counter(
            _get_write_folder(name)
            for folders in version.folders.values()
            for name in folders
        )
        folders_by_write, scans, leaf_folders = defaultdict(list), [], []
        for name in sizes:
            folders_by_write[_get_write_folder(name)].append(name)
        for write_folder, names in folders_by_write.items():
            if len(names) > max(
                _FOLDER_COUNT_THRESHOLD, active_counts[write_folder] / 2
            ):
                df = self.spark.read.schema(full_schema).parquet(
                    self.folder / write_folder
                )
                predicate = _partition_filter(
                    partition_cols, list(map(_partition_values, names))
                )
                scans.append(
                    df.filter(predicate).drop(*(() if keyed else partition_cols))
                )
            else:
                leaf_folders += names
        discovery_options = {
            "basePath": self.folder / "data",
            "ignoreInvalidPartitionPaths": True,
        }
        schema, options = (full_schema, discovery_options) if keyed else (schema, {})
        # Spark packs files into tasks largest first, which can put all of a large client's data
        # in one task. Scan large partitions separately so they get their own set of tasks.
        threshold = max(sum(sizes.values()) / 4, _LARGE_FOLDER_BYTES)
        for is_large in (True, False):
            if paths := [
                self.folder / name
                for name in leaf_folders
                if (sizes[name] > threshold) == is_large
            ]:
                scans.append(
                    self.spark.read.schema(schema).options(**options).parquet(*paths)
                )
        return (
            reduce(lambda a, b: a.union(b), scans)
            if scans
            else create_empty_df(self.spark, schema)
        )

    def _write(self, df: DataFrame, delete_col: str | None = None) -> PartitionFolders:
        layout = self.layout
        target = f"data/{uuid.uuid4().hex}"
        partition_cols = {
            name: F.expr(expr) for name, expr in layout.partitions().items()
        }
        output_df = df.withColumns(partition_cols)
        if delete_col:
            *_, leaf_col = partition_cols
            leaf_value = F.concat_ws(
                "", leaf_col, F.when(F.col(delete_col), _DELETES_SUFFIX)
            )
            output_df = output_df.withColumn(leaf_col, leaf_value).drop(delete_col)
        # There are few clients, but one file per task per day would create too many small files.
        # Rebalancing splits a skewed day, but would coalesce a small write into a single task.
        if layout.has_many_slices() and not self._is_grouped:
            if layout.day_by and input_bytes(df) < _SMALL_WRITE_BYTES:
                output_df = output_df.repartition(
                    self.spark.sparkContext.defaultParallelism, *partition_cols
                )
            else:
                output_df = output_df.hint("rebalance", *partition_cols)
        if layout.sort_by:
            output_df = output_df.sortWithinPartitions(*partition_cols, *layout.sort_by)
        output_df.write.partitionBy(*partition_cols).parquet(
            self.folder / target, compression=COMPRESSION
        )
        written: PartitionFolders = {}
        for folder in self.folder.partitions(target, len(partition_cols)):
            name = _partition_values(folder).removesuffix(_DELETES_SUFFIX)
            needs_size = folder.endswith(_DELETES_SUFFIX) or not layout.day_by
            written.setdefault(name, {})[folder] = (
                self.folder.size(folder) if needs_size else 0
            )
        return written

    def _commit(
        self,
        schema: StructType,
        written: PartitionFolders,
        overwritten: set[str] | None,
        notes: Mapping | None,
        based_on: TableVersion | None,
        stamps: Mapping[str, str] | None = None,
    ) -> TableVersion:
        with _commit_lock:
            while True:
                base = self.latest()
                if based_on and based_on.number != base.number:
                    raise ConcurrentModificationError(
                        f"{self.folder.path} changed during this job"
                    )
                folders = (
                    {}
                    if overwritten is None
                    else self._kept_folders(base, schema, overwritten)
                )
                for name, new_folders in written.items():
                    folders[name] = folders.get(name, {}) | new_folders
                unchanged = (
                    p
                    for p in base.stamps
                    if not (p in written or _includes_partition(overwritten, p))
                )
                new_version = TableVersion(
                    number=base.number + 1,
                    schema=schema.jsonValue(),
                    **vars(self.layout) | {"sort_by": list(self.layout.sort_by)},
                    folders=folders,
                    appended=sorted(written) if overwritten == set() else base.appended,
                    notes={
                        **({} if overwritten is None else base.notes),
                        **(notes or {}),
                    },
                    stamps={
                        **{name: base.stamps[name] for name in unchanged},
                        **(stamps or {}),
                    },
                )
                if self.folder.create_text(
                    _version_file(new_version.number), json.dumps(vars(new_version))
                ):
                    self._seen = new_version
                    break
        for listener in PUBLISH_LISTENERS:
            listener(self.folder.path)
        return new_version

    def _kept_folders(
        self, base: TableVersion, schema: StructType, overwritten: set[str]
    ) -> dict:
        if base.folders:
            stored = (base.layout, StructType.fromJson(base.schema).simpleString())
            if stored != (self.layout, schema.simpleString()):
                raise ValueError(
                    f"{self.folder.path} has other slices or columns: {stored}"
                )
        return {
            name: folders
            for name, folders in base.folders.items()
            if not _includes_partition(overwritten, name)
        }


class Store:
    """A folder of published tables."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._opened: dict[str, Table] = {}

    def table(self, name: str, layout: PartitionSpec | str | None = None) -> Table:
        """Return a handle to a table, which may not exist yet."""
        if name not in self._opened:
            self._opened[name] = Table(
                self.spark, f"{self.path}/{name}", PartitionSpec()
            )
        return self._opened[name].with_layout(layout)

    def read(self, name: str) -> DataFrame:
        """Read the latest version of a table."""
        return self.table(name).read()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [
        F.lit(None).cast(column.dataType).alias(column.name) for column in schema
    ]
    return spark.range(0).select(*null_cols).limit(0)


def conform_to_schema(
    df: DataFrame, schema: StructType, by_position: bool = False
) -> DataFrame:
    """Conform ``df`` to a schema by column name (missing columns become null) or by position."""
    if by_position:
        if len(df.columns) != len(schema):
            raise ValueError(f"expected {len(schema)} columns, got {len(df.columns)}")
        df = df.toDF(*schema.names)
    unknown_cols = [name for name in df.columns if name not in schema.names]
    if unknown_cols:
        raise ValueError(f"the table has no columns named {', '.join(unknown_cols)}")
    return df.to(schema.toNullable())


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return (
        df.filter(~F.col(TOMBSTONE)).drop(TOMBSTONE) if TOMBSTONE in df.columns else df
    )


def _version_file(number: int) -> str:
    return f"versions/{number:010d}.json"


def _as_partition_spec(layout: PartitionSpec | str | None) -> PartitionSpec | None:
    return PartitionSpec(layout) if isinstance(layout, str) else layout


def _includes_partition(names: set[str] | None, slice_name: str) -> bool:
    return names is None or slice_name in names or owner_of(slice_name) in names


def _get_write_folder(folder: str) -> str:
    return folder.partition("/slice=")[0]


def _partition_values(folder: str) -> str:
    return "/".join(part.partition("=")[2] for part in folder.split("/") if "=" in part)


def _partition_name_expr(exprs: Iterable[str]) -> str:
    return f"concat_ws('/', {', '.join(exprs)})"


def _partition_filter(exprs: Iterable[str], names: Collection[str]) -> Column:
    """Build an IN filter on partition names. Parsing SQL is far cheaper than many ``lit`` calls."""
    literals = (
        "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'" for name in names
    )
    return (
        F.expr(f"{_partition_name_expr(exprs)} IN ({', '.join(literals)})")
        if names
        else F.lit(False)
    )
