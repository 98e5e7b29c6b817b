"""A job's source tables, read by path or catalog name using their declared schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from airtime.sources.schemas import SOURCE_SCHEMAS
from airtime.threads import map_concurrently


class MissingColumnsError(ValueError):
    """Raised when a source table is missing columns from its declared schema."""


class Sources:
    """Registry of source table locations; ``sources["hits"]`` returns the table as a DataFrame.

    A location is a Parquet path (any string containing ``/``), a catalog name such as
    ``monitoring.hits``, or a DataFrame. Tables are opened lazily on first access.
    """

    def __init__(self, spark: SparkSession, locations: Mapping[str, str | DataFrame]):
        unknown = sorted(set(locations) - set(SOURCE_SCHEMAS))
        if unknown:
            raise ValueError(f"unknown source tables: {', '.join(unknown)}")
        self.spark = spark
        self._locations = dict(locations)
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources for tables stored as ``<folder>/<table>.parquet``."""
        return cls(spark, {name: f"{folder}/{name}.parquet" for name in SOURCE_SCHEMAS})

    @classmethod
    def in_database(cls, spark: SparkSession, database: str) -> Sources:
        """Create sources for ``<database>.<table>``. The database may be catalog-qualified."""
        return cls(spark, {name: f"{database}.{name}" for name in SOURCE_SCHEMAS})

    def replacing(self, **overrides: str | DataFrame) -> Sources:
        """Return a copy with the given table locations overridden."""
        updated = Sources(self.spark, {**self._locations, **overrides})
        updated._opened = {
            n: df for n, df in self._opened.copy().items() if n not in overrides
        }
        return updated

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def check(self, names: Iterable[str]) -> None:
        """Raise :class:`MissingColumnsError` if any of the tables is missing a declared column.

        Reading Parquet with an explicit schema fills missing columns with nulls, so jobs validate
        the stored schema before overwriting published data.
        """
        map_concurrently(self.spark, self._as_stored, names)

    def _open(self, name: str) -> DataFrame:
        location = self._locations[name]
        schema = SOURCE_SCHEMAS[name]
        if _is_path(location):
            return self.spark.read.schema(schema).parquet(location)
        return self._as_stored(name).to(schema)

    def _as_stored(self, name: str) -> DataFrame:
        location = self._locations[name]
        if isinstance(location, DataFrame):
            df = location
        elif _is_path(location):
            df = self.spark.read.parquet(location)
        else:
            df = self.spark.table(location)
        actual_cols = {column.lower() for column in df.columns}
        missing_cols = [
            column for column in SOURCE_SCHEMAS[name].names if column not in actual_cols
        ]
        if missing_cols:
            raise MissingColumnsError(
                f"{name} lacks the columns {', '.join(missing_cols)}"
            )
        return df


def _is_path(location: str | DataFrame) -> bool:
    return isinstance(location, str) and "/" in location
