"""Normalize manually entered names for comparison."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(name: Column | str) -> Column:
    """Lowercase a name and trim trailing spaces for comparison.

    Leading spaces and accents remain significant.
    """
    return F.lower(F.rtrim(name))


def normalize_columns(*columns: str) -> list[Column]:
    """Apply :func:`fold` to each column, preserving its name."""
    return [fold(column).alias(column) for column in columns]
