"""How large the input of a plan is, from file listings and without a job."""

from __future__ import annotations

from pyspark.sql import DataFrame

MEGABYTE = 1024 * 1024


def input_bytes(rows: DataFrame) -> int:
    """The size of everything that ``rows`` are computed from. An unknown size counts as huge."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(inputs.apply(at).stats().sizeInBytes())) for at in range(inputs.size())
    )
