"""Helpers for comparing Spark output with a SQL query's result as multisets of rows."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa

from airtime.sources.schemas import SOURCE_SCHEMAS

LOAD_TIME_COLUMNS = ("created_at", "modified_at")


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the source tables in a folder."""
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
            )
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and values match, comparing floats with a tolerance."""
    actual = actual.drop_columns(
        [name for name in LOAD_TIME_COLUMNS if name in actual.column_names]
    )
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name in float_columns:
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs:\n  got    {actual_row}\n  wanted {expected_row}"
            )


def _column_types(table: pa.Table) -> list[tuple[str, pa.DataType]]:
    return [(field.name, field.type) for field in table.schema]
