"""Helpers for comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def create_duckdb_connection(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Create an in-memory DuckDB connection with one view per Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` (default: all) as tuples, sorted nulls first. Return scalars if one column is given."""
    rows = sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that types and rows match for the columns in ``expected``, ignoring row and column order."""
    assert [(c.name, actual.schema.field(c.name).type) for c in expected.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    # Sort by floating-point columns last so that rounding differences cannot reorder the rows.
    names = [
        column.name
        for column in sorted(
            expected.schema, key=lambda column: pa.types.is_floating(column.type)
        )
    ]
    left, right = (
        sort_rows(zip(*(table[name].to_pylist() for name in names)))
        for table in (actual, expected)
    )
    for left_row, right_row in zip(left, right):
        assert all(
            map(_values_equal, left_row, right_row)
        ), f"first difference in {names}:\n{left_row}\n{right_row}"
    assert len(left) == len(right)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
