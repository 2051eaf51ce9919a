"""Assertion helpers that compare a job's result with reference SQL or expected rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "VARCHAR": "string",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the result has the SQL query's columns, types and rows, ignoring row order."""
    with connect(data_dir) as connection:
        cursor = connection.execute(sql)
        columns = [
            (name, SPARK_TYPES[str(sql_type)])
            for name, sql_type, *_ in cursor.description
        ]
        expected = cursor.fetchall()
    assert result_df.dtypes == columns
    assert_rows(result_df, expected)


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing floats to within ``tolerance``."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    actual = sorted(zip(*columns, strict=True), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for row, expected_row in zip(actual, expected, strict=False):
        pairs = zip(row, expected_row, strict=True)
        assert all(
            _is_close(*pair, tolerance) for pair in pairs
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def _sort_key(row: tuple) -> list[str]:
    return [
        f"{cell + 0.0:.7g}" if isinstance(cell, float) else repr(cell) for cell in row
    ]
