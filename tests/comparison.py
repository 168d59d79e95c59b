"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from noticemart.sources.schemas import SCHEMAS
from noticemart.sources.tables import table_path

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = table_path(data_dir, name)
        connection.read_parquet(
            f"{path}/*.parquet" if Path(path).is_dir() else path
        ).create_view(name)
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the query result, ignoring row order. Return the row count."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, types, strict=True))
        expected_rows = expected.fetchall()
    actual = list(
        zip(*(column.to_pylist() for column in result.toArrow().columns), strict=True)
    )
    assert_same_rows(actual, expected_rows)
    return len(actual)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floats because they depend on summation order."""
    for left, right in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=False,
    ):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _row_sort_key(row: tuple) -> list:
    exact_values = [
        repr(value) for value in row if not (value is None or isinstance(value, float))
    ]
    return [exact_values, [value is None for value in row]]


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
    return left == right
