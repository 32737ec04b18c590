"""Helpers for comparing Spark results with DuckDB or plain Python reference results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int"}


def run_sql(query: str, source_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query the landing tables in DuckDB and return the schema (as Spark type names) and rows."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("raw_*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(query)
        types = [str(column_type).lower() for column_type in result.types]
        columns = [
            (name, _SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(result.columns, types)
        ]
        return columns, result.fetchall()


def _sort_key(row: tuple) -> tuple:
    non_floats = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    return (
        len(non_floats),
        repr(non_floats),
        [value for value in row if isinstance(value, float)],
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: Iterable[tuple], expected: Iterable[tuple], ordered: bool = False
):
    """Assert that the rows are equal, allowing a small tolerance for floating-point values."""
    actual, expected = [tuple(row) for row in actual], [tuple(row) for row in expected]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(
    df: DataFrame, query: str, source_dir: str, ordered: bool = False
):
    """Assert that the DataFrame has the same column names, types and rows as the query result."""
    columns, rows = run_sql(query, source_dir)
    assert df.dtypes == columns, f"{df.dtypes} != {columns}"
    assert_same_rows(df.collect(), rows, ordered)
