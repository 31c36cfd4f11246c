"""Helpers for comparing Spark results with DuckDB results and expected rows."""

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame

from shoplore.definitions import build_sql_definition
from shoplore.sources.schemas import EXPORT_SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows in a deterministic order, with timestamps normalized to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return _sort_rows(tuple(map(_normalize_value, row)) for row in zip(*columns))


def run_reference_sql(query_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a reference SQL query in DuckDB on the exports in `data_dir` and return its column names and sorted rows."""
    with duckdb.connect() as connection:
        for export in EXPORT_SCHEMAS:
            path = Path(data_dir, f"{export}.parquet")
            connection.execute(
                f"CREATE VIEW {export} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(build_sql_definition(query_name))
        return result.columns, _sort_rows(result.fetchall())


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that `df` has the expected rows in any order, comparing floats with a tolerance of 1e-9."""
    actual, expected = collect_sorted_rows(df), _sort_rows(expected)
    mismatches = [
        (actual_row, expected_row)
        for actual_row, expected_row in zip(actual, expected)
        if not _values_equal(actual_row, expected_row)
    ]
    assert (len(actual), mismatches[:3]) == (len(expected), [])


def assert_as_defined(df: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that `df` matches the columns and rows of the reference SQL query."""
    expected_columns, expected_rows = run_reference_sql(query_name, data_dir)
    assert df.columns == expected_columns
    assert_rows_equal(df, expected_rows)


def _normalize_value(value: Any) -> Any:
    return (
        value.replace(tzinfo=None) - value.utcoffset()
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return (
            non_float_values,
            [f"{value + 0.0:.6e}" for value in row if isinstance(value, float)],
            repr(row),
        )

    return sorted(rows, key=sort_key)


def _values_equal(one: Any, other: Any) -> bool:
    if isinstance(one, tuple | list) and isinstance(other, tuple | list):
        return len(one) == len(other) and all(map(_values_equal, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other and type(one) is type(other)
