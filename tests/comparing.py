"""Helpers for comparing Spark results with expected rows or DuckDB query results, ignoring row order."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


@cache
def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET GLOBAL TimeZone = 'UTC'")
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def query_duckdb(sql: str, data_dir: str) -> pa.Table:
    return connect_duckdb(data_dir).cursor().sql(sql).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_rows_equal(
    actual: DataFrame | pa.Table | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates. Floats are compared to nine significant digits."""
    actual_rows = sorted(
        actual if isinstance(actual, list) else collect_rows(actual), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for index, (actual_row, expected_row) in enumerate(
        zip(actual_rows, expected_rows, strict=False)
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"row {index} of {len(actual_rows)} is {actual_row}, expected {expected_row} of {len(expected_rows)}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` has the same column names, types and rows as DuckDB returns for ``sql``."""
    actual = result.toArrow()
    expected = query_duckdb(sql, data_dir)
    assert _columns(actual) == _columns(
        expected
    ), f"{_columns(actual)} != {_columns(expected)}"
    assert_rows_equal(actual, collect_rows(expected))


def utc(seconds: float) -> datetime:
    return datetime.fromtimestamp(seconds, UTC)


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        repr(value.timestamp() if isinstance(value, datetime) else value)
        for value in row
        if not _is_float(value)
    ]
    return non_float_key, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if _is_float(value)
    ]


def _is_float(value: Any) -> bool:
    return isinstance(value, float)


def _values_match(first: Any, second: Any) -> bool:
    if _is_float(first) and _is_float(second):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(first) and math.isnan(second)
        )
    if isinstance(first, list | tuple) and isinstance(second, list | tuple):
        return first == second or (
            len(first) == len(second) and all(map(_values_match, first, second))
        )
    return first == second
