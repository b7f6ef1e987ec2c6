"""Helpers for comparing Spark and DuckDB results, ignoring row order and allowing a floating-point tolerance."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwatch.schemas import INPUT_TABLES

SPARK_TYPES = {
    "VARCHAR": "string",
    "DOUBLE": "double",
    "INTEGER": "int",
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "VARCHAR[]": "array<string>",
    "DOUBLE[]": "array<double>",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            conn.sql(
                f"CREATE VIEW {name} AS FROM read_parquet('{path}', can_have_nan = true)"
            )
    return conn


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples of Python values, with timezone-aware timestamps."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key_col: str, value_col: str | None = None) -> dict:
    """Collect rows, or just ``value_col``, into a dictionary keyed by ``key_col``, which must be unique."""
    rows = collect_dicts(df)
    assert len({row[key_col] for row in rows}) == len(rows), f"{key_col} is not unique"
    return {row[key_col]: row if value_col is None else row[value_col] for row in rows}


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_equal(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as ``query`` run in DuckDB on the tables in ``data_dir``."""
    conn = connect_duckdb(data_dir)
    expected = conn.sql(query)
    expected_dtypes = [
        (name, SPARK_TYPES.get(str(dtype), str(dtype)))
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert df.dtypes == expected_dtypes, f"got {df.dtypes}, expected {expected_dtypes}"
    assert_same_rows(collect_tuples(df), expected.fetchall())


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key that ignores floats and lists, since every result is keyed by other columns."""
    return [
        () if value is None or isinstance(value, float | list) else (value,)
        for value in row
    ]
