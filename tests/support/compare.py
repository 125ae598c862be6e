"""Helpers for comparing results with each other and with SQL definitions, ignoring row order."""

import math
from functools import cache
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fundlake.definitions import definition, expand_definitions


@cache
def _database(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def sql_frame(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a DuckDB query on the tables in ``data_dir``. The query may reference definitions as ``{{name}}``."""
    return _database(data_dir).sql(expand_definitions(sql)).df()


def _sort_key(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.6g}")
    return (0,) if value is None else (1, value)


def _close(left, right) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return list(left) == list(right) and _close(
            list(left.values()), list(right.values())
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only ``columns`` if given."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def _assert_equal_tables(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        from_arrow_schema(actual.schema).simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    for actual_row, expected_row in zip(
        *(sorted(table.to_pylist(), key=_sort_key) for table in (actual, expected))
    ):
        assert actual_row == expected_row or _close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, including duplicates."""
    _assert_equal_tables(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as the query result, which must be non-empty."""
    expected = _database(data_dir).sql(sql).to_arrow_table()
    assert len(expected) > 0
    _assert_equal_tables(
        actual if isinstance(actual, pa.Table) else actual.toArrow(), expected
    )


def assert_matches_definition(
    actual: DataFrame | pa.Table, name: str, data_dir: str
) -> None:
    """Assert that ``actual`` matches the result of the named SQL definition."""
    assert_matches_sql(actual, definition(name), data_dir)


def assert_mean_near(values, expected_mean: float, stddev: float) -> None:
    """Assert that the mean of independent samples is within five standard errors of ``expected_mean``."""
    assert len(values) > 0
    assert abs(sum(values) / len(values) - expected_mean) <= 5 * stddev / math.sqrt(
        len(values)
    )
