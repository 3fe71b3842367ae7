"""Helpers for comparing Spark and DuckDB results, ignoring row order but not duplicates."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tierhouse.sources.parquet import get_table_path
from tierhouse.sources.schemas import SCHEMAS_BY_TABLE


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS_BY_TABLE:
            path = Path(get_table_path(data_dir, table))
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(table)
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows into a sorted list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return _sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame, expected: DataFrame | pa.Table | Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, comparing doubles within a tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = (
        collect_sorted_rows(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else _sort_rows(expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the columns and rows match the result of a DuckDB query."""
    expected = run_sql(data_dir, sql)
    assert (
        actual.columns == expected.column_names
    ), f"{actual.columns} != {expected.column_names}"
    assert_rows_equal(actual, expected)


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort by non-float columns first so that floating-point error cannot reorder rows."""
    rows = [tuple(row) for row in rows]
    is_float_column = [any(map(_is_double, column)) for column in zip(*rows)]
    column_order = sorted(range(len(is_float_column)), key=is_float_column.__getitem__)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in column_order]
    )


def _is_double(value: object) -> bool:
    return isinstance(value, float)


def _values_match(left: object, right: object) -> bool:
    if _is_double(left) and _is_double(right):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
