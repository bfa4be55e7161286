"""Helpers for comparing results regardless of row order and running reference SQL."""

import math
from collections.abc import Iterable
from importlib import import_module

import duckdb
import pyarrow
from pyspark.sql import DataFrame

from crosstally.queries import all_queries
from crosstally.schemas import TABLE_SCHEMAS


def load_sql_statements() -> dict[str, str]:
    """Load each query's reference SQL, if any, from its sibling ``*_sql`` module."""
    statements = {
        name: getattr(import_module(f"{query.__module__}_sql"), name.upper(), None)
        for name, query in all_queries().items()
    }
    return {name: sql for name, sql in statements.items() if sql}


def run_sql(data_dir: str, sql: str) -> pyarrow.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            if name in sql:
                connection.execute(
                    f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pyarrow.Table | Iterable[tuple]) -> list[tuple]:
    """Convert a result to tuples, with timestamps in UTC regardless of the system time zone."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pyarrow.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_rows_equal(actual, expected) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point summation error."""
    actual_rows, expected_rows = (
        sorted(to_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(found: pyarrow.Table, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the result of the reference SQL."""
    expected = run_sql(data_dir, sql)
    assert found.column_names == expected.column_names
    assert [dtype.id for dtype in found.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(found, expected)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> tuple[list[str], list[str]]:
    non_float_key = ["" if isinstance(value, float) else str(value) for value in row]
    return non_float_key, [
        f"{value + 0.0:.9e}" for value in row if isinstance(value, float)
    ]
