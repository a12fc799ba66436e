"""Helpers for order-insensitive comparison of query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from changetrail.plans import sql
from changetrail.schemas import TABLE_SCHEMAS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "BLOB": "binary",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect(config={"threads": 2})
    for name in TABLE_SCHEMAS:
        if (path := Path(data_dir, f"{name}.parquet")).exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


@cache
def sql_result(data_dir: str, name: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run the library's named SQL statement in DuckDB and return its schema (with Spark type names) and rows."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql.build_statement(name))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        return list(zip(relation.columns, types)), relation.fetchall()


def fetch_sql_rows(data_dir: str, name: str) -> list[tuple]:
    """Return the rows from `sql_result` without the schema."""
    return sql_result(data_dir, name)[1]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a list of tuples, preserving row order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _sort_key(row: tuple) -> tuple:
    non_floats = [None if isinstance(value, float) else value for value in row]
    return repr(non_floats), [
        (i, f"{value + 0.0:.9e}")
        for i, value in enumerate(row)
        if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs have the same rows and duplicate counts, ignoring order and floating-point rounding."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"surplus {actual[len(expected):][:3]}, missing {expected[len(actual):][:3]}"
