"""Assertions that compare a Spark DataFrame with expected rows or a DuckDB query result."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from starsift.sources.tables import SCHEMAS

_DUCKDB_TO_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def select(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in `data_dir` and return all rows."""
    return connect_duckdb(data_dir).execute(sql).fetchall()


def assert_rows_equal(
    actual: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that rows match in any order, counting duplicates, with floats within `tolerance`."""
    actual_rows, expected_rows = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual.collect(), expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        is_equal = all(
            _values_equal(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            is_equal
        ), f"{actual_row} instead of {expected_row}, among {len(actual_rows)} and {len(expected_rows)} rows"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `actual` has the same column names, types and rows as the DuckDB query."""
    cursor = connect_duckdb(data_dir).execute(sql)
    expected_dtypes = get_sql_schema(cursor)
    assert (
        actual.dtypes == expected_dtypes
    ), f"{actual.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(actual, cursor.fetchall())


def get_sql_schema(cursor: duckdb.DuckDBPyConnection) -> list[tuple[str, str]]:
    """Return the column names and Spark types of an executed query."""
    return [
        (name, _to_spark_type(str(sql_type)))
        for name, sql_type, *_ in cursor.description
    ]


def _to_spark_type(sql_type: str) -> str:
    if sql_type.endswith("[]"):
        return f"array<{_to_spark_type(sql_type[:-2])}>"
    return _DUCKDB_TO_SPARK_TYPES.get(sql_type, sql_type.lower())


def _sort_key(row: tuple) -> tuple[str, list[float]]:
    exact_values = [0.0 if isinstance(value, float) else value for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return repr(exact_values), [
        -1e308 if math.isnan(value) else round(value, 7) for value in floats
    ]


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        both_nan = math.isnan(a) and math.isnan(b)
        return both_nan or math.isclose(
            a, b, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return a == b
