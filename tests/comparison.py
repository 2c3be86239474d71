"""Helpers for comparing a job's result with its equivalent SQL, run by DuckDB on the same files."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame

from tillbook.sources.tables import SCHEMAS

SPARK_TYPE_NAMES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def connect(data_dir: str):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{pattern}')"
            )
    return connection


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Floats are compared with a tolerance, all other values exactly."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9, abs=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def assert_matches_sql(
    result: DataFrame, sql: str, data_dir: str, rows: list | None = None
) -> None:
    """Assert that column names, types and rows match the SQL output. Pass ``rows`` if already collected."""
    sql_dtypes = [
        (name, dtype.lower()) for name, dtype, *_ in query(data_dir, f"DESCRIBE {sql}")
    ]
    assert result.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in sql_dtypes
    ]
    assert_same_rows(result.collect() if rows is None else rows, query(data_dir, sql))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After ``collect``, this includes the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> tuple:
    exact_fields = [
        (position, value)
        for position, value in enumerate(row)
        if not isinstance(value, float | None)
    ]
    return exact_fields, [value for value in row if isinstance(value, float)]
