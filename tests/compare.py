"""Helpers for comparing a DataFrame with the result of a DuckDB query over the same data directory."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from fleetlens.sources.schemas import SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in the data directory."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "**/*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files), hive_partitioning=False).create_view(
                name
            )
    return connection


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that column names, types and rows match the query result, and return the row count."""
    connection = connect_duckdb(data_dir)
    columns = connection.execute(f"DESCRIBE SELECT * FROM (\n{query})").fetchall()
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in columns
    ]
    expected = connection.execute(query).fetchall()
    assert_same_rows(actual_df.collect(), expected)
    return len(expected)


def assert_same_rows(actual, expected) -> None:
    """Assert that two multisets of rows are equal, within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.7g}") if isinstance(value, float) else value)
        for value in row
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (float, int)):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return got == wanted
