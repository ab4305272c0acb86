"""Helpers for comparing DataFrames with DuckDB results and plain Python rows."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the Parquet tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    """Run a SQL query against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as plain tuples."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, duplicates included, in any order."""
    actual_counts = Counter(rows_of(df))
    expected_counts = Counter(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], []), "surplus, missing"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame's column names, types and rows match the SQL query's result."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert df.columns == expected.columns
        assert connection.from_arrow(df.limit(0).toArrow()).types == expected.types
        assert_rows(df, expected.fetchall())
