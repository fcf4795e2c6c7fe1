"""Test helpers for comparing Spark results with expected rows or DuckDB query results."""

import csv
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet file or folder in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def read_csv_rows(folder) -> list[dict[str, str]]:
    """Read all rows from a CSV export folder using Python's ``csv`` module."""
    rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def collect_sorted_rows(data) -> list[tuple]:
    """Return the rows of a DataFrame or list, sorted by a key that ignores tiny float differences."""
    rows = data.collect() if isinstance(data, DataFrame) else data

    def sort_key(row):
        exact_values = [
            repr(v) for v in row if v is not None and not isinstance(v, float)
        ]
        return exact_values, [
            f"{v + 0:.6e}" if isinstance(v, float) else str(v is None) for v in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual, expected, rel: float = 1e-9) -> None:
    """Assert that rows match in any order, including duplicates, with floats equal within ``rel``."""
    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _close(a, b, rel) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert rows_match, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [_SPARK_TYPES[str(dtype)] for dtype in expected.types]
    assert actual_df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual_df, expected.fetchall(), rel=1e-8)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (
            math.isclose(a, b, rel_tol=rel, abs_tol=rel / 1e3)
            or math.isnan(a)
            and math.isnan(b)
        )
    return a == b
