"""Helpers for comparing a job's result with its SQL definition, evaluated by DuckDB."""

from __future__ import annotations

import csv
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from punctua.definitions import COMMON_TABLES

SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory database with a view for each table in a warehouse directory."""
    connection = duckdb.connect()
    for path in Path(source).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_sql(query: str, source: str) -> list[tuple]:
    """Run a query that may reference the tables in ``COMMON_TABLES`` and return its rows."""
    with connect(source) as connection:
        return connection.execute(COMMON_TABLES.read_text() + query).fetchall()


def rows_of(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, result.collect()))


def sort_rows(rows) -> list[tuple]:
    """Sort rows by non-float values first, so floating-point error cannot reorder them."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (0, 0) if v is None or isinstance(v, float) else (1, v) for v in row
        ]
        return exact_key, [v if isinstance(v, float) else -math.inf for v in row]

    return sorted(rows, key=sort_key)


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, including duplicates, ignoring order and floating-point error."""
    for actual_row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, query: str, source: str) -> int:
    """Assert that column names, types and rows match the query's, and return the row count."""
    with connect(source) as connection:
        cursor = connection.execute(query)
        expected_dtypes = [
            (name, SPARK_TYPES[str(dtype)]) for name, dtype, *_ in cursor.description
        ]
        assert result.dtypes == expected_dtypes, f"{result.dtypes} != {expected_dtypes}"
        expected = cursor.fetchall()
    assert_same_rows(rows_of(result), expected)
    return len(expected)


def read_csv_records(path: Path) -> list[dict[str, str]]:
    """Read records from a CSV file or a directory of CSV files, without using Spark."""
    records = []
    for part in sorted(path.glob("*.csv")) if path.is_dir() else [path]:
        with part.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


def list_published(folder: Path) -> list[str]:
    """List the names in an output directory, excluding those hidden by a ``.`` or ``_`` prefix."""
    return sorted(path.name for path in folder.iterdir() if path.name[0] not in "._")


def read_files_recursively(folder: Path) -> dict[str, bytes]:
    """Return the contents of every file under ``folder``, keyed by relative path."""
    files = (path for path in folder.rglob("*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}


def get_query_plan(result: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    execution = result._jdf.queryExecution()
    return result.sparkSession._jvm.PythonSQLUtils.explainString(execution, "formatted")
