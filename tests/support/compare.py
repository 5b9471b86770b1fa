"""Helpers for comparing job results with each other and with DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Register each table in ``data_dir`` as a DuckDB view, run the query and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return connection.execute(sql).fetchall()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query."""
    sql_schema = run_sql(data_dir, f"DESCRIBE {sql}")
    assert df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in sql_schema
    ]
    assert_same_rows(df.collect(), run_sql(data_dir, sql))


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual = _normalize_and_sort(actual)
    expected = _normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _normalize_and_sort(rows: list) -> list[tuple]:
    def normalize_value(value):
        return round(value.timestamp() * 1e6) if isinstance(value, datetime) else value

    def sort_key(row: tuple):
        return repr([value for value in row if not isinstance(value, float)]), repr(row)

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=sort_key)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by ``repr`` to handle nulls."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=repr
    )
