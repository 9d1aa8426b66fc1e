"""Helpers for comparing a DataFrame with the result of a DuckDB query."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame

from stockstrata.sources import dataset

SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load the dataset's tables."""
    connection = duckdb.connect()
    for name in dataset.SCHEMAS:
        connection.read_parquet(dataset.table_path(data_dir, name)).create(name)
    return connection


def assert_matches_sql(
    result_df: DataFrame, query: str, data_dir: str, ignored_columns: Sequence[str] = ()
):
    """Assert that the schema and rows match the query result, except ``ignored_columns``, which SQL can't express."""
    with connect(data_dir) as connection:
        expected = connection.sql(query)
        actual_df = result_df.drop(*ignored_columns)
        assert actual_df.dtypes == [
            (name, SPARK_TYPES[str(dtype)])
            for name, dtype in zip(expected.columns, expected.types)
        ]
        assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]):
    """Assert that the rows are equal as multisets, with a tolerance for floating-point summation order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), value if value == value else 0)
        for value in row
        if isinstance(value, float)
    ]
