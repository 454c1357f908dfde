"""Compare DataFrames with expected rows and with DuckDB results."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quoteloom.schemas import INPUT_TABLES
from quoteloom.sources.inputs import table_path

# These columns allow for floating-point rounding error; all others must match exactly.
_COMPUTED_COLUMNS = {"smoothed_count", "quote_share", "mean_value", "baseline_count"}


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (0,) if value is None else (2,) if value != value else (1, value)
        for value in row
    )


def _table_to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in ascending order, with nulls first and NaN last."""
    return sorted(_table_to_tuples(df.toArrow()), key=_row_sort_key)


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order."""
    actual = collect_sorted_rows(df)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    columns = df.columns
    for actual_row, expected_row in zip(actual, expected):
        if actual_row == expected_row:
            continue
        for name, left, right in zip(columns, actual_row, expected_row, strict=True):
            if name in _COMPUTED_COLUMNS:
                assert math.isclose(
                    left, right, rel_tol=1e-11
                ), f"{name}: {actual_row} != {expected_row}"
            else:
                assert _row_sort_key((left,)) == _row_sort_key(
                    (right,)
                ), f"{name}: {actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    try:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(sql))
    finally:
        connection.close()


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return _table_to_tuples(run_sql(sql, data_dir))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, _table_to_tuples(expected))
