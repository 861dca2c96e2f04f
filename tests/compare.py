"""Helpers for comparing a job's output with its DuckDB reference query."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for path in filter(Path.is_file, Path(data_dir).glob("*.parquet")):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a query against the tables in ``data_dir`` and return an Arrow table."""
    with connect(data_dir) as connection:
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as the query result."""
    assert_same_rows(result_df.toArrow(), run_sql(data_dir, sql))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables are equal, ignoring row order and floating-point rounding errors."""
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if any(actual[name] != expected[name] for name in exact_cols):
        for actual_row, expected_row in zip(
            *(table.select(exact_cols).to_pylist() for table in (actual, expected))
        ):
            assert actual_row == expected_row, (actual_row, expected_row)
    for name in float_cols:
        assert actual[name].is_null() == expected[name].is_null(), name
        np.testing.assert_allclose(
            actual[name], expected[name], 1e-9, 1e-9, err_msg=name
        )
