"""Helpers for comparing results as multisets of rows, with a tolerance for floating-point sums."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cubemill.jobs import with_shared_ctes


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def ask(data_dir, query: str) -> duckdb.DuckDBPyRelation:
    """Run a DuckDB query that may reference the shared CTEs, such as ``usable_archived``."""
    return connect_duckdb(data_dir).sql(with_shared_ctes(query))


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that column names, types and rows match. Nulls and NaNs must match exactly."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual, expected = (
        _sorted(table, exact_cols, float_cols) for table in (actual, expected)
    )
    for name in exact_cols:
        assert actual[name].equals(expected[name]), _first_difference(
            actual, expected, name
        )
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            tolerance,
            tolerance,
            err_msg=name,
        )


def _to_arrow(result) -> pa.Table:
    if isinstance(result, DataFrame):
        return result.toArrow()
    if isinstance(result, duckdb.DuckDBPyRelation):
        return result.to_arrow_table()
    return result


def _types(table: pa.Table) -> dict[str, str]:
    return {field.name: str(field.type) for field in table.schema}


def _sorted(table: pa.Table, exact_cols: list[str], float_cols: list[str]) -> pa.Table:
    return table.take(
        pc.sort_indices(
            table, [(name, "ascending") for name in exact_cols + float_cols]
        )
    )


def _first_difference(actual: pa.Table, expected: pa.Table, name: str) -> str:
    pairs = zip(actual.to_pylist(), expected.to_pylist())
    return next(
        f"{name}: {left} != {right}"
        for left, right in pairs
        if left[name] != right[name]
    )
