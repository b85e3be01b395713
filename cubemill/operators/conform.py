"""Conform DataFrames to a target table schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cubemill.functions.times import parse_timestamp

IS_CONFORMING = "status = 'stored'"


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast columns to the types in ``schema`` and add ``status``.

    Missing columns are filled with null, and extra columns pass through. A value that cannot be
    cast becomes null, and the first failing column determines the status: ``bad_time`` for an
    unparseable timestamp string, ``overflow`` for an out-of-range number. Conforming rows have
    the status ``stored``.
    """
    source_types = dict(df.dtypes)
    columns, error_cases = [], []
    for name, dtype in schema.items():
        if name not in source_types:
            expr = f"CAST(NULL AS {dtype})"
        elif source_types[name] == dtype:
            expr = name
        else:
            is_timestamp = source_types[name] == "string" and dtype.startswith(
                "timestamp"
            )
            expr = f"try_cast({parse_timestamp(name) if is_timestamp else name} AS {dtype})"
            reason = "bad_time" if is_timestamp else "overflow"
            error_cases.append(
                f"WHEN {name} IS NOT NULL AND {expr} IS NULL THEN '{reason}'"
            )
        columns.append(f"{expr} AS {name}")
    status = (
        f"CASE {' '.join(error_cases)} ELSE 'stored' END" if error_cases else "'stored'"
    )
    extra_cols = (name for name in source_types if name not in schema)
    return df.selectExpr(*extra_cols, *columns, f"{status} AS status")


def needs_cast(df: DataFrame, schema: Mapping[str, str]) -> bool:
    """Return whether :func:`conform_to_schema` must cast a column. If not, all rows conform."""
    return any(schema.get(name, dtype) != dtype for name, dtype in df.dtypes)
