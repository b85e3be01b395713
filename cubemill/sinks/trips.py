"""Tables for full trip records and rejected lines."""

from pyspark.sql import SparkSession

from cubemill.schema import (
    ARRIVAL_ORDER,
    ARRIVAL_TYPES,
    ORIGIN_TYPES,
    PICKUP,
    TRIP_TYPES,
)
from cubemill.sinks.archive import Archive
from cubemill.sinks.parquet import KeyedTable, ParquetTable

# Streamed and file-loaded lines share tables; provenance columns are null where unknown.
_PROVENANCE_TYPES = {**ORIGIN_TYPES, "file_name": "string", "file_line_no": "bigint"}

# Not unique: distinct trips with the same key are deduplicated to one row.
TRIP_KEY = ("total_amount", PICKUP)


def open_archive_table(
    spark: SparkSession, path: str, searchable: bool = False
) -> Archive:
    """Open the archive, a plain Parquet dataset of trips with provenance columns.

    If ``searchable`` is set, new files are sorted by pickup time to speed up lookups.
    """
    types = {**TRIP_TYPES, **_PROVENANCE_TYPES}
    sort_columns = [PICKUP] if searchable else []
    return Archive(spark, path, types, sort_by=sort_columns, optional=_PROVENANCE_TYPES)


def open_daily_archive_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open a trip table partitioned by ``pickup_day`` (null for unparseable pickup times)."""
    types = {**TRIP_TYPES, "pickup_day": "date"}
    return ParquetTable(spark, path, types, partition_by=["pickup_day"])


def open_quarantine_table(spark: SparkSession, path: str) -> ParquetTable:
    """Open the table of rejected lines, with their provenance and rejection reasons."""
    error_types = {"line_text": "string", "reason": "string", "bad_column": "string"}
    return ParquetTable(
        spark, path, {**_PROVENANCE_TYPES, **error_types}, optional=_PROVENANCE_TYPES
    )


def open_keyed_trip_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a table that keeps the latest-arriving trip per total amount and pickup time.

    Rows are sorted by amount, then by pickup time descending. A very frequent amount spans
    adjacent files. A trip without arrival metadata is treated as older than any streamed trip.
    """
    return KeyedTable(
        spark,
        path,
        {**TRIP_TYPES, **ARRIVAL_TYPES},
        TRIP_KEY,
        descending=[PICKUP],
        version=ARRIVAL_ORDER,
        in_ranges=True,
        time=PICKUP,
        optional=ARRIVAL_ORDER,
    )
