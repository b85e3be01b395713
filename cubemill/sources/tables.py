"""Readers for the Parquet tables in a data directory, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.schema import MESSAGE_TYPES, TRIP_TYPES, to_ddl

_DECLARED_SCHEMAS = {
    "trip_archive": to_ddl(TRIP_TYPES),
    "trip_messages": to_ddl(MESSAGE_TYPES),
    "trip_file_lines": "file_name string, line_no bigint, line_text string",
    "taxi_zones": "locationid bigint, zone_name string, district string",
    "cube_requests": (
        "request_id bigint, cube_name string, from_time timestamp_ntz, to_time timestamp_ntz, "
        "payment_type int, pulocationid int, ratecodeid int"
    ),
    "cube_specs": (
        "cube_name string, time_grain string, dimension_list array<string>, "
        "measure_list array<struct<agg: string, field_name: string>>"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, applying its declared schema if it has one."""
    reader = spark.read
    if name in _DECLARED_SCHEMAS:
        reader = reader.schema(_DECLARED_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that distinguishes duplicate rows. ``df`` must be a direct Parquet scan.

    The ID is a hash of the row's file and position, so it is independent of scan partitioning.
    """
    metadata_columns = "_metadata.file_name, _metadata.file_size, _metadata.row_index"
    return df.selectExpr("*", f"xxhash64({metadata_columns}) AS row_id")
