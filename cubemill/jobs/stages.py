"""Jobs that expose individual ingestion stages for debugging a feed."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import feed, read_retained_lines, read_retained_messages
from cubemill.operators import parsing
from cubemill.operators.frames import aggregate
from cubemill.schema import POSITION, TRIP_COLUMNS
from cubemill.streaming.landing import land_stream
from cubemill.workspace import new_temp_folder


def source_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: str = "yellow,yellow_east",
) -> DataFrame:
    """Mirror the topics byte for byte into a replayable log and return the message metadata."""
    messages = feed(spark, data_dir, topics).stream(spark)
    mirrored_df = land_stream(messages, output_dir or new_temp_folder(spark, "mirror"))
    return mirrored_df.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "octet_length(msg_key) AS n_key_bytes",
        "octet_length(msg_value) AS n_value_bytes",
    )


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip topic message with its batch, and its key and value decoded as text."""
    return parsing.decode_messages(read_retained_messages(spark, data_dir)).drop(
        "topic"
    )


def explode_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the trip topic's messages into one row per line, with its position."""
    lines = parsing.explode_lines(decode_messages(spark, data_dir))
    return lines.selectExpr(*POSITION, "line_text")


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each line into one row per raw field, numbered from 1."""
    lines = parsing.split_fields(explode_lines(spark, data_dir))
    fields = lines.selectExpr(*POSITION, "posexplode(fields) AS (place, field_text)")
    return fields.selectExpr(*POSITION, "place + 1 AS field_no", "field_text")


def drop_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out header lines, leaving the candidate trip records."""
    lines = parsing.split_fields(explode_lines(spark, data_dir))
    return lines.filter(f"NOT {parsing.IS_HEADER}").drop("fields")


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each producer's lines by validation result: trip, header or type of error."""
    lines = read_retained_lines(spark, data_dir).filter("line_no IS NOT NULL")
    return aggregate(lines, ["sender", "kind", "bad_column"], "count(*) AS n_lines")


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained topic's valid trips with their positions, without writing any output."""
    trips = parsing.filter_valid_trips(read_retained_lines(spark, data_dir))
    return trips.selectExpr(*POSITION, *TRIP_COLUMNS)
