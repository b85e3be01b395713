"""Input readers and stream sources shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.frames import repartition_small_input
from cubemill.operators.parsing import parse_messages
from cubemill.operators.trips import usable_trips
from cubemill.sources.messages import DEFAULT_TOPICS, MessageLog, default_read_bytes
from cubemill.sources.tables import read_table, table_path


def read_archived_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all archived trips, including duplicates."""
    return read_table(spark, data_dir, "trip_archive")


def read_valid_archived_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived trips with a parseable pickup time and only finite numeric values."""
    return usable_trips(read_archived_trips(spark, data_dir))


def feed(
    spark: SparkSession, data_dir: str, topics: str = DEFAULT_TOPICS
) -> MessageLog:
    """Return the retained log as a source with size-limited reads, for order-independent sinks."""
    max_bytes = default_read_bytes(spark)
    return MessageLog(
        table_path(data_dir, "trip_messages"), topics, max_bytes_per_read=max_bytes
    )


def ordered_feed(data_dir: str) -> MessageLog:
    """Return the retained log as a source for sinks that depend on arrival order.

    Log files may be out of order, so the whole log is fetched at once and the stream processes it
    in bounded arrival-time intervals.
    """
    return MessageLog(table_path(data_dir, "trip_messages"))


def read_retained_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trip topic's messages as a batch DataFrame."""
    return repartition_small_input(ordered_feed(data_dir).snapshot(spark))


def read_retained_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the trip topic's lines as a batch DataFrame."""
    return parse_messages(read_retained_messages(spark, data_dir))
