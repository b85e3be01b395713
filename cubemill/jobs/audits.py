"""Data quality audits of the feed and the archive."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import read_archived_trips, read_retained_lines
from cubemill.operators.archive import find_key_collisions
from cubemill.operators.feed import find_offset_gaps, compute_sender_delays
from cubemill.operators.parsing import filter_valid_trips
from cubemill.operators.quality import check_plausibility, profile_columns
from cubemill.sources.tables import read_table


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing offsets and backlog size per topic partition. Run this before a replay."""
    return find_offset_gaps(read_table(spark, data_dir, "trip_messages"))


def feed_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pickup-to-ingestion delay per sender, which shows how long cells keep changing.

    Delays are in seconds and the percentiles are exact. A trip record is early if it arrives before
    its pickup time, and late after three hours.
    """
    return compute_sender_delays(
        filter_valid_trips(read_retained_lines(spark, data_dir))
    )


def archive_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each archive column to help choose dimensions and find values that skew measures."""
    return profile_columns(read_archived_trips(spark, data_dir))


def trip_plausibility_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report archived trips that parsed but fail plausibility checks, per day and vendor.

    The checks cover timestamps, amounts and zones. A trip can fail more than one.
    """
    zones = read_table(spark, data_dir, "taxi_zones")
    return check_plausibility(read_archived_trips(spark, data_dir), zones)


def raw_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key collisions that would silently overwrite distinct trips in the keyed trip table.

    Duplicates of the same trip do not count as collisions. Run this before enabling that table.
    """
    return find_key_collisions(read_archived_trips(spark, data_dir))
