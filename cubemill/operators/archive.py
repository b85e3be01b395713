"""Deduplication and profiling of the trip archive.

Trips are duplicates if all 17 typed values match. Spark's grouping and joins already have the
required semantics: strings compare exactly, NaN equals NaN and 0 equals -0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cubemill.functions.times import parse_timestamp
from cubemill.operators.frames import aggregate, first_per_group
from cubemill.operators.pruning import prune_by_timestamp_string
from cubemill.operators.trips import readable_trips
from cubemill.schema import PICKUP, TRIP_COLUMNS
from cubemill.task_sizes import materialize_summary


def count_copies(trips: DataFrame) -> DataFrame:
    """Return one row per distinct trip with ``n_copies``, using map-side aggregation."""
    return aggregate(trips, TRIP_COLUMNS, "count(*) AS n_copies")


def filter_new_trips(
    trips: DataFrame, archive: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate trips, keeping the first by ``order_by``, and drop those already archived."""
    existing = (
        prune_by_timestamp_string(archive, trips, PICKUP)
        .selectExpr(*TRIP_COLUMNS)
        .distinct()
    )
    return first_per_group(trips, TRIP_COLUMNS, order_by).join(
        existing, list(TRIP_COLUMNS), "left_anti"
    )


def find_key_collisions(trips: DataFrame) -> DataFrame:
    """Find (total amount, pickup time) keys shared by multiple distinct trips."""
    key_counts = aggregate(
        count_copies(trips),
        ["total_amount", PICKUP],
        "sum(n_copies) AS n_rows",
        "count(*) AS n_distinct_trips",
        "count(DISTINCT pulocationid) AS n_zones",
    )
    collisions = materialize_summary(
        trips, key_counts.filter("n_distinct_trips > 1"), "collisions"
    )
    # A valid timestamp has a single string form, so only the few colliding keys need parsing.
    return readable_trips(collisions).selectExpr(
        "total_amount",
        "pickup_time",
        "n_rows",
        "n_distinct_trips",
        "n_distinct_trips - 1 AS n_lost_trips",
        "n_zones",
    )


def describe_daily_partitions(daily_archive: DataFrame) -> DataFrame:
    """Summarize trips, distinct trips, passengers, time range and files per stored partition."""
    trips = daily_archive.selectExpr("*", "xxhash64(_metadata.file_path) AS file_id")
    trip_counts = aggregate(
        trips, ["pickup_day", *TRIP_COLUMNS], "count(*) AS n_copies"
    )
    trip_stats = aggregate(
        trip_counts.selectExpr("*", f"{parse_timestamp(PICKUP)} AS pickup_time"),
        ["pickup_day"],
        "sum(n_copies) AS n_trips",
        "count(*) AS n_distinct_trips",
        "sum(n_copies * passenger_count) AS sum_passenger_count",
        "min(pickup_time) AS first_pickup",
        "max(pickup_time) AS last_pickup",
    )
    file_counts = aggregate(
        trips, ["pickup_day AS day"], "count(DISTINCT file_id) AS n_files"
    )
    summary = trip_stats.join(
        file_counts, trip_stats["pickup_day"].eqNullSafe(file_counts["day"])
    ).drop("day")
    return materialize_summary(daily_archive, summary, "days")
