"""Trip filters and derived columns shared by cubes and reports."""

from datetime import date

from pyspark.sql import DataFrame

from cubemill.functions.numbers import all_finite
from cubemill.functions.times import parse_timestamp, seconds_between, truncate
from cubemill.operators.frames import compute_once
from cubemill.schema import DOUBLE_COLUMNS, DROPOFF, PICKUP


def with_pickup_time(trips: DataFrame) -> DataFrame:
    """Add ``pickup_time``, ``pickup_hour`` and ``pickup_day``, all null if parsing fails."""
    return compute_once(trips, {"pickup_time": parse_timestamp(PICKUP)}).selectExpr(
        "*",
        f"{truncate('pickup_time', 'hour')} AS pickup_hour",
        "CAST(pickup_time AS DATE) AS pickup_day",
    )


def readable_trips(trips: DataFrame) -> DataFrame:
    """Return trips with a parseable pickup time, adding the :func:`with_pickup_time` columns."""
    return with_pickup_time(trips).filter("pickup_time IS NOT NULL")


def usable_trips(trips: DataFrame) -> DataFrame:
    """Return :func:`readable_trips` with no NaN or infinite values. Plausibility is not checked."""
    return readable_trips(trips.filter(all_finite(DOUBLE_COLUMNS)))


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``duration``, the seconds from ``pickup_time`` to the dropoff (null if unparseable)."""
    return compute_once(
        trips, {"duration": seconds_between("pickup_time", parse_timestamp(DROPOFF))}
    )


def with_zone_names(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the ``district`` and ``zone_name`` of ``pulocationid``, null for an unknown zone."""
    joined = df.join(zones, df["pulocationid"] == zones["locationid"], "left")
    return joined.drop("locationid")


def filter_by_pickup_date(
    trips: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Filter to trips picked up between ``start_date`` and ``end_date``, inclusive.

    Valid timestamps sort lexicographically, so the filter needs no parsing and is pushed down to
    the Parquet scan. Some unparseable pickup times also pass it.
    """
    return trips.filter(f"{PICKUP} BETWEEN '{start_date}' AND '{end_date} 23:59:59'")
