"""Data quality checks on archived trips. Ingestion validates only line format, not values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cubemill.functions.numbers import all_finite, is_finite
from cubemill.functions.times import parse_timestamp
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.trips import with_duration, with_pickup_time
from cubemill.schema import CHARGES, DOUBLE_COLUMNS, DROPOFF, PICKUP, ROUTE, TRIP_TYPES

# Maximum allowed difference between a total and the sum of its charges (half a cent).
TOTAL_TOLERANCE = 0.005


def profile_columns(trips: DataFrame) -> DataFrame:
    """Return the exact distinct count, unusable value count and range of each trip column.

    Each column is scanned once, and all further work runs on its distinct values.
    """
    data_types = dict.fromkeys(TRIP_TYPES.values())
    value_counts = union_all(
        _count_by_value(trips, data_type) for data_type in data_types
    )
    names = ", ".join(f"'{name}'" for name in TRIP_TYPES)
    zero_counts = trips.sparkSession.sql(
        f"SELECT explode(array({names})) column_name, 0L n"
    )
    return aggregate(
        union_all([value_counts, zero_counts]),
        ["column_name"],
        "sum(n) AS n_rows",
        "count_if(n > 0) AS n_distinct",
        "sum(IF(unusable, n, 0)) AS n_unusable",
        "min(number) AS min_value",
        "max(number) AS max_value",
        "max(text_length) AS max_length",
    )


def _count_by_value(trips: DataFrame, data_type: str) -> DataFrame:
    columns = [name for name in TRIP_TYPES if TRIP_TYPES[name] == data_type]
    unpivoted = trips.selectExpr(
        f"posexplode(array({', '.join(columns)})) AS (place, value)"
    )
    if data_type == "string":
        is_unusable = (
            f"IF(column_name IN ('{PICKUP}', '{DROPOFF}'), "
            f"{parse_timestamp('value')} IS NULL, value NOT IN ('Y', 'N'))"
        )
        metric_expr = "length(value) AS text_length"
    else:
        is_unusable = f"NOT {is_finite('DOUBLE(value)')}"
        metric_expr = "IF(unusable, NULL, DOUBLE(value)) AS number"
    return aggregate(unpivoted, ["place", "value"], "count(*) AS n").selectExpr(
        f"elt(place + 1, {', '.join(map(repr, columns))}) AS column_name",
        "n",
        f"{is_unusable} AS unusable",
        metric_expr,
    )


def check_plausibility(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the trips that fail each check, and those that pass all, per pickup day and vendor."""
    enriched = with_duration(with_pickup_time(trips))
    for column in ROUTE:
        zone_ids = zones.selectExpr(f"locationid AS listed_{column}")
        enriched = enriched.join(zone_ids, expr(f"{column} = listed_{column}"), "left")
    finite = all_finite(DOUBLE_COLUMNS)
    mismatch = f"abs(total_amount - ({' + '.join(CHARGES)})) > {TOTAL_TOLERANCE}D"
    failure_conditions = {
        "bad_time": "duration IS NULL",
        "bad_duration": "(duration <= 0) IS TRUE",
        "not_finite": f"NOT {finite}",
        "negative": f"{finite} AND least({', '.join(DOUBLE_COLUMNS)}) < 0",
        "total_mismatch": f"{finite} AND {mismatch}",
        "unknown_zone": " OR ".join(f"listed_{column} IS NULL" for column in ROUTE),
    }
    flags = (f"{condition} AS {name}" for name, condition in failure_conditions.items())
    return aggregate(
        enriched.selectExpr("pickup_day", "vendorid", *flags),
        ["pickup_day", "vendorid"],
        "count(*) AS n_trips",
        *(f"count_if({name}) AS n_{name}" for name in failure_conditions),
        f"count_if(NOT ({' OR '.join(failure_conditions)})) AS n_passed",
    )
