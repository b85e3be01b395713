"""OLAP jobs that slice, roll up and drill through cubes."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import read_archived_trips, read_valid_archived_trips
from cubemill.operators import reports, rollups
from cubemill.operators.cubes import finalize_cells
from cubemill.operators.pruning import DaySpans
from cubemill.operators.requests import answer_point_queries, answer_range_queries
from cubemill.operators.trips import readable_trips
from cubemill.plans.config import load_config
from cubemill.plans.navigator import CubeNavigator
from cubemill.plans.presets import LOCATION, PAYMENT, SERVING_CUBES, TRIP_COUNT
from cubemill.plans.spec import CubeSpec, Measure, TimeAxis
from cubemill.schema import ROUTE
from cubemill.sinks.cubes import RunningCube, add_to_cubes
from cubemill.sources.tables import read_table
from cubemill.workspace import map_concurrently, new_temp_folder

_DAILY_MEASURES = (
    Measure("count"),
    Measure("avg", "total_amount"),
    Measure("sum", "fare_amount"),
    Measure("max", "trip_distance"),
)


def ordered_cube_slice(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each point query in ``cube_requests`` with its pickup time's cells in serving order.

    A request with no matching cells returns no rows.
    """
    cubes = _materialize_cubes(
        readable_trips(read_archived_trips(spark, data_dir)), output_dir
    )
    requests = read_table(spark, data_dir, "cube_requests")
    days = DaySpans.of(requests.filter("to_time IS NULL"), "from_time")
    return answer_point_queries(
        requests, {spec: cube.read_days(days) for spec, cube in cubes.items()}
    )


def answer_range_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer the time-range queries in ``cube_requests`` from the cubes instead of raw trips.

    This is the cubes' primary use case. A request with an unknown cube, a missing start time or a
    reversed range is marked ``invalid``.
    """
    cubes = _materialize_cubes(read_valid_archived_trips(spark, data_dir), output_dir)
    blocks = dict(
        zip(cubes, map_concurrently(spark, RunningCube.blocks, cubes.values()))
    )
    cells = {spec: cube.read() for spec, cube in cubes.items()}
    return answer_range_queries(
        read_table(spark, data_dir, "cube_requests"), cells, blocks
    )


def answer_from_best_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Answer each daily dashboard query from the smallest configured cube that covers it.

    Queries cover trip count, mean total amount, total fares and maximum distance by vendor, payment
    type, pickup zone and drop-off zone. ``source_cube`` is null where a query fell back to an
    archive scan, which shows which additional cubes are worth configuring.
    """
    trips = read_valid_archived_trips(spark, data_dir)
    config = load_config(read_table(spark, data_dir, "cube_specs"))
    root = output_dir or new_temp_folder(spark, "configured")
    cubes = [RunningCube(spark, root, spec) for spec in config.cubes]
    add_to_cubes(cubes, trips, "archive")
    queries = [
        CubeSpec(dimension, TimeAxis("period_start", "day"), (dimension,), (measure,))
        for dimension in ("vendorid", "payment_type", *ROUTE)
        for measure in _DAILY_MEASURES
    ]
    results = CubeNavigator(cubes, trips).answer(queries)
    return results.selectExpr(
        "question AS dimension_name",
        "measure_name",
        "CAST(period_start AS DATE) AS pickup_day",
        "CAST(coords AS INT) AS dim_code",
        "source_cube",
        "measure_value",
    )


def time_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Roll up the stored per-second payment cube to minutes, hours, days, weeks and months.

    Means are weighted by trip count at every grain. Weeks start on Monday.
    """
    cube = _materialize_cubes(
        read_valid_archived_trips(spark, data_dir), output_dir, [PAYMENT]
    )[PAYMENT]
    rollup_df = rollups.roll_up_time(
        cube.read(), PAYMENT, ("minute", "hour", "day", "week", "month")
    )
    rollup_spec = replace(
        PAYMENT,
        time=None,
        dimensions=("time_grain", "period_start", *PAYMENT.dimensions),
        measures=(TRIP_COUNT, *PAYMENT.measures),
    )
    return finalize_cells(rollup_df, rollup_spec)


def drill_across_cubes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drill across both stored cubes to compute hourly ratios of revenue, passengers and miles.

    Returns one row per hour and rate code. A ratio is null unless its denominator is positive.
    """
    cubes = _materialize_cubes(read_valid_archived_trips(spark, data_dir), output_dir)
    return rollups.drill_across(cubes[PAYMENT].read(), cubes[LOCATION].read())


def _materialize_cubes(
    trips: DataFrame, output_dir: str | None, specs: Sequence[CubeSpec] = SERVING_CUBES
) -> dict[CubeSpec, RunningCube]:
    """Return the stored cube for each spec, building it from ``trips`` if it does not exist."""
    spark = trips.sparkSession
    root = output_dir or new_temp_folder(spark, "cubes")
    cubes = [RunningCube(spark, root, spec) for spec in specs]
    map_concurrently(spark, lambda cube: cube.seed(trips), cubes)
    return {cube.spec: cube for cube in cubes}


def merge_pickup_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment cube by parsed pickup time, merging cells split by timestamp format.

    Values that match no known format are grouped under a null ``pickup_time``.
    """
    cells = rollups.merge_timestamp_formats(
        read_archived_trips(spark, data_dir), PAYMENT
    )
    return finalize_cells(cells, PAYMENT, "n_rows", "n_spellings").selectExpr(
        *PAYMENT.key,
        "n_rows AS n_trips",
        "n_spellings",
        "avg_total_amount",
        "sum_passenger_count",
    )


def cube_with_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full cube over day, payment type, zone and rate code, with all subtotals.

    A null dimension marks a subtotal over it, so a dashboard can look up any level directly.
    """
    dimensions = ("pickup_day", "payment_type", "pulocationid", "ratecodeid")
    return rollups.build_full_cube(
        read_valid_archived_trips(spark, data_dir), dimensions
    )


def iceberg_cube(spark: SparkSession, data_dir: str, one_in: int = 1_000) -> DataFrame:
    """Build an iceberg cube over five dimensions with a minimum support of ``1 / one_in``.

    Cells below that share of trips are pruned because they are numerous and rarely queried. Their
    trips still count toward coarser cells. A null dimension marks a subtotal over it.
    """
    trips = read_valid_archived_trips(spark, data_dir).selectExpr(
        "*", "hour(pickup_time) hour_of_day"
    )
    low_cardinality_dims = ("hour_of_day", "payment_type", "ratecodeid")
    cells = rollups.build_iceberg_cube(trips, ROUTE, low_cardinality_dims, one_in)
    return cells.selectExpr("hour_of_day", "* EXCEPT (hour_of_day)")


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily totals along the zone, district and city hierarchy.

    Zones that are missing from the lookup table or have no district share a null district.
    """
    zones = read_table(spark, data_dir, "taxi_zones")
    return rollups.roll_up_areas(read_valid_archived_trips(spark, data_dir), zones)


def drill_through_top_cells(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return the archived trips in each day's top ``count`` hourly cells by revenue.

    Use this to check whether a peak reflects real demand or a single erroneous fare.
    """
    return reports.get_top_cell_trips(read_valid_archived_trips(spark, data_dir), count)


def payment_mix_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot payment types per day and pickup zone, with card share and card tip rate.

    The tip rate covers only card trips with a positive fare, since cash tips are not recorded.
    """
    return reports.compute_payment_mix(read_valid_archived_trips(spark, data_dir))


def top_zones_per_hour(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the ``count`` busiest pickup zones per hour, with their share of that hour's trips.

    Ties are broken by lowest zone ID.
    """
    return reports.rank_busiest_zones(read_valid_archived_trips(spark, data_dir), count)


def zone_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day metrics, week-over-week change and month-to-date revenue per zone.

    Windows are based on calendar dates, so days without trips do not extend them.
    """
    return reports.compute_zone_trends(read_valid_archived_trips(spark, data_dir))


def route_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an origin-destination cube with non-additive exact percentiles and distinct day counts.

    Includes only valid trips with a positive duration. A null ``dolocationid`` marks the pickup
    zone's subtotal.
    """
    return reports.compute_route_statistics(read_valid_archived_trips(spark, data_dir))


def trips_under_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active trips and passengers per vendor at each minute boundary.

    This measures fleet load. Trips longer than a day are treated as errors and excluded.
    """
    return reports.count_active_trips_by_minute(
        read_valid_archived_trips(spark, data_dir)
    )
