"""Roll cubes up to coarser grains. Averages are always over trips, never averages of averages."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from cubemill.functions.numbers import ratio
from cubemill.functions.times import (
    parse_timestamp,
    normalize_timestamp_format,
    time_literal,
    truncate,
)
from cubemill.operators.cubes import merge_cells, merge_expressions, aggregate_partials
from cubemill.operators.frames import (
    aggregate,
    aggregate_subsets,
    compute_once,
    with_subtotal_copies,
)
from cubemill.operators.trips import with_zone_names
from cubemill.plans.presets import by_pickup_text
from cubemill.plans.spec import CubeSpec
from cubemill.schema import PICKUP
from cubemill.workspace import materialize

_MAX_BROADCAST_CELLS = 100_000

_TRIP_SUMS = (
    "count(*) AS n_trips",
    "sum(total_amount) AS sum_total_amount",
    "sum(passenger_count) AS sum_passenger_count",
    "sum(trip_distance) AS sum_trip_distance",
)
_N_TRIPS = "sum(n_trips) AS n_trips"
_REVENUE = "sum(sum_total_amount) AS sum_total_amount"
_MEAN_TOTAL = "sum(sum_total_amount) / sum(n_trips) AS avg_total_amount"
_PASSENGERS = "sum(sum_passenger_count) AS sum_passenger_count"
_DISTANCE = "sum(sum_trip_distance) AS sum_trip_distance"


def roll_up_time(cells: DataFrame, spec: CubeSpec, grains: Sequence[str]) -> DataFrame:
    """Roll up partials by ``time_grain`` and ``period_start`` for ``grains``, listed finest first.

    Only the first grain is computed from all cells; the others are derived from its result.
    """
    time = spec.time.name
    finest = merge_cells(
        cells.withColumn(time, expr(truncate(time, grains[0]))), spec, spec.key
    )
    periods = ", ".join(f"'{grain}', {grain}_start" for grain in grains)
    exploded = _with_period_starts(finest, time, grains).selectExpr(
        "*", f"explode(map({periods})) AS (time_grain, period_start)"
    )
    return merge_cells(exploded, spec, ("time_grain", "period_start", *spec.dimensions))


def downsample_by_age(
    cells: DataFrame, daily_cutoff: date, hourly_cutoff: date
) -> DataFrame:
    """Coarsen each cell's ``time_grain`` and ``period_start`` according to its age.

    A cell never moves to a finer grain. Cells that end up with the same key still need merging.
    """
    grain_expr = (
        f"CASE WHEN period_start < {time_literal(daily_cutoff)} OR time_grain = 'day' THEN 'day' "
        f"WHEN period_start < {time_literal(hourly_cutoff)} THEN 'hour' ELSE time_grain END"
    )
    start_expr = (
        "CASE time_grain WHEN 'day' THEN day_start WHEN 'hour' THEN hour_start END"
    )
    return (
        _with_period_starts(cells, "period_start", ("hour", "day"))
        .withColumn("time_grain", expr(grain_expr))
        .withColumn("period_start", expr(f"coalesce({start_expr}, period_start)"))
        .drop("hour_start", "day_start")
    )


def _with_period_starts(
    cells: DataFrame, time: str, grains: Sequence[str]
) -> DataFrame:
    for grain in grains:
        cells = cells.selectExpr("*", f"{truncate(time, grain)} AS {grain}_start")
    return cells


def merge_timestamp_formats(trips: DataFrame, spec: CubeSpec) -> DataFrame:
    """Merge per-second partials across pickup timestamp formats, counted in ``n_spellings``.

    Strings that cannot be parsed in any known format are grouped into cells with a null time.
    """
    normalized = compute_once(
        aggregate_partials(trips, by_pickup_text(spec)),
        {"standard": normalize_timestamp_format(PICKUP)},
    )
    keys = (f"{parse_timestamp('standard')} AS {spec.time.name}", *spec.dimensions)
    return aggregate(
        normalized, keys, "count(*) AS n_spellings", *merge_expressions(spec)
    )


def build_full_cube(trips: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Build the full cube over ``dimensions``, where a null dimension means all values."""
    finest = aggregate(trips, dimensions, *_TRIP_SUMS)
    return aggregate_subsets(
        finest, dimensions, _N_TRIPS, _MEAN_TOTAL, _PASSENGERS, _DISTANCE
    )


def build_iceberg_cube(
    trips: DataFrame,
    high_card_dims: Sequence[str],
    low_card_dims: Sequence[str],
    one_in: int,
) -> DataFrame:
    """Return the cells of the full cube with a minimum support of ``1 / one_in`` of all trips.

    A cell cannot have more trips than its parent, so the grouping sets of the high-cardinality
    dimensions are pruned first. At most ``one_in`` combinations per grouping set meet the
    threshold, and only these are broken down by the subsets of the low-cardinality dimensions.
    """
    finest = materialize(
        aggregate(trips, (*high_card_dims, *low_card_dims), *_TRIP_SUMS), "finest-cells"
    )
    total_trips = finest.selectExpr("coalesce(sum(n_trips), 0)").first()[0]
    is_frequent = f"n_trips * {one_in} >= {total_trips}"

    combination = f"struct({', '.join(high_card_dims)}) AS combination"
    frequent = (
        aggregate_subsets(finest, high_card_dims, _N_TRIPS)
        .filter(is_frequent)
        .selectExpr(combination)
    )
    if one_in * 2 ** len(high_card_dims) <= _MAX_BROADCAST_CELLS:
        frequent = broadcast(frequent)
    exploded = with_subtotal_copies(finest, high_card_dims).selectExpr("*", combination)
    candidates = exploded.join(frequent, "combination", "left_semi")
    cells = aggregate(
        candidates, (*high_card_dims, *low_card_dims), _N_TRIPS, _REVENUE, _DISTANCE
    )
    measures = (_N_TRIPS, _MEAN_TOTAL, _DISTANCE)
    return aggregate_subsets(
        cells, low_card_dims, *measures, within=high_card_dims
    ).filter(is_frequent)


def roll_up_areas(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute daily totals at zone, district and city level, identified by ``area_level``."""
    per_zone = with_zone_names(
        aggregate(trips, ["pickup_day", "pulocationid"], *_TRIP_SUMS), zones
    )
    keys = [
        col(name) for name in ("pickup_day", "district", "pulocationid", "zone_name")
    ]
    level_expr = (
        "CASE WHEN grouping(pulocationid) = 0 THEN 'zone' "
        "WHEN grouping(district) = 0 THEN 'district' ELSE 'city' END AS area_level"
    )
    areas = per_zone.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        *map(expr, (level_expr, _N_TRIPS, _DISTANCE, _MEAN_TOTAL))
    )
    return areas.selectExpr(
        "pickup_day", "area_level", "* EXCEPT (pickup_day, area_level)"
    )


def drill_across(payment_cells: DataFrame, location_cells: DataFrame) -> DataFrame:
    """Compute hourly ratios per rate code from the partials of the payment and location cubes.

    Both are rolled up to their shared dimensions before the join to avoid double counting trips.
    """
    join_keys = ["pickup_hour", "ratecodeid"]
    hour_expr = f"{truncate('pickup_time', 'hour')} AS pickup_hour"
    payment_totals = aggregate(
        payment_cells.selectExpr("*", hour_expr),
        join_keys,
        "sum(n_rows) AS n_trips",
        "sum(sum_total_amount) AS revenue",
        _PASSENGERS,
    )
    distance_totals = aggregate(
        location_cells.selectExpr("*", hour_expr), join_keys, _DISTANCE
    )
    return payment_totals.join(distance_totals, join_keys).selectExpr(
        "*",
        f"{ratio('revenue', 'sum_passenger_count')} AS revenue_per_passenger",
        f"{ratio('sum_trip_distance', 'sum_passenger_count')} AS miles_per_passenger",
        f"{ratio('revenue', 'sum_trip_distance')} AS revenue_per_mile",
    )
