"""Reports over usable trips.

Trips are always aggregated before any window or ranking, so the largest group that one task sorts
is bounded by the date range and the number of zones, regardless of skew in trips per zone.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cubemill.functions.numbers import as_bigint, ceil_div, to_cents
from cubemill.functions.times import from_seconds, to_seconds
from cubemill.operators.frames import aggregate, top_per_group, with_subtotal_copies
from cubemill.operators.running import (
    FLOAT_BUCKET,
    INTEGER_BUCKET,
    compute_exact_percentiles,
)
from cubemill.operators.trips import with_duration
from cubemill.schema import CARD, CASH, DISPUTE, NO_CHARGE, ROUTE, TRIP_COLUMNS
from cubemill.workspace import materialize

_MINUTES_PER_DAY = 1_440


def compute_payment_mix(trips: DataFrame) -> DataFrame:
    """Count trips by payment type per day and pickup zone, with card share and card tip rate."""
    codes = {"card": CARD, "cash": CASH, "no_charge": NO_CHARGE, "dispute": DISPUTE}
    card_filter = f"FILTER (WHERE payment_type = {CARD} AND fare_amount > 0)"
    return aggregate(
        trips,
        ["pickup_day", "pulocationid"],
        "count(*) AS n_trips",
        *(
            f"count_if(payment_type = {code}) AS n_{name}"
            for name, code in codes.items()
        ),
        f"count_if(payment_type NOT IN {tuple(codes.values())}) AS n_other",
        f"count_if(payment_type = {CARD}) / count(*) AS card_share",
        f"sum(tip_amount) {card_filter} / sum(fare_amount) {card_filter} AS card_tip_rate",
    )


def rank_busiest_zones(trips: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` zones by pickups in each hour, with their share of that hour's trips."""
    zone_stats = aggregate(
        trips,
        ["pickup_hour", "pulocationid"],
        "count(*) AS n_trips",
        "avg(total_amount) AS avg_total_amount",
    ).selectExpr(
        "*", "n_trips / sum(n_trips) OVER (PARTITION BY pickup_hour) AS trip_share"
    )
    order_by = ["n_trips DESC", "pulocationid"]
    return top_per_group(
        zone_stats, ["pickup_hour"], order_by, top_n, "zone_rank"
    ).selectExpr(
        "pickup_hour",
        "zone_rank",
        "pulocationid",
        "n_trips",
        "trip_share",
        "avg_total_amount",
    )


def compute_zone_trends(trips: DataFrame) -> DataFrame:
    """Compute rolling 7-day, week-over-week and month-to-date metrics per zone and day."""
    daily_totals = aggregate(
        trips,
        ["pulocationid", "pickup_day"],
        "count(*) AS n_trips",
        "sum(total_amount) AS revenue",
    )
    window_prefix = "PARTITION BY pulocationid ORDER BY pickup_day RANGE BETWEEN"
    rolling_window = f"OVER ({window_prefix} 6 PRECEDING AND CURRENT ROW)"
    week_ago_window = f"OVER ({window_prefix} 7 PRECEDING AND 7 PRECEDING)"
    mtd_window = "OVER (PARTITION BY pulocationid, trunc(pickup_day, 'month') ORDER BY pickup_day)"
    return daily_totals.selectExpr(
        "pulocationid",
        "pickup_day",
        "n_trips",
        f"sum(n_trips) {rolling_window} AS trips_7d",
        f"sum(revenue) {rolling_window} / sum(n_trips) {rolling_window} AS avg_total_7d",
        f"n_trips / sum(n_trips) {week_ago_window} - 1 AS week_change",
        f"sum(revenue) {mtd_window} AS revenue_mtd",
    )


def get_top_cell_trips(trips: DataFrame, top_n: int) -> DataFrame:
    """Return the trips in each day's ``top_n`` (hour, pickup zone, rate code) cells by revenue.

    Revenue is summed in integer cents, so ranks do not depend on summation order. No amount is
    excluded: a returned sum that overflows a bigint raises an error.
    """
    cell_keys = ["pickup_hour", "pulocationid", "ratecodeid"]
    cells = aggregate(
        trips, cell_keys, f"sum({to_cents('total_amount')}) AS cell_cents"
    )
    day = "CAST(pickup_hour AS DATE)"
    top_cells = top_per_group(
        cells, [day], ["cell_cents DESC", *cell_keys], top_n, "cell_rank"
    )
    return trips.join(materialize(top_cells, "top-cells"), cell_keys).selectExpr(
        "pickup_hour",
        "cell_rank",
        f"{as_bigint('cell_cents')} AS cell_cents",
        *TRIP_COLUMNS,
    )


def compute_route_statistics(trips: DataFrame) -> DataFrame:
    """Compute exact percentiles and distinct days per route and per pickup zone (null dropoff).

    Day, duration and amount share a single histogram, which is also used to derive the subtotals.
    """
    unpivoted = (
        with_duration(trips)
        .filter("duration > 0")
        .selectExpr(
            *ROUTE,
            "posexplode(array(unix_date(pickup_day), DOUBLE(duration), total_amount)) "
            "AS (measure, value)",
        )
    )
    day_filter, duration_filter, total_filter = (
        f"FILTER (WHERE measure = {i})" for i in range(3)
    )
    keys = (*ROUTE, "measure", "value")
    per_route = aggregate(unpivoted, keys, "count(*) AS n")
    histogram = aggregate(
        with_subtotal_copies(per_route, ["dolocationid"]), keys, "sum(n) AS n"
    )
    statistics = compute_exact_percentiles(
        histogram,
        (*ROUTE, "measure"),
        {"p50": 50, "p90": 90},
        "sum(n) AS n_trips",
        "count(*) AS n_values",
        bucket=f"IF(measure = 2, {FLOAT_BUCKET}, {INTEGER_BUCKET})",
    )
    return aggregate(
        statistics,
        ROUTE,
        "max(n_trips) AS n_trips",
        f"max(n_values) {day_filter} AS n_days",
        f"BIGINT(max(p50) {duration_filter}) AS median_seconds",
        f"BIGINT(max(p90) {duration_filter}) AS p90_seconds",
        f"max(p50) {total_filter} AS median_total",
    )


def count_active_trips_by_minute(
    trips: DataFrame, max_seconds: int = 86_400
) -> DataFrame:
    """Count active trips and passengers per vendor at each minute boundary with an active trip.

    Rather than exploding each trip into minutes, emit a +1 event at its start and a -1 event at its
    end, then take a running sum of the deltas. Trips are split at midnight, so each vendor and day
    is summed independently.
    """
    pickup_seconds = to_seconds("pickup_time")
    intervals = (
        with_duration(trips)
        .filter(f"duration BETWEEN 1 AND {max_seconds}")
        .selectExpr(
            "vendorid",
            "BIGINT(passenger_count) AS passengers",
            f"{ceil_div(pickup_seconds, 60)} AS first_minute",
            f"{ceil_div(f'{pickup_seconds} + duration', 60)} AS end_minute",
        )
    )
    days = f"sequence(first_minute DIV {_MINUTES_PER_DAY}, end_minute DIV {_MINUTES_PER_DAY})"
    events = intervals.selectExpr("*", f"explode({days}) AS day").selectExpr(
        "vendorid",
        "day",
        "passengers",
        f"inline(array(struct(greatest(first_minute, day * {_MINUTES_PER_DAY}) AS minute, 1 AS step),"
        f" struct(least(end_minute, (day + 1) * {_MINUTES_PER_DAY}) AS minute, -1 AS step)))",
    )
    deltas = aggregate(
        events,
        ["vendorid", "day", "minute"],
        "sum(step) AS trips",
        "sum(step * passengers) AS passengers",
    )
    window = "OVER (PARTITION BY vendorid, day ORDER BY minute)"
    active = deltas.selectExpr(
        "vendorid",
        "minute",
        f"lead(minute) {window} AS next_minute",
        f"sum(trips) {window} AS n_trips",
        f"sum(passengers) {window} AS n_passengers",
    ).filter("n_trips > 0")
    minutes = active.withColumn(
        "minute", expr("explode(sequence(minute, next_minute - 1))")
    )
    return minutes.selectExpr(
        "vendorid",
        f"{from_seconds('minute * 60')} AS snapshot_time",
        "n_trips",
        "n_passengers",
    )
