"""Default cube specs for a trip data deployment."""

from dataclasses import replace

from cubemill.plans.spec import CubeSpec, Measure, TimeAxis
from cubemill.schema import PICKUP

PICKUP_SECOND = TimeAxis("pickup_time", "second")
PICKUP_HOUR = TimeAxis("pickup_hour", "hour")

TRIP_COUNT = Measure("count", alias="n_trips")
MEAN_TOTAL = Measure("avg", "total_amount")
PASSENGERS = Measure("sum", "passenger_count")
DISTANCE = Measure("sum", "trip_distance")

PAYMENT = CubeSpec(
    "payment", PICKUP_SECOND, ("payment_type", "ratecodeid"), (MEAN_TOTAL, PASSENGERS)
)
LOCATION = CubeSpec(
    "location", PICKUP_SECOND, ("pulocationid", "ratecodeid"), (DISTANCE, MEAN_TOTAL)
)
SERVING_CUBES = (PAYMENT, LOCATION)

HOURLY_LOCATION = CubeSpec(
    "hourly_location",
    PICKUP_HOUR,
    LOCATION.dimensions,
    (TRIP_COUNT, DISTANCE, MEAN_TOTAL),
)
HOURLY_DROPOFF = CubeSpec(
    "hourly_dropoff",
    PICKUP_HOUR,
    ("dolocationid",),
    (TRIP_COUNT, Measure("sum", "tip_amount"), MEAN_TOTAL),
)


def by_pickup_text(spec: CubeSpec) -> CubeSpec:
    """Return the spec keyed by the raw pickup string, so unparseable timestamps also get cells."""
    return replace(spec, time=None, dimensions=(PICKUP, *spec.dimensions))


def get_unique_dimension(spec: CubeSpec) -> str:
    """Return the dimension that a serving cube does not share with the other serving cube."""
    return next(name for name in spec.dimensions if name not in (PICKUP, "ratecodeid"))
