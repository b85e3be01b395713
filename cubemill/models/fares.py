"""Estimate the tariff for each rate code by ordinary least squares."""

from pyspark.sql import DataFrame

from cubemill.operators.frames import aggregate
from cubemill.operators.trips import with_duration

# Below this value of 1 - r^2, distance and duration are treated as collinear.
_MIN_INDEPENDENCE = 1e-12


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep valid trips of one minute to three hours and up to 100 miles, adding ``duration``."""
    in_range = trips.filter("trip_distance > 0 AND trip_distance <= 100")
    return with_duration(in_range).filter("duration BETWEEN 60 AND 10800")


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit fare = ``base_fare`` + ``per_mile`` * miles + ``per_minute`` * minutes per rate code.

    All rate codes are fitted in one pass from centred moments, which allow map-side aggregation.
    The coefficients and ``rmse`` are null when there is no unique solution.
    """
    samples = filter_plausible_trips(
        trips.filter("fare_amount > 0 AND fare_amount <= 500")
    ).selectExpr(
        "ratecodeid", "trip_distance AS x", "duration / 60 AS t", "fare_amount AS y"
    )
    covariance_pairs = ("xx", "xt", "tt", "xy", "ty", "yy")
    moments = aggregate(
        samples,
        ["ratecodeid"],
        "count(*) AS n_trips",
        *(f"avg({name}) AS {name}" for name in "xty"),
        *(f"covar_pop({a}, {b}) AS {a}{b}" for a, b in covariance_pairs),
        "min(x) < max(x) AND min(t) < max(t) AS both_vary",
    ).filter(f"n_trips >= {min_trips}")
    is_full_rank = f"both_vary AND xx * tt - xt * xt > {_MIN_INDEPENDENCE} * xx * tt"
    slopes = moments.selectExpr(
        "*",
        f"IF({is_full_rank}, xx * tt - xt * xt, NULL) AS determinant",
        "(xy * tt - ty * xt) / determinant AS per_mile",
        "(ty * xx - xy * xt) / determinant AS per_minute",
        "yy - per_mile * xy - per_minute * ty AS unexplained",
    )
    return slopes.selectExpr(
        "ratecodeid",
        "n_trips",
        "y - per_mile * x - per_minute * t AS base_fare",
        "per_mile",
        "per_minute",
        "sqrt(IF(unexplained < 0, 0, unexplained)) AS rmse",
    )
