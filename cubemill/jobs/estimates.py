"""Jobs for sketching, sampling and cube planning."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import read_archived_trips, read_valid_archived_trips
from cubemill.operators import fitting, sampling, sketches
from cubemill.operators.trips import usable_trips
from cubemill.plans import sizing
from cubemill.schema import ROUTE
from cubemill.sinks.parquet import overwrite_table
from cubemill.sources.tables import with_row_id
from cubemill.workspace import new_temp_folder


def approx_distinct_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct routes per day and payment type, with subtotals from stored sketches.

    Exact distinct counts are not additive, but sketches can be merged. Estimates are usually
    within 2%.
    """
    dimensions = ("pickup_day", "payment_type")
    cells = sketches.route_sketches(
        read_valid_archived_trips(spark, data_dir), dimensions
    )
    stored_sketches = overwrite_table(
        cells, output_dir or new_temp_folder(spark, "route-sketches")
    )
    return sketches.estimate_routes(stored_sketches, dimensions)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate amount quantiles per zone and overall from sketches stored per zone and day.

    Unlike the means in the cubes, quantiles are robust to outliers.
    """
    trips = read_valid_archived_trips(spark, data_dir)
    cells = sketches.amount_sketches(trips, ("pulocationid", "pickup_day"))
    return sketches.estimate_quantiles(
        overwrite_table(cells, output_dir or new_temp_folder(spark, "amount-sketches")),
        ["pulocationid"],
        {"p50_total": 0.5, "p90_total": 0.9, "p95_total": 0.95},
    )


def stratified_trip_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Store a weighted trip sample, stratified by zone and rate code, for queries no cube covers.

    Up to ``size`` trips are sampled per stratum, so rare strata are also represented. The weights
    sum to the archive's row count.
    """
    trips = with_row_id(read_archived_trips(spark, data_dir))
    sample = sampling.stratified_sample(
        trips, ("pulocationid", "ratecodeid"), size, seed
    )
    return overwrite_table(sample, output_dir or new_temp_folder(spark, "trip-sample"))


def sampled_cube_estimates(
    spark: SparkSession, data_dir: str, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate a daily payment cube with standard errors from a trip sample (10% by default).

    Only sampled trips are parsed and aggregated, which gives a quick preview. Cells with few trips
    may be missing.
    """
    sample = sampling.bernoulli_sample(
        with_row_id(read_archived_trips(spark, data_dir)), one_in, seed
    )
    return sampling.estimate_totals(
        usable_trips(sample), ("pickup_day", "payment_type"), one_in
    )


def approx_cube_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cell counts of 64 candidate cubes before configuring any of them.

    A candidate is a time grain with a ``dimension_mask``: 1 for payment type, 2 for rate code, 4
    for pickup zone and 8 for dropoff zone. A cube with nearly as many cells as trips saves nothing.
    """
    return sizing.estimate_sizes(
        read_valid_archived_trips(spark, data_dir),
        ("second", "minute", "hour", "day"),
        ("payment_type", "ratecodeid", *ROUTE),
    )


def choose_cubes_greedy(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Greedily select extra cubes to materialize to speed up all groupings of six dimensions.

    ``dimension_mask`` is a bitmask: 1 for pickup hour, 2 for vendor, 4 for payment type, 8 for rate
    code, 16 for pickup zone and 32 for dropoff zone.
    """
    code_columns = ("vendorid", "payment_type", "ratecodeid")
    trips = read_valid_archived_trips(spark, data_dir)
    sizes = sizing.compute_exact_sizes(
        trips, ("pickup_hour", *code_columns, *ROUTE), narrow=code_columns
    )
    selections = sizing.select_groupings_greedily(sizes, count)
    rows = ", ".join(
        "({}, {}, {}L, {}L)".format(*selection) for selection in selections
    )
    return spark.sql(
        f"VALUES {rows} AS picks({', '.join(sizing.GroupingSelection._fields)})"
    )


def estimate_cube_from_margins(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Compare the day, zone and payment cube with an estimate from its three two-way marginals.

    If the estimates closely match the actual values, the full cube need not be materialized.
    """
    trips = read_valid_archived_trips(spark, data_dir)
    return fitting.fit_to_margins(
        trips, "pickup_day", "pulocationid", "payment_type", sweeps
    )


def cube_exceptions(spark: SparkSession, data_dir: str, sweeps: int = 5) -> DataFrame:
    """Flag outliers in the hourly zone cube, using median polish to remove hour and zone effects.

    A cell is flagged if its count differs from the expected count by more than a factor of e.
    """
    trips = read_valid_archived_trips(spark, data_dir)
    return fitting.median_polish(trips, "pickup_hour", "pulocationid", sweeps)
