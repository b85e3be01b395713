"""Jobs that build cubes from the archive and update them incrementally from the feed."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import (
    read_archived_trips,
    feed,
    ordered_feed,
    read_valid_archived_trips,
)
from cubemill.operators.cubes import (
    build_cube,
    compute_cube_measures,
    union_serving_cubes,
)
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.trips import readable_trips, usable_trips
from cubemill.plans.config import load_config
from cubemill.plans.presets import (
    HOURLY_LOCATION,
    LOCATION,
    PAYMENT,
    SERVING_CUBES,
    by_pickup_text,
)
from cubemill.plans.spec import CubeSpec, Measure, TimeAxis
from cubemill.schema import PICKUP
from cubemill.sinks.cubes import LatestCube, RunningCube
from cubemill.sinks.serving import ParquetStore
from cubemill.sources.tables import read_table
from cubemill.streaming.configured import ConfiguredCubes
from cubemill.streaming.deployment import Locations
from cubemill.streaming.history import CubeHistory
from cubemill.streaming.metrics import BatchCounts, CellOverwrites
from cubemill.streaming.outputs import CubeOutput
from cubemill.streaming.publishing import ServingTable
from cubemill.streaming.runner import ConcurrentOutput, catch_up
from cubemill.workspace import map_concurrently, new_temp_folder

_SHIPMENT_MEASURES = (
    Measure("count"),
    Measure("sum", "l_quantity", "sum_quantity"),
    Measure("avg", "l_extendedprice", "avg_extendedprice"),
)
SHIPMENT_CUBES = (
    CubeSpec(
        "status",
        TimeAxis("period_start", "day", "l_shipdate"),
        ("l_returnflag", "l_linestatus"),
        _SHIPMENT_MEASURES,
    ),
    CubeSpec(
        "supplier",
        TimeAxis("period_start", "month", "l_shipdate"),
        ("l_suppkey",),
        _SHIPMENT_MEASURES,
    ),
)


def cube_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average total amount and passenger count by raw pickup time, payment type and rate code.

    Archived trips are grouped by the raw pickup string, so unparseable values also produce cells.
    """
    return build_cube(read_archived_trips(spark, data_dir), by_pickup_text(PAYMENT))


def cube_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum distance and average total amount by raw pickup time, pickup zone and rate code.

    Archived trips are grouped by the raw pickup string, so unparseable values also produce cells.
    """
    return build_cube(read_archived_trips(spark, data_dir), by_pickup_text(LOCATION))


def cubes_from_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every valid cube defined in the ``cube_specs`` table from valid archived trips."""
    config = load_config(read_table(spark, data_dir, "cube_specs"))
    return compute_cube_measures(
        read_valid_archived_trips(spark, data_dir), config.cubes
    )


def create_cube_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Create both cube tables if missing, backfill once from the archive, and return a summary."""
    root = output_dir or new_temp_folder(spark, "cube-tables")
    trips = readable_trips(read_archived_trips(spark, data_dir))
    map_concurrently(
        spark, lambda spec: RunningCube(spark, root, spec).seed(trips), SERVING_CUBES
    )
    stored_cubes = {
        spec: RunningCube(spark, root, spec).read() for spec in SERVING_CUBES
    }
    return aggregate(
        union_serving_cubes(stored_cubes),
        ["cube_name"],
        "count(*) AS n_cells",
        "sum(n_rows) AS n_trips",
        "min(pickup_time) AS first_pickup",
        "max(pickup_time) AS last_pickup",
    )


def cubes_over_lineitem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build two shipment cubes from ``lineitem``, using the same spec format as the trip cubes.

    Dimensions that do not apply to a cube are null in its rows. Measures ignore nulls.
    """
    facts = read_table(spark, data_dir, "lineitem")
    cubes = union_all(
        build_cube(facts, spec).selectExpr(f"'{spec.name}' AS cube_name", "*")
        for spec in SHIPMENT_CUBES
    )
    return cubes.selectExpr(
        "cube_name",
        "CAST(period_start AS DATE) AS period_start",
        *(name for spec in SHIPMENT_CUBES for name in spec.dimensions),
        *(measure.name for measure in _SHIPMENT_MEASURES),
    )


def conform_to_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the payment cube into its serving table, quarantining cells that violate the schema.

    Returns both stored and rejected cells, distinguished by the ``status`` column.
    """
    root = output_dir or new_temp_folder(spark, "conformed")
    table = ServingTable(
        spark, ParquetStore(spark, f"{root}/serving"), PAYMENT, f"{root}/rejects"
    )
    table.upsert(cube_payment(spark, data_dir), "archive")
    stored = table.read().selectExpr(
        "*", f"STRING({PICKUP}) AS pickup_text", "'stored' AS status"
    )
    columns = dict.fromkeys(
        ("pickup_text", *PAYMENT.dimensions, *table.types, "status")
    )
    return union_all([stored, table.rejects.read()]).selectExpr(*columns)


def upsert_payment_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch's payment cells into a cube table backfilled from the archive.

    ``batch_start`` identifies the batch that last wrote a cell. It is null for backfilled cells
    that have not been overwritten.
    """
    return _upsert_over_history(spark, data_dir, output_dir, PAYMENT)


def upsert_location_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each batch's location cells into a cube table backfilled from the archive.

    ``batch_start`` identifies the batch that last wrote a cell. It is null for backfilled cells
    that have not been overwritten.
    """
    return _upsert_over_history(spark, data_dir, output_dir, LOCATION)


def _upsert_over_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, spec: CubeSpec
) -> DataFrame:
    root = output_dir or new_temp_folder(spark, "upserted")
    LatestCube(spark, root, spec).seed(
        readable_trips(read_archived_trips(spark, data_dir))
    )
    cube = LatestCube(spark, root, spec)
    catch_up(spark, feed(spark, data_dir), [CubeOutput(cube)], f"{root}/progress")
    return cube.cells("batch_start")


def merge_feed_into_hourly_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge streamed trips into the backfilled hourly location cube without rescanning the archive.

    ``merge_action`` indicates whether the stream inserted a cell, updated it or left it unchanged.
    """
    root = output_dir or new_temp_folder(spark, "merged")
    cube = RunningCube(spark, root, HOURLY_LOCATION)
    cube.seed(read_valid_archived_trips(spark, data_dir))
    catch_up(
        spark,
        feed(spark, data_dir),
        [CubeOutput(cube, usable_trips)],
        f"{root}/progress",
    )
    return cube.cells(
        "CASE n_seeded WHEN 0 THEN 'inserted' WHEN n_rows THEN 'kept' ELSE 'updated' END "
        "AS merge_action"
    )


def stream_cubes_from_config(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain every valid cube in ``cube_specs`` and return one row per cube, cell and measure.

    Adding a cube only requires a new row in that table, with no code change. New cubes are
    backfilled from previously streamed trips. Invalid specs are logged with a reason and skipped.
    """
    config = load_config(read_table(spark, data_dir, "cube_specs"))
    locations = Locations.under(output_dir or new_temp_folder(spark, "configured"))
    cubes = ConfiguredCubes(spark, locations, config)
    cubes.catch_up(feed(spark, data_dir))
    return cubes.measures()


def stream_batch_cubes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store every version of every serving cell, aggregated independently for each batch.

    Unlike the serving tables, this history retains old values when a late trip overwrites a cell.
    """
    return _build_cube_history(spark, data_dir, output_dir).cells()


def cube_preview(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return up to 20 cells per cube and batch as a sanity check on the running job."""
    return _build_cube_history(spark, data_dir, output_dir).preview()


def _build_cube_history(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> CubeHistory:
    root = output_dir or new_temp_folder(spark, "history")
    history = CubeHistory(spark, f"{root}/cells")
    catch_up(spark, feed(spark, data_dir), [history], f"{root}/progress")
    return history


def batch_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report row counts for each five-second batch, including batches with no trips.

    ``idle_before`` counts the empty intervals since the previous batch, which shows when the feed
    stalled.
    """
    root = output_dir or new_temp_folder(spark, "batch-counts")
    counts = BatchCounts(spark, f"{root}/counts")
    catch_up(spark, feed(spark, data_dir), [counts], f"{root}/progress")
    return counts.report()


def cube_cell_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the cells written per batch and cube, and how many overwrite an existing cell.

    A high overwrite count means that late-arriving trips are replacing earlier ones.
    """
    root = output_dir or new_temp_folder(spark, "cell-counts")
    outputs = [
        CubeOutput(LatestCube(spark, f"{root}/cubes", spec)) for spec in SERVING_CUBES
    ]
    counts = CellOverwrites(spark, f"{root}/counts", outputs)
    catch_up(
        spark,
        ordered_feed(data_dir),
        [ConcurrentOutput(counts, *outputs)],
        f"{root}/progress",
    )
    return counts.report()
