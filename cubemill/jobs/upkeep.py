"""Maintenance jobs that repair and compact the archive and the cubes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cubemill.functions.numbers import all_finite
from cubemill.jobs.inputs import (
    read_archived_trips,
    read_retained_lines,
    read_valid_archived_trips,
)
from cubemill.operators.archive import count_copies, describe_daily_partitions
from cubemill.operators.cubes import finalize_cells, union_serving_cubes
from cubemill.operators.frames import repartition_small_input
from cubemill.operators.parsing import filter_bad_lines, filter_valid_trips
from cubemill.operators.trips import readable_trips, usable_trips
from cubemill.plans.presets import LOCATION, PAYMENT, SERVING_CUBES
from cubemill.plans.spec import CubeSpec
from cubemill.schema import DOUBLE_COLUMNS, POSITION, TRIP_COLUMNS, TRIP_TYPES
from cubemill.sinks.cubes import LatestCube
from cubemill.sinks.parquet import ParquetTable, overwrite_table
from cubemill.sinks.trips import (
    open_archive_table,
    open_daily_archive_table,
    open_quarantine_table,
)
from cubemill.sources.tables import read_table
from cubemill.streaming.runner import new_run_id
from cubemill.upkeep.archive import (
    append_new_trips,
    load_by_header,
    rewrite_by_day,
    salvage,
)
from cubemill.upkeep.cubes import AgeTieredCube, PiecewiseCube, repair_cells
from cubemill.upkeep.retraction import CorrectableCube, retract
from cubemill.workspace import map_concurrently, cached, new_temp_folder

_IS_FAULTY = (
    f"NOT {all_finite(DOUBLE_COLUMNS)} OR trip_distance > 100 OR fare_amount > 500"
)


def dedupe_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated archive with each trip's occurrence count in ``n_copies``.

    Resends and replays create duplicates, which would inflate any cube rebuilt from the archive.
    """
    deduped_df = count_copies(read_archived_trips(spark, data_dir))
    return overwrite_table(
        deduped_df, output_dir or new_temp_folder(spark, "cleaned-archive")
    )


def compact_archive_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the archive into a few files per pickup day and return partition statistics.

    This enables partition pruning by date. Unparseable pickup times go to the null partition.
    """
    daily_archive = open_daily_archive_table(
        spark, output_dir or new_temp_folder(spark, "daily-archive")
    )
    rewrite_by_day(read_archived_trips(spark, data_dir), daily_archive)
    return describe_daily_partitions(daily_archive.read())


def append_unseen_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the archive from the retained log and return the appended trips.

    Use this to recover from a lost checkpoint, when a full replay would duplicate trips.
    """
    archive = open_archive_table(
        spark, output_dir or new_temp_folder(spark, "caught-up-archive")
    )
    archive.append(read_archived_trips(spark, data_dir), "copy")
    appended_df = append_new_trips(
        archive, filter_valid_trips(read_retained_lines(spark, data_dir))
    )
    return appended_df.selectExpr(*TRIP_COLUMNS)


def salvage_quarantined_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover quarantined trips that have quoted fields, or whitespace or semicolon delimiters.

    Recovered trips move to the archive. No other fixes are attempted; other lines stay quarantined.
    """
    root = output_dir or new_temp_folder(spark, "salvage")
    quarantine = open_quarantine_table(spark, f"{root}/quarantine")
    quarantine.append(
        filter_bad_lines(read_retained_lines(spark, data_dir)), "retained_log"
    )
    recovered_df = salvage(quarantine, open_archive_table(spark, f"{root}/archive"))
    return recovered_df.selectExpr(*POSITION, *TRIP_COLUMNS)


def load_files_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive exports with reordered or extra columns, mapping columns by each file's header.

    Files without a header on the first line use the default column order. Lines that are neither
    valid headers nor valid trips are quarantined.
    """
    root = output_dir or new_temp_folder(spark, "by-header")
    archive = open_archive_table(spark, f"{root}/archive")
    lines = repartition_small_input(read_table(spark, data_dir, "trip_file_lines"))
    load_by_header(
        lines, archive, open_quarantine_table(spark, f"{root}/quarantine"), "exports"
    )
    return archive.read().selectExpr(
        "file_name", "file_line_no AS line_no", *TRIP_COLUMNS
    )


def repair_replaced_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair and report the serving cells that lost trips when a later batch overwrote them.

    The ``sum`` columns hold passengers for the payment cube and distance for the location cube.
    """
    root = output_dir or new_temp_folder(spark, "repaired")
    reports = {}
    with cached(
        usable_trips(filter_valid_trips(read_retained_lines(spark, data_dir)))
    ) as trips:
        for spec in SERVING_CUBES:
            cube = LatestCube(spark, root, spec)
            cube.add(trips, "retained_log", new_run_id())
            reports[spec] = _describe_repairs(repair_cells(cube, trips), spec)
    return union_serving_cubes(reports)


def _describe_repairs(repairs: DataFrame, spec: CubeSpec) -> DataFrame:
    sum_col = next(measure.name for measure in spec.measures if measure.agg == "sum")
    return repairs.selectExpr(
        *spec.key,
        "n_batches",
        "n_rows - stored.n_rows AS n_lost_trips",
        "stored.sum_total_amount / stored.n_rows AS stored_avg",
        "sum_total_amount / n_rows AS true_avg",
        f"DOUBLE(stored.{sum_col}) AS stored_sum",
        f"DOUBLE({sum_col}) AS true_sum",
    )


def retract_archived_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    condition: str = _IS_FAULTY,
) -> DataFrame:
    """Delete trips matching ``condition`` from a copy of the archive and from both cubes.

    Only affected cells are recomputed. Returns every cell with ``n_retracted``. A cell with no
    remaining trips is deleted from its cube but still reported, with ``n_trips`` set to 0.
    """
    root = output_dir or new_temp_folder(spark, "retracted")
    archive = ParquetTable(spark, f"{root}/archive", TRIP_TYPES)
    archive.append(read_archived_trips(spark, data_dir), "copy")
    cubes = [CorrectableCube(spark, f"{root}/cubes", spec) for spec in SERVING_CUBES]
    map_concurrently(
        spark, lambda cube: cube.seed(readable_trips(archive.read())), cubes
    )
    retract(archive, cubes, condition)
    return union_serving_cubes(
        {cube.spec: cube.read_with_deleted() for cube in cubes}
    ).selectExpr(
        "cube_name",
        "pickup_time",
        "dim_code",
        "ratecodeid",
        "n_retracted",
        "n_rows AS n_trips",
        "try_divide(sum_total_amount, n_rows) AS avg_total_amount",
        "sum_passenger_count",
        "sum_trip_distance",
    )


def fold_finished_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    before: datetime = datetime(2016, 2, 6),
) -> DataFrame:
    """Store the payment cube as per-batch partial aggregates, compact old ones and return all rows.

    Compaction reduces read cost without changing totals. Compacted rows have no ``batch_start``.
    """
    cube = PiecewiseCube(spark, output_dir or new_temp_folder(spark, "pieces"), PAYMENT)
    cube.add(
        usable_trips(filter_valid_trips(read_retained_lines(spark, data_dir))),
        "retained_log",
    )
    cube.fold(before)
    return cube.read().selectExpr(
        "batch_start",
        *PAYMENT.key,
        "n_batches",
        "n_rows AS n_trips",
        "sum_total_amount",
        "sum_passenger_count",
    )


def age_out_cube_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    days_before: date = date(2016, 1, 18),
    hours_before: date = date(2016, 1, 29),
) -> DataFrame:
    """Store the per-second location cube, then downsample older cells to hourly and daily grains.

    This limits the cube's growth, since older data is not queried at per-second granularity.
    """
    cube = AgeTieredCube(
        spark, output_dir or new_temp_folder(spark, "ageing"), LOCATION
    )
    cube.add(read_valid_archived_trips(spark, data_dir), "archive")
    cube.age(days_before, hours_before)
    return finalize_cells(
        cube.table.read(), cube.spec, "time_grain", "n_rows"
    ).selectExpr(
        "time_grain",
        *cube.spec.key,
        "n_rows AS n_trips",
        "sum_trip_distance",
        "avg_total_amount",
    )
