"""Tests that task count scales with archive size while task size stays bounded."""

from contextlib import contextmanager
from uuid import uuid4

import pytest

from cubemill import task_sizes
from cubemill.jobs import learning, upkeep
from cubemill.jobs.inputs import read_archived_trips
from cubemill.schema import PICKUP, TRIP_TYPES
from cubemill.streaming.keyed_trips import KeyedTrips

N_TRIPS, N_FILES = 12_000, 24
SCAN_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@contextmanager
def setting(spark, name, value):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def stage_widths(spark):
    """Yield a list that is populated on exit with the task count of each job's final stage."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(tracker.getStageInfo, sorted(max(job.stageIds) for job in jobs))
    task_counts += [stage.numTasks for stage in stages]


@pytest.fixture(autouse=True)
def tiny_tasks(spark, monkeypatch):
    monkeypatch.setattr(task_sizes, "TASK_BYTES", 4 * 2**10)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1"):
        yield


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    """Write a synthetic three-day archive with two copies of each trip and return its folder."""
    folder = str(tmp_path_factory.mktemp("twice"))
    exprs = {name: f"CAST(1 AS {dtype})" for name, dtype in TRIP_TYPES.items()} | {
        PICKUP: "STRING(TIMESTAMP_NTZ '2016-01-23' + trip * INTERVAL 20 SECONDS)",
        "trip_distance": "DOUBLE(trip % 102)",
        "total_amount": "sqrt(trip)",
    }
    trips_df = spark.range(0, 2 * N_TRIPS, 1, N_FILES).selectExpr(
        f"id % {N_TRIPS} AS trip"
    )
    archive_df = trips_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in exprs.items())
    )
    archive_df.write.parquet(f"{folder}/trip_archive.parquet")
    return folder


def test_small_tasks_only_tightens_conf_and_restores_it_on_outermost_exit(
    spark, data_dir
):
    trips_df = read_archived_trips(spark, data_dir)
    with setting(spark, SCAN_BYTES_KEY, "2k"):
        base_conf = spark.conf.getAll
        with pytest.raises(KeyError), task_sizes.small_tasks(trips_df):
            with task_sizes.small_tasks(trips_df):
                new_conf = spark.conf.getAll
            assert (
                spark.conf.getAll == new_conf != base_conf
                and new_conf[SCAN_BYTES_KEY] == "2048"
            )
            raise KeyError
        assert spark.conf.getAll == base_conf


def test_deduplication_runs_in_small_tasks(spark, data_dir):
    with stage_widths(spark) as task_counts:
        deduped_df = upkeep.dedupe_archive(spark, data_dir)
    assert min(task_counts) > 8
    assert deduped_df.groupBy("n_copies").count().collect() == [(2, N_TRIPS)]


def test_demand_aggregation_runs_in_small_tasks(spark, data_dir):
    with stage_widths(spark) as task_counts:
        forecast_df = learning.zone_demand_forecast(spark, data_dir)
    assert min(task_counts[:2]) > 8
    assert forecast_df.selectExpr("sum(actual_trips)").first()[0] == N_TRIPS - 2 * 4_320


def test_daily_compaction_and_stats_run_in_small_tasks(spark, data_dir):
    with stage_widths(spark) as task_counts:
        stats = upkeep.compact_archive_by_day(spark, data_dir).collect()
    # Two stages write the daily partitions, two count distinct trips and one counts files.
    assert sum(n_tasks > 8 for n_tasks in task_counts) >= 5
    assert [row[1:3] for row in sorted(stats)] == [
        (8_640, 4_320),
        (8_640, 4_320),
        (6_720, 3_360),
    ]


def test_corrected_cubes_are_written_and_read_in_small_tasks(spark, data_dir):
    with stage_widths(spark) as task_counts:
        cells_df = upkeep.retract_archived_trips(spark, data_dir)
    assert min(task_counts[:3]) >= N_FILES
    location_df = cells_df.filter("cube_name = 'location'").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    assert (
        max(n for _, n in location_df.groupBy("task").count().collect()) < N_TRIPS / 16
    )
    n_retracted = 2 * (N_TRIPS // 102)
    totals = location_df.selectExpr("sum(n_retracted)", "sum(n_trips)").first()
    assert totals == (n_retracted, 2 * N_TRIPS - n_retracted)


def test_keyed_trips_are_loaded_and_read_in_small_tasks(spark, data_dir, tmp_path):
    store = KeyedTrips(spark, str(tmp_path))
    trips_df = read_archived_trips(spark, data_dir)
    with stage_widths(spark) as task_counts:
        store.load(trips_df)
    assert min(task_counts) > 8
    store.load(trips_df.filter("trip_distance = 0"))
    sizes_df = (
        store.trips().selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [n for _, n in sizes_df.collect()]
    assert sum(partition_sizes) == N_TRIPS and max(partition_sizes) < N_TRIPS / 16
