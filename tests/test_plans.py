"""Regression tests for physical plan properties that affect scalability."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from cubemill.jobs import audits, cubes, olap, stages
from cubemill.jobs.inputs import read_archived_trips
from cubemill.operators.pruning import prune_by_timestamp_string, prune_by_timestamp
from cubemill.operators.sampling import stratified_sample
from cubemill.operators.trips import readable_trips
from cubemill.plans.config import load_config
from cubemill.plans.presets import PAYMENT
from cubemill.schema import PICKUP
from cubemill.sinks.cubes import LatestCube, RunningCube, add_to_cubes
from cubemill.sources.tables import read_table, with_row_id
from cubemill.streaming.alerts import compute_baseline_demand

# The JVM does not JIT-compile methods above this size; interpreting them is several times slower.
MAX_COMPILED_BYTES = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture each DataFrame written to Parquet during a test, along with its optimized plan."""
    writes = []
    original_parquet = DataFrameWriter.parquet

    def spy(writer, *args, **kwargs):
        writes.append((writer._df, writer._df._jdf.queryExecution().optimizedPlan()))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy)
    return writes


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_pushed_filters(plan):
    return " ".join(re.findall(r"PushedFilters: (.*)", plan))


def test_cube_reads_five_columns_and_shuffles_partial_aggregates_once(
    spark, sample_dir, plan_of
):
    plan = plan_of(cubes.cube_payment(spark, sample_dir))
    assert get_plan_operators(plan)[:5] == [
        "Scan",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert get_plan_operators(plan).count("Exchange") == 1
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5


def test_all_configured_cubes_share_one_scan_and_one_shuffle(
    spark, sample_dir, plan_of
):
    operators = get_plan_operators(plan_of(cubes.cubes_from_config(spark, sample_dir)))
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 1)


def test_parsing_is_jit_compilable_and_validates_each_number_once(
    spark, sample_dir, plan_of
):
    trips_df = stages.typed_trips(spark, sample_dir)
    plan = plan_of(trips_df)
    assert "Python" not in plan and plan.count("RLIKE") == 14
    assert "EqualTo(topic,yellow)" in get_pushed_filters(plan)
    trips_df.collect()
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(trips_df, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_BYTES


def test_time_filters_are_pushed_down_to_multi_part_cube(
    spark, awkward_dir, tmp_path, plan_of
):
    trips_df = readable_trips(read_archived_trips(spark, awkward_dir))
    cube = LatestCube(spark, str(tmp_path), PAYMENT)
    cube.seed(trips_df, "first")
    cube.seed(trips_df, "second")
    filtered_df = cube.cells().filter("pickup_time = TIMESTAMP_NTZ '2016-01-04'")
    assert "EqualTo(pickup_time" in get_pushed_filters(plan_of(filtered_df))

    keys_df = spark.range(1).selectExpr(
        "make_timestamp_ntz(2016, 1, 4, 0, 0, id) AS pickup_time"
    )
    plan = plan_of(
        cube.read_some(lambda df: prune_by_timestamp(df, keys_df, "pickup_time"))
    )
    assert "GreaterThanOrEqual(pickup_time,2016-01-04" in get_pushed_filters(plan)
    assert (
        "Exchange"
        in get_plan_operators(plan)[
            get_plan_operators(plan).index("BroadcastHashJoin") :
        ]
    )


def test_cube_write_preaggregates_and_shuffles_twice(
    spark, awkward_dir, tmp_path, plan_of, written
):
    trips_df = readable_trips(read_archived_trips(spark, awkward_dir))
    cube = LatestCube(spark, str(tmp_path), PAYMENT)
    cube.seed(trips_df)
    cube.add(trips_df.selectExpr("*", "pickup_time AS batch_start"), "read", 1)
    assert len(written) == 2
    for operators in (get_plan_operators(plan_of(df)) for df, _ in written):
        assert operators.count("Exchange") == 2
        assert operators.index("HashAggregate") < operators.index("Exchange")


def test_cube_read_shuffles_only_changed_partitions(
    spark, awkward_dir, tmp_path, plan_of
):
    trips_df = readable_trips(read_archived_trips(spark, awkward_dir))
    cube = RunningCube(spark, str(tmp_path), PAYMENT)
    cube.seed(trips_df)
    cube.add(trips_df.filter("pickup_day = DATE '2016-01-04'"), "read")
    plan = plan_of(cube.read())
    unchanged_filter, changed_filter = re.findall(r"PartitionFilters: (.*)", plan)
    assert (
        "NOT" in unchanged_filter
        and "NOT" not in changed_filter
        and "2016-01-04" in changed_filter
    )
    plan_tree = plan.split("\n\n")[0]
    assert plan_tree.index("Scan parquet") < plan_tree.index("Exchange")


def test_point_reads_use_partition_pruning(spark, awkward_dir, plan_of):
    plan = plan_of(olap.ordered_cube_slice(spark, awkward_dir))
    assert len(re.findall(r"PartitionFilters: .*stored_day", plan)) == 2


def test_repeated_range_requests_reuse_materialized_blocks(
    spark, awkward_dir, tmp_path, plan_of
):
    olap.answer_range_requests(spark, awkward_dir, str(tmp_path))
    files_before = set(Path(tmp_path).rglob("*"))
    operators = get_plan_operators(
        plan_of(olap.answer_range_requests(spark, awkward_dir, str(tmp_path)))
    )
    assert (
        not {"Generate", "Expand"} & set(operators)
        and set(Path(tmp_path).rglob("*")) == files_before
    )


def test_cube_writes_share_one_cached_input(spark, awkward_dir, tmp_path, written):
    specs = load_config(read_table(spark, awkward_dir, "cube_specs")).cubes
    stored_cubes = [RunningCube(spark, str(tmp_path), spec) for spec in specs]
    add_to_cubes(
        stored_cubes, readable_trips(read_archived_trips(spark, awkward_dir)), "read"
    )
    leaves = [plan.collectLeaves().head() for _, plan in written]
    assert len(leaves) == len(specs) > 2
    assert all(leaf.cacheBuilder().equals(leaves[0].cacheBuilder()) for leaf in leaves)


def test_malformed_pickup_times_do_not_disable_pruning(spark, sample_dir, plan_of):
    malformed_df = spark.range(300).selectExpr(f"concat(id, ' is no time') AS {PICKUP}")
    pruned_df = prune_by_timestamp_string(
        read_archived_trips(spark, sample_dir), malformed_df, PICKUP
    )
    assert "BroadcastHashJoin LeftSemi" in plan_of(pruned_df) and pruned_df.count() == 0


def test_date_filters_are_pushed_down_to_archive_scan(spark, sample_dir, plan_of):
    archive_df = read_archived_trips(spark, sample_dir)
    baseline_df = compute_baseline_demand(
        archive_df, date(2016, 1, 4), date(2016, 1, 10)
    )
    assert f"GreaterThanOrEqual({PICKUP},2016-01-04)" in get_pushed_filters(
        plan_of(baseline_df)
    )
    same_day_df = prune_by_timestamp_string(
        archive_df, archive_df.filter(f"{PICKUP} LIKE '2016-01-04%'"), PICKUP
    )
    assert f"StringStartsWith({PICKUP},2016-01-04)" in get_pushed_filters(
        plan_of(same_day_df)
    )


def test_stratified_sample_applies_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    trips_df = with_row_id(read_archived_trips(spark, sample_dir))
    operators = get_plan_operators(
        plan_of(stratified_sample(trips_df, ["pulocationid"], 100, seed=0))
    )
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


@pytest.mark.parametrize(
    "job",
    [
        olap.route_cube,
        olap.top_zones_per_hour,
        olap.trips_under_way,
        olap.zone_daily_trend,
        audits.feed_delay_report,
    ],
)
def test_job_aggregates_before_window_and_avoids_cartesian_joins(
    spark, sample_dir, plan_of, job
):
    operators = get_plan_operators(plan_of(job(spark, sample_dir)))
    assert operators.index("HashAggregate") < operators.index("Window")
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)
