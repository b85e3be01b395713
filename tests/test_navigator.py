"""Tests that queries are routed to the smallest covering cube."""

import pytest

from cubemill.jobs.inputs import read_valid_archived_trips
from cubemill.operators.cubes import compute_cube_measures
from cubemill.plans.navigator import CubeNavigator, covers
from cubemill.plans.spec import CubeSpec, Measure, TimeAxis
from cubemill.sinks.cubes import RunningCube, add_to_cubes
from tests.compare import assert_same_rows

MEAN_TIP = Measure("avg", "tip_amount")


def cube(name, grain, *dimensions, measure=MEAN_TIP):
    return CubeSpec(
        name, grain and TimeAxis("period_start", grain), dimensions, (measure,)
    )


@pytest.mark.parametrize(
    ("stored", "asked", "expected"),
    [
        ("hour", "month", True),
        ("week", "month", False),
        ("day", "hour", False),
        (None, "day", False),
    ],
)
def test_stored_grain_must_roll_up_to_query_grain(stored, asked, expected):
    assert covers(cube("stored", stored), cube("asked", asked)) == expected


def test_covered_queries_do_not_scan_fact_table(spark, awkward_dir, tmp_path):
    trips_df = read_valid_archived_trips(spark, awkward_dir)
    specs = [
        cube("fine", "minute", "vendorid", "payment_type"),
        cube("small", "day", "vendorid"),
    ]
    stored_cubes = [RunningCube(spark, str(tmp_path), spec) for spec in specs]
    add_to_cubes(stored_cubes, trips_df, "archive")
    count_query = cube("all", None, "payment_type", measure=Measure("count"))
    queries = [cube("weekly", "week", "vendorid"), count_query]
    result_df = CubeNavigator(stored_cubes, trips_df).answer(queries)

    sources_df = result_df.select("question", "source_cube").distinct()
    assert dict(sources_df.collect()) == {"weekly": "small", "all": "fine"}
    assert not any("trip_archive" in path for path in result_df.inputFiles())
    expected_df = compute_cube_measures(trips_df, queries).withColumnRenamed(
        "cube_name", "question"
    )
    assert_same_rows(result_df.drop("source_cube"), expected_df)
