"""Tests for DataFrame size estimation and repartitioning of small inputs."""

from cubemill.jobs.inputs import read_archived_trips
from cubemill.operators.frames import estimated_bytes, repartition_small_input


def test_join_size_estimate_is_sum_of_input_sizes(spark, sample_dir):
    trips_df = read_archived_trips(spark, sample_dir)
    assert estimated_bytes(trips_df.join(trips_df, "vendorid")) == 2 * estimated_bytes(
        trips_df
    )


def test_input_of_unknown_size_is_not_repartitioned(spark):
    df = spark.createDataFrame([(1, "a")], "id int, text string").select("id")
    assert estimated_bytes(df) is None
    assert repartition_small_input(df) is df


def test_only_scans_above_minimum_size_are_repartitioned(
    spark, sample_dir, awkward_dir
):
    assert (
        repartition_small_input(
            read_archived_trips(spark, sample_dir)
        ).rdd.getNumPartitions()
        > 1
    )
    assert (
        repartition_small_input(
            read_archived_trips(spark, awkward_dir)
        ).rdd.getNumPartitions()
        == 1
    )
