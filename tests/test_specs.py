"""Tests for cube specifications and their configuration."""

from datetime import datetime
from decimal import Decimal

import pytest

from cubemill.plans.config import load_config
from cubemill.plans.spec import CubeSpec, Measure, TimeAxis
from cubemill.sinks.cubes import RunningCube
from cubemill.sources.tables import read_table


def test_invalid_cubes_are_rejected_with_reasons(spark, awkward_dir):
    config = load_config(read_table(spark, awkward_dir, "cube_specs"))
    assert len(config.cubes) == 5
    assert config.rejected == {
        "weekly": "unknown time grain 'week'",
        "by_double": "dimension 'extra' is not an int trip column",
        "null_dimension": "dimension None is not an int trip column",
        "upper_case": "dimension 'VendorID' is not an int trip column",
        "null_measure": "a measure is null",
        "null_aggregate": "unknown aggregate None",
        "text_measure": "measured field 'store_and_fwd_flag' is not a numeric trip column",
        "no_measures": "a cube needs at least one measure",
    }


def test_duplicate_cube_names_are_rejected(spark, awkward_dir):
    specs_df = read_table(spark, awkward_dir, "cube_specs")
    with pytest.raises(ValueError, match="name of its own"):
        load_config(specs_df.union(specs_df))


def test_cube_names_cannot_cause_path_traversal(spark, tmp_path):
    names = ["..", "../x", "/x", "x", "X", "_x", ""]
    for name in names:
        RunningCube(
            spark,
            str(tmp_path / "cubes"),
            CubeSpec(name, None, (), (Measure("count"),)),
        )
    assert [path.name for path in tmp_path.iterdir()] == ["cubes"]
    assert len(list((tmp_path / "cubes").iterdir())) == len(names)


def test_stored_cube_rejects_grain_change(spark, tmp_path):
    def make_spec(grain):
        return CubeSpec(
            "trips", TimeAxis("period_start", grain), (), (Measure("count"),)
        )

    RunningCube(spark, str(tmp_path), make_spec("hour"))
    with pytest.raises(ValueError, match="different table"):
        RunningCube(spark, str(tmp_path), make_spec("day"))


def test_sums_over_custom_fact_schema_widen_column_types(spark, tmp_path):
    facts_df = spark.range(3).selectExpr(
        "TIMESTAMP_NTZ '2016-01-06 10:00:00' AS sold_at",
        "99.99 AS price",
        "100Y AS pieces",
    )
    measures = (
        Measure("sum", "price"),
        Measure("avg", "price"),
        Measure("sum", "pieces"),
    )
    spec = CubeSpec("sales", TimeAxis("week", "week", "sold_at"), (), measures)
    cube = RunningCube(spark, str(tmp_path), spec, dict(facts_df.dtypes))
    cube.add(facts_df, "first")
    cube.add(facts_df, "second")
    assert cube.cells().collect() == [
        (datetime(2016, 1, 4), Decimal("599.94"), Decimal("99.99"), 600)
    ]
