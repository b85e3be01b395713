"""Maintain the cubes defined in a configuration table."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.cubes import unpivot_measures
from cubemill.plans.config import CubeConfig
from cubemill.sinks.cubes import RunningCube
from cubemill.sinks.trips import open_archive_table
from cubemill.streaming import runner
from cubemill.streaming.deployment import Locations
from cubemill.streaming.outputs import (
    ArchiveOutput,
    MultiCubeOutput,
    backfill_from_archive,
)


class ConfiguredCubes:
    """Running totals of usable trips, with one table per valid cube, all fed by one stream.

    Trips are also archived, so that cubes configured later can be fully backfilled.
    """

    def __init__(self, spark: SparkSession, locations: Locations, config: CubeConfig):
        self.spark = spark
        self.archive = open_archive_table(spark, locations.archive)
        self.cubes = [
            RunningCube(spark, locations.cubes, spec) for spec in config.cubes
        ]
        self._progress = locations.progress

    def catch_up(self, source: runner.Source) -> None:
        """Backfill cubes that lag behind the archive, then process all available source data."""
        cube_output = MultiCubeOutput(self.cubes)
        backfill_from_archive(self.archive, cube_output.each())
        outputs = runner.ConcurrentOutput(ArchiveOutput(self.archive), cube_output)
        runner.catch_up(self.spark, source, [outputs], self._progress)

    def measures(self) -> DataFrame:
        """Return one row per cube, cell and measure."""
        return unpivot_measures(
            self.spark, {cube.spec: cube.read() for cube in self.cubes}
        )
