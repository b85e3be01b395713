"""Route group-by queries to the smallest stored cube that covers them."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from cubemill.functions.times import GRAIN_SECONDS, GRAINS
from cubemill.operators.cubes import (
    unpivot_measures,
    compute_cube_measures,
    merge_cells,
)
from cubemill.operators.frames import union_all
from cubemill.plans.spec import CubeSpec, Measure
from cubemill.sinks.cubes import RunningCube
from cubemill.workspace import map_concurrently


def covers(cube: CubeSpec, query: CubeSpec) -> bool:
    """Return whether a cube has a query's dimensions and measures and rolls up to its time grain.

    Every cube implicitly supports the count measure.
    """
    if query.time:
        if not cube.time or cube.time.field != query.time.field:
            return False
        cube_grain = cube.time.grain
        query_grain = query.time.grain
        if cube_grain != query_grain and not (
            cube_grain in GRAIN_SECONDS
            and GRAINS.index(cube_grain) < GRAINS.index(query_grain)
        ):
            return False
    has_measures = set(query.measures) <= {Measure("count"), *cube.measures}
    return has_measures and set(query.dimensions) <= set(cube.dimensions)


class CubeNavigator:
    """Routes queries to stored cubes, falling back to their fact table if no cube covers one."""

    def __init__(self, cubes: Sequence[RunningCube], facts: DataFrame):
        sizes = map_concurrently(
            facts.sparkSession, lambda cube: cube.read().count(), cubes
        )
        n_cells = dict(zip(cubes, sizes))
        self._smallest_first = sorted(
            cubes, key=lambda cube: (n_cells[cube], cube.spec.name)
        )
        self._facts = facts

    def choose(self, query: CubeSpec) -> RunningCube | None:
        """Return the covering cube with the fewest cells, if any, breaking ties by name."""
        return next(
            (cube for cube in self._smallest_first if covers(cube.spec, query)), None
        )

    def answer(self, queries: Sequence[CubeSpec]) -> DataFrame:
        """Return one row per query (``question``), cell and measure, with its ``source_cube``.

        Each query is the specification of the desired result cube. Queries that no stored cube
        covers share a single scan of the fact table and have a null ``source_cube``.
        """
        cube_by_query = {query: self.choose(query) for query in queries}
        uncovered = [query for query, cube in cube_by_query.items() if cube is None]
        results = [(compute_cube_measures(self._facts, uncovered), None)]
        for query, cube in cube_by_query.items():
            if cube:
                cells = {query: _roll_up_to_query(cube, query)}
                results.append((unpivot_measures(cube.spark, cells), cube.spec.name))
        return union_all(
            df.withColumn("source_cube", lit(name).cast("string"))
            for df, name in results
        ).withColumnRenamed("cube_name", "question")


def _roll_up_to_query(cube: RunningCube, query: CubeSpec) -> DataFrame:
    if query.time:
        query = replace(query, time=replace(query.time, field=cube.spec.time.name))
    cells = cube.read().selectExpr(*query.key_of_one_fact, *query.merges)
    return merge_cells(cells, query, query.key)
