"""Aggregate fact rows into cube cells."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cubemill.functions.text import text_literal
from cubemill.functions.times import truncate
from cubemill.operators.frames import aggregate, empty_dataframe, union_all
from cubemill.plans.presets import get_unique_dimension
from cubemill.plans.spec import CubeSpec

_MEASURE_TYPES = {
    "cube_name": "string",
    "period_start": "timestamp_ntz",
    "coords": "string",
    "measure_name": "string",
    "measure_value": "double",
}


def single_fact_cells(facts: DataFrame, spec: CubeSpec, *extra_exprs: str) -> DataFrame:
    """Project each fact row to its own cell, including ``extra_exprs``, without a shuffle."""
    partials = (f"{partial.of_one_fact} AS {partial.name}" for partial in spec.partials)
    return facts.selectExpr(*extra_exprs, *spec.key_of_one_fact, *partials)


def merge_cells(cells: DataFrame, spec: CubeSpec, keys: Sequence[str]) -> DataFrame:
    """Group cells by the ``keys`` expressions and merge their partial aggregates."""
    return aggregate(cells, keys, *merge_expressions(spec))


def merge_expressions(spec: CubeSpec) -> list[str]:
    """Return the SQL expressions that merge the cube's partial aggregates."""
    return [f"{agg}({name}) AS {name}" for name, agg in spec.merges.items()]


def aggregate_partials(
    facts: DataFrame, spec: CubeSpec, per: Sequence[str] = ()
) -> DataFrame:
    """Compute partial aggregates grouped by the ``per`` columns and the cube key."""
    return merge_cells(single_fact_cells(facts, spec, *per), spec, (*per, *spec.key))


def finalize_cells(cells: DataFrame, spec: CubeSpec, *extra_exprs: str) -> DataFrame:
    """Select the cube key, the measures computed from partial aggregates, and ``extra_exprs``."""
    measures = (
        f"{measure.from_partials} AS {measure.name}" for measure in spec.measures
    )
    return cells.selectExpr(*spec.key, *measures, *extra_exprs)


def build_cube(facts: DataFrame, spec: CubeSpec) -> DataFrame:
    """Compute the cube's key and measures with a single shuffle of pre-aggregated cells."""
    return finalize_cells(aggregate_partials(facts, spec), spec)


def union_serving_cubes(cubes: Mapping[CubeSpec, DataFrame]) -> DataFrame:
    """Union the serving cubes into one table, tagged with ``cube_name``.

    Each cube's unique dimension is renamed to ``dim_code``. Missing measures are filled with null.
    """
    return union_all(
        cells.withColumnRenamed(get_unique_dimension(spec), "dim_code").selectExpr(
            f"'{spec.name}' AS cube_name", "*"
        )
        for spec, cells in cubes.items()
    )


def unpivot_measures(
    spark: SparkSession, cubes: Mapping[CubeSpec, DataFrame]
) -> DataFrame:
    """Finalize partial aggregates and unpivot to long format: one row per cube, cell and measure.

    ``coords`` holds a cell's comma-separated dimension values.
    """
    unpivoted = (
        cells.selectExpr(f"inline({_measure_rows(spec, spec.time and spec.time.name)})")
        for spec, cells in cubes.items()
    )
    return union_all([empty_dataframe(spark, _MEASURE_TYPES), *unpivoted])


class CubeSet:
    """Cubes over the same fact table, computed with grouping sets in one scan and one shuffle."""

    def __init__(self, specs: Sequence[CubeSpec]):
        self.specs = specs
        self._periods = {
            s.time: f"{s.time.field}_{s.time.grain}" for s in specs if s.time
        }
        self._groupings = dict.fromkeys(map(self._grouped_by, specs))
        self._columns = sorted(frozenset().union(*self._groupings))

    def aggregate(self, facts: DataFrame) -> DataFrame:
        """Compute all cubes' partial aggregates in one table. ``left_out`` is the grouping id."""
        for axis, name in self._periods.items():
            facts = facts.withColumn(name, expr(truncate(axis.field, axis.grain)))
        columns = {name: col(name) for name in self._columns}
        grouping_sets = [
            [columns[name] for name in sorted(names)] for names in self._groupings
        ]
        partials = dict.fromkeys(
            partial for spec in self.specs for partial in spec.partials
        )
        return (
            facts.withColumn("always", lit(True))
            .groupingSets(grouping_sets, *columns.values())
            .agg(
                F.grouping_id().alias("left_out"),
                *(
                    expr(f"{p.merged_by}({p.of_one_fact}) AS {p.name}")
                    for p in partials
                ),
            )
        )

    def cells_of(self, aggregated: DataFrame, spec: CubeSpec) -> DataFrame:
        """Select one cube's key and partial aggregates from the result of :meth:`aggregate`."""
        key = list(spec.key)
        if spec.time:
            key[0] = f"{self.period(spec)} AS {spec.time.name}"
        return aggregated.filter(f"left_out = {self.left_out(spec)}").selectExpr(
            *key, *spec.merges
        )

    def period(self, spec: CubeSpec) -> str | None:
        return self._periods.get(spec.time)

    def left_out(self, spec: CubeSpec) -> int:
        group_cols = self._grouped_by(spec)
        return int(
            "".join("0" if name in group_cols else "1" for name in self._columns), 2
        )

    def _grouped_by(self, spec: CubeSpec) -> frozenset[str]:
        # Include a constant in every grouping set so a keyless cube has no rows for empty input.
        return frozenset({"always", self.period(spec), *spec.dimensions} - {None})


def compute_cube_measures(facts: DataFrame, specs: Sequence[CubeSpec]) -> DataFrame:
    """Compute cubes in one scan and one shuffle, in the long format of :func:`unpivot_measures`."""
    if not specs:
        return empty_dataframe(facts.sparkSession, _MEASURE_TYPES)
    cubes, exprs_by_id = CubeSet(specs), {}
    for spec in specs:
        exprs_by_id.setdefault(cubes.left_out(spec), []).append(
            _measure_rows(spec, cubes.period(spec))
        )
    cases = (
        f"WHEN {grouping_id} THEN concat({', '.join(exprs)})"
        for grouping_id, exprs in exprs_by_id.items()
    )
    return cubes.aggregate(facts).selectExpr(
        f"inline(CASE left_out {' '.join(cases)} END)"
    )


def _measure_rows(spec: CubeSpec, period_col: str | None) -> str:
    coords = ", ".join(f"STRING({name})" for name in spec.dimensions) or "''"
    structs = (
        f"struct({text_literal(spec.name)} AS cube_name, "
        f"CAST({period_col or 'NULL'} AS TIMESTAMP_NTZ) AS period_start, "
        f"concat_ws(',', {coords}) AS coords, '{measure.label}' AS measure_name, "
        f"DOUBLE({measure.from_partials}) AS measure_value)"
        for measure in spec.measures
    )
    return f"array({', '.join(structs)})"
