"""Answer batches of dashboard requests from the stored serving cubes.

A request specifies a cube, a pickup time ``from_time`` or a range up to ``to_time``, and dimension
filters. A null filter matches any value, and filters on dimensions the cube lacks are ignored.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cubemill.functions.times import to_seconds, to_seconds_up
from cubemill.operators.cubes import finalize_cells, merge_cells, union_serving_cubes
from cubemill.operators.frames import aggregate, union_all
from cubemill.plans.presets import get_unique_dimension
from cubemill.plans.spec import CubeSpec
from cubemill.workspace import materialize

# A level 0 block covers one second, and each higher-level block covers 2 ** 6 child blocks.
_LEVEL_BITS = 6
# 2 ** 42 seconds exceeds the difference between any two timestamps.
_NUM_LEVELS = 7

_FILTER_COLUMNS = ("dim_code", "ratecodeid")
_SUMS = ("n_rows", "sum_total_amount", "sum_passenger_count", "sum_trip_distance")


def answer_point_queries(
    requests: DataFrame, cubes: Mapping[CubeSpec, DataFrame]
) -> DataFrame:
    """Return the cells at the pickup time of each request without ``to_time``, in serving order.

    Args:
        requests: The dashboard requests.
        cubes: The stored partial aggregates of each serving cube.
    """
    cells = union_serving_cubes(
        {spec: finalize_cells(df, spec) for spec, df in cubes.items()}
    )
    point_requests = requests.filter("to_time IS NULL").selectExpr(
        "request_id",
        "cube_name",
        "from_time AS pickup_time",
        f"{_dimension_filter_expr(cubes)} AS wanted_dim_code",
        "ratecodeid AS wanted_ratecodeid",
    )
    filters = " AND ".join(
        f"{name} = coalesce(wanted_{name}, {name})" for name in _FILTER_COLUMNS
    )
    matches = point_requests.join(cells, ["cube_name", "pickup_time"]).filter(filters)
    return matches.selectExpr(
        "request_id",
        "row_number() OVER (PARTITION BY request_id ORDER BY dim_code DESC, ratecodeid) AS cell_no",
        *_FILTER_COLUMNS,
        "avg_total_amount",
        "sum_passenger_count",
        "sum_trip_distance",
    )


def build_block_sums(cells: DataFrame, spec: CubeSpec) -> DataFrame:
    """Roll up a per-second cube's partials by ``level`` and ``block``, each from the level below.

    Every level also gets subtotal rows, where null in the cube's unique dimension means all values.
    The input cells form level 0 and are not repeated in the output.
    """
    levels = [_to_leaf_blocks(cells, spec)]
    for level in range(1, _NUM_LEVELS):
        keys = (f"shiftright(block, {_LEVEL_BITS}) AS block", *spec.dimensions)
        levels.append(
            merge_cells(levels[-1], spec, keys).selectExpr(f"{level} AS level", "*")
        )
    subtotals = merge_cells(union_all(levels), spec, ("level", "block", "ratecodeid"))
    return union_all([*levels[1:], subtotals])


def answer_range_queries(
    requests: DataFrame,
    cubes: Mapping[CubeSpec, DataFrame],
    blocks: Mapping[CubeSpec, DataFrame],
) -> DataFrame:
    """Return totals over the pickup range (end exclusive) of each request with ``to_time``.

    A range join against the cells would cost O(requests * cells). Instead, each distinct query is
    split into aligned blocks of 1, 64, 4096, ... seconds, with at most two runs of blocks per size,
    and the runs are equi-joined to pre-aggregated blocks. A range of any length therefore reads at
    most a few hundred sums. Unlike prefix sums, these are never subtracted, so a very large amount
    outside a range cannot reduce the precision of its result.

    Args:
        requests: The dashboard requests.
        cubes: The stored partial aggregates of each serving cube, used for the edges of ranges.
        blocks: The stored :func:`build_block_sums` output of each cube, used for the rest.
    """
    cube_names = ", ".join(f"'{spec.name}'" for spec in cubes)
    range_requests = requests.filter("to_time IS NOT NULL").selectExpr(
        "request_id",
        f"(cube_name IN ({cube_names}) AND from_time <= to_time) IS TRUE AS is_valid",
        f"struct(cube_name, {_dimension_filter_expr(cubes)} AS dim_code, ratecodeid, "
        f"{to_seconds_up('from_time')} AS from_second, {to_seconds_up('to_time')} AS to_second) "
        "AS question",
    )
    queries = range_requests.filter("is_valid").select("question").distinct()
    runs = materialize(_decompose_ranges(queries), "block-runs")
    block_sums = union_serving_cubes(
        {
            spec: union_all([_to_leaf_blocks(cells, spec), blocks[spec]])
            for spec, cells in cubes.items()
        }
    ).selectExpr("* EXCEPT (level)", f"{_parent_block_expr('block')} AS parent")
    matches = runs.join(block_sums, ["cube_name", "parent"]).filter(
        "question.dim_code <=> dim_code AND ratecodeid = coalesce(question.ratecodeid, ratecodeid) "
        "AND block >= from_block AND block < to_block"
    )
    totals = aggregate(
        matches, ["question"], *(f"sum({name}) AS {name}" for name in _SUMS)
    )
    return range_requests.join(totals, "question", "left").selectExpr(
        "request_id",
        "IF(is_valid, 'ok', 'invalid') AS status",
        "IF(is_valid, coalesce(n_rows, 0), NULL) AS n_trips",
        "sum_total_amount / n_rows AS avg_total_amount",
        *(
            f"IF(is_valid AND question.cube_name = '{spec.name}', coalesce({m.name}, 0), NULL) "
            f"AS {m.name}"
            for spec in cubes
            for m in spec.measures
            if m.agg == "sum"
        ),
    )


def _dimension_filter_expr(cubes: Mapping[CubeSpec, DataFrame]) -> str:
    cases = " ".join(
        f"WHEN '{spec.name}' THEN {get_unique_dimension(spec)}" for spec in cubes
    )
    return f"CASE cube_name {cases} END"


def _decompose_ranges(queries: DataFrame) -> DataFrame:
    """Return, per level, the runs of blocks fully inside a range whose parent block is not."""
    fanout = 1 << _LEVEL_BITS
    levels = queries.selectExpr(
        "question", f"explode(sequence(0, {_NUM_LEVELS - 1})) AS level"
    )
    bounds = levels.selectExpr(
        "*",
        f"-shiftright(-question.from_second, level * {_LEVEL_BITS}) AS low",
        f"shiftright(question.to_second, level * {_LEVEL_BITS}) AS high",
        f"least(low + pmod(-low, {fanout}), high) AS head_end",
        f"greatest(high - pmod(high, {fanout}), head_end) AS tail_start",
    )
    runs = bounds.selectExpr(
        "question",
        "level",
        "inline(array(struct(low AS from_block, head_end AS to_block), "
        "struct(tail_start AS from_block, high AS to_block)))",
    )
    return runs.filter("from_block < to_block").selectExpr(
        "*", "question.cube_name", f"{_parent_block_expr('from_block')} AS parent"
    )


def _to_leaf_blocks(cells: DataFrame, spec: CubeSpec) -> DataFrame:
    block_expr = f"{to_seconds('pickup_time')} AS block"
    return cells.selectExpr("0 AS level", block_expr, *spec.dimensions, *spec.merges)


def _parent_block_expr(block: str) -> str:
    """Build a SQL expression for the parent block's ID, which is unique across levels."""
    return f"shiftright({block}, {_LEVEL_BITS}) * {_NUM_LEVELS} + level"
