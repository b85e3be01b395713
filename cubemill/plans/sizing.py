"""Compute the cardinality of candidate cubes and select which ones to materialize.

A set of dimensions is encoded as a bitmask, where bit i represents the i-th dimension.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, monotonically_increasing_id

from cubemill.functions.times import GRAIN_SECONDS, to_seconds
from cubemill.operators.frames import (
    aggregate,
    aggregate_subsets,
    compute_once,
    repartition_small_input,
    union_all,
)
from cubemill.operators.sketches import HLL_BITS
from cubemill.workspace import materialize


class GroupingSelection(NamedTuple):
    """A grouping selected for materialization, with the resulting total cost of all groupings."""

    pick_no: int
    dimension_mask: int
    n_cells: int
    total_cost: int


def estimate_sizes(
    trips: DataFrame, grains: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Estimate ``approx_cells`` per ``time_grain`` and ``dimension_mask`` in a single scan.

    A cell is identified by the hash of its dimensions, XORed with its period number. Each task
    builds one HyperLogLog sketch per candidate, so only the sketches are shuffled and merged.
    """
    masks = range(1 << len(dimensions))
    facts = repartition_small_input(
        trips.selectExpr(f"{to_seconds('pickup_time')} AS second", *dimensions)
    )
    hashes = {
        f"hash_{m}": f"xxhash64({', '.join(['0', *_decode_mask(dimensions, m)])})"
        for m in masks
    }
    periods = ", ".join(f"second DIV {GRAIN_SECONDS[grain]}" for grain in grains)
    cells = (
        compute_once(facts, hashes)
        .selectExpr(*hashes, f"posexplode(array({periods})) AS (grain, period)")
        .selectExpr("grain", *(f"{name} ^ period AS {name}" for name in hashes))
    )
    grain_placeholders = trips.sparkSession.range(len(grains)).selectExpr(
        "INT(id) AS grain"
    )
    sizes = ", ".join(
        f"hll_sketch_estimate(hll_sketch_agg({name}, {HLL_BITS}))" for name in hashes
    )
    return aggregate(
        union_all([cells, grain_placeholders]),
        ["grain"],
        "count(hash_0) AS n_trips",
        f"array({sizes}) AS sizes",
    ).selectExpr(
        f"elt(grain + 1, {', '.join(map(repr, grains))}) AS time_grain",
        "inline(transform(sizes, (size, mask) -> "
        "struct(mask AS dimension_mask, n_trips, size AS approx_cells)))",
    )


def compute_exact_sizes(
    facts: DataFrame, dimensions: Sequence[str], narrow: Sequence[str]
) -> dict[int, int]:
    """Return the exact cell count for every dimension mask. Dimensions must be non-null.

    Counting each grouping separately would replicate every cell once per mask. To reduce this
    fan-out, the low-cardinality (``narrow``) dimensions are encoded as a bitmap, with one bit per
    value combination of each of their subsets. The bitmaps are ORed over the grouping sets of the
    remaining dimensions, and a grouping's size is the number of set bits. A bitmap spans as many
    64-bit words as needed, so the result is exact for any number of combinations.
    """
    wide = [name for name in dimensions if name not in narrow]
    base_cells = materialize(facts.selectExpr(*dimensions).distinct(), "finest-cells")
    codes = materialize(
        _assign_bitmap_positions(base_cells, dimensions, narrow), "codes"
    )

    projections = base_cells.selectExpr(*narrow).distinct()
    for name in narrow:
        projections = projections.selectExpr(
            "*", f"explode(array({name}, NULL)) AS some_{name}"
        )
    struct_fields = ", ".join(f"some_{name} AS {name}" for name in narrow)
    combos = projections.selectExpr(*narrow, f"struct({struct_fields}) AS combination")
    bitmaps = aggregate(
        combos.join(codes, "combination"), (*narrow, "word"), "bit_or(bit) AS bits"
    )

    cell_bitmaps = base_cells.join(materialize(bitmaps, "words"), list(narrow))
    groups = aggregate_subsets(
        cell_bitmaps, wide, "bit_or(bits) AS bits", within=["word"]
    )
    bitmap_counts = aggregate(
        groups,
        [f"{_dimension_mask_expr(dimensions, wide)} AS wide_mask", "word", "bits"],
        "count(*) AS n",
    )
    subset_bitmaps = aggregate(codes, ["word", "narrow_mask"], "bit_or(bit) AS family")
    sizes = aggregate(
        bitmap_counts.join(subset_bitmaps, "word"),
        ["wide_mask + narrow_mask AS mask"],
        "sum(n * bit_count(bits & family)) AS n_cells",
    )
    return {
        **dict.fromkeys(range(1 << len(dimensions)), 0),
        **dict(sizes.collect()),
        0: 1,
    }


def _assign_bitmap_positions(
    cells: DataFrame, dimensions: Sequence[str], narrow: Sequence[str]
) -> DataFrame:
    """Assign each combination a ``word`` and ``bit`` by frequency, so common ones share a word."""
    counts = aggregate_subsets(
        aggregate(cells, narrow, "count(*) AS n"), narrow, "sum(n) AS n"
    )
    numbered = counts.orderBy(desc("n")).withColumn(
        "code", monotonically_increasing_id()
    )
    return numbered.selectExpr(
        f"struct({', '.join(narrow)}) AS combination",
        f"{_dimension_mask_expr(dimensions, narrow)} AS narrow_mask",
        "code DIV 64 AS word",
        "shiftleft(1L, INT(code % 64)) AS bit",
    )


def select_groupings_greedily(
    sizes: Mapping[int, int], count: int
) -> list[GroupingSelection]:
    """Select the finest grouping, then greedily add up to ``count`` more to minimize total cost.

    A grouping's cost is the cell count of the smallest materialized grouping that covers it
    (Harinarayan, Rajaraman and Ullman, "Implementing Data Cubes Efficiently", 1996).
    """
    base_mask = max(sizes)
    costs = dict.fromkeys(sizes, sizes[base_mask])
    selections = [
        GroupingSelection(0, base_mask, sizes[base_mask], sum(costs.values()))
    ]

    def compute_costs_with(candidate: int) -> dict[int, int]:
        return {
            mask: min(cost, sizes[candidate]) if mask & candidate == mask else cost
            for mask, cost in costs.items()
        }

    for step in range(1, min(count, len(sizes) - 1) + 1):
        candidates = sorted(
            sizes.keys() - {selection.dimension_mask for selection in selections}
        )
        best_mask = min(
            candidates, key=lambda mask: sum(compute_costs_with(mask).values())
        )
        costs = compute_costs_with(best_mask)
        selections.append(
            GroupingSelection(step, best_mask, sizes[best_mask], sum(costs.values()))
        )
    return selections


def _decode_mask(dimensions: Sequence[str], mask: int) -> list[str]:
    return [name for bit, name in enumerate(dimensions) if mask >> bit & 1]


def _dimension_mask_expr(dimensions: Sequence[str], subset: Sequence[str]) -> str:
    """Build a SQL expression for the bitmask of a row's non-null dimensions in ``subset``."""
    return " + ".join(
        f"IF({name} IS NULL, 0, {1 << dimensions.index(name)})" for name in subset
    )
