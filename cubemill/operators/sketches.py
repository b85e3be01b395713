"""Mergeable sketches for distinct counts and quantiles, whose exact values cannot be rolled up."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from cubemill.operators.frames import aggregate, aggregate_subsets

# HyperLogLog with 2 ** 14 registers: at most 16 KiB, with a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size takes about 20 KiB, with a rank error of about 0.4%.
KLL_SIZE = 800


def route_sketches(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_trips`` and an HLL ``sketch`` of distinct routes per group."""
    route_key = "shiftleft(BIGINT(pulocationid), 32) | (dolocationid & 4294967295L)"
    sketch = f"hll_sketch_agg({route_key}, {HLL_BITS}) AS sketch"
    return aggregate(trips, keys, "count(*) AS n_trips", sketch)


def estimate_routes(sketches: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Merge route sketches to estimate ``approx_routes`` for every subset of the dimensions."""
    estimate = "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_routes"
    return aggregate_subsets(sketches, dimensions, "sum(n_trips) AS n_trips", estimate)


def amount_sketches(trips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_trips`` and a KLL ``sketch`` of the ``total_amount`` distribution per group."""
    sketch = f"kll_sketch_agg_double(total_amount, {KLL_SIZE}) AS sketch"
    return aggregate(trips, keys, "count(*) AS n_trips", sketch)


def estimate_quantiles(
    sketches: DataFrame, dimensions: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Merge amount sketches to estimate the named quantiles for every subset of the dimensions."""
    merge_expr = f"kll_merge_agg_double(sketch, {KLL_SIZE}) AS sketch"
    merged = aggregate_subsets(
        sketches, dimensions, "sum(n_trips) AS n_trips", merge_expr
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, {rank}D) AS {name}"
        for name, rank in quantiles.items()
    )
    return merged.selectExpr(*dimensions, "n_trips", *estimates)
