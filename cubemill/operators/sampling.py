"""Deterministic sampling of rows that have a ``row_id``.

Each row's random priority is a hash of the seed and its ID. The sample is therefore stable across
task retries, and duplicate rows are sampled independently because their IDs differ.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from cubemill.functions.numbers import seeded_uniform
from cubemill.operators.frames import aggregate, top_per_group
from cubemill.operators.pruning import MAX_BROADCAST_ROWS
from cubemill.workspace import materialize

# Priorities (the ``lot`` column) fall into bands 0, -1, -2, ..., each half as wide as the previous.
_PRIORITY_BAND = "ceil(log2(greatest(lot, 1e-18)))"


def stratified_sample(
    df: DataFrame, strata: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows uniformly from each stratum, or all rows if it has fewer.

    Adds ``draw_no``, ``stratum_rows`` and ``sample_weight``, the number of rows each sampled row
    represents. The lowest priority values are selected. A first pass counts rows per priority band
    to find an exact cutoff, so at most about ``2 * size`` full rows per stratum are sorted.
    """
    prioritized = df.selectExpr("*", f"{seeded_uniform(seed, 'row_id')} AS lot")
    cutoffs = materialize(_compute_cutoff_bands(prioritized, strata, size), "strata")
    if cutoffs.count() <= MAX_BROADCAST_ROWS:
        cutoffs = broadcast(cutoffs)
    candidates = prioritized.join(cutoffs, list(strata)).filter(
        f"{_PRIORITY_BAND} <= last_band"
    )
    sampled = top_per_group(candidates, strata, ["lot", "row_id"], size, "draw_no")
    leading_columns = (*strata, "draw_no", "stratum_rows")
    return sampled.selectExpr(
        *leading_columns,
        f"stratum_rows / least(stratum_rows, {size}) AS sample_weight",
        f"* EXCEPT (lot, row_id, last_band, {', '.join(leading_columns)})",
    )


def _compute_cutoff_bands(df: DataFrame, strata: Sequence[str], size: int) -> DataFrame:
    """Compute each stratum's ``stratum_rows`` and the ``last_band`` needed to get ``size`` rows."""
    band_counts = aggregate(
        df, [*strata, f"{_PRIORITY_BAND} AS lot_band"], "count(*) AS n_lots"
    )
    running_count = (
        f"sum(n_lots) OVER (PARTITION BY {', '.join(strata)} ORDER BY lot_band)"
    )
    return aggregate(
        band_counts.selectExpr("*", f"{running_count} AS n_lots_so_far"),
        strata,
        "sum(n_lots) AS stratum_rows",
        f"min(IF(n_lots_so_far >= {size}, lot_band, 0)) AS last_band",
    )


def bernoulli_sample(df: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample each row independently with probability ``1 / one_in``."""
    return df.filter(f"{seeded_uniform(seed, 'row_id')} * {one_in} < 1")


def estimate_totals(sample: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Estimate trip counts (with standard error) and passenger totals per group from a sample."""
    return aggregate(
        sample,
        keys,
        "count(*) AS n_sampled",
        f"{one_in} * count(*) AS est_trips",
        f"sqrt({one_in * (one_in - 1)} * count(*)) AS trips_std_error",
        f"{one_in} * sum(passenger_count) AS est_passengers",
    )
