"""Curriculum data mixing with source weights that vary over the course of training."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cubemill.llm.corpus import stage, unpack_rows, word_count

# Capped because the plan has one row per source and is broadcast.
MAX_SOURCES = 100_000

Schedules = Mapping[str | None, float | Sequence[float]]

_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "first_bucket": pa.int64(),
        "n_buckets": pa.int64(),
        "rates": pa.list_(pa.float64()),
        "demand": pa.list_(pa.float64()),
    }
)


@dataclass(frozen=True)
class MixResult:
    """``documents`` in training order, and ``sources`` with ``source_size`` and ``target``."""

    documents: DataFrame
    sources: DataFrame


def mix_sources(
    documents: DataFrame,
    schedules: Schedules | Callable[[list[str | None]], Schedules],
    size: Column | None = None,
    budget: float | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixResult:
    """Sample, repeat and order documents so that each ``source`` follows its weight schedule.

    A schedule is a constant or a sequence of weights, evenly spaced from the start of training to
    the end and linearly interpolated. ``schedules`` may also be a callable that receives the
    sources in the data, in code point order with null last. The token ``budget`` (by default the
    sum of all sizes) is allocated in proportion to each schedule's integral. Each source is capped
    at ``max_epochs`` epochs, and any excess allocation is redistributed to the others.

    Each source is read in the same seeded order every epoch, which maximizes the distance between
    repeats. A document is included in full if its midpoint falls before the source's target, and is
    positioned where the source's cumulative token demand reaches that midpoint. Selected rows are
    returned with ``epoch`` and ``position`` (tokens trained on so far), sorted by ``position``.
    Existing columns with these names are replaced.

    ``size`` defaults to the word count of ``text``; null or negative sizes count as 0. Null is
    treated as a regular source. Sources with no schedule or no tokens contribute no rows. Duplicate
    rows are counted separately.
    """
    size = greatest(word_count() if size is None else size.cast("bigint"), lit(0))
    hash_cols = [name for name in ("doc_id", "text") if name in documents.columns]
    rows = documents.select(
        struct("*").alias("row"),
        col("source").cast("string").alias("origin"),
        size.alias("size"),
        shiftrightunsigned(xxhash64(lit(seed), *hash_cols), 11).alias("lot"),
    )
    sizes = stage(rows.drop("row"), "sizes")
    sources = _collect_source_totals(sizes)
    if callable(schedules):
        schedules = schedules([source.origin for source in sources])
    plan, total_rates = _plan(sources, schedules, budget, max_epochs)
    plan = documents.sparkSession.createDataFrame(plan)

    planned_rows = _with_plan(_with_offsets(rows, sizes, plan), plan).filter(
        "target > 0"
    )
    copies = planned_rows.selectExpr(
        "*",
        "explode(sequence(0, CAST(ceil(target / source_size) AS INT) - 1)) AS epoch",
    ).selectExpr("*", "epoch * source_size + offset + size / 2 AS middle")
    sampled = _with_position(copies.filter("middle < target"), total_rates)
    ordered = sampled.select("row", "epoch", "position", "lot").orderBy(
        "position", "lot", "epoch"
    )
    return MixResult(
        unpack_rows(ordered, "epoch", "position"),
        plan.select("source", "source_size", "target"),
    )


def mix_in_training_order(
    documents: DataFrame,
    schedules: Schedules | Callable[[list[str | None]], Schedules],
    **options,
) -> DataFrame:
    """Run :func:`mix_sources` with word counts as sizes and return only the input columns."""
    metadata_cols = [name for name in documents.columns if name != "text"]
    nested = documents.select(
        "doc_id",
        "text",
        "source",
        struct(*(f"`{name}`" for name in metadata_cols)).alias("others"),
    )
    mixed = mix_sources(nested, schedules, **options).documents
    return mixed.select(
        *(
            col("others")[c].alias(c) if c in metadata_cols else col(c)
            for c in documents.columns
        )
    )


def allocate_budget(
    budget: float, weights: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Allocate the budget by weight, capping shares at their limits and redistributing excess."""
    is_capped = np.zeros(len(weights), bool)
    while True:
        uncapped_weight = weights[~is_capped].sum()
        scale = (
            (budget - limits[is_capped].sum()) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        shares = np.where(is_capped, limits, scale * weights)
        if (shares <= limits).all():
            return shares
        is_capped |= shares > limits


def _collect_source_totals(sizes: DataFrame) -> list[Row]:
    totals = sizes.groupBy("origin").agg(
        F.sum("size").alias("total"), count("*").alias("n_rows")
    )
    sources = totals.orderBy(asc_nulls_last("origin")).limit(MAX_SOURCES + 1).collect()
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources; group them before mixing")
    return sources


def _plan(
    sources: list[Row], schedules: Schedules, budget: float | None, max_epochs: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the per-source mixing plan and the total tokens per step at each schedule point."""
    curves = [
        np.atleast_1d(schedules.get(source.origin, 0)).astype(float)
        for source in sources
    ]
    n_points = max([2, *map(len, curves)])
    if any(len(curve) not in (1, n_points) for curve in curves):
        raise ValueError(
            "schedules must be constants or name the same number of moments"
        )
    weights = np.array([np.broadcast_to(c, n_points) for c in curves]).reshape(
        -1, n_points
    )
    if not (np.isfinite(weights) & (weights >= 0)).all():
        raise ValueError("weights must be finite and not negative")

    totals = np.array([source.total for source in sources], np.int64)
    areas = _cumulative_trapezoid(weights)[:, -1]
    budget = totals.sum() if budget is None else budget
    targets = allocate_budget(budget, areas, totals * float(max_epochs))
    rates = (
        weights
        * np.divide(targets, areas, np.zeros_like(areas), where=areas > 0)[:, None]
    )
    n_buckets = np.array([isqrt(source.n_rows) for source in sources], np.int64)
    columns = [
        [source.origin for source in sources],
        totals,
        targets,
        np.cumsum(n_buckets) - n_buckets,
        n_buckets,
        rates.tolist(),
        _cumulative_trapezoid(rates).tolist(),
    ]
    return pa.table(columns, schema=_PLAN_SCHEMA), rates.sum(axis=0)


def _cumulative_trapezoid(rates: np.ndarray) -> np.ndarray:
    """Return the cumulative integral of ``rates`` using the trapezoidal rule."""
    return np.cumsum(rates, axis=-1) - (rates[..., :1] + rates) / 2


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    return rows.join(broadcast(plan), expr("origin <=> source")).drop("source")


def _with_offsets(rows: DataFrame, sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``offset``, the tokens preceding each row in its source, ordered by shuffle key ``lot``.

    A source with n rows is range-partitioned by shuffle key into sqrt(n) buckets. This keeps both
    the window within a bucket and the window over bucket totals to about sqrt(n) rows.
    """
    bucket = expr(
        f"first_bucket + least(floor(lot / {2**53} * n_buckets), n_buckets - 1)"
    )

    def with_bucket(df: DataFrame) -> DataFrame:
        return _with_plan(df, plan).select(*df.columns, bucket.alias("bucket"))

    def sum_preceding(window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    totals = (
        with_bucket(sizes).groupBy("origin", "bucket").agg(F.sum("size").alias("size"))
    )
    base_offset = sum_preceding(Window.partitionBy("origin").orderBy("bucket")).alias(
        "base"
    )
    joined = with_bucket(rows).join(
        stage(totals.select("bucket", base_offset), "bases"), "bucket", "left"
    )
    offset_in_bucket = sum_preceding(
        Window.partitionBy("bucket").orderBy("lot", "size")
    )
    return joined.select(
        *rows.columns, (col("base") + offset_in_bucket).alias("offset")
    )


def _with_position(copies: DataFrame, total_rates: np.ndarray) -> DataFrame:
    """Add ``position`` by solving where a source's piecewise quadratic demand equals ``middle``."""
    step = "greatest(least(size(filter(demand, d -> d <= middle)), size(demand) - 1), 1) - 1"
    solved = copies.selectExpr(
        "*",
        f"{step} AS step",
        "middle - demand[step] AS rest",
        "rates[step] AS rate",
        "sqrt(greatest(rate * rate + 2 * (rates[step + 1] - rate) * rest, 0)) AS rate_then",
        "coalesce(try_divide(2 * rest, rate + rate_then), 0) AS part",
    )
    rates = lit(total_rates.tolist())
    demand = lit(_cumulative_trapezoid(total_rates).tolist())
    step, fraction = col("step"), col("part")
    mean_rate = rates[step] + (rates[step + 1] - rates[step]) * fraction / 2
    return solved.withColumn("position", demand[step] + mean_rate * fraction)
