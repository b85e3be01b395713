"""Ordered computations over groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cubemill.functions.numbers import ceil_div, signed_log
from cubemill.operators.frames import aggregate

# Buckets for the values of a histogram: 65,536 whole numbers, or fractions within about 1.5%.
INTEGER_BUCKET = "floor(value / 65536)"
FLOAT_BUCKET = f"floor({signed_log('value')} * 64)"


def running_sum(
    rows: DataFrame, keys: Sequence[str], order: str, bucket: str, value: str
) -> DataFrame:
    """Add ``running_sum``, the sum of ``value`` up to each row of a group, and ``group_sum``.

    A window over the whole group would sort it in one task. Instead each ``bucket`` is sorted on
    its own, and only one total per bucket meets the rest of the group. The bucket must be a
    non-null expression that never decreases in the given ``order``.
    """
    placed = _with_bucketed_aggregates(
        rows, keys, order, bucket, "sum", value, "CURRENT ROW"
    )
    return placed.selectExpr(
        "* EXCEPT (_within, _before, _whole)",
        "_within + coalesce(_before, 0) AS running_sum",
        "_whole AS group_sum",
    )


def with_preceding_extreme(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    agg: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add ``name``: the ``min`` or ``max`` of ``value`` over the earlier rows of a row's group.

    It is null where no earlier row has a value. Buckets work as in :func:`running_sum`.
    """
    best = {"min": "least", "max": "greatest"}[agg]
    placed = _with_bucketed_aggregates(
        rows, keys, order, bucket, agg, value, "1 PRECEDING"
    )
    return placed.selectExpr(
        "* EXCEPT (_within, _before, _whole)", f"{best}(_within, _before) AS {name}"
    )


def compute_exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    percents: Mapping[str, int],
    *others: str,
    bucket: str = INTEGER_BUCKET,
) -> DataFrame:
    """Exact percentiles per group from a histogram of finite ``value`` and its count ``n``.

    Percentile p of N values is the one at position ceil(p * N / 100) in ascending order.
    ``others`` are further aggregates over the histogram. The ``bucket`` only decides how a large
    group is shared out among tasks.
    """
    ranked = running_sum(histogram, keys, "value", bucket, "n")
    picks = (
        f"min(IF(running_sum >= {ceil_div(f'{percent} * group_sum', 100)}, value, NULL)) AS {name}"
        for name, percent in percents.items()
    )
    return aggregate(ranked, keys, *others, *picks)


def _with_bucketed_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    bucket: str,
    agg: str,
    value: str,
    upto: str,
) -> DataFrame:
    """Aggregate ``value`` within a row's bucket, over earlier buckets and over its whole group."""
    cell = [*keys, "_bucket"]
    bucketed = rows.selectExpr("*", f"{bucket} AS _bucket")
    within = bucketed.selectExpr(
        "*",
        f"{agg}({value}) OVER (PARTITION BY {', '.join(cell)} ORDER BY {order} "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND {upto}) AS _within",
    )
    group = f"PARTITION BY {', '.join(keys)}" if keys else ""
    carried = aggregate(bucketed, cell, f"{agg}({value}) AS _total").selectExpr(
        *(f"{name} AS _of_{name}" for name in cell),
        f"{agg}(_total) OVER ({group} ORDER BY _bucket "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS _before",
        f"{agg}(_total) OVER ({group}) AS _whole",
    )
    same_cell = expr(" AND ".join(f"{name} <=> _of_{name}" for name in cell))
    # Every row has a partner, but an outer join keeps the large side from ever being broadcast.
    placed = within.join(carried, same_cell, "left")
    return placed.drop("_bucket", *(f"_of_{name}" for name in cell))
