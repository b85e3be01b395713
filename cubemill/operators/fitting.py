"""Iterative proportional fitting and median polish on cube cells.

Trips are aggregated once. Each iteration then runs window functions over slices of the cube, whose
size is bounded by the calendar and the number of zones and does not grow with the number of trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cubemill.operators.frames import aggregate
from cubemill.workspace import iterate, materialize

_SWEEPS_PER_PLAN = 5


def fit_to_margins(
    trips: DataFrame, dim1: str, dim2: str, dim3: str, iterations: int
) -> DataFrame:
    """Estimate three-way counts from two-way margins by iterative proportional fitting.

    Cells are the combinations whose three margins are all non-zero. Each iteration scales the
    cells to the margins (dim1, dim3), (dim1, dim2) and (dim2, dim3), in that order. Returns the
    dimensions, ``est_trips`` and the observed count ``n_trips``.
    """
    dimensions = [dim1, dim2, dim3]
    counts = materialize(aggregate(trips, dimensions, "count(*) AS n_trips"), "counts")
    margins = {
        "margin_a": [dim1, dim3],
        "margin_b": [dim1, dim2],
        "margin_c": [dim2, dim3],
    }
    a, b, c = (
        aggregate(counts, keys, f"sum(n_trips) AS {name}")
        for name, keys in margins.items()
    )
    cells = b.join(c, dim2).join(a, [dim1, dim3]).join(counts, dimensions, "left")

    scale_to_a, scale_to_b, scale_to_c = (
        expr(
            f"est_trips * {name} / sum(est_trips) OVER (PARTITION BY {', '.join(keys)})"
        )
        for name, keys in margins.items()
    )

    def rescale(cells: DataFrame) -> DataFrame:
        # The last two margins both include dim2, so their windows share one shuffle.
        cells = cells.withColumn("est_trips", scale_to_a).repartition(dim2)
        return cells.withColumn("est_trips", scale_to_b).withColumn(
            "est_trips", scale_to_c
        )

    cells = iterate(
        cells.withColumn("est_trips", lit(1.0)), rescale, iterations, _SWEEPS_PER_PLAN
    )
    return cells.selectExpr(*dimensions, "est_trips", "coalesce(n_trips, 0) AS n_trips")


def median_polish(
    trips: DataFrame,
    row_dim: str,
    col_dim: str,
    iterations: int,
    threshold: float = 1.0,
) -> DataFrame:
    """Compute each cell's log-count residual after removing row and column effects.

    Each iteration subtracts the row median and then the column median. Returns the two
    dimensions, ``n_trips``, ``residual``, ``expected_trips`` and ``is_exception``.
    """
    cells = aggregate(
        trips, [row_dim, col_dim], "count(*) AS n_trips", "ln(count(*)) AS residual"
    )
    row_residual, col_residual = (
        expr(f"residual - median(residual) OVER (PARTITION BY {dimension})")
        for dimension in (row_dim, col_dim)
    )

    def subtract_medians(cells: DataFrame) -> DataFrame:
        return cells.withColumn("residual", row_residual).withColumn(
            "residual", col_residual
        )

    return iterate(cells, subtract_medians, iterations, _SWEEPS_PER_PLAN).selectExpr(
        "*",
        "n_trips / exp(residual) AS expected_trips",
        f"abs(residual) > {threshold} AS is_exception",
    )
