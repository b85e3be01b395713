"""Maintenance jobs for stored cubes: cell repair, compaction and downsampling."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cubemill.functions.times import time_literal
from cubemill.operators.cubes import (
    merge_expressions,
    aggregate_partials,
    single_fact_cells,
)
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.rollups import downsample_by_age
from cubemill.plans.spec import CubeSpec
from cubemill.schema import BATCH_TYPES, TRIP_TYPES
from cubemill.sinks.cubes import LatestCube
from cubemill.sinks.parquet import KeyedTable
from cubemill.workspace import materialize


def repair_cells(cube: LatestCube, facts: DataFrame) -> DataFrame:
    """Recompute the cells whose facts span multiple batches.

    Only those cells are written. Each keeps its ``batch_start``, so a later batch still overwrites
    it.

    Args:
        cube: A cube that keeps only the latest batch's values for each cell.
        facts: All facts that were applied to it, each with its ``batch_start``.

    Returns:
        The repaired cells: their key, ``n_batches`` and recomputed partial aggregates, with the
        previous partial aggregates in the ``stored`` struct.
    """
    spec = cube.spec
    recomputed_cells = aggregate(
        aggregate_partials(facts, spec, per=["batch_start"]),
        spec.key,
        "count(*) AS n_batches",
        *merge_expressions(spec),
    )
    partial_cols = ", ".join(partial.name for partial in spec.partials)
    stored_cells = cube.read().selectExpr(
        *spec.key,
        "batch_start",
        "run_id + 1 AS run_id",
        f"struct({partial_cols}) AS stored",
    )
    multi_batch_cells = recomputed_cells.filter("n_batches > 1").join(
        stored_cells, list(spec.key)
    )
    repaired_cells = materialize(multi_batch_cells, "repairs")
    cube.append(repaired_cells)
    return repaired_cells.drop("batch_start", "run_id")


class PiecewiseCube:
    """A cube stored as partial aggregates per batch and cell, with compaction of old batches.

    Compacted rows are stored in the ``folded`` table, partitioned by pickup day, and each records
    the compaction cutoff. Rows in ``recent`` from batches before that cutoff are ignored.
    Compaction therefore commits in one atomic write and never rewrites compacted data, and the
    subsequent cleanup of old rows can safely fail or be retried.
    """

    _FOLD_TYPES = {
        "n_batches": "bigint",
        "folded_before": "timestamp_ntz",
        "pickup_day": "date",
    }

    def __init__(self, spark: SparkSession, folder: str, spec: CubeSpec):
        self.spec = spec
        column_types = spec.stored_types(TRIP_TYPES)
        self.recent = KeyedTable(
            spark,
            f"{folder}/recent",
            {**BATCH_TYPES, **column_types},
            ("batch_start", *spec.key),
            combine=spec.merges,
        )
        self.folded = KeyedTable(
            spark,
            f"{folder}/folded",
            {**column_types, **self._FOLD_TYPES},
            ("pickup_day", *spec.key),
            combine={**spec.merges, "n_batches": "sum", "folded_before": "max"},
            in_ranges=True,
            partition_by=["pickup_day"],
        )
        self._horizon: datetime | None = None
        if self.folded.last_write_id():
            self._horizon = (
                self.folded.read().selectExpr("max(folded_before)").first()[0]
            )

    def add(self, facts: DataFrame, write_id: str, run_id: int = 0) -> None:
        """Store partial aggregates for ``facts``, which must have a ``batch_start`` column."""
        if self.recent.holds(write_id):
            return
        late_facts = facts.filter(f"NOT {self._is_unfolded}")
        if self._horizon and not late_facts.isEmpty():
            partials = aggregate_partials(late_facts, self.spec, per=["batch_start"])
            self._append_folded(partials, self._horizon, write_id)
        on_time_facts = facts.filter(self._is_unfolded)
        self.recent.append(
            single_fact_cells(on_time_facts, self.spec, "batch_start"), write_id
        )

    def fold(self, cutoff: datetime) -> None:
        """Compact all batches that start before ``cutoff`` into one row per cell."""
        if self._horizon is None or self._horizon < cutoff:
            uncompacted = self.recent.read().filter(self._is_unfolded)
            self._append_folded(
                uncompacted.filter(f"batch_start < {time_literal(cutoff)}"), cutoff
            )
            self._horizon = cutoff
        self.recent.replace(self.recent.read().filter(self._is_unfolded))

    def read(self) -> DataFrame:
        """Return all partials with ``n_batches``. Compacted rows have a null ``batch_start``."""
        recent = (
            self.recent.read()
            .filter(self._is_unfolded)
            .selectExpr("*", "1L AS n_batches")
        )
        return union_all(
            [recent, self.folded.read().drop("folded_before", "pickup_day")]
        )

    @property
    def _is_unfolded(self) -> str:
        return (
            f"(batch_start >= {time_literal(self._horizon)})"
            if self._horizon
            else "true"
        )

    def _append_folded(
        self, partials: DataFrame, cutoff: datetime, write_id: str | None = None
    ) -> None:
        rows = partials.selectExpr(
            "*",
            "1L AS n_batches",
            f"{time_literal(cutoff)} AS folded_before",
            f"CAST({self.spec.time.name} AS DATE) AS pickup_day",
        )
        self.folded.append(rows, write_id)


class AgeTieredCube:
    """A cube keyed by ``period_start`` and ``time_grain`` whose cells are downsampled as they age.

    Downsampled cells need little storage, so the most recent cells dominate the table size.
    """

    def __init__(self, spark: SparkSession, path: str, spec: CubeSpec):
        self.spec = replace(spec, time=replace(spec.time, name="period_start"))
        self.table = KeyedTable(
            spark,
            path,
            {"time_grain": "string", **self.spec.stored_types(TRIP_TYPES)},
            (*self.spec.key, "time_grain"),
            combine=self.spec.merges,
        )

    def add(self, facts: DataFrame, write_id: str, run_id: int = 0) -> None:
        """Add facts at the finest grain. Late facts are downsampled by the next ``age`` call."""
        grain_expr = f"'{self.spec.time.grain}' AS time_grain"
        self.table.append(single_fact_cells(facts, self.spec, grain_expr), write_id)

    def age(self, daily_cutoff: date, hourly_cutoff: date) -> None:
        """Roll up cells to days before ``daily_cutoff`` and to hours before ``hourly_cutoff``."""
        self.table.replace(
            downsample_by_age(self.table.read(), daily_cutoff, hourly_cutoff)
        )
