"""Metrics tables of input and output counts per batch. A replay recomputes its batches' counts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cubemill.functions.text import text_literal
from cubemill.functions.times import seconds_between, time_literal
from cubemill.operators.cubes import union_serving_cubes
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.parsing import IS_BAD_LINE, IS_TRIP
from cubemill.operators.pruning import prune_by_timestamp
from cubemill.operators.running import with_preceding_extreme
from cubemill.operators.trips import readable_trips
from cubemill.plans.presets import SERVING_CUBES
from cubemill.plans.spec import CubeSpec
from cubemill.schema import BATCH_SECONDS, BATCH_TYPES, RUN_TYPES
from cubemill.sinks.archive import Archive
from cubemill.sinks.cubes import LatestCube
from cubemill.sinks.parquet import KeyedTable, ParquetTable, open_totals_table
from cubemill.streaming.order import BatchHighWaterMark
from cubemill.streaming.outputs import CubeOutput
from cubemill.streaming.runner import MicroBatch

log = logging.getLogger(__name__)

_CUBE_BATCH_TYPES = {"cube_name": "string", **BATCH_TYPES}
_IS_MESSAGE_START = "coalesce(line_no, 1) = 1"


class BatchCounts:
    """Counts messages, headers, bad lines and trips per batch, including batches without trips."""

    _COUNTED = {
        "n_messages": _IS_MESSAGE_START,
        "n_headers": "kind = 'header'",
        "n_bad_lines": IS_BAD_LINE,
        "n_trips": IS_TRIP,
    }

    def __init__(self, spark: SparkSession, path: str):
        count_types = dict.fromkeys(self._COUNTED, "bigint")
        self.table = open_totals_table(spark, path, BATCH_TYPES, count_types, RUN_TYPES)

    @classmethod
    def count(cls, lines: DataFrame) -> DataFrame:
        """Count parsed lines per ``batch_start``."""
        count_exprs = (
            f"count_if({condition}) AS {name}"
            for name, condition in cls._COUNTED.items()
        )
        return aggregate(lines, ["batch_start"], *count_exprs)

    def write(self, micro_batch: MicroBatch) -> None:
        self.table.append(
            micro_batch.with_run_id(self.count(micro_batch.lines)), micro_batch.write_id
        )

    def report(self) -> DataFrame:
        """Return counts with ``skipped`` (no trips) and ``idle_before`` (preceding empty intervals)."""
        day = "CAST(batch_start AS DATE)"
        batches = with_preceding_extreme(
            self.table.read(), (), "batch_start", day, "max", "batch_start", "previous"
        )
        intervals = f"{seconds_between('previous', 'batch_start')} DIV {BATCH_SECONDS}"
        return batches.selectExpr(
            "batch_start",
            *self._COUNTED,
            "n_trips = 0 AS skipped",
            f"coalesce({intervals} - 1, 0) AS idle_before",
        )


class PartitionCounts:
    """Tracks the processed message count and the highest processed offset per topic partition."""

    _KEY = {"topic": "string", "partition_no": "bigint"}

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            {
                **self._KEY,
                "messages_done": "bigint",
                "last_offset": "bigint",
                **RUN_TYPES,
            },
            tuple(self._KEY),
            version=tuple(RUN_TYPES),
            combine={"messages_done": "sum", "last_offset": "max"},
        )

    def write(self, micro_batch: MicroBatch) -> None:
        messages = micro_batch.lines.filter(_IS_MESSAGE_START)
        processed = messages.selectExpr(
            *self._KEY, "1L AS messages_done", "msg_offset AS last_offset"
        )
        self.table.append(micro_batch.with_run_id(processed), micro_batch.write_id)

    def report(self) -> DataFrame:
        return self.table.read().drop("run_id")


class CellCounts:
    """Counts the cells that each batch writes to each serving cube.

    The stored cubes are not read, which keeps this cheap enough for every trigger. Only the last
    batch's keys are kept as state, in case it continues in the next micro-batch. A micro-batch with
    older batches is checked against the archive, so the counts are exact in any order.
    """

    _CELL = {
        **_CUBE_BATCH_TYPES,
        "pickup_time": "timestamp_ntz",
        "dim_code": "int",
        "ratecodeid": "int",
    }

    def __init__(self, spark: SparkSession, folder: str, archive: Archive):
        count_types = {"n_cells": "bigint"}
        self.table = open_totals_table(
            spark, f"{folder}/counts", _CUBE_BATCH_TYPES, count_types, RUN_TYPES
        )
        self._last_batch = ParquetTable(
            spark, f"{folder}/last_batch", {**self._CELL, **RUN_TYPES}
        )
        self._frontier = BatchHighWaterMark(spark, f"{folder}/frontier")
        self._archive = archive

    def write(self, micro_batch: MicroBatch) -> None:
        if not micro_batch.n_trips:
            return
        high_water_mark = self._frontier.before(micro_batch) or micro_batch.first_batch
        self._frontier.write(micro_batch)
        cells = self._cells_of(micro_batch.trips)
        counted_cells = previous_cells = micro_batch.of_this_run(
            self._last_batch.read(before=micro_batch.write_id)
        )
        if micro_batch.first_batch < high_water_mark:
            batch_range = f"{time_literal(micro_batch.first_batch)} AND {time_literal(micro_batch.last_batch)}"
            archived_trips = self._archive.read(
                without=micro_batch.write_id, run_id=micro_batch.run_id
            )
            counted_cells = self._cells_of(
                archived_trips.filter(f"batch_start BETWEEN {batch_range}")
            ).distinct()
        new_cells = cells.distinct().join(counted_cells, list(self._CELL), "left_anti")
        self.table.append(
            micro_batch.with_run_id(new_cells.selectExpr("*", "1L AS n_cells")),
            micro_batch.write_id,
        )

        is_last_batch = f"batch_start = {time_literal(max(high_water_mark, micro_batch.last_batch))}"
        last_batch_cells = (
            union_all([cells, previous_cells]).filter(is_last_batch).distinct()
        )
        self._last_batch.replace(
            micro_batch.with_run_id(last_batch_cells), micro_batch.write_id
        )
        if log.isEnabledFor(logging.INFO):
            saved_counts = aggregate(
                self.table.written_by(micro_batch.write_id),
                ["cube_name"],
                "sum(n_cells)",
            )
            for cube_name, n_cells in sorted(saved_counts.collect()):
                log.info(
                    "%s: %d cells saved in the %s cube",
                    micro_batch.write_id,
                    n_cells,
                    cube_name,
                )

    def report(self) -> DataFrame:
        return self.table.read().drop("run_id")

    @staticmethod
    def _cells_of(trips: DataFrame) -> DataFrame:
        trips = readable_trips(trips)
        return union_serving_cubes(
            {spec: _select_batch_keys(trips, spec) for spec in SERVING_CUBES}
        )


class CellOverwrites:
    """Counts total, inserted and overwritten cells per batch and cube.

    Each micro-batch is compared with the stored cells for its pickup times, so a batch that spans
    several micro-batches is counted exactly. Micro-batches must be in arrival order.
    """

    def __init__(self, spark: SparkSession, path: str, cubes: Sequence[CubeOutput]):
        if not all(
            isinstance(output.cube, LatestCube) and output.cube.spec.time
            for output in cubes
        ):
            raise ValueError(
                "only cubes over time in which the latest batch wins have overwrites"
            )
        self.cubes = cubes
        count_types = {"n_cells": "bigint", "n_inserted": "bigint"}
        self.table = open_totals_table(
            spark, path, _CUBE_BATCH_TYPES, count_types, RUN_TYPES
        )
        self._frontier = BatchHighWaterMark(spark, f"{path}/_frontier")

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips and not self.table.holds(micro_batch.write_id):
            self._frontier.advance_in_order(micro_batch)
            counts = union_all(
                self._count(output, micro_batch) for output in self.cubes
            )
            self.table.append(micro_batch.with_run_id(counts), micro_batch.write_id)

    def report(self) -> DataFrame:
        counts = self.table.read().drop("run_id")
        return counts.selectExpr("*", "n_cells - n_inserted AS n_replaced")

    @staticmethod
    def _count(output: CubeOutput, micro_batch: MicroBatch) -> DataFrame:
        key = list(output.cube.key)
        cells = _select_batch_keys(
            output.admit(micro_batch.trips), output.cube.spec
        ).distinct()
        stored_cells = output.cube.read_some(
            lambda df: prune_by_timestamp(df, cells, key[0]), micro_batch.write_id
        )
        versions = stored_cells.selectExpr(
            *key, "batch_start AS stored_batch", "run_id"
        )
        already_counted = (
            f"batch_start <=> stored_batch AND run_id <=> {micro_batch.run_id}"
        )
        first_batch = f"min(batch_start) OVER (PARTITION BY {', '.join(key)})"
        new_cells = cells.join(versions, key, "left").filter(f"NOT ({already_counted})")
        return new_cells.selectExpr(
            f"{text_literal(output.cube.spec.name)} AS cube_name",
            "batch_start",
            "1L AS n_cells",
            f"BIGINT(stored_batch IS NULL AND batch_start = {first_batch}) AS n_inserted",
        )


def _select_batch_keys(trips: DataFrame, spec: CubeSpec) -> DataFrame:
    """Select ``batch_start`` and the cube key for each trip."""
    return trips.selectExpr("batch_start", *spec.key_of_one_fact)
