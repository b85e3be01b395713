"""Outputs that validate or deduplicate lines before passing them downstream."""

from pyspark.sql import Row, SparkSession

from cubemill.functions.times import time_literal
from cubemill.operators.archive import filter_new_trips
from cubemill.operators.parsing import IS_BAD_LINE, IS_TRIP
from cubemill.schema import ARRIVAL_ORDER, ORIGIN_TYPES, RUN_TYPES, TRIP_TYPES
from cubemill.sinks.archive import Archive
from cubemill.sinks.parquet import ParquetTable
from cubemill.streaming.order import BatchHighWaterMark
from cubemill.streaming.runner import (
    SequentialOutput,
    Output,
    MicroBatch,
    write_micro_batch,
)

_LINE_TYPES = {
    **ORIGIN_TYPES,
    **dict.fromkeys(("sender", "line_text", "kind", "bad_column"), "string"),
    **TRIP_TYPES,
}
_RELEASED_SUFFIX = "_released"


class BadLineError(ValueError):
    """A malformed line stopped a strict stream. ``line`` holds its position and its ``kind``."""

    def __init__(self, line: Row):
        self.line = line
        column = f" in {line.bad_column}" if line.bad_column else ""
        super().__init__(
            f"batch {line.batch_start} failed: {line.kind}{column} at topic {line.topic}, "
            f"partition {line.partition_no}, offset {line.msg_offset}, line {line.line_no}"
        )


class BatchValidator:
    """If ``strict``, forwards only complete, valid batches and fails on the first bad line.

    The last batch of a micro-batch may continue in the next one, so its lines are buffered in a
    table until a later batch begins or :meth:`finish` is called. After a failure, ``error`` holds
    the cause. A strict restart fails on the same line; a non-strict restart resumes exactly where
    the strict one stopped. A strict stream also fails if a micro-batch contains a batch older than
    one already forwarded.
    """

    def __init__(self, spark: SparkSession, path: str, output: Output, strict: bool):
        self._released = BatchHighWaterMark(spark, f"{path}/_released")
        self.output = SequentialOutput(output, self._released) if strict else output
        self.strict = strict
        self.error: BadLineError | None = None
        self._waiting = ParquetTable(spark, path, {**_LINE_TYPES, **RUN_TYPES})

    def write(self, micro_batch: MicroBatch) -> None:
        if self.strict or self._waiting.holds(micro_batch.write_id):
            self._write_by_batch(micro_batch)
        else:
            self.finish(micro_batch.run_id)
            self.output.write(micro_batch)

    def finish(self, run_id: int) -> None:
        """Flush the buffered batch, if there is one."""
        last_write_id = self._waiting.last_write_id()
        if last_write_id and not last_write_id.endswith(_RELEASED_SUFFIX):
            lines = self._waiting.read().filter(f"run_id = {run_id}")
            write_micro_batch(
                lines.drop("run_id"),
                run_id,
                last_write_id + _RELEASED_SUFFIX,
                self.output,
            )
            self._waiting.replace(lines.limit(0), last_write_id + _RELEASED_SUFFIX)

    def _write_by_batch(self, micro_batch: MicroBatch) -> None:
        run_id = micro_batch.run_id
        write_id = micro_batch.write_id
        if self.strict:
            self._released.check(micro_batch)
        buffered_lines = micro_batch.of_this_run(self._waiting.read(before=write_id))
        first_bad_line = None
        if micro_batch.n_bad_lines:
            first_bad_line = (
                micro_batch.lines.filter(IS_BAD_LINE).orderBy(*ARRIVAL_ORDER).first()
            )
        cutoff = time_literal(
            first_bad_line.batch_start if first_bad_line else micro_batch.last_batch
        )

        lines = buffered_lines.unionByName(
            micro_batch.lines.filter(f"batch_start <= {cutoff}")
        )
        self._waiting.replace(
            micro_batch.with_run_id(lines.filter(f"batch_start >= {cutoff}")), write_id
        )
        write_micro_batch(
            lines.filter(f"batch_start < {cutoff}"), run_id, write_id, self.output
        )
        if not self.strict:
            self.finish(run_id)
            remaining_lines = micro_batch.lines.filter(f"batch_start > {cutoff}")
            write_micro_batch(remaining_lines, run_id, f"{write_id}_rest", self.output)
        elif first_bad_line:
            self.error = BadLineError(first_bad_line)
            raise self.error


class TripDeduplicator:
    """Deduplicates trips with no time limit, keeping the first occurrence.

    The archive that ``output`` appends to serves as the deduplication state, so duplicates are
    still detected after a restart or checkpoint loss. Lookups are limited to the micro-batch's
    pickup times. Out-of-order micro-batches yield the same trips, but the retained copy may not
    come from the earliest message.
    """

    def __init__(self, archive: Archive, output: Output):
        self.archive = archive
        self.output = output

    def write(self, micro_batch: MicroBatch) -> None:
        lines = micro_batch.lines.filter(f"({IS_TRIP}) IS NOT TRUE")
        if micro_batch.n_trips:
            archived_trips = self.archive.read(without=micro_batch.write_id)
            lines = lines.unionByName(
                filter_new_trips(
                    micro_batch.lines.filter(IS_TRIP), archived_trips, ARRIVAL_ORDER
                )
            )
        write_micro_batch(lines, micro_batch.run_id, micro_batch.write_id, self.output)
