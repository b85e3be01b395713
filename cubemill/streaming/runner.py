"""Streams a source to a list of outputs, one micro-batch at a time.

A *micro-batch* is the data Spark fetches on one trigger, or a slice of it for a large backlog. A
*batch* is a five-second arrival-time window, determined by the data. A micro-batch may contain many
batches or part of one, and no output depends on where the micro-batch boundaries fall.
"""

import logging
import re
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cubemill.folders import Folder
from cubemill.operators.frames import repartition_small_input
from cubemill.operators.parsing import IS_BAD_LINE, IS_TRIP, filter_valid_trips
from cubemill.sinks.write_ids import make_write_id
from cubemill.streaming.backlog import BacklogSlicer
from cubemill.workspace import map_concurrently, cached

log = logging.getLogger(__name__)


class Source(Protocol):
    """A streaming source that can parse its micro-batches into lines."""

    def stream(self, spark: SparkSession) -> DataFrame: ...

    def parse(self, df: DataFrame) -> DataFrame: ...

    def slice_limit(self, spark: SparkSession) -> int | None:
        """Return the maximum message bytes per micro-batch, or None if rows are not messages."""


@dataclass(frozen=True)
class MicroBatch:
    """The parsed lines of one micro-batch.

    Attributes:
        lines: The lines, cached while the outputs are written.
        run_id: The run, and therefore the checkpoint, that the micro-batch belongs to.
        write_id: Idempotency key, unique across runs and stable across retries.
        n_trips: Number of valid trips.
        n_bad_lines: Number of rejected lines.
        first_batch: The earliest ``batch_start``; None for lines from files.
        last_batch: The latest ``batch_start``.
    """

    lines: DataFrame
    run_id: int
    write_id: str
    n_trips: int
    n_bad_lines: int
    first_batch: datetime | None
    last_batch: datetime | None

    @property
    def trips(self) -> DataFrame:
        return filter_valid_trips(self.lines)

    def with_run_id(self, df: DataFrame) -> DataFrame:
        """Add this micro-batch's ``run_id`` as a column."""
        return df.selectExpr("*", f"{self.run_id}L AS run_id")

    def of_this_run(self, df: DataFrame) -> DataFrame:
        """Filter to rows from this micro-batch's run and drop the ``run_id`` column."""
        return df.filter(f"run_id = {self.run_id}").drop("run_id")


class Output(Protocol):
    """A destination for a stream's micro-batches. Writes must be idempotent."""

    def write(self, micro_batch: MicroBatch) -> None: ...


class SequentialOutput:
    """Writes to several outputs in order."""

    def __init__(self, *outputs: Output):
        self.outputs = outputs

    def write(self, micro_batch: MicroBatch) -> None:
        for output in self.outputs:
            output.write(micro_batch)


class ConcurrentOutput:
    """Writes to independent outputs concurrently."""

    def __init__(self, *outputs: Output):
        self.outputs = outputs

    def write(self, micro_batch: MicroBatch) -> None:
        map_concurrently(
            micro_batch.lines.sparkSession,
            lambda output: output.write(micro_batch),
            self.outputs,
        )


class CheckpointStore:
    """Manages a stream's Spark checkpoints, one per run. Only the latest is active."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def current_run(self) -> int | None:
        matches = (re.fullmatch(r"run-(\d+)", name) for name in self._folder.names())
        return max((int(match[1]) for match in matches if match), default=None)

    def open_run(self, replay: bool = False) -> int:
        """Return the run ID to resume, creating a new run if none exists or ``replay`` is set."""
        run_id = self.current_run()
        if run_id is None or replay:
            run_id = max(new_run_id(), (run_id or 0) + 1)
            Folder(self._spark, self.checkpoint(run_id)).create()
        return run_id

    def checkpoint(self, run_id: int) -> str:
        return f"{self._folder.path}/run-{run_id}"


def new_run_id() -> int:
    """Return epoch milliseconds, so run IDs stay unique and ordered even if checkpoints are lost."""
    return time.time_ns() // 1_000_000


def start(
    spark: SparkSession,
    source: Source,
    outputs: Sequence[Output],
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
    replay: bool = False,
) -> StreamingQuery:
    """Start streaming from the latest checkpoint, or from the earliest message if there is none.

    Args:
        spark: The Spark session.
        source: The source to read from.
        outputs: The outputs to write each micro-batch to, in order.
        checkpoint_dir: The root directory of the per-run checkpoints.
        trigger_seconds: The trigger interval. None processes the available data and stops.
        replay: Ignore existing checkpoints and restart from the earliest message.
    """
    checkpoints = CheckpointStore(spark, checkpoint_dir)
    run_id = checkpoints.open_run(replay)
    max_bytes = source.slice_limit(spark)
    slicer = max_bytes and BacklogSlicer(
        spark, f"{checkpoints.checkpoint(run_id)}/backlog", max_bytes
    )

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        # This only affects the stream's session. The cache is too short-lived to be worth compressing.
        df.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", False)
        for slice_no, slice_df in (
            slicer.slices(df, micro_batch_id) if slicer else [(None, df)]
        ):
            write_id = make_write_id(run_id, micro_batch_id, slice_no)
            write_micro_batch(
                source.parse(repartition_small_input(slice_df)),
                run_id,
                write_id,
                SequentialOutput(*outputs),
            )

    writer = source.stream(spark).writeStream.foreachBatch(process_micro_batch)
    return start_query(writer, checkpoints.checkpoint(run_id), trigger_seconds)


def catch_up(
    spark: SparkSession,
    source: Source,
    outputs: Sequence[Output],
    checkpoint_dir: str,
    replay: bool = False,
) -> None:
    """Process all data currently available in the source, then stop."""
    start(spark, source, outputs, checkpoint_dir, replay=replay).awaitTermination()


def start_upserts(
    changes: DataFrame,
    upsert: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_seconds: float | None = None,
) -> StreamingQuery:
    """Pass the changed rows of a streaming aggregate to ``upsert(df, write_id)``.

    Adds ``run_id`` and ``read_no`` columns, which order the successive versions of a key.
    """
    checkpoints = CheckpointStore(changes.sparkSession, checkpoint_dir)
    run_id = checkpoints.open_run()

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        with cached(df) as df:
            # Counting also commits every state partition, even if the write is then skipped.
            if df.count():
                versioned = df.selectExpr(
                    "*", f"{run_id}L AS run_id", f"{micro_batch_id}L AS read_no"
                )
                upsert(versioned, make_write_id(run_id, micro_batch_id))

    writer = changes.writeStream.outputMode("update").foreachBatch(process_micro_batch)
    return start_query(writer, checkpoints.checkpoint(run_id), trigger_seconds)


def start_query(
    writer: DataStreamWriter, checkpoint: str, trigger_seconds: float | None
) -> StreamingQuery:
    """Start a query with a processing-time trigger, or ``availableNow`` if no interval is given."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger_seconds is None:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{int(trigger_seconds * 1000)} milliseconds"
    ).start()


def write_micro_batch(
    lines: DataFrame, run_id: int, write_id: str, output: Output
) -> None:
    """Write parsed lines to an output as one micro-batch, caching them to avoid reparsing."""
    text_if_bad = f"IF({IS_BAD_LINE}, line_text, NULL) AS line_text"
    with cached(lines.selectExpr("* EXCEPT (line_text)", text_if_bad)) as lines:
        n_rows, *stats = lines.selectExpr(
            "count(*)",
            f"count_if({IS_TRIP})",
            f"count_if({IS_BAD_LINE})",
            "min(batch_start)",
            "max(batch_start)",
        ).first()
        micro_batch = MicroBatch(lines, run_id, write_id, *stats)
        log.info(
            "%s: %d trips, %d bad lines",
            write_id,
            micro_batch.n_trips,
            micro_batch.n_bad_lines,
        )
        if n_rows:
            output.write(micro_batch)
