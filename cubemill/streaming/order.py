"""Detects micro-batches that are out of order by arrival time."""

from datetime import datetime

from pyspark.sql import SparkSession

from cubemill.folders import VersionedState
from cubemill.sinks.write_ids import place_in_run
from cubemill.streaming.runner import MicroBatch


class OutOfOrderError(RuntimeError):
    """A micro-batch is out of order, and processing it would make an output incorrect."""


class BatchHighWaterMark:
    """Tracks the latest batch seen in a run. The state survives restarts and retries."""

    def __init__(self, spark: SparkSession, path: str):
        self._note = VersionedState(spark, path)

    def before(self, micro_batch: MicroBatch) -> datetime | None:
        """Return the mark before this micro-batch, or None if unset or a later one was recorded."""
        state = self._note.get()
        if state.get("run_id") != micro_batch.run_id or self._is_past(
            state, micro_batch
        ):
            return None
        previous_mark = state[
            "before" if state["write_id"] == micro_batch.write_id else "after"
        ]
        return previous_mark and datetime.fromisoformat(previous_mark)

    def write(self, micro_batch: MicroBatch) -> None:
        """Advance the high-water mark to include a micro-batch."""
        if micro_batch.last_batch is None or self._is_past(
            self._note.get(), micro_batch
        ):
            return
        previous_mark = self.before(micro_batch)
        self._note.set(
            {
                "run_id": micro_batch.run_id,
                "write_id": micro_batch.write_id,
                "before": previous_mark and previous_mark.isoformat(),
                "after": max(
                    previous_mark or micro_batch.last_batch, micro_batch.last_batch
                ).isoformat(),
            }
        )

    def check(self, micro_batch: MicroBatch) -> None:
        """Raise if the micro-batch contains a batch older than the high-water mark."""
        previous_mark = self.before(micro_batch)
        if (
            previous_mark
            and micro_batch.first_batch
            and micro_batch.first_batch < previous_mark
        ):
            raise OutOfOrderError(
                f"{micro_batch.write_id} goes back to batch {micro_batch.first_batch} after {previous_mark}; "
                "read the source without a limit on files or messages, so that it is sliced by time"
            )

    def advance_in_order(self, micro_batch: MicroBatch) -> None:
        self.check(micro_batch)
        self.write(micro_batch)

    @staticmethod
    def _is_past(state: dict, micro_batch: MicroBatch) -> bool:
        is_same_run = state.get("run_id") == micro_batch.run_id
        return is_same_run and place_in_run(state["write_id"]) > place_in_run(
            micro_batch.write_id
        )
