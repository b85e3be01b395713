"""Process a message backlog in arrival order, in slices of bounded size."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cubemill.folders import Folder, VersionedState
from cubemill.operators.frames import estimated_bytes
from cubemill.sources.messages import READ_BYTES_PER_CORE

_MESSAGE_ORDER = ("arrived_at", "partition_no", "msg_offset")
_MESSAGE_OVERHEAD_BYTES = 32


class BacklogSlicer:
    """Splits the input of one trigger into slices of about ``slice_bytes``.

    Log files and topic partitions are not necessarily aligned in time, so source rate limits cannot
    guarantee arrival order. Instead, a large input is range-partitioned by arrival and staged once
    under ``path``. Progress is checkpointed after each slice, and a restart reuses the same slices.
    """

    def __init__(self, spark: SparkSession, path: str, slice_bytes: int):
        self._slice_bytes = slice_bytes
        self._folder = Folder(spark, path)
        self._plan = VersionedState(spark, f"{path}/plan")

    def slices(
        self, messages: DataFrame, read_no: int
    ) -> Iterator[tuple[int | None, DataFrame]]:
        """Yield (slice number, DataFrame) per pending slice. The number is None if unsplit."""
        plan = self._plan.get()
        if plan.get("read_no") != read_no:
            plan = {"read_no": read_no, "n_done": 0, **self._lay_out(messages)}
            self._plan.set(plan)
        if plan["layout"] is None:
            yield None, messages
            return
        reader = messages.sparkSession.read.schema(messages.schema)
        for slice_no in range(plan["n_done"], plan["n_slices"]):
            slice_dir = f"{plan['layout']}/slice_no={slice_no}"
            if self._folder.holds(slice_dir):
                yield slice_no, reader.parquet(f"{self._folder.path}/{slice_dir}")
                self._plan.set({**plan, "n_done": slice_no + 1})
        self._folder.remove_if_own(plan["layout"])

    def _lay_out(self, messages: DataFrame) -> dict:
        n_slices = -(-_size_of(messages) // self._slice_bytes)
        if n_slices <= 1:
            return {"layout": None}
        files_per_slice = -(-self._slice_bytes // READ_BYTES_PER_CORE)
        partitioned = messages.repartitionByRange(
            n_slices * files_per_slice, *_MESSAGE_ORDER
        )
        sliced = partitioned.selectExpr(
            "*", f"spark_partition_id() DIV {files_per_slice} AS slice_no"
        )
        staging_dir = self._folder.new_name("slices")
        sliced.write.parquet(
            f"{self._folder.path}/{staging_dir}", partitionBy="slice_no"
        )
        return {"layout": staging_dir, "n_slices": n_slices}


def _size_of(messages: DataFrame) -> int:
    """Estimate the size in bytes. Brokers have no size statistics, so sum their message sizes."""
    size_bytes = estimated_bytes(messages)
    if size_bytes is None:
        size_expr = (
            f"sum(coalesce(octet_length(msg_value), 0) + {_MESSAGE_OVERHEAD_BYTES}L)"
        )
        size_bytes = messages.selectExpr(size_expr).first()[0]
    return size_bytes or 0
