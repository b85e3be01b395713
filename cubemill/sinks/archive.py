"""An append-only table stored as a plain Parquet dataset.

Each write is staged in a hidden folder, then renamed to ``series=.../write_id=...``. Committed
files are never compacted, moved or deleted, so any Parquet reader sees each row exactly once, the
folder can be used as a streaming file source, and a duplicate write is detected with one lookup.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cubemill.folders import Folder
from cubemill.operators.frames import empty_dataframe
from cubemill.schema import to_ddl
from cubemill.sinks.declared import DeclaredTable
from cubemill.sinks.write_ids import validate_or_generate_id, place_in_run, parse_run_id

# Cap micro-batches per series so directory listings stay manageable if a stream runs for years.
_READS_PER_SERIES = 1_000


class Archive(DeclaredTable):
    """An append-only table. Each file is sorted by the ``sort_by`` columns."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        types: Mapping[str, str],
        *,
        sort_by: Sequence[str] = (),
        optional: Collection[str] = (),
    ):
        super().__init__(spark, path, types, optional=optional, meaning="plain dataset")
        self._sort_by = tuple(sort_by)

    def append(self, df: DataFrame, write_id: str | None = None) -> str:
        """Append rows unless ``write_id`` is already committed, and return the write id."""
        write_id = validate_or_generate_id(write_id)
        if not self.holds(write_id):
            df = self._own_columns(df)
            if self._sort_by:
                df = df.sortWithinPartitions(*self._sort_by)
            staging_dir = self._folder.new_name("_draft")
            try:
                df.write.parquet(f"{self.path}/{staging_dir}")
                self._folder.rename(staging_dir, _partition_path(write_id))
            finally:
                self._folder.remove_if_own(staging_dir)
        return write_id

    def holds(self, write_id: str) -> bool:
        return self._folder.holds(_partition_path(write_id))

    def read(self, without: str | None = None, run_id: int | None = None) -> DataFrame:
        """Read the archive, optionally filtered to one run.

        A retried micro-batch can exclude its own write id with ``without`` to see the same rows
        as its first attempt.
        """
        if not self._series():
            return empty_dataframe(self.spark, self.types)
        schema = to_ddl({**self.types, "series": "string", "write_id": "string"})
        df = self.spark.read.schema(schema).parquet(self.path)
        if without is not None:
            df = df.filter(col("write_id") != without)
        if run_id is not None:
            df = df.filter(col("series").startswith(f"run{run_id}_"))
        return df.selectExpr(*self.types)

    def written_by(self, *write_ids: str) -> DataFrame:
        """Read the rows added by the given writes, which must already be committed."""
        paths = (f"{self.path}/{_partition_path(write_id)}" for write_id in write_ids)
        return self.spark.read.schema(to_ddl(self.types)).parquet(*paths)

    def write_ids(self) -> list[str]:
        """Return all write ids. This lists the whole archive, so avoid calling it every trigger."""
        folders = (
            Folder(self.spark, f"{self.path}/{series}") for series in self._series()
        )
        return [
            name.removeprefix("write_id=")
            for folder in folders
            for name in folder.names()
        ]

    def _series(self) -> list[str]:
        return [name for name in self._folder.names() if name.startswith("series=")]


def _partition_path(write_id: str) -> str:
    run_id, (micro_batch_id, *_) = parse_run_id(write_id), place_in_run(write_id)
    series = (
        "named"
        if run_id is None
        else f"run{run_id}_{micro_batch_id // _READS_PER_SERIES}"
    )
    return f"series={series}/write_id={write_id}"
