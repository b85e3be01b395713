"""Load CSV exports into the archive and the cubes, processing each file exactly once."""

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from cubemill.functions.times import parse_timestamp
from cubemill.operators.parsing import IS_TRIP
from cubemill.plans.presets import SERVING_CUBES
from cubemill.plans.spec import CubeSpec
from cubemill.schema import BATCH_SECONDS, PICKUP
from cubemill.sinks.cubes import RunningCube, get_stored_cube_class
from cubemill.sinks.parquet import KeyedTable
from cubemill.sinks.trips import open_archive_table, open_quarantine_table
from cubemill.sources.files import CsvFolder
from cubemill.streaming import runner
from cubemill.streaming.deployment import Locations
from cubemill.streaming.outputs import ArchiveOutput, CubeOutput, QuarantineOutput
from cubemill.streaming.runner import ConcurrentOutput, MicroBatch


class FileLedger:
    """An audit table of each file's line counts by kind and range of parseable pickup times."""

    _COUNTED = {
        "n_lines": "true",
        "n_headers": "kind = 'header'",
        "n_field_count": "kind = 'field_count'",
        "n_bad_number": "kind = 'bad_number'",
        "n_trips": IS_TRIP,
    }
    _SPAN = {"first_pickup": "min", "last_pickup": "max"}

    def __init__(self, spark: SparkSession, path: str):
        types = {
            "file_name": "string",
            **dict.fromkeys(self._COUNTED, "bigint"),
            **dict.fromkeys(self._SPAN, "timestamp_ntz"),
        }
        aggregations = {**dict.fromkeys(self._COUNTED, "sum"), **self._SPAN}
        self.table = KeyedTable(spark, path, types, ["file_name"], combine=aggregations)

    def write(self, micro_batch: MicroBatch) -> None:
        entries = micro_batch.lines.selectExpr(
            "file_name",
            *(
                f"BIGINT({condition}) AS {name}"
                for name, condition in self._COUNTED.items()
            ),
            f"IF({IS_TRIP}, {parse_timestamp(PICKUP)}, NULL) AS first_pickup",
            "first_pickup AS last_pickup",
        )
        self.table.append(entries, micro_batch.write_id)


class FileLoader:
    """Archives trips from CSV files, adds them to the cubes and records each file in a ledger.

    Spark's file source tracks which files have been processed, so a load can be rerun, resumed
    after a crash or continued as new files arrive without counting any file twice.

    Missing cubes are created as running totals. In cubes that keep only the latest batch, loaded
    trips are treated as historical: they accumulate, and any streamed batch takes precedence.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        cubes: Sequence[CubeSpec] = SERVING_CUBES,
    ):
        self.spark = spark
        self.archive = open_archive_table(spark, locations.archive)
        self.quarantine = open_quarantine_table(spark, locations.quarantine)
        cube_classes = {
            spec: get_stored_cube_class(spark, locations.cubes, spec) or RunningCube
            for spec in cubes
        }
        self.cubes = {
            spec: cls(spark, locations.cubes, spec)
            for spec, cls in cube_classes.items()
        }
        self.ledger = FileLedger(spark, f"{locations.metrics}/files")
        self._progress = f"{locations.progress}/files"

    def watch(
        self, source: CsvFolder, trigger_seconds: float | None = BATCH_SECONDS
    ) -> StreamingQuery:
        """Continuously load files as they arrive in the source directory."""
        outputs = ConcurrentOutput(
            ArchiveOutput(self.archive),
            QuarantineOutput(self.quarantine),
            *map(CubeOutput, self.cubes.values()),
        )
        # Write the ledger last, so that it lists only files whose trips have been stored.
        return runner.start(
            self.spark, source, [outputs, self.ledger], self._progress, trigger_seconds
        )

    def load(self, source: CsvFolder) -> None:
        """Load all unprocessed files currently in the source directory, then stop."""
        self.watch(source, None).awaitTermination()
