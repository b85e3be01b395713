"""The main pipeline: archive every streamed trip and keep the serving cubes up to date."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cubemill.functions.times import truncate
from cubemill.operators.cubes import union_serving_cubes
from cubemill.operators.frames import union_and_sum, union_all
from cubemill.operators.trips import readable_trips, with_pickup_time
from cubemill.plans.presets import SERVING_CUBES
from cubemill.plans.spec import CubeSpec
from cubemill.schema import BATCH_SECONDS
from cubemill.sinks.cubes import LatestCube, RunningCube, get_stored_cube_class
from cubemill.sinks.serving import ServingStore
from cubemill.sinks.trips import open_archive_table, open_quarantine_table
from cubemill.streaming import runner
from cubemill.streaming.gates import BatchValidator, TripDeduplicator
from cubemill.streaming.keyed_trips import KeyedTrips
from cubemill.streaming.metrics import BatchCounts, CellCounts, PartitionCounts
from cubemill.streaming.outputs import (
    ArchiveOutput,
    CubeOutput,
    MultiCubeOutput,
    QuarantineOutput,
    backfill_from_archive,
)
from cubemill.streaming.publishing import Publisher, ServingTable
from cubemill.streaming.runner import (
    ConcurrentOutput,
    SequentialOutput,
    Output,
    CheckpointStore,
    Source,
)
from cubemill.workspace import map_concurrently

# Parts too large to merge within a trigger are compacted at startup once they reach this count.
_MAX_PARTS_AT_START = 128


@dataclass(frozen=True)
class Locations:
    """The storage directories of a deployment. They may be on different file systems."""

    archive: str
    cubes: str
    quarantine: str
    metrics: str
    progress: str

    @classmethod
    def under(cls, root: str) -> "Locations":
        return cls(**{field.name: f"{root}/{field.name}" for field in fields(cls)})


class Deployment:
    """The pipeline's tables and outputs. Missing tables are created on initialization.

    Each micro-batch is written to the archive and then to each cube in turn, while bad lines and
    metrics are written concurrently. The keyed trip table is written after the archive, in parallel
    with the cubes. Writes are not atomic across tables, but each is exactly-once: after a crash,
    the restart completes the remaining writes of the interrupted micro-batch.

    Args:
        spark: The Spark session.
        locations: The storage directories.
        extra_cubes: Cubes to maintain in addition to the payment and location cubes. They hold
            running totals of usable trips. New cubes are backfilled from the archive.
        accumulate: Keep running totals in the serving cubes, instead of overwriting each cell with
            the latest batch.
        strict: Fail on the first batch with a bad line, instead of quarantining the line.
        drop_resent: Drop trips that are exact duplicates of earlier ones.
        keep_trips: Also store full trip records in a table keyed by total amount and pickup time.
            This table is also backfilled from the archive.
        store: A serving store to which changes to the serving cubes and keyed trips are published.
            Any missing data is published at startup.
        after_archive: Additional outputs, written after the archive and before the cubes.
        after: Additional outputs, written after the cubes.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Locations,
        *,
        extra_cubes: Sequence[CubeSpec] = (),
        accumulate: bool = False,
        strict: bool = False,
        drop_resent: bool = False,
        keep_trips: bool = False,
        store: ServingStore | None = None,
        after_archive: Sequence[Output] = (),
        after: Sequence[Output] = (),
    ):
        self.spark = spark
        self.locations = locations
        self.progress = CheckpointStore(spark, locations.progress)
        self.archive = open_archive_table(
            spark, locations.archive, searchable=drop_resent
        )
        self.quarantine = open_quarantine_table(spark, locations.quarantine)

        cube_cls = RunningCube if accumulate else LatestCube
        self.cubes = {
            spec.name: cube_cls(spark, locations.cubes, spec) for spec in SERVING_CUBES
        }
        self.extra_cubes = {
            spec.name: RunningCube(spark, f"{locations.cubes}/extra", spec)
            for spec in extra_cubes
        }
        serving_outputs = [
            CubeOutput(cube, readable_trips) for cube in self.cubes.values()
        ]
        extra_output = MultiCubeOutput(list(self.extra_cubes.values()))
        self._to_cubes = [*serving_outputs, *extra_output.each()]
        self.batch_counts = BatchCounts(spark, f"{locations.metrics}/batches")
        self.cell_counts = CellCounts(spark, f"{locations.metrics}/cells", self.archive)
        self.partition_counts = PartitionCounts(
            spark, f"{locations.metrics}/partitions"
        )

        self._publishers = [
            Publisher.of_cube(
                cube,
                ServingTable(
                    spark, store, cube.spec, f"{locations.metrics}/rejected_cells"
                ),
                f"{locations.progress}/published",
            )
            for cube in (self.cubes.values() if store else ())
        ]
        downstream: list[Output] = [
            SequentialOutput(
                *serving_outputs, extra_output, ConcurrentOutput(*self._publishers)
            )
        ]
        self.trips = (
            KeyedTrips(spark, f"{locations.cubes}/keyed", store) if keep_trips else None
        )
        if self.trips:
            downstream.append(self.trips)
            self._publishers += [self.trips.publisher] if store else []
        self.serving_tables = {pub.table.served: pub.table for pub in self._publishers}

        output: Output = ConcurrentOutput(
            SequentialOutput(
                ArchiveOutput(self.archive),
                *after_archive,
                ConcurrentOutput(*downstream),
                *after,
            ),
            SequentialOutput(QuarantineOutput(self.quarantine), self.batch_counts),
            self.cell_counts,
        )
        if drop_resent:
            output = TripDeduplicator(self.archive, output)
        output = ConcurrentOutput(output, self.partition_counts)
        self._gate = BatchValidator(
            spark, f"{locations.progress}/waiting", output, strict
        )

    @classmethod
    def existing(cls, spark: SparkSession, locations: Locations) -> "Deployment":
        """Open an existing deployment, detecting its cube merge mode, without creating anything."""
        cube_cls = get_stored_cube_class(spark, locations.cubes, SERVING_CUBES[0])
        if (
            cube_cls is None
            or CheckpointStore(spark, locations.progress).current_run() is None
        ):
            raise FileNotFoundError(
                f"no stream was ever started into {locations.cubes}"
            )
        return cls(spark, locations, accumulate=cube_cls is RunningCube)

    def start(
        self,
        source: Source,
        trigger_seconds: float | None = BATCH_SECONDS,
        replay: bool = False,
    ) -> StreamingQuery:
        """Start streaming from the last checkpoint.

        With ``replay``, the source is reprocessed from its earliest message. This duplicates data
        in the archive and any running totals, so a replay must be requested explicitly.
        """
        run_id = self.progress.current_run()
        if run_id is None and not replay and self.batch_counts.table.last_write_id():
            raise RuntimeError(
                f"messages were streamed before, but {self.locations.progress} holds no progress; "
                "ask for a replay to read the source from its start again"
            )
        backfill_from_archive(self.archive, self._to_cubes)
        if self.trips:
            self.trips.fill_from(self.archive)
        map_concurrently(self.spark, Publisher.attach, self._publishers)
        for cube_output in self._to_cubes:
            cube_output.cube.compact(min_parts=_MAX_PARTS_AT_START)
        checkpoint_dir = self.locations.progress
        return runner.start(
            self.spark, source, [self._gate], checkpoint_dir, trigger_seconds, replay
        )

    def catch_up(self, source: Source, replay: bool = False) -> None:
        """Process all currently available source data, then stop.

        Raises:
            BadLineError: In strict mode, after the batches preceding the bad one are written.
        """
        try:
            self.start(source, None, replay).awaitTermination()
        except StreamingQueryException as exc:
            if self._gate.error:
                raise self._gate.error from exc
            raise
        self._gate.finish(self.progress.current_run())

    def serving_cells(self) -> DataFrame:
        """Return the union of the stored cells of the payment and location cubes."""
        return union_serving_cubes(
            {s: self.cubes[s.name].cells() for s in SERVING_CUBES}
        )

    def published_rows(self) -> DataFrame:
        """Union all serving tables, tagging rows with ``table_kind``. Missing columns are null."""
        return union_all(
            table.read().selectExpr(f"'{spec.name}' AS table_kind", "*")
            for spec, table in self.serving_tables.items()
        )

    def reconcile(self) -> DataFrame:
        """Compare archive totals with each serving cube's totals, per pickup hour.

        With running totals the figures match, except for the null hour: trips with unparseable
        pickup times are excluded from every cube.
        """
        hour = f"{truncate('pickup_time', 'hour')} AS pickup_hour"
        archive = with_pickup_time(self.archive.read())
        payment, location = (self.cubes[spec.name].read() for spec in SERVING_CUBES)
        return union_and_sum(
            ["pickup_hour"],
            archive.selectExpr(
                hour, "1L archive_rows", "passenger_count archive_passengers"
            ),
            payment.selectExpr(
                hour, "1L payment_cells", "sum_passenger_count payment_passengers"
            ),
            location.selectExpr(hour, "1L location_cells", "n_rows location_trips"),
        )
