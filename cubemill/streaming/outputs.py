"""The basic outputs of a trip stream. Each skips micro-batches with no relevant rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from cubemill.operators.parsing import filter_bad_lines
from cubemill.operators.trips import readable_trips, usable_trips
from cubemill.sinks.archive import Archive
from cubemill.sinks.cubes import CubeTable, RunningCube, add_to_cubes
from cubemill.sinks.parquet import ParquetTable
from cubemill.sinks.write_ids import parse_run_id
from cubemill.streaming.runner import MicroBatch

TripFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ArchiveOutput:
    """Appends every valid trip to the archive."""

    table: Archive

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips:
            self.table.append(micro_batch.trips, micro_batch.write_id)


@dataclass(frozen=True)
class QuarantineOutput:
    """Appends every bad line to the quarantine table with its rejection reason."""

    table: ParquetTable

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_bad_lines:
            self.table.append(filter_bad_lines(micro_batch.lines), micro_batch.write_id)


@dataclass(frozen=True)
class CubeOutput:
    """Updates a stored cube with the trips that pass the ``admit`` filter."""

    cube: CubeTable
    admit: TripFilter = readable_trips

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips:
            self.cube.add(
                self.admit(micro_batch.trips), micro_batch.write_id, micro_batch.run_id
            )


@dataclass(frozen=True)
class MultiCubeOutput:
    """Adds the usable trips to any number of running cubes in one pass over the micro-batch."""

    cubes: Sequence[RunningCube]

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips and self.cubes:
            add_to_cubes(
                self.cubes, usable_trips(micro_batch.trips), micro_batch.write_id
            )

    def each(self) -> list[CubeOutput]:
        return [CubeOutput(cube, usable_trips) for cube in self.cubes]


def backfill_from_archive(archive: Archive, outputs: Sequence[CubeOutput]) -> None:
    """Backfill new or re-enabled cubes with the archived trips that they are missing.

    Each run's trips are written under the write ID of its latest archived micro-batch. If that
    micro-batch is then retried, the cube skips it just as the archive does, so no trips are lost or
    counted twice.
    """
    archived_ids = archive.write_ids()
    for output in outputs:
        for missing_ids in output.cube.applied_writes().lacking(archived_ids):
            latest_id = missing_ids[-1]
            output.cube.seed(
                output.admit(archive.written_by(*missing_ids)),
                latest_id,
                parse_run_id(latest_id) or 0,
            )
