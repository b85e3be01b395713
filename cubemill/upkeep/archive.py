"""Maintenance jobs for the trip archive and the quarantine table."""

from pyspark.sql import DataFrame

from cubemill.operators.archive import filter_new_trips
from cubemill.operators.parsing import IS_TRIP, filter_bad_lines, filter_valid_trips
from cubemill.operators.recovery import parse_by_header, repair_and_reparse
from cubemill.operators.trips import with_pickup_time
from cubemill.schema import ARRIVAL_ORDER
from cubemill.sinks.archive import Archive
from cubemill.sinks.parquet import ParquetTable
from cubemill.workspace import cached


def append_new_trips(archive: Archive, streamed_trips: DataFrame) -> DataFrame:
    """Deduplicate and append the trips that are not yet archived, and return them."""
    with cached(streamed_trips) as trips:
        write_id = archive.append(
            filter_new_trips(trips, archive.read(), ARRIVAL_ORDER)
        )
    return archive.written_by(write_id)


def rewrite_by_day(trips: DataFrame, daily_archive: ParquetTable) -> None:
    """Overwrite an archive that is partitioned by pickup day."""
    daily_archive.replace(with_pickup_time(trips))


def salvage(quarantine: ParquetTable, archive: Archive) -> DataFrame:
    """Move repairable lines from the quarantine to the archive, and return them.

    The write id is derived from the quarantine's state, so if a run fails between its two writes,
    a retry completes it without archiving duplicates.
    """
    write_id = f"salvage_{quarantine.state_id()}"
    with cached(repair_and_reparse(quarantine.read())) as lines:
        archive.append(lines.filter(IS_TRIP), write_id)
        quarantine.replace(lines.filter(f"NOT {IS_TRIP}"), write_id)
    return archive.written_by(write_id)


def load_by_header(
    file_lines: DataFrame, archive: Archive, quarantine: ParquetTable, load_id: str
) -> None:
    """Archive lines from exports that may have reordered or extra columns, quarantining bad lines.

    The load is idempotent for a given ``load_id``.
    """
    parsed = parse_by_header(file_lines).withColumnRenamed("line_no", "file_line_no")
    with cached(parsed) as lines:
        archive.append(filter_valid_trips(lines), load_id)
        quarantine.append(filter_bad_lines(lines), load_id)
