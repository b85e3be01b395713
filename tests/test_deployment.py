"""The application on a feed that is made up for the tests, whose results can be checked by eye."""

from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from cubemill.plans.presets import HOURLY_DROPOFF, PAYMENT
from cubemill.sinks.parquet import ParquetTable
from cubemill.sinks.serving import TRIPS_LAYOUT, ParquetStore
from cubemill.sources.files import CsvFolder
from cubemill.sources.messages import MessageLog
from cubemill.streaming.deployment import Deployment, Locations
from cubemill.streaming.file_loader import FileLoader
from cubemill.streaming.gates import BadLineError
from cubemill.streaming.order import OutOfOrderError
from tests.made_up import HEADER, add_to_log, line, message

START = datetime(2016, 1, 1, 1)
MIDNIGHT = datetime(2016, 1, 1)
NEXT_SECOND = datetime(2016, 1, 1, 0, 0, 1)


def make_trip_line(passengers, miles, total, **changes):
    return line(
        passenger_count=passengers, trip_distance=miles, total_amount=total, **changes
    )


FIRST_BATCH = [
    HEADER,
    make_trip_line(1, 1.5, 10.0),
    make_trip_line(2, 2.5, 20.0),
    make_trip_line(3, 0.5, 6.0, payment_type=2),
    make_trip_line(1, 18.0, 60.0, pickup=NEXT_SECOND, ratecodeid=2, pulocationid=132),
]
# Its first trip is late and lands on a stored cell of both cubes.
SECOND_BATCH = [
    make_trip_line(4, 6.0, 60.0),
    make_trip_line(1, 1.0, 6.0, payment_type=3, pulocationid=161),
]

UNCHANGED_CELLS = {
    ("payment", MIDNIGHT, 3, 1, 6.0, 1, None),
    ("payment", MIDNIGHT, 2, 1, 6.0, 3, None),
    ("payment", NEXT_SECOND, 1, 2, 60.0, 1, None),
    ("location", MIDNIGHT, 161, 1, 6.0, None, 1.0),
    ("location", NEXT_SECOND, 132, 2, 60.0, None, 18.0),
}
REPLACED_CELLS = UNCHANGED_CELLS | {
    ("payment", MIDNIGHT, 1, 1, 60.0, 4, None),
    ("location", MIDNIGHT, 100, 1, 60.0, None, 6.0),
}
ACCUMULATED_CELLS = UNCHANGED_CELLS | {
    ("payment", MIDNIGHT, 1, 1, 30.0, 7, None),
    ("location", MIDNIGHT, 100, 1, 24.0, None, 10.5),
}


class DeploymentHarness:
    """A growing log and the folders of one deployment."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.locations = Locations.under(str(folder))
        self.log = MessageLog(str(folder / "log"), max_files_per_read=1)
        self._offset = 0

    def send(self, batch_no, lines):
        self._offset += 1
        arrival = START + timedelta(seconds=5 * batch_no, milliseconds=self._offset)
        add_to_log(
            Path(self.log.path), [message(self._offset, arrival, "\n".join(lines))]
        )

    def open(self, **options):
        return Deployment(self.spark, self.locations, **options)

    def run(self, replay=False, **options):
        deployment = self.open(**options)
        deployment.catch_up(self.log, replay)
        return deployment

    def crash_at(self, cube_name, **options):
        deployment = self.open(**options)
        crash = mock.patch.object(
            deployment.cubes[cube_name], "add", side_effect=OSError("gone")
        )
        with crash, pytest.raises(StreamingQueryException, match="OSError: gone"):
            deployment.catch_up(self.log)
        return deployment


@pytest.fixture
def site(spark, tmp_path):
    return DeploymentHarness(spark, tmp_path)


def cells(deployment):
    rows = deployment.serving_cells().collect()
    assert len(set(rows)) == len(rows)
    return set(rows)


def list_files(*folders):
    return {path for folder in folders for path in Path(folder).rglob("*")}


@pytest.mark.parametrize(
    ("accumulate", "expected"), [(False, REPLACED_CELLS), (True, ACCUMULATED_CELLS)]
)
def test_a_late_trip_replaces_or_adds_to_its_cell(site, accumulate, expected):
    for batch_no, lines in enumerate([FIRST_BATCH, SECOND_BATCH, [HEADER]]):
        site.send(batch_no, lines)
    deployment = site.run(accumulate=accumulate)

    assert cells(deployment) == expected
    assert deployment.archive.read().count() == 6
    batches = sorted(deployment.batch_counts.report().collect())
    assert [(row.n_trips, row.skipped) for row in batches] == [
        (4, False),
        (2, False),
        (0, True),
    ]
    written = sorted(deployment.cell_counts.report().collect())
    assert [(row.cube_name, row.n_cells) for row in written] == [
        ("location", 2),
        ("location", 2),
        ("payment", 3),
        ("payment", 2),
    ]


def test_cells_of_a_batch_in_two_reads_are_counted_once(site):
    site.send(0, FIRST_BATCH)
    site.send(0, SECOND_BATCH)
    deployment = site.run()
    assert cells(deployment) == ACCUMULATED_CELLS
    counts = {
        row.cube_name: row.n_cells for row in deployment.cell_counts.report().collect()
    }
    assert counts == {"payment": 4, "location": 3}


def test_a_batch_without_trips_writes_no_data(site):
    site.send(0, FIRST_BATCH)
    site.run()
    stores = (site.locations.archive, site.locations.cubes, site.locations.quarantine)
    before = list_files(*stores)
    site.send(1, [HEADER])
    site.run()
    assert list_files(*stores) == before


@pytest.mark.parametrize("drop_resent", [False, True])
def test_a_crash_between_sinks_loses_and_repeats_nothing(site, drop_resent):
    options = {"accumulate": True, "drop_resent": drop_resent}
    site.send(0, FIRST_BATCH)
    site.run(**options)
    site.send(1, [*SECOND_BATCH, "not a trip"])
    crashed = site.crash_at("location", **options)
    assert crashed.archive.read().count() == 6 and cells(crashed) != ACCUMULATED_CELLS

    resumed = site.run(**options)
    assert cells(resumed) == ACCUMULATED_CELLS
    assert (resumed.archive.read().count(), resumed.quarantine.read().count()) == (6, 1)


def test_a_replay_copies_the_archive_and_leaves_the_cubes(site):
    site.send(0, FIRST_BATCH)
    site.send(1, SECOND_BATCH)
    site.run()
    assert site.run().archive.read().count() == 6
    replayed = site.run(replay=True)
    assert replayed.archive.read().count() == 12
    assert cells(replayed) == REPLACED_CELLS
    assert [
        row.n_trips for row in sorted(replayed.batch_counts.report().collect())
    ] == [4, 2]
    assert [row.n_cells for row in sorted(replayed.cell_counts.report().collect())] == [
        2,
        2,
        3,
        2,
    ]


def test_lost_progress_causes_no_silent_replay(site, tmp_path):
    site.send(0, FIRST_BATCH)
    site.run()
    site.locations = Locations(
        **{**vars(site.locations), "progress": str(tmp_path / "elsewhere")}
    )
    with pytest.raises(RuntimeError, match="ask for a replay"):
        site.run()
    assert site.run(replay=True, drop_resent=True).archive.read().count() == 4


def test_resent_trips_are_recognised_after_a_restart(site):
    site.send(0, FIRST_BATCH)
    site.run(accumulate=True, drop_resent=True)
    site.send(1, [*FIRST_BATCH, *SECOND_BATCH, *SECOND_BATCH])
    assert cells(site.run(accumulate=True, drop_resent=True)) == ACCUMULATED_CELLS


def test_a_cube_added_after_a_crash_has_no_gap_or_overlap(site):
    site.send(0, FIRST_BATCH)
    site.run()
    site.send(1, SECOND_BATCH)
    site.crash_at("payment")
    site.send(2, [make_trip_line(1, 1.0, 6.0)])
    cube = site.run(extra_cubes=[HOURLY_DROPOFF]).extra_cubes[HOURLY_DROPOFF.name]
    assert cube.cells("n_seeded").collect() == [(MIDNIGHT, 200, 7, 7.0, 24.0, 6)]


def test_a_cube_that_was_left_out_for_a_while_catches_up(site):
    for batch_no, extra_cubes in enumerate([[HOURLY_DROPOFF], [], [HOURLY_DROPOFF]]):
        site.send(batch_no, SECOND_BATCH)
        deployment = site.run(extra_cubes=extra_cubes)
    assert deployment.extra_cubes[HOURLY_DROPOFF.name].cells().first().n_trips == 6


def test_the_merge_mode_of_stored_cubes_cannot_change(site):
    site.open()
    with pytest.raises(ValueError, match="different table"):
        site.open(accumulate=True)


def test_strict_mode_writes_nothing_of_a_batch_that_fails_in_a_later_read(site):
    site.send(0, FIRST_BATCH)
    site.send(1, SECOND_BATCH)
    site.send(1, [HEADER, line(extra="none")])
    site.send(2, SECOND_BATCH)
    for _ in range(2):
        with pytest.raises(
            BadLineError, match="bad_number in extra .* offset 3, line 2"
        ):
            site.run(strict=True)
        assert site.open().archive.read().count() == 4


@pytest.mark.parametrize("files_per_read", [1, 9])
def test_a_lenient_restart_takes_up_where_strict_mode_stopped(site, files_per_read):
    site.log = MessageLog(site.log.path, max_files_per_read=files_per_read)
    site.send(0, FIRST_BATCH[:3])
    site.send(1, FIRST_BATCH[3:])
    site.send(1, [SECOND_BATCH[0], "not a trip"])
    site.send(2, SECOND_BATCH[1:])
    with pytest.raises(BadLineError):
        site.run(strict=True, accumulate=True)
    deployment = site.run(accumulate=True)
    assert cells(deployment) == ACCUMULATED_CELLS
    assert (
        deployment.archive.read().count(),
        deployment.quarantine.read().count(),
    ) == (6, 1)


def test_strict_mode_releases_the_last_batch_when_the_log_ends(site):
    site.send(0, FIRST_BATCH)
    site.run(strict=True)
    site.send(1, SECOND_BATCH)
    site.run(strict=True)
    deployment = site.run(strict=True)
    assert (
        cells(deployment) == REPLACED_CELLS and deployment.archive.read().count() == 6
    )


def test_a_running_stream_publishes_whole_cells(spark, site, tmp_path):
    site.send(0, FIRST_BATCH)
    deployment = site.open(
        accumulate=True, store=ParquetStore(spark, str(tmp_path / "serving"))
    )
    query = deployment.start(site.log, trigger_seconds=0.2)
    try:
        query.processAllAvailable()
        site.send(1, SECOND_BATCH)
        query.processAllAvailable()
    finally:
        query.stop()
    published = deployment.serving_tables[PAYMENT].read().collect()
    assert set(published) == {
        (*cell[1:4], None, None, *cell[4:6])
        for cell in ACCUMULATED_CELLS
        if cell[0] == "payment"
    }


def test_strict_mode_loses_nothing_to_reads_out_of_order(site):
    def send_together(*batch_nos):
        arrivals = (
            message(no, START + timedelta(seconds=5 * no), line()) for no in batch_nos
        )
        add_to_log(Path(site.log.path), list(arrivals))

    send_together(1, 3)
    send_together(2)
    assert site.run(strict=True).archive.read().count() == 3
    send_together(0)
    with pytest.raises(StreamingQueryException, match=OutOfOrderError.__name__):
        site.run(strict=True)
    assert site.run().archive.read().count() == 4


def test_a_cube_left_out_across_a_clean_up_catches_up(site, monkeypatch):
    monkeypatch.setattr(ParquetTable, "merge_fan_in", 3)
    monkeypatch.setattr(ParquetTable, "grace_seconds", 0)
    site.send(0, SECOND_BATCH)
    site.run(extra_cubes=[HOURLY_DROPOFF])
    for batch_no in range(1, 6):
        site.send(batch_no, SECOND_BATCH)
    site.run()
    cube = site.run(extra_cubes=[HOURLY_DROPOFF]).extra_cubes[HOURLY_DROPOFF.name]
    assert cube.cells().first().n_trips == 12


def test_a_store_gets_all_that_it_missed(spark, site, tmp_path):
    def assert_store_is_whole(folder, n_trips):
        store = ParquetStore(spark, str(tmp_path / folder))
        deployment = site.run(accumulate=True, keep_trips=True, store=store)
        published = store.read(PAYMENT).drop("total_amount", "passenger_count")
        assert set(published.collect()) == set(
            deployment.cubes["payment"].cells().collect()
        )
        assert store.read(TRIPS_LAYOUT).count() == n_trips

    site.send(0, FIRST_BATCH)
    site.run(accumulate=True)
    assert_store_is_whole("attached late", 4)

    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "day.csv").write_text(
        "\n".join([line(), line(payment_type=4)])
    )
    FileLoader(spark, site.locations).load(CsvFolder(str(tmp_path / "exports")))
    site.send(1, SECOND_BATCH)
    lost = mock.patch.object(
        ParquetStore, "upsert", side_effect=OSError("store is down")
    )
    with lost, pytest.raises(OSError):
        assert_store_is_whole("attached late", 5)
    assert_store_is_whole("attached late", 5)
    assert_store_is_whole("another", 5)
