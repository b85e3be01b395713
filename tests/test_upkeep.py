"""Tests that maintenance jobs produce correct tables, even when rerun or interrupted."""

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from cubemill.jobs import load_job_sql, upkeep
from cubemill.jobs.inputs import read_archived_trips, read_retained_lines
from cubemill.operators.cubes import build_cube, merge_cells, aggregate_partials
from cubemill.operators.parsing import filter_bad_lines, filter_valid_trips
from cubemill.operators.trips import readable_trips, usable_trips
from cubemill.plans.presets import LOCATION, PAYMENT
from cubemill.schema import TRIP_COLUMNS, TRIP_TYPES
from cubemill.sinks.cubes import LatestCube
from cubemill.sinks.parquet import ParquetTable
from cubemill.sinks.trips import (
    open_archive_table,
    open_daily_archive_table,
    open_quarantine_table,
)
from cubemill.sources.tables import read_table
from cubemill.upkeep.archive import (
    append_new_trips,
    load_by_header,
    rewrite_by_day,
    salvage,
)
from cubemill.upkeep.cubes import AgeTieredCube, PiecewiseCube, repair_cells
from cubemill.upkeep.retraction import CorrectableCube, retract
from tests.compare import ask, assert_same_rows, connect_duckdb


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    return read_retained_lines(spark, awkward_dir)


@pytest.fixture(scope="module")
def streamed(lines):
    return usable_trips(filter_valid_trips(lines))


def patch_to_fail(table, method_name):
    return mock.patch.object(table, method_name, side_effect=OSError("interrupted"))


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_daily_partition_stats_match_stored_data(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    stats = upkeep.compact_archive_by_day(spark, data_dir).toArrow()
    expected = ask(
        data_dir,
        f"SELECT pickup_day, count(*) n_trips, count(DISTINCT ({', '.join(TRIP_COLUMNS)})) "
        "n_distinct_trips, sum(passenger_count)::BIGINT sum_passenger_count, "
        "min(pickup_time) first_pickup, max(pickup_time) last_pickup FROM archived GROUP BY 1",
    )
    assert_same_rows(stats.drop("n_files"), expected)
    assert set(stats["n_files"].to_pylist()) == {1}


def test_rewrite_by_day_overwrites_previous_output(spark, awkward_dir, tmp_path):
    trips_df = read_archived_trips(spark, awkward_dir)
    daily_table = open_daily_archive_table(spark, str(tmp_path))
    rewrite_by_day(trips_df, daily_table)
    rewrite_by_day(trips_df, daily_table)
    assert_same_rows(daily_table.read().drop("pickup_day"), trips_df)
    assert any(Path(daily_table.path).glob("*/pickup_day=2016-01-04/*.parquet"))


def test_append_new_trips_is_idempotent(spark, awkward_dir, lines, tmp_path):
    archive = open_archive_table(spark, str(tmp_path))
    existing_df = read_archived_trips(spark, awkward_dir)
    archive.append(existing_df)
    n_new = append_new_trips(archive, filter_valid_trips(lines)).count()
    assert (
        n_new > 0 and append_new_trips(archive, filter_valid_trips(lines)).count() == 0
    )
    assert archive.read().count() == existing_df.count() + n_new


def test_retried_salvage_moves_each_line_exactly_once(
    spark, awkward_dir, lines, tmp_path
):
    quarantine = open_quarantine_table(spark, str(tmp_path / "quarantine"))
    archive = open_archive_table(spark, str(tmp_path / "archive"))
    quarantine.append(filter_bad_lines(lines))
    with patch_to_fail(quarantine, "replace"), pytest.raises(OSError):
        salvage(quarantine, archive)
    salvage(quarantine, archive)
    assert salvage(quarantine, archive).count() == 0

    n_recovered = len(
        connect_duckdb(awkward_dir)
        .sql(load_job_sql("salvage_quarantined_lines"))
        .fetchall()
    )
    assert archive.read().count() == n_recovered > 0
    assert quarantine.read().count() == filter_bad_lines(lines).count() - n_recovered


def test_load_by_header_archives_or_quarantines_all_non_header_lines(
    spark, awkward_dir, tmp_path
):
    quarantine = open_quarantine_table(spark, str(tmp_path / "quarantine"))
    archive = open_archive_table(spark, str(tmp_path / "archive"))
    file_lines_df = read_table(spark, awkward_dir, "trip_file_lines")
    for _ in range(2):
        load_by_header(file_lines_df, archive, quarantine, "load")
    expected = ask(
        awkward_dir, "SELECT count(*) FROM file_fields WHERE NOT is_name_line"
    ).fetchall()
    assert [(archive.read().count() + quarantine.read().count(),)] == expected


def test_repaired_cells_match_rebuild_until_overwritten_by_later_batch(
    spark, streamed, tmp_path
):
    cube = LatestCube(spark, str(tmp_path), LOCATION)
    cube.add(streamed, "stream", run_id=1)
    assert repair_cells(cube, streamed).count() > 0
    repair_cells(cube, streamed)
    assert_same_rows(cube.cells(), build_cube(streamed, LOCATION))

    later_batch_df = streamed.selectExpr(
        "* EXCEPT (batch_start, total_amount)",
        "TIMESTAMP_NTZ '2017-01-01' AS batch_start",
        "1D AS total_amount",
    )
    cube.add(later_batch_df, "later", run_id=1)
    assert_same_rows(cube.cells(), build_cube(later_batch_df, LOCATION))


def test_interrupted_repeated_and_stale_compactions_preserve_totals(
    spark, streamed, tmp_path
):
    def open_cube():
        return PiecewiseCube(spark, str(tmp_path), PAYMENT)

    def assert_totals(facts_df):
        partials_df = open_cube().read()
        assert_same_rows(
            merge_cells(partials_df, PAYMENT, PAYMENT.key),
            aggregate_partials(facts_df, PAYMENT),
        )

    cube = open_cube()
    cube.add(streamed, "stream")
    with patch_to_fail(cube.recent, "replace"), pytest.raises(OSError):
        cube.fold(datetime(2016, 2, 4))
    assert_totals(streamed)
    for day in (4, 6, 6, 5):
        open_cube().fold(datetime(2016, 2, day))
    assert_totals(streamed)

    open_cube().add(streamed, "stragglers")
    assert_totals(streamed.union(streamed))
    partials_df = open_cube().read()
    assert partials_df.filter("batch_start < '2016-02-06'").isEmpty()
    assert (
        partials_df.count()
        == partials_df.select("batch_start", *PAYMENT.key).distinct().count()
    )


def test_age_tiering_is_noop_for_same_or_earlier_cutoffs(spark, awkward_dir, tmp_path):
    cube = AgeTieredCube(spark, str(tmp_path), LOCATION)
    cube.add(usable_trips(read_archived_trips(spark, awkward_dir)), "archive")
    cube.age(date(2016, 1, 18), date(2016, 1, 29))
    expected = cube.table.read().toArrow()
    cube.age(date(2016, 1, 18), date(2016, 1, 29))
    cube.age(date(2016, 1, 1), date(2016, 1, 12))
    assert_same_rows(cube.table.read(), expected)


def test_retried_retraction_matches_full_rebuild(spark, awkward_dir, tmp_path):
    trips_df = read_archived_trips(spark, awkward_dir)
    is_invalid = "isnan(total_amount) OR pulocationid = 77"
    archive = ParquetTable(spark, str(tmp_path / "archive"), TRIP_TYPES)
    archive.append(trips_df)
    cube = CorrectableCube(spark, str(tmp_path), LOCATION)
    cube.seed(readable_trips(trips_df))
    with patch_to_fail(archive, "replace"), pytest.raises(OSError):
        retract(archive, [cube], is_invalid)
    retract(archive, [cube], is_invalid)
    assert_same_rows(archive.read(), trips_df.filter(f"NOT ({is_invalid})"))
    assert_same_rows(cube.cells(), build_cube(readable_trips(archive.read()), LOCATION))

    cube.add(readable_trips(trips_df.filter(is_invalid)), "sent_again")
    assert_same_rows(cube.cells(), build_cube(readable_trips(trips_df), LOCATION))
