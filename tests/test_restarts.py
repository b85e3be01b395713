"""Restarted, recovered and incrementally loaded stores match those built in a single run."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cubemill.jobs import cubes, load_job_sql, stages
from cubemill.jobs.inputs import ordered_feed
from cubemill.operators.cubes import union_serving_cubes
from cubemill.sinks.parquet import ParquetTable
from cubemill.sources.files import CsvFolder
from cubemill.sources.messages import MessageLog
from cubemill.sources.tables import read_table
from cubemill.streaming.deployment import Deployment, Locations
from cubemill.streaming.drills import FailingOutput, crash_and_resume
from cubemill.streaming.file_loader import FileLoader
from cubemill.streaming.runner import catch_up
from cubemill.streaming.windows import WatermarkedWindows
from tests.compare import ask, assert_same_rows, connect_duckdb
from tests.made_up import add_to_log


@pytest.fixture(scope="module")
def messages(awkward_dir):
    return (
        pq.read_table(f"{awkward_dir}/trip_messages.parquet")
        .sort_by("arrived_at")
        .to_pylist()
    )


def test_crash_and_resume_raises_if_no_crash_occurs(
    spark, messages, tmp_path, monkeypatch
):
    monkeypatch.setattr(FailingOutput, "write", lambda self, batch: None)
    add_to_log(tmp_path / "log", messages[:20])
    with pytest.raises(RuntimeError, match="did not happen"):
        crash_and_resume(
            spark, Locations.under(str(tmp_path)), MessageLog(str(tmp_path / "log"))
        )


def test_incremental_csv_load_matches_full_load(spark, awkward_dir, tmp_path):
    csv_sql = "SELECT string_agg(line_text || chr(10), '' ORDER BY line_no) FROM trip_file_lines"
    exports = ask(awkward_dir, f"{csv_sql} GROUP BY file_name").fetchall()
    (tmp_path / "drops").mkdir()
    for batch_index in (0, 1):
        for i in range(batch_index, len(exports), 2):
            (tmp_path / "drops" / f"{i}.csv").write_bytes(exports[i][0].encode())
        loader = FileLoader(spark, Locations.under(str(tmp_path)))
        loader.load(CsvFolder(str(tmp_path / "drops")))

    cells_sql = """
        SELECT cube_name, pickup_time, dim_code, ratecodeid, avg(total_amount) avg_total_amount,
            sum(passengers)::BIGINT sum_passenger_count, sum(miles) sum_trip_distance
        FROM cube_facts WHERE origin = 'files' AND pickup_time IS NOT NULL GROUP BY ALL"""
    stored_df = union_serving_cubes(
        {spec: cube.cells() for spec, cube in loader.cubes.items()}
    )
    assert_same_rows(stored_df, ask(awkward_dir, cells_sql))
    counts_sql = "SELECT count(*) n_lines, count(*) FILTER (kind = 'trip') n_trips FROM file_lines"
    ledger_df = loader.ledger.table.read().select("n_lines", "n_trips")
    assert_same_rows(ledger_df, ask(awkward_dir, f"{counts_sql} GROUP BY file_name"))


def test_rerun_does_not_reload_archive_after_compaction(
    spark, awkward_dir, messages, tmp_path, monkeypatch
):
    for i in range(7):
        add_to_log(tmp_path / "log", messages[i::7])
    log = MessageLog(str(tmp_path / "log"), max_files_per_read=1)
    monkeypatch.setattr(cubes, "feed", lambda spark, data_dir: log)
    monkeypatch.setattr(ParquetTable, "merge_fan_in", 3)
    monkeypatch.setattr(ParquetTable, "grace_seconds", 0)
    for _ in range(2):
        merged_df = cubes.merge_feed_into_hourly_cube(
            spark, awkward_dir, str(tmp_path / "stores")
        )
        assert_same_rows(
            merged_df,
            connect_duckdb(awkward_dir).sql(
                load_job_sql("merge_feed_into_hourly_cube")
            ),
        )


def test_mirror_matches_source_and_is_replayable(spark, awkward_dir, tmp_path):
    stages.source_messages(spark, awkward_dir, str(tmp_path / "mirror"))
    mirror = MessageLog(str(tmp_path / "mirror" / "rows"))
    assert_same_rows(mirror.snapshot(spark), ordered_feed(awkward_dir).snapshot(spark))
    deployment = Deployment(spark, Locations.under(str(tmp_path)))
    deployment.catch_up(mirror)
    expected = connect_duckdb(awkward_dir).sql(load_job_sql("stream_archive_and_cubes"))
    assert_same_rows(deployment.serving_cells(), expected)


def test_watermarked_windows_store_late_trips(spark, sample_dir, tmp_path):
    windows = WatermarkedWindows(spark, str(tmp_path))
    catch_up(spark, ordered_feed(sample_dir), [windows], str(tmp_path / "progress"))
    late_counts = connect_duckdb(sample_dir).sql(f"""
        SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime::TIMESTAMP), payment_type,
            ratecodeid, count(*)
        FROM '{windows.late_trips.path}/**/*.parquet' GROUP BY ALL""")
    cells = (
        connect_duckdb(sample_dir)
        .sql(load_job_sql("stream_watermarked_windows"))
        .filter("n_late > 0")
    )
    expected = cells.select("window_start, payment_type, ratecodeid, n_late").fetchall()
    assert expected and Counter(late_counts.fetchall()) == Counter(expected)
