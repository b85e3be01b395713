"""Tests for processing a log with out-of-order files in small arrival-time slices."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cubemill.jobs import cubes, load_job_sql, ingest, monitors
from cubemill.jobs.catalog import JOBS
from cubemill.sources.messages import MessageLog
from cubemill.streaming import backlog, runner
from cubemill.streaming.deployment import Deployment, Locations
from cubemill.workspace import new_temp_folder
from tests.compare import assert_same_rows, connect_duckdb
from tests.made_up import add_to_log

STRICT_ORDER_JOBS = [
    "cube_cell_counts",
    "stream_watermarked_windows",
    "stream_demand_alerts",
    "stream_match_reversals",
]
ARRIVAL_ORDER_JOBS = [
    *STRICT_ORDER_JOBS,
    "halt_on_bad_batch",
    "stream_drop_resent_trips",
]


class RecordingOutput:
    """Test sink that records each read's messages and raises after `fail_after` reads."""

    def __init__(self, fail_after=None):
        self.reads, self.fail_after = [], fail_after

    def write(self, read):
        if len(self.reads) == self.fail_after:
            raise OSError("power cut")
        offsets_df = read.lines.select(
            "arrived_at", "partition_no", "msg_offset"
        ).distinct()
        self.reads.append(sorted(offsets_df.collect()))


@pytest.fixture(scope="module")
def shuffled_log(awkward_dir, tmp_path_factory):
    messages = pq.read_table(f"{awkward_dir}/trip_messages.parquet").to_pylist()
    random.Random(0).shuffle(messages)
    log_dir = tmp_path_factory.mktemp("shuffled")
    for file_index in range(3):
        add_to_log(log_dir, messages[file_index::3])
    total_bytes = sum(path.stat().st_size for path in log_dir.iterdir())
    return MessageLog(str(log_dir), slice_bytes=total_bytes // 4 + 1)


def patch_ordered_feed(monkeypatch, log):
    for module in (ingest, cubes, monitors):
        monkeypatch.setattr(module, "ordered_feed", lambda data_dir: log)


@pytest.fixture(scope="module")
def results(spark, awkward_dir, shuffled_log, run_ahead):
    with pytest.MonkeyPatch.context() as monkeypatch:
        patch_ordered_feed(monkeypatch, shuffled_log)
        futures = run_ahead(
            test_slices_give_the_result_of_one_read,
            lambda name: JOBS[name](spark, awkward_dir).toArrow(),
        )
        return {node_id: future.result() for node_id, future in futures.items()}


@pytest.mark.parametrize("name", ARRIVAL_ORDER_JOBS)
def test_slices_give_the_result_of_one_read(request, results, awkward_dir, name):
    assert_same_rows(
        results[request.node.nodeid],
        connect_duckdb(awkward_dir).sql(load_job_sql(name)),
    )


@pytest.mark.parametrize("cut", [{}, {"max_files_per_read": 1, "slice_bytes": None}])
def test_deployment_cell_counts_are_exact_for_unordered_input(
    spark, awkward_dir, shuffled_log, cut
):
    deployment = Deployment(
        spark, Locations.under(new_temp_folder(spark, "deployment"))
    )
    deployment.catch_up(replace(shuffled_log, **cut))
    expected = connect_duckdb(awkward_dir).sql(load_job_sql("cube_cell_counts"))
    assert len(deployment.archive.write_ids()) >= 3
    cell_counts_df = deployment.cell_counts.report()
    assert_same_rows(cell_counts_df, expected.select("cube_name, batch_start, n_cells"))


@pytest.mark.parametrize("name", STRICT_ORDER_JOBS)
def test_out_of_order_read_raises(spark, awkward_dir, shuffled_log, monkeypatch, name):
    patch_ordered_feed(
        monkeypatch, replace(shuffled_log, max_files_per_read=1, slice_bytes=None)
    )
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        JOBS[name](spark, awkward_dir)


def test_backlog_of_unknown_size_resumes_from_failed_slice(
    spark, shuffled_log, tmp_path, monkeypatch
):
    monkeypatch.setattr(backlog, "estimated_bytes", lambda df: None)
    failing_output = RecordingOutput(fail_after=2)
    resumed_output = RecordingOutput()
    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.catch_up(spark, shuffled_log, [failing_output], str(tmp_path))
    runner.catch_up(
        spark, replace(shuffled_log, slice_bytes=None), [resumed_output], str(tmp_path)
    )

    messages_df = shuffled_log.snapshot(spark).select(
        "arrived_at", "partition_no", "msg_offset"
    )
    assert sum(failing_output.reads + resumed_output.reads, []) == sorted(
        messages_df.collect()
    )
    assert len(resumed_output.reads) > 1


def test_slice_files_are_deleted_after_processing(spark, shuffled_log, tmp_path):
    runner.catch_up(spark, shuffled_log, [recorder := RecordingOutput()], str(tmp_path))
    assert len(recorder.reads) == 4 and not any(Path(tmp_path).rglob("*.parquet"))
