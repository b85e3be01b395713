"""Tests for the storage location of temporary and materialized data."""

from pathlib import Path
from unittest import mock

import pytest

from cubemill import workspace
from cubemill.jobs import load_job_sql
from cubemill.jobs.catalog import JOBS
from cubemill.workspace import materialize, new_temp_folder
from tests.compare import assert_same_rows, connect_duckdb


def session_without_shared_folder(master):
    session = mock.MagicMock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )
    assert df.count() == 3


@pytest.mark.parametrize("name", ["stream_drop_resent_trips", "repair_replaced_cells"])
def test_dataframe_too_large_to_cache_is_staged_in_checkpoint_dir(
    spark, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(workspace, "CACHE_BYTES_PER_CORE", 0)
    with mock.patch.object(type(spark.range(1)), "persist", side_effect=AssertionError):
        result_df = JOBS[name](spark, awkward_dir)
    assert_same_rows(result_df, connect_duckdb(awkward_dir).sql(load_job_sql(name)))
    assert not any(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/cached-*"))


def test_dataframe_of_unknown_size_is_not_cached(spark, monkeypatch):
    monkeypatch.setattr(workspace, "estimated_bytes", lambda df: None)
    with workspace.cached(spark.range(3)) as df:
        assert not df.is_cached and df.inputFiles() and df.count() == 3


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_folder(session_without_shared_folder(master), "anything")


def test_local_mode_does_not_require_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    assert new_temp_folder(session, "anything") != new_temp_folder(session, "anything")
