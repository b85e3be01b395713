"""Tests that the archive is a standard Parquet dataset, compatible with any reader."""

from unittest import mock

import duckdb
import pyarrow.dataset
import pytest

from cubemill.folders import Folder
from cubemill.sinks.archive import Archive
from cubemill.sinks.write_ids import make_write_id


@pytest.fixture
def archive(spark, tmp_path):
    return Archive(spark, str(tmp_path), {"id": "bigint"})


def test_all_readers_see_each_row_once_after_retried_and_failed_appends(spark, archive):
    with mock.patch.object(
        Folder, "names", side_effect=AssertionError("a folder was listed")
    ):
        for epoch_id in [*range(980, 1020), 1019]:
            archive.append(
                spark.range(epoch_id, epoch_id + 1, 1, 1), make_write_id(7, epoch_id)
            )
    failing_df = spark.range(0, 80, 1, 8).filter(
        "assert_true(id < 79, 'task lost') IS NULL"
    )
    with pytest.raises(Exception, match="task lost"):
        archive.append(failing_df, make_write_id(7, 1020))

    tables = [
        spark.read.parquet(archive.path).toArrow(),
        spark.read.parquet(archive.path, recursiveFileLookup=True).toArrow(),
        pyarrow.dataset.dataset(archive.path).to_table(),
        duckdb.sql(f"FROM '{archive.path}/**/*.parquet'").to_arrow_table(),
    ]
    for table in tables:
        assert sorted(table["id"].to_pylist()) == list(range(980, 1020))


def test_filters_rows_by_run_id_and_write_id(spark, archive):
    write_ids = [
        make_write_id(1, 0),
        make_write_id(1, 1, 0),
        make_write_id(11, 0),
        "by_hand",
    ]
    for index, write_id in enumerate(write_ids):
        archive.append(spark.range(index, index + 1), write_id)
    assert sorted(archive.write_ids()) == sorted(write_ids)
    assert archive.read(without=write_ids[0], run_id=1).collect() == [(1,)]
    assert sorted(archive.written_by(*write_ids[2:]).collect()) == [(2,), (3,)]
