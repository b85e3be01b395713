"""Tests for atomic, idempotent writes to Parquet tables."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cubemill.operators.trips import readable_trips
from cubemill.plans.presets import PAYMENT
from cubemill.sinks.cubes import LatestCube
from cubemill.sinks.parquet import KeyedTable, ParquetTable, open_totals_table
from cubemill.sinks.write_ids import make_write_id
from cubemill.sources.tables import read_table
from cubemill.streaming.keyed_trips import KeyedTrips

ID_TYPES = {"id": "bigint"}


def ids(df):
    return sorted(row.id for row in df.collect())


def list_part_folders(table):
    return sorted(str(path) for path in Path(table.path).glob("part-*"))


def read_rows_by_file(table, *columns):
    """Return the rows of each data file in storage order."""
    arrow_tables = map(pq.read_table, Path(table.path).rglob("*.parquet"))
    return [
        list(zip(*data.select(columns).to_pydict().values())) for data in arrow_tables
    ]


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table, 100%"), ID_TYPES)


def test_reopening_preserves_rows_and_rejects_schema_mismatch(spark, table):
    assert table.read().dtypes == [("id", "bigint")] and ids(table.read()) == []
    table.append(spark.range(2))
    assert ids(ParquetTable(spark, table.path, ID_TYPES).read()) == [0, 1]
    with pytest.raises(ValueError, match="different table"):
        ParquetTable(spark, table.path, {"id": "int"})


def test_append_is_idempotent_per_write_id(spark, table):
    table.append(spark.range(2), "first")
    ParquetTable(spark, table.path, ID_TYPES).append(spark.range(2), "first")
    table.append(spark.range(1), "second")
    assert ids(table.read()) == [0, 0, 1]
    assert ids(table.read(before="second")) == [0, 1]
    assert ids(table.written_by("second")) == [0]


def test_failed_write_leaves_rows_unchanged(spark, table):
    table.append(spark.range(2))
    failing_df = spark.range(0, 80, 1, 8).filter(
        "assert_true(id < 79, 'task lost') IS NULL"
    )
    with pytest.raises(Exception, match="task lost"):
        table.replace(failing_df, "swap")
    assert ids(table.read()) == [0, 1]
    table.replace(table.read().selectExpr("id + 10 AS id"), "swap")
    assert ids(table.read()) == [10, 11]
    assert len(table.unused_folders()) == 2


def test_small_parts_are_merged_without_changing_totals(spark, tmp_path):
    table = open_totals_table(spark, str(tmp_path), ID_TYPES, {"n": "bigint"})
    table.merge_fan_in = 2
    for i in range(9):
        table.append(spark.range(3).selectExpr("id", "1 AS n"), f"write{i}")
    assert sorted(table.read().collect()) == [(0, 9), (1, 9), (2, 9)]
    assert len(list_part_folders(table)) - len(table.unused_folders()) == 2


def test_writer_deletes_only_its_own_superseded_parts(spark, table):
    table.append(spark.range(1))
    (existing_part,) = list_part_folders(table)
    reopened = ParquetTable(spark, table.path, ID_TYPES)
    reopened.grace_seconds = 0
    for n_rows in range(2, 6):
        reopened.replace(spark.range(n_rows))
    assert (
        existing_part in list_part_folders(table) and len(list_part_folders(table)) == 3
    )
    assert ids(table.read()) == [0, 1, 2, 3, 4]


def test_compaction_preserves_last_write_id(spark, table):
    table.append(spark.range(1), "first")
    table.append(spark.range(2), "second")
    table.compact()
    table.append(spark.range(2), "second")
    assert ids(table.read()) == [0, 0, 1]
    assert ids(table.read(before="second")) == [0]


def test_write_ids_are_retained_after_parts_are_deleted(spark, table):
    table.merge_fan_in, table.grace_seconds = 3, 0
    write_ids = ["seed", *(make_write_id(1, batch_id) for batch_id in range(8, 15))]
    for write_id in write_ids:
        table.append(spark.range(1), write_id)
    assert not any(
        "seed" in folder or "read8" in folder for folder in list_part_folders(table)
    )
    reopened = ParquetTable(spark, table.path, ID_TYPES)
    assert all(map(reopened.holds, write_ids))
    assert not any(
        map(reopened.holds, [make_write_id(1, 15), make_write_id(2, 0), "other", None])
    )


def test_upsert_keeps_highest_version_regardless_of_write_order(spark, tmp_path):
    schema = {"id": "int", "version": "int", "text": "string"}
    table = KeyedTable(spark, str(tmp_path), schema, ["id"], version=["version"])
    initial_values = "(1, 5, 'new'), (1, 4, 'old'), (NULL, NULL, 'old')"
    for values in (initial_values, "(1, 3, 'old'), (NULL, 0, 'new')"):
        table.append(
            spark.sql(f"FROM VALUES {values} AS rows(id, version, text) SELECT *")
        )
    assert set(table.read().collect()) == {(1, 5, "new"), (None, 0, "new")}


def test_cells_are_clustered_by_pickup_in_serving_order(spark, sample_dir, tmp_path):
    cube = LatestCube(spark, str(tmp_path), PAYMENT)
    cube.seed(readable_trips(read_table(spark, sample_dir, "trip_archive")))
    rows_by_file = read_rows_by_file(cube, *PAYMENT.key)
    for rows in rows_by_file:
        assert rows == sorted(rows, key=lambda cell: (cell[0], -cell[1], cell[2]))
    pickups = [pickup for rows in rows_by_file for pickup in {cell[0] for cell in rows}]
    assert len(pickups) == len(set(pickups)) > 1_000


def test_keyed_trips_are_sorted_by_amount_then_descending_pickup(
    spark, sample_dir, tmp_path
):
    store = KeyedTrips(spark, str(tmp_path))
    store.load(
        read_table(spark, sample_dir, "trip_archive").filter("NOT isnan(total_amount)")
    )
    for rows in read_rows_by_file(store.table, *store.table.key):
        sort_keys = [
            (amount, datetime.max - datetime.fromisoformat(ts)) for amount, ts in rows
        ]
        assert sort_keys == sorted(sort_keys)
