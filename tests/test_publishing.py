"""Tests that publishing and reading shuffle only rows whose keys may overlap across writes."""

import logging

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from cubemill.schema import PICKUP
from cubemill.sinks.parquet import KeyedTable
from cubemill.sinks.serving import ServingLayout, ParquetStore
from cubemill.streaming import publishing
from cubemill.streaming.publishing import Publisher, ServingTable

COUNTS_LAYOUT = ServingLayout(
    "counts", {PICKUP: "timestamp_ntz", "zone": "int", "n": "bigint"}, (PICKUP, "zone")
)


def cells(spark, days, count):
    return spark.createDataFrame([(day,) for day in days], "day int").selectExpr(
        f"make_timestamp_ntz(2016, 1, day, 8, 0, 0) AS {PICKUP}",
        "1 AS zone",
        f"{count}L AS n",
    )


def collect_day_counts(df):
    return sorted(map(tuple, df.select(coalesce(F.day(PICKUP), lit(0)), "n").collect()))


@pytest.fixture
def served(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KeyedTable, "sift_bytes", 0, raising=False)
    return ServingTable(
        spark, ParquetStore(spark, f"{tmp_path}/store"), COUNTS_LAYOUT, str(tmp_path)
    )


@pytest.fixture
def reconciled(monkeypatch):
    """Capture the DataFrames passed to `KeyedTable._reconciled` during a test."""
    captured_dfs = []
    original_reconciled = KeyedTable._reconciled

    def spy(table, df, parts):
        captured_dfs.append(df)
        return original_reconciled(table, df, parts)

    monkeypatch.setattr(KeyedTable, "_reconciled", spy)
    return captured_dfs


def test_read_reconciles_only_days_with_overlapping_writes(spark, served, reconciled):
    served.upsert(cells(spark, [None, 1, 2], 1))
    served.upsert(cells(spark, [None, 2, 3, 3], 2))
    assert collect_day_counts(served.read()) == [(0, 2), (1, 1), (2, 2), (3, 2)]
    assert collect_day_counts(reconciled[-1]) == [(0, 1), (0, 2), (2, 1), (2, 2)]


@pytest.mark.parametrize("compact", [False, True])
def test_rows_for_new_days_are_published_unchanged(
    spark, tmp_path, served, reconciled, compact
):
    source = KeyedTable(
        spark,
        f"{tmp_path}/source",
        COUNTS_LAYOUT.types,
        COUNTS_LAYOUT.key,
        combine={"n": "sum"},
        time=PICKUP,
    )
    publisher = Publisher(source, served, f"{tmp_path}/published")
    source.append(cells(spark, [1, 2], 1))
    publisher.attach()
    source.append(cells(spark, [2, 3], 10))
    if compact:
        source.compact()
    publisher.attach()
    assert collect_day_counts(reconciled[-1]) == (
        [(2, 11), (3, 10)] if compact else [(2, 1), (2, 10)]
    )
    assert collect_day_counts(served.read()) == [(1, 1), (2, 11), (3, 10)]


def test_schema_compatible_rows_are_saved_and_counted_uncached(
    spark, served, monkeypatch, caplog
):
    monkeypatch.setattr(
        publishing, "cached", lambda df: pytest.fail("the rows were cached")
    )
    with caplog.at_level(logging.INFO, publishing.log.name):
        served.upsert(cells(spark, [1, 2, 3], 1))
    assert "3 rows saved" in caplog.text
