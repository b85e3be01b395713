"""Tests that lookups still return every match when a pruning limit is exceeded."""

import pytest

from cubemill.jobs import load_job_sql, upkeep
from cubemill.operators import pruning
from tests.compare import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("limit", ["MAX_DAYS", "MAX_BROADCAST_ROWS"])
def test_archived_trips_are_matched_when_limit_is_exceeded(
    spark, awkward_dir, monkeypatch, limit
):
    monkeypatch.setattr(pruning, limit, 2)
    expected = connect_duckdb(awkward_dir).sql(load_job_sql("append_unseen_trips"))
    assert_same_rows(upkeep.append_unseen_trips(spark, awkward_dir), expected)


def test_closest_day_spans_are_merged_when_max_days_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(pruning, "MAX_DAYS", 3)
    days_expr = "explode(array(-9, 1, 2, 4, 50, 53, NULL))"
    days_df = spark.sql(f"SELECT date_from_unix_date(col) AS day FROM {days_expr}")
    spans = pruning.DaySpans.of(days_df, "day")
    assert spans.spans == ((-9, -9), (1, 4), (50, 53))
    assert days_df.filter(spans.contain("day")).count() == spans.n_rows == 7
