"""Tests for curriculum mixing: token targets, upsampling and source proportions over time."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from cubemill.llm import mixing
from cubemill.llm.jobs import tiered_curriculum
from cubemill.llm.mixing import mix_in_training_order, mix_sources, allocate_budget
from tests.llm.made_up import documents, make_edge_case_rows

SCHEDULES = {"fading": (4, 0, 0), "steady": 1, "late": (0, 0, 6), None: (0, 9, 0)}


@pytest.fixture(scope="module")
def sized(spark):
    source_expr = "IF(id < 60, NULL, array('fading', 'steady', 'late', 'unused')[id % 4]) AS source"
    return spark.range(6000).selectExpr(
        "id AS doc_id", source_expr, "id * 7 % 50 AS tokens"
    )


def test_allocate_budget_redistributes_excess():
    allocations = allocate_budget(
        100, np.array([6.0, 3, 1, 0]), np.array([10.0, 50, 500, 500])
    )
    assert allocations.tolist() == [10, 50, 40, 0]
    assert allocate_budget(100, np.ones(2), np.array([1.0, 2])).tolist() == [1, 2]


def test_each_source_tracks_cumulative_demand(sized):
    mix = mix_sources(sized, SCHEDULES, col("tokens"))
    rows = mix.documents.collect()
    sources = {row.source: row for row in mix.sources.collect()}
    rest = sum(s.source_size for s in sources.values()) - 3 * sources[None].source_size
    targets = {
        "fading": rest * 2 / 7,
        "steady": rest * 2 / 7,
        "late": rest * 3 / 7,
        "unused": 0,
    }
    targets[None] = 3 * sources[None].source_size
    assert {name: source.target for name, source in sources.items()} == pytest.approx(
        targets
    )

    time_grid, demand = np.linspace(0, 2, 200_001), {}
    for name, schedule in SCHEDULES.items():
        weights = np.interp(time_grid, [0, 1, 2], np.broadcast_to(schedule, 3))
        demand[name] = targets[name] * np.cumsum(weights) / weights.sum()
    offsets = np.cumsum([row.tokens for row in rows])
    for name in SCHEDULES:
        sampled = np.cumsum([row.tokens * (row.source == name) for row in rows])
        assert (
            np.abs(
                sampled - np.interp(offsets, sum(demand.values()), demand[name])
            ).max()
            < 100
        )
        assert abs(sampled[-1] - targets[name]) <= 25
    positions = np.array([row.position for row in rows])
    assert (np.diff(positions) >= 0).all() and np.abs(positions - offsets).max() < 125
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert {row.epoch for row in rows} == {0, 1, 2} and "unused" not in {
        row.source for row in rows
    }


def test_order_depends_on_seed_not_partitioning(sized):
    def collect_mix(df, seed):
        return mix_sources(df, SCHEDULES, col("tokens"), seed=seed).documents.collect()

    assert (
        collect_mix(sized.repartition(5), 1)
        == collect_mix(sized, 1)
        != collect_mix(sized, 2)
    )


def test_preserves_columns_of_edge_case_rows(spark):
    df = documents(spark, make_edge_case_rows()).withColumn("position", lit("mine"))
    mixed_df = mix_in_training_order(df, tiered_curriculum)
    output_counts = Counter(mixed_df.collect())
    input_counts = Counter(df.collect())
    assert mixed_df.dtypes == df.dtypes
    upsampled = [
        row for row in input_counts if row.source != "b" and (row.text or "").strip()
    ]
    assert all(output_counts[row] == 3 * input_counts[row] for row in upsampled)
    assert all(n <= 3 * input_counts[row] for row, n in output_counts.items())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_input_without_tokens_returns_no_rows(spark, rows):
    assert mix_in_training_order(documents(spark, rows), tiered_curriculum).count() == 0


def test_rejects_negative_weights_and_too_many_sources(sized, monkeypatch):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(sized, {"late": (1, -1)}, col("tokens"))
    monkeypatch.setattr(mixing, "MAX_SOURCES", 4)
    with pytest.raises(ValueError, match="more than 4 sources"):
        mix_sources(sized, SCHEDULES, col("tokens"))
