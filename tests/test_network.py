"""Tests for zone PageRank and shortest paths against dense-matrix reference implementations."""

import numpy as np
import pytest

from cubemill.jobs import learning
from cubemill.operators.network import compute_shortest_paths
from tests.compare import ask


def floyd_warshall(edges):
    """Compute all-pairs shortest paths by travel time, breaking ties by hop count."""
    zones = sorted({zone for edge in edges for zone in edge[:2]})
    zone_index = {zone: i for i, zone in enumerate(zones)}
    scale = 2 * len(zones)
    costs = np.full((len(zones), len(zones)), np.inf)
    for src, dst, seconds in edges:
        costs[zone_index[src], zone_index[dst]] = seconds * scale + 1
    for via in range(len(zones)):
        costs = np.minimum(costs, costs[:, [via]] + costs[[via], :])
    direct_seconds = {(src, dst): seconds for src, dst, seconds in edges}
    return [
        (src, dst, *divmod(int(cost), scale), direct_seconds.get((src, dst)))
        for src, row in zip(zones, costs)
        for dst, cost in zip(zones, row)
        if src != dst and cost < np.inf
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_flow_rank_matches_power_iteration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = (
        ask(data_dir, "SELECT pulocationid, dolocationid FROM trip_archive")
        .df()
        .to_numpy()
    )
    zones, codes = np.unique(edges, return_inverse=True)
    counts = np.zeros((len(zones), len(zones)))
    np.add.at(counts, tuple(codes.T), 1)
    pickups = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        pickups > 0, counts / np.maximum(pickups, 1), 1 / len(zones)
    )
    scores = np.full(len(zones), 1 / len(zones))
    for _ in range(20):
        scores = 0.15 / len(zones) + 0.85 * scores @ transition_matrix

    actual = np.array(sorted(learning.zone_flow_rank(spark, data_dir).collect()))
    expected = np.column_stack([zones, pickups, counts.sum(axis=0), scores])
    np.testing.assert_allclose(actual, expected, 1e-10)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_quickest_zone_times_match_floyd_warshall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edges = ask(
        data_dir,
        "SELECT pulocationid, dolocationid, list_sort(list(duration))[(count(*) + 1) // 2] "
        "FROM usable_archived WHERE duration > 0 AND pulocationid <> dolocationid "
        "GROUP BY ALL HAVING count(*) >= 3",
    ).fetchall()
    assert sorted(
        learning.quickest_zone_times(spark, data_dir).collect()
    ) == floyd_warshall(edges)


@pytest.mark.parametrize("max_broadcast_links", [0, 100])
def test_shortest_paths_handle_ties_cycles_and_disconnected_components(
    spark, max_broadcast_links
):
    path_edges = [(zone, zone + 1, 10) for zone in range(5)]
    edges = [*path_edges, (0, 2, 20), (0, 5, 51), (5, 0, 1), (8, 9, 7)]
    edges_df = spark.createDataFrame(
        edges, "from_zone int, to_zone int, seconds bigint"
    )
    assert sorted(
        compute_shortest_paths(edges_df, max_broadcast_links).collect()
    ) == floyd_warshall(edges)
