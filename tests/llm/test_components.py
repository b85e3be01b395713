"""Tests for the distributed union-find against a naive set-merging reference implementation."""

import random

from cubemill.llm.components import connected_components
from tests.llm.made_up import components


def test_matches_reference_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *((i, i + 1) for i in range(300)),
        *((1000, i) for i in range(1001, 1400)),
        *((rng.randrange(-500, -1), rng.randrange(-500, -1)) for _ in range(260)),
    ]
    ignored_edges = [(5000, 5000), (5001, None)]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:9], *ignored_edges], "a bigint, b bigint"
    )
    actual = {}
    for node, component_id in connected_components(edges_df).collect():
        actual.setdefault(component_id, []).append(node)
    reference_components = components(
        {node for edge in edges for node in edge}, edges
    ).values()
    expected = (
        component for component in set(reference_components) if len(component) > 1
    )
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))
    assert all(component_id in nodes for component_id, nodes in actual.items())


def test_empty_edges_return_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a bigint, b bigint")).count()
        == 0
    )
