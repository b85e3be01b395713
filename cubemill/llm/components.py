"""Distributed union-find using only DataFrame operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from cubemill.llm.corpus import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node of an undirected edge list (``a``, ``b``).

    Each component is labelled with one of its nodes. Duplicate edges are allowed; self-loops and
    edges with a null endpoint are ignored. Isolated nodes are omitted from the result.

    Each iteration merges every node into a pseudorandom parent at most two hops away and contracts
    the edges onto the parents. Reseeding shrinks any graph, including long chains, by a constant
    factor per iteration. Path compression is applied at the end. The neighbours of a high-degree
    node are aggregated before the shuffle and never collected into a list.
    """
    edges = _distinct_edges(input_edges)
    levels = []
    while not edges.isEmpty():
        parents = _choose_parents(edges, seed=len(levels))
        levels.append(parents)
        edges = _distinct_edges(relabel(relabel(edges, "a", parents), "b", parents))
    if not levels:
        return edges.select(col("a").alias("node"), col("b").alias("component"))
    roots = levels.pop()
    while levels:
        roots = relabel(levels.pop(), "component", roots)
    return stage(roots, "components")


def relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component label, if it has one."""
    labels = components.select(
        col("node").alias(column), col("component").alias("_root")
    )
    joined = df.join(labels, column, "left")
    return joined.withColumn(column, coalesce("_root", column)).select(*df.columns)


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a <> b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return stage(normalized.distinct(), "edges")


def _choose_parents(edges: DataFrame, seed: int) -> DataFrame:
    """Choose each node's parent by seeded hash.

    The candidates are the node's lowest-hash neighbour and that neighbour's own lowest-hash
    neighbour. Taking the one with the lower hash contracts a star graph in a single iteration.
    """
    neighbours = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    min_by_hash = expr(f"min_by(other, xxhash64(other, {seed})) AS near")
    min_neighbours = stage(neighbours.groupBy("node").agg(min_by_hash), "hooks")
    paths = min_neighbours.join(min_neighbours.toDF("near", "far"), "near")
    parent_expr = (
        f"IF(xxhash64(near, {seed}) < xxhash64(far, {seed}), near, far) AS component"
    )
    return stage(paths.selectExpr("node", parent_expr), "parents")
