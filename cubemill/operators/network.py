"""Graph algorithms with zones as nodes and travelled routes as edges."""

import heapq
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.running import compute_exact_percentiles
from cubemill.operators.trips import with_duration
from cubemill.workspace import iterate, materialize

# Graphs with up to this many edges (tens of MB) are broadcast to the executors.
MAX_BROADCAST_EDGES = 500_000

_ITERATIONS_PER_PLAN = 7
# Sentinel outside the range of zone ids, which are 32-bit.
_DANGLING_POOL_NODE = 2**32


def compute_zone_pagerank(
    trips: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each zone, weighting edges by trip count.

    A dangling node (a zone without pickups) distributes its score uniformly to all zones. Returns
    ``locationid``, ``n_pickups``, ``n_dropoffs`` and ``flow_score``.
    """
    endpoints = ["BIGINT(pulocationid) AS source", "BIGINT(dolocationid) AS target"]
    routes = materialize(aggregate(trips, endpoints, "count(*) AS n"), "routes")
    visits = routes.selectExpr(
        "stack(2, source, n, 0L, target, 0L, n) AS (zone, left, came)"
    )
    zones = aggregate(
        visits, ["zone"], "sum(left) AS n_pickups", "sum(came) AS n_dropoffs"
    )
    n_zones, n_dangling = zones.selectExpr(
        "count(*)", "count_if(n_pickups = 0)"
    ).first()
    uniform_share = 1 / max(n_zones, 1)

    # Track the total score of dangling nodes in one virtual node linked to every zone. This avoids
    # both an edge from each dangling node to each zone and a separate job per iteration.
    nodes = union_all(
        [
            zones.selectExpr("zone AS node", f"{uniform_share}D AS size"),
            trips.sparkSession.sql(
                f"SELECT {_DANGLING_POOL_NODE} AS node, {uniform_share * n_dangling}D AS size"
            ),
        ]
    )
    edges = materialize(_build_pagerank_edges(routes, zones, nodes), "flow-edges")
    score_expr = expr(
        f"sum({1 - damping}D * restart + {damping}D * share * score) AS score"
    )

    def propagate_scores(scores: DataFrame) -> DataFrame:
        return (
            edges.join(scores, "source")
            .groupBy(expr("target AS source"))
            .agg(score_expr)
        )

    initial_scores = nodes.selectExpr("node AS source", "size AS score")
    scores = iterate(initial_scores, propagate_scores, iterations, _ITERATIONS_PER_PLAN)
    return zones.join(scores, expr("zone = source")).selectExpr(
        "INT(zone) AS locationid", "n_pickups", "n_dropoffs", "score AS flow_score"
    )


def _build_pagerank_edges(
    routes: DataFrame, zones: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Build edges weighted by ``share``. One edge per node also holds its ``restart`` weight."""
    route_edges = routes.join(zones, expr("source = zone")).selectExpr(
        "source", "target", "n / n_pickups AS share", "0D AS restart"
    )
    dangling = zones.filter("n_pickups = 0").selectExpr("zone AS target")
    pool_in_edges = route_edges.join(dangling, "target", "left_semi").withColumn(
        "target", lit(_DANGLING_POOL_NODE)
    )
    pool_out_edges = nodes.selectExpr(
        f"{_DANGLING_POOL_NODE} AS source",
        "node AS target",
        "size AS share",
        "size AS restart",
    )
    return union_all([route_edges, pool_in_edges, pool_out_edges])


def build_travel_time_edges(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the median travel ``seconds`` between distinct zones with at least ``min_trips``."""
    interzone_trips = with_duration(
        trips.filter("pulocationid <> dolocationid")
    ).filter("duration > 0")
    histogram = aggregate(
        interzone_trips,
        ["pulocationid AS from_zone", "dolocationid AS to_zone", "duration AS value"],
        "count(*) AS n",
    )
    links = compute_exact_percentiles(
        histogram, ["from_zone", "to_zone"], {"seconds": 50}, "sum(n) AS n"
    )
    return links.filter(f"n >= {min_trips}").drop("n")


def compute_shortest_paths(
    links: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Compute the shortest travel time for all reachable zone pairs, breaking ties by fewest hops.

    A graph with at most ``max_broadcast_edges`` edges is broadcast and the source zones are
    partitioned across tasks. Larger graphs use iterative joins, extending paths until convergence.
    """
    links = materialize(links, "links")
    solve = (
        _shortest_paths_broadcast
        if links.count() <= max_broadcast_edges
        else _shortest_paths_iterative
    )
    direct_edges = links.withColumnRenamed("seconds", "direct_seconds")
    return solve(links).join(direct_edges, ["from_zone", "to_zone"], "left")


def _shortest_paths_broadcast(links: DataFrame) -> DataFrame:
    sc = links.sparkSession.sparkContext
    adjacency = defaultdict(list)
    columns = links.toArrow().to_pydict()
    for src, dst, seconds in zip(
        columns["from_zone"], columns["to_zone"], columns["seconds"]
    ):
        adjacency[src].append((dst, seconds))
    broadcast_adjacency = sc.broadcast(dict(adjacency))

    # Nested so that it is serialized by value and shipped to the executors with the job.
    def run_dijkstra(batches):
        import pyarrow as pa

        for src in (
            zone for batch in batches for zone in batch["from_zone"].to_pylist()
        ):
            min_costs, queue = {src: (0, 0)}, [(0, 0, src)]
            while queue:
                seconds, n_hops, zone = heapq.heappop(queue)
                if min_costs[zone] < (seconds, n_hops):
                    continue
                for dst, edge_seconds in broadcast_adjacency.value.get(zone, ()):
                    cost = (seconds + edge_seconds, n_hops + 1)
                    if dst not in min_costs or cost < min_costs[dst]:
                        min_costs[dst] = cost
                        heapq.heappush(queue, (*cost, dst))
            del min_costs[src]
            yield pa.record_batch(
                {
                    "from_zone": pa.array([src] * len(min_costs), pa.int32()),
                    "to_zone": pa.array(list(min_costs), pa.int32()),
                    "best_seconds": pa.array(
                        [cost[0] for cost in min_costs.values()], pa.int64()
                    ),
                    "n_links": pa.array(
                        [cost[1] for cost in min_costs.values()], pa.int32()
                    ),
                }
            )

    sources = links.select("from_zone").distinct().repartition(sc.defaultParallelism)
    return sources.mapInArrow(
        run_dijkstra, "from_zone int, to_zone int, best_seconds bigint, n_links int"
    )


def _shortest_paths_iterative(links: DataFrame) -> DataFrame:
    next_hops = links.selectExpr(
        "from_zone AS to_zone", "to_zone AS next_zone", "seconds"
    )
    paths = links.selectExpr(
        "from_zone",
        "to_zone",
        "seconds AS best_seconds",
        "1 AS n_links",
        "true AS improved",
    )
    while not (frontier := paths.filter("improved")).isEmpty():
        extended_paths = frontier.join(next_hops, "to_zone").selectExpr(
            "from_zone",
            "next_zone AS to_zone",
            "best_seconds + seconds AS best_seconds",
            "n_links + 1 AS n_links",
            "improved",
        )
        candidates = union_all(
            [paths.withColumn("improved", lit(False)), extended_paths]
        )
        best_paths = aggregate(
            candidates.filter("from_zone <> to_zone"),
            ["from_zone", "to_zone"],
            "min(struct(best_seconds, n_links, improved)) AS best",
        )
        paths = materialize(
            best_paths.select("from_zone", "to_zone", "best.*"), "chains"
        )
    return paths.drop("improved")
