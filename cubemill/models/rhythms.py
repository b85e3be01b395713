"""Cluster zones by their daily pickup profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from cubemill.operators.frames import aggregate
from cubemill.workspace import cached, materialize

_HOURS = range(24)
_RESTARTS = 3
_MAX_ATTEMPTS = 20


def build_daily_profiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return ``n_trips`` and ``profile`` (24 hourly shares) for zones meeting ``min_trips``."""
    hourly = aggregate(
        trips, ["pulocationid", "hour(pickup_time) AS hour"], "count(*) AS n"
    )
    shares = ", ".join(f"sum(IF(hour = {hour}, n, 0)) / sum(n)" for hour in _HOURS)
    zones = aggregate(
        hourly, ["pulocationid"], "sum(n) AS n_trips", f"array({shares}) AS profile"
    )
    return zones.filter(f"n_trips >= {min_trips}")


def cluster_profiles(zones: DataFrame, n_clusters: int, seed: int = 0) -> DataFrame:
    """Assign zones to non-empty clusters using k-means.

    If there are at most ``n_clusters`` distinct profiles, each gets its own cluster. Returns
    ``pulocationid``, ``n_trips``, ``cluster_no`` (1-based, ordered by each cluster's lowest zone
    id) and ``centre_distance``, the Euclidean distance from the zone's profile to its centroid.
    """
    zones = materialize(zones, "profiles")
    if zones.select("profile").distinct().count() <= n_clusters:
        labelled = zones.selectExpr("*", "profile AS cluster")
    else:
        labelled = _fit_best_kmeans(zones, n_clusters, seed)
    centroid = ", ".join(f"avg(profile[{hour}])" for hour in _HOURS)
    clusters = aggregate(
        labelled,
        ["cluster"],
        "min(pulocationid) AS first_zone",
        f"array({centroid}) AS centre",
    ).selectExpr(
        "cluster", "centre", "row_number() OVER (ORDER BY first_zone) AS cluster_no"
    )
    squared_distance = " + ".join(
        f"pow(profile[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return labelled.join(clusters, "cluster").selectExpr(
        "pulocationid",
        "n_trips",
        "cluster_no",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def _fit_best_kmeans(zones: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    """Add ``cluster`` using the lowest-cost k-means restart that has no empty clusters."""
    kmeans = KMeans(k=n_clusters, initSteps=3, predictionCol="cluster")
    candidates = []
    features_df = zones.withColumn("features", array_to_vector("profile"))
    with cached(features_df) as training_df:
        for attempt in range(_MAX_ATTEMPTS):
            model = kmeans.setSeed(seed + attempt).fit(training_df)
            if all(model.summary.clusterSizes):
                candidates.append(model)
            if len(candidates) == _RESTARTS:
                break
    if not candidates:
        raise RuntimeError(
            f"k-means found no split into {n_clusters} non-empty clusters"
        )
    return min(candidates, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )
