"""Machine learning and graph analytics jobs for zones, tariffs and trips."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import read_archived_trips, feed, read_valid_archived_trips
from cubemill.models.anomalies import NormalTrips
from cubemill.models.demand import forecast_demand
from cubemill.models.fares import fit_tariffs, filter_plausible_trips
from cubemill.models.linear import CardModel, DurationModel
from cubemill.models.rhythms import cluster_profiles, build_daily_profiles
from cubemill.operators import network
from cubemill.operators.frames import aggregate
from cubemill.operators.parsing import parse_messages, filter_valid_trips
from cubemill.operators.trips import filter_by_pickup_date, usable_trips
from cubemill.schema import CARD, CASH, PICKUP, POSITION, ROUTE, UNKNOWN_PAYMENT
from cubemill.streaming.landing import land_stream
from cubemill.task_sizes import materialize_summary
from cubemill.workspace import new_temp_folder

# Train/test cutoff: models train on earlier pickups and score pickups from this date onward.
FIRST_SCORED_DAY = date(2016, 1, 25)


def zone_flow_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Rank zones by PageRank on the origin-destination graph of archived trips.

    The scores sum to 1.
    """
    return network.compute_zone_pagerank(
        read_archived_trips(spark, data_dir), iterations
    )


def quickest_zone_times(
    spark: SparkSession, data_dir: str, min_trips: int = 3
) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips.

    Each route with at least ``min_trips`` trips is an edge weighted by their median duration.
    """
    edges = network.build_travel_time_edges(
        read_valid_archived_trips(spark, data_dir), min_trips
    )
    return network.compute_shortest_paths(edges)


def fare_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, price per mile and price per minute for each rate code.

    Tariffs are fitted on plausible trips. A large ``rmse`` indicates a rate code with no fixed
    tariff.
    """
    return fit_tariffs(read_valid_archived_trips(spark, data_dir))


def trip_duration_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the duration of held-out trips from their pickup time, pickup zone and distance.

    The model is trained only on pickups before ``first_scored_day`` to avoid data leakage.
    """
    trips = filter_plausible_trips(read_valid_archived_trips(spark, data_dir))
    is_train = f"{PICKUP} < '{first_scored_day}'"
    test_df = trips.filter(f"NOT {is_train}").selectExpr(
        "pickup_time", *ROUTE, "trip_distance", "duration AS actual_seconds"
    )
    return DurationModel.fit(trips.filter(is_train)).predict(test_df)


def payment_type_model(
    spark: SparkSession, data_dir: str, first_scored_day: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict card payment probability for held-out trips and all trips of unknown payment type.

    The result can be used to allocate unknown payments in the payment cube. Training uses only
    pickups before ``first_scored_day`` and excludes amounts, since tips would leak the label.
    """
    trips = read_valid_archived_trips(spark, data_dir)
    is_train = f"{PICKUP} < '{first_scored_day}'"
    is_labeled = f"payment_type IN ({CARD}, {CASH})"
    scoring_df = trips.filter(
        f"{is_labeled} AND NOT {is_train} OR payment_type = {UNKNOWN_PAYMENT}"
    )
    return CardModel.fit(trips.filter(f"{is_labeled} AND {is_train}")).predict(
        scoring_df.selectExpr(
            "pickup_time", *ROUTE, "passenger_count", "trip_distance", "payment_type"
        )
    )


def zone_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2016, 1, 1),
    first_scored_day: date = FIRST_SCORED_DAY,
) -> DataFrame:
    """Forecast one week of hourly pickups per zone and return them with the actual counts.

    Trips are deduplicated so that resends and replays do not inflate demand.
    """
    history = (first_day, first_scored_day - timedelta(days=1))
    horizon = (first_scored_day, first_scored_day + timedelta(days=6))
    trips = filter_by_pickup_date(
        read_archived_trips(spark, data_dir), history[0], horizon[1]
    ).distinct()
    key_cols = ["pulocationid", "pickup_hour"]
    hourly_counts = materialize_summary(
        trips, aggregate(usable_trips(trips), key_cols, "count(*) AS n_trips"), "demand"
    )
    return (
        forecast_demand(hourly_counts, history, horizon)
        .join(hourly_counts, key_cols, "left")
        .selectExpr(*key_cols, "coalesce(n_trips, 0) AS actual_trips", "forecast_trips")
    )


def zone_profile_clusters(
    spark: SparkSession, data_dir: str, n_clusters: int = 4, min_trips: int = 50
) -> DataFrame:
    """Cluster zones by daily demand profile to derive a roll-up level for the location cube."""
    profiles = build_daily_profiles(
        read_valid_archived_trips(spark, data_dir), min_trips
    )
    return cluster_profiles(profiles, n_clusters)


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streamed trips against a baseline fitted on the archive to detect faulty meters.

    ``main_signal`` names a trip's most anomalous feature, and ``is_anomaly`` flags outliers that
    would distort the cubes' means.
    """
    model = NormalTrips.learn(read_archived_trips(spark, data_dir))
    trips = filter_valid_trips(parse_messages(feed(spark, data_dir).stream(spark)))
    scores = model.score(trips).selectExpr(
        *POSITION,
        "sender",
        "vendorid",
        PICKUP,
        "ratecodeid",
        "trip_distance",
        "fare_amount",
        "total_amount",
        "anomaly_score",
        "main_signal",
        "is_anomaly",
    )
    return land_stream(scores, output_dir or new_temp_folder(spark, "anomaly-scores"))
