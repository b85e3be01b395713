"""Tests for ML models, evaluated on held-out trips."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from cubemill.jobs import learning
from tests import made_up
from tests.compare import ask, assert_same_rows

VALID_TRIPS_SQL = (
    "FROM usable_archived "
    "WHERE duration BETWEEN 60 AND 10800 AND trip_distance > 0 AND trip_distance <= 100"
)
parametrize_datasets = pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])


def make_trip(minutes, miles, fare, start=datetime(2016, 1, 5, 12), **overrides):
    end = start + timedelta(minutes=minutes)
    return made_up.trip(start, end, trip_distance=miles, fare_amount=fare, **overrides)


def test_fare_model_recovers_coefficients_or_returns_null_when_collinear(
    spark, tmp_path
):
    features = [(1 + n % 7, 1.0 + n % 5) for n in range(35)]
    trips = [
        *(make_trip(t, x, 2.5 + 2 * x + 0.5 * t, ratecodeid=1) for t, x in features),
        *(make_trip(t, x, 52.0, ratecodeid=2) for t, x in features),
        *(make_trip(t, 0.1 + 0.3 * t, x, ratecodeid=3) for t, x in features),
        *(make_trip(t, 0.7, x, ratecodeid=4) for t, x in features),
        *(make_trip(t, x, 9.0, ratecodeid=5) for t, x in features[:29]),
    ]
    rows = learning.fare_model(
        spark, made_up.write_tables(tmp_path, trip_archive=trips)
    ).collect()
    assert {row.ratecodeid: row[2:] for row in rows} == {
        1: pytest.approx((2.5, 2, 0.5, 0), abs=1e-6),
        2: pytest.approx((52, 0, 0, 0), abs=1e-6),
        3: (None,) * 4,
        4: (None,) * 4,
    }


@parametrize_datasets
def test_duration_model_predicts_held_out_trips(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = learning.trip_duration_model(spark, data_dir).toArrow()
    feature_cols = "pickup_time, pulocationid, dolocationid, trip_distance"
    holdout_sql = f"SELECT {feature_cols}, duration AS actual_seconds {VALID_TRIPS_SQL} AND pickup_day >= '2016-01-25'"
    assert_same_rows(result.drop("predicted_seconds"), ask(data_dir, holdout_sql))
    predicted = result["predicted_seconds"].to_numpy()
    actual = result["actual_seconds"].to_numpy()
    assert np.all(np.isfinite(predicted) & (predicted > 0))
    if tables == "sample_dir":
        baseline_sql = (
            f"SELECT median(duration) {VALID_TRIPS_SQL} AND pickup_day < '2016-01-25'"
        )
        [(median,)] = ask(data_dir, baseline_sql).fetchall()
        assert np.abs(predicted - actual).mean() <= 0.3 * np.abs(median - actual).mean()


@parametrize_datasets
def test_payment_model_classifies_card_vs_cash(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = learning.payment_type_model(spark, data_dir).toArrow()
    scored_trips_sql = (
        f"SELECT {', '.join(result.column_names[:-1])} FROM usable_archived "
        "WHERE payment_type = 5 OR payment_type IN (1, 2) AND pickup_day >= '2016-01-25'"
    )
    assert_same_rows(result.drop("card_probability"), ask(data_dir, scored_trips_sql))
    predictions = result.select(["payment_type", "card_probability"]).to_pandas()
    assert predictions.card_probability.between(0, 1).all()
    if tables == "sample_dir":
        labeled = predictions[predictions.payment_type != 5]
        card_ranks = labeled.card_probability.rank()[labeled.payment_type == 1]
        auc = (card_ranks.mean() - (len(card_ranks) + 1) / 2) / (
            len(labeled) - len(card_ranks)
        )
        assert auc >= 0.75


@pytest.mark.parametrize("payment_type", [1, 2])
def test_models_handle_single_training_row(spark, tmp_path, payment_type):
    trips = [
        make_trip(10, 2.0, 9.0, payment_type=payment_type),
        make_trip(20, 3.0, 9.0, datetime(2016, 1, 26), pulocationid=-9),
    ]
    data_dir = made_up.write_tables(tmp_path, trip_archive=trips)
    (duration_row,) = learning.trip_duration_model(spark, data_dir).collect()
    (payment_row,) = learning.payment_type_model(spark, data_dir).collect()
    forecast = learning.zone_demand_forecast(spark, data_dir).toPandas()
    assert duration_row.predicted_seconds == pytest.approx(600, rel=0.01)
    assert (payment_row.card_probability > 0.5) == (payment_type == 1)
    assert len(forecast) == 168 and forecast.forecast_trips.between(0, 1).all()


def test_training_counts_duplicate_trips(spark, tmp_path):
    train_trips = [make_trip(10, 2.0, 9.0, payment_type=1)] * 3 + [
        make_trip(160, 2.0, 9.0, payment_type=2)
    ]
    holdout_trip = make_trip(20, 2.0, 9.0, datetime(2016, 1, 26, 12))
    data_dir = made_up.write_tables(tmp_path, trip_archive=[*train_trips, holdout_trip])
    (duration_row,) = learning.trip_duration_model(spark, data_dir).collect()
    (payment_row,) = learning.payment_type_model(spark, data_dir).collect()
    assert duration_row.predicted_seconds == pytest.approx(1200, rel=0.01)
    assert payment_row.card_probability == pytest.approx(0.75, abs=0.01)


@parametrize_datasets
def test_demand_forecast_beats_seasonal_naive_and_mean_baselines(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    hours = pd.date_range("2016-01-01", "2016-01-31 23:00", freq="h", unit="us")
    january_filter = "pickup_day BETWEEN '2016-01-01' AND '2016-01-31'"
    trips = ask(
        data_dir, f"SELECT DISTINCT * FROM usable_archived WHERE {january_filter}"
    ).df()
    counts = pd.crosstab(trips.pulocationid, trips.pickup_hour).reindex(
        columns=hours, fill_value=0
    )
    counts = counts[counts.iloc[:, :576].sum(axis=1) > 0]
    history, actual = np.split(counts.to_numpy(), [576], axis=1)

    rows = sorted(learning.zone_demand_forecast(spark, data_dir).collect())
    assert [row[:2] for row in rows] == [
        (z, hour) for z in counts.index for hour in hours[576:]
    ]
    assert [row.actual_trips for row in rows] == actual.ravel().tolist()
    forecast = np.reshape([row.forecast_trips for row in rows], actual.shape)
    assert np.all(np.isfinite(forecast) & (forecast >= 0))
    if tables == "sample_dir":
        for baseline in (history[:, -168:], history.mean(axis=1, keepdims=True)):
            assert ((forecast - actual) ** 2).sum() <= 0.8 * (
                (baseline - actual) ** 2
            ).sum()


@parametrize_datasets
def test_zone_clusters_have_low_inertia_and_ordered_ids(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = ask(
        data_dir, "SELECT pulocationid, hour(pickup_time) AS h FROM usable_archived"
    ).df()
    counts = pd.crosstab(trips.pulocationid, trips.h)
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    zones = learning.zone_profile_clusters(spark, data_dir).toPandas()
    zones = zones.set_index("pulocationid").sort_index()
    assert zones.n_trips.to_dict() == counts.sum(axis=1).to_dict()
    assert zones.cluster_no.drop_duplicates().tolist() == [1, 2, 3, 4]
    residuals = profiles - profiles.groupby(zones.cluster_no).transform("mean")
    np.testing.assert_allclose(
        zones.centre_distance, np.linalg.norm(residuals, axis=1), atol=1e-12
    )
    if tables == "sample_dir":
        assert (residuals**2).sum().sum() <= 0.3 * (
            (profiles - profiles.mean()) ** 2
        ).sum().sum()


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path):
    trips = [
        made_up.trip(f"2016-01-01 {hour:02d}:00:00", pulocationid=zone)
        for zone, hour in enumerate([9, 3, 9, 3, 3, 9])
        for _ in range(50 + zone)
    ]
    data_dir = made_up.write_tables(tmp_path, trip_archive=trips)
    zones_df = learning.zone_profile_clusters(spark, data_dir)
    assert [row[2:] for row in sorted(zones_df.collect())] == [
        (n, 0) for n in [1, 2, 1, 2, 2, 1]
    ]


def test_anomalous_trips_are_flagged_with_expected_signal(spark, sample_dir, tmp_path):
    normal_trip = make_trip(10, 2.5, 10.5, total_amount=12.3)
    # Synthetic anomalies, keyed by the signal each should trigger.
    anomalies = {
        "fare_off_tariff": {"fare_amount": 105.0, "total_amount": 106.8},
        "total_off_charges": {"total_amount": 15.3},
        "tip_share": {"tip_amount": 90.0, "total_amount": 101.3},
        "not_finite": {"extra": made_up.NAN},
        "unreadable_time": {"tpep_dropoff_datetime": ""},
        "speed": {"ratecodeid": 1234, "trip_distance": 9_000.0},
    }
    body = "\n".join(
        made_up.to_csv_line({**normal_trip, **overrides})
        for overrides in [{}, *anomalies.values()]
    )
    data_dir = made_up.write_tables(
        tmp_path,
        trip_archive=pq.read_table(f"{sample_dir}/trip_archive.parquet").to_pylist(),
        trip_messages=[made_up.message(0, datetime(2016, 2, 1), body)],
    )
    normal_row, *anomaly_rows = (
        learning.trip_anomaly_scores(spark, data_dir).orderBy("line_no").collect()
    )
    assert not normal_row.is_anomaly
    assert [(row.main_signal, row.is_anomaly) for row in anomaly_rows] == [
        (signal, True) for signal in anomalies
    ]


@parametrize_datasets
def test_every_streamed_trip_has_anomaly_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scores = learning.trip_anomaly_scores(spark, data_dir).toPandas()
    assert [(len(scores),)] == ask(data_dir, "SELECT count(*) FROM streamed").fetchall()
    assert scores.anomaly_score.between(0, 1_000).all()
    if tables == "sample_dir":
        assert 0.005 < scores.is_anomaly.mean() < 0.05
