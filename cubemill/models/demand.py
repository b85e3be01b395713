"""Forecast hourly pickups per zone from weekday and weekend demand profiles.

A zone's profile is the share of its trips in each of 48 slots: 24 weekday hours and 24 weekend
hours. Most zones have too few trips for a reliable estimate, but their deviations from the citywide
profile lie along a few principal components, which are estimated across all zones. Only those
components are kept, and each profile is shrunk towards the citywide profile, with stronger
shrinkage for zones with fewer trips.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from cubemill.functions.times import HOUR_SLOTS, hour_slot, time_literal
from cubemill.operators.frames import aggregate
from cubemill.workspace import materialize


def forecast_demand(
    hourly: DataFrame, history: tuple[date, date], horizon: tuple[date, date]
) -> DataFrame:
    """Return ``forecast_trips`` for each hour of the horizon and each zone with historical data.

    Args:
        hourly: ``n_trips`` per ``pulocationid`` and ``pickup_hour``. Missing hours count as 0.
        history: Inclusive training date range. Rows outside it are ignored.
        horizon: Inclusive date range to forecast.
    """
    history_df = hourly.where(
        f"CAST(pickup_hour AS DATE) BETWEEN '{history[0]}' AND '{history[1]}'"
    )
    zones = _with_rates(
        materialize(_compute_zone_profiles(history_df), "rhythms"),
        _median_city_demand(history_df, history),
    )
    return zones.selectExpr(
        "*", f"explode({_hour_sequence(horizon)}) AS pickup_hour"
    ).selectExpr(
        "pulocationid",
        "pickup_hour",
        f"rates[{hour_slot('pickup_hour')}] AS forecast_trips",
    )


def _hour_sequence(date_range: tuple[date, date]) -> str:
    start, end = date_range
    offsets = f"sequence(0, {24 * (end - start).days + 23})"
    return f"transform({offsets}, number -> {time_literal(start)} + number * INTERVAL 1 HOUR)"


def _compute_zone_profiles(history_df: DataFrame) -> DataFrame:
    """Compute each zone's trip count ``n`` and ``shares`` by slot, capping outlier peaks."""
    slots = aggregate(
        history_df,
        ["pulocationid", f"{hour_slot('pickup_hour')} AS slot"],
        "sum(n_trips) - max(n_trips) AS others",
        "max(n_trips) AS peak",
        "coalesce(try_divide(sum(n_trips) - max(n_trips), count(*) - 1), 1) AS usual",
    ).selectExpr("*", "others + least(peak, usual + 4 * sqrt(usual)) AS n")
    zones = aggregate(
        slots,
        ["pulocationid"],
        "sum(n) AS n",
        "map_from_entries(collect_list(struct(slot, n))) AS by_slot",
    )
    shares = f"transform(sequence(0, {HOUR_SLOTS - 1}), slot -> coalesce(by_slot[slot], 0) / n)"
    return zones.selectExpr("pulocationid", "n", f"{shares} AS shares")


def _median_city_demand(
    history_df: DataFrame, history: tuple[date, date]
) -> np.ndarray:
    """Return the median citywide hourly trip count per slot. The median is robust to outages."""
    hour_spine = history_df.sparkSession.sql(
        f"SELECT explode({_hour_sequence(history)}) pickup_hour, 0L n_trips"
    )
    counts = history_df.select("pickup_hour", "n_trips").unionByName(hour_spine)
    hourly = aggregate(counts, ["pickup_hour"], "sum(n_trips) AS n_trips")
    medians = np.zeros(HOUR_SLOTS)
    for slot, n_trips in aggregate(
        hourly, [hour_slot("pickup_hour")], "median(n_trips)"
    ).collect():
        medians[slot] = n_trips
    return medians


def _second_moments(profiles: DataFrame) -> np.ndarray:
    """Sum the outer products of the zones' share vectors, weighted by trip count."""
    by_slot = profiles.selectExpr("*", "posexplode(shares) AS (slot, share)")
    sums = ", ".join(
        f"sum(n * share * shares[{other_slot}])" for other_slot in range(HOUR_SLOTS)
    )
    moments = np.zeros((HOUR_SLOTS, HOUR_SLOTS))
    for slot, row in aggregate(by_slot, ["slot"], f"array({sums})").collect():
        moments[slot] = row
    return moments


def _with_rates(profiles: DataFrame, city_medians: np.ndarray) -> DataFrame:
    """Add ``rates``, the zone's expected trips per hour in each slot."""
    moments = _second_moments(profiles)
    n_zones = max(profiles.count(), 1)
    slot_trips = moments.sum(axis=1)
    n_trips = max(slot_trips.sum(), 1)
    city_profile = slot_trips / n_trips
    rate_factor = np.divide(
        city_medians, slot_trips, out=np.zeros(HOUR_SLOTS), where=slot_trips > 0
    )

    # After scaling, the shares of a zone with n trips have a sampling variance of 1 / n.
    scale = np.sqrt(np.maximum(city_profile, 1e-12))
    covariance = (moments / n_trips - np.outer(city_profile, city_profile)) / np.outer(
        scale, scale
    )
    eigenvalues, components = np.linalg.eigh(covariance)
    # Sampling noise alone produces eigenvalues up to this bound (Marchenko and Pastur, 1967).
    noise = n_zones / n_trips
    is_significant = eigenvalues > noise * (1 + np.sqrt(HOUR_SLOTS / n_zones)) ** 2
    signal = np.where(is_significant, eigenvalues - noise, 0.0)

    @pandas_udf("array<double>")
    def estimate_rates(n: pd.Series, shares: pd.Series) -> pd.Series:
        counts = n.to_numpy()[:, None]
        scores = (np.stack(shares) - city_profile) / scale @ components
        smoothed = (
            city_profile
            + (scores * signal / (signal + 1 / counts)) @ components.T * scale
        )
        return pd.Series(list(counts * smoothed.clip(0) * rate_factor))

    return profiles.withColumn("rates", estimate_rates("n", "shares"))
