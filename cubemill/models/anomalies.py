"""Trip anomaly scoring against historical baselines for each rate code.

Each *signal* is a feature that stays in a narrow band when the meter works correctly, such as speed
or the fare's residual from the tariff. Bands are estimated from percentiles, making them robust to
outliers in the archive. A trip's score is its largest deviation, roughly in standard deviations.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cubemill.functions.numbers import all_finite, is_finite, signed_log
from cubemill.models.fares import fit_tariffs
from cubemill.operators.frames import aggregate, aggregate_subsets, compute_once
from cubemill.operators.running import compute_exact_percentiles
from cubemill.operators.trips import usable_trips, with_duration, with_pickup_time
from cubemill.schema import CHARGES, DOUBLE_COLUMNS
from cubemill.workspace import materialize

ANOMALY_THRESHOLD = 6.0
# Upper bound on the score, also assigned to trips whose signals cannot be computed.
MAX_SCORE = 1_000.0

_TARIFF = "(base_fare + per_mile * trip_distance + per_minute * duration / 60)"
# Each signal is divided by its smallest meaningful difference, which is the minimum band width.
_SIGNALS = {
    "fare_off_tariff": f"(fare_amount - {_TARIFF}) / 0.25D",
    "total_off_charges": f"(total_amount - ({' + '.join(CHARGES)})) / 0.02D",
    "speed": "ln(greatest(trip_distance, 0.01D) / greatest(duration, 1)) / 0.1D",
    "duration": f"{signed_log('duration')} / 0.1D",
    "total": f"{signed_log('total_amount')} / 0.1D",
    "tip_share": "tip_amount / greatest(abs(fare_amount), 1) / 0.1D",
}
_SIGNAL_ARRAY = f"array({', '.join(_SIGNALS.values())})"

# Absolute z-score of the 1st and 99th percentiles of a normal distribution.
_TAIL_DEVIATIONS = 2.326


@dataclass(frozen=True)
class NormalTrips:
    """Baseline model of fitted tariffs and each signal's band, per rate code and overall."""

    tariffs: DataFrame
    bands: DataFrame

    @classmethod
    def learn(cls, archive: DataFrame, min_trips: int = 100) -> "NormalTrips":
        """Fit the model on an archive. Rate codes below ``min_trips`` use the overall bands."""
        trips = usable_trips(archive)
        tariffs = materialize(fit_tariffs(trips).drop("n_trips", "rmse"), "tariffs")
        signal_values = (
            with_duration(trips)
            .filter("duration IS NOT NULL")
            .join(tariffs, "ratecodeid", "left")
            .selectExpr("ratecodeid", f"posexplode({_SIGNAL_ARRAY}) AS (signal, exact)")
            .filter(is_finite("exact"))
        )
        histogram = aggregate_subsets(
            aggregate(
                signal_values,
                ["ratecodeid", "signal", "rint(exact) AS value"],
                "count(*) AS n",
            ),
            ["ratecodeid"],
            "sum(n) AS n",
            within=["signal", "value"],
        )
        percentiles = compute_exact_percentiles(
            histogram,
            ["ratecodeid", "signal"],
            {"low": 1, "middle": 50, "high": 99},
            "sum(n) AS n",
        )
        band_expr = (
            f"struct(middle, greatest((middle - low) / {_TAIL_DEVIATIONS}D, 1) AS below, "
            f"greatest((high - middle) / {_TAIL_DEVIATIONS}D, 1) AS above)"
        )
        bands = aggregate(
            percentiles.filter(f"n >= {min_trips} OR ratecodeid IS NULL"),
            ["ratecodeid"],
            f"map_from_entries(collect_list(struct(signal, {band_expr}))) AS bands",
        )
        return cls(tariffs, materialize(bands, "bands"))

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``anomaly_score``, ``main_signal`` and ``is_anomaly`` columns to valid trips."""
        enriched_trips = (
            with_duration(with_pickup_time(trips))
            .join(self.tariffs, "ratecodeid", "left")
            .join(self.bands, "ratecodeid", "left")
            .withColumn(
                "overall",
                self.bands.filter("ratecodeid IS NULL").select("bands").scalar(),
            )
        )
        bands = ", ".join(
            f"coalesce(bands[{i}], overall[{i}])" for i in range(len(_SIGNALS))
        )
        deviations = (
            f"zip_with({_SIGNAL_ARRAY}, array({bands}), (value, band) -> "
            "greatest((band.middle - value) / band.below, (value - band.middle) / band.above, 0))"
        )
        defect = (
            f"CASE WHEN NOT {all_finite(DOUBLE_COLUMNS)} THEN 'not_finite' "
            "WHEN duration IS NULL THEN 'unreadable_time' END"
        )
        capped_score = f"least(array_max(deviations), {MAX_SCORE}D)"
        main_signal_index = "INT(array_position(deviations, array_max(deviations)))"
        return compute_once(
            enriched_trips, {"deviations": deviations, "defect": defect}
        ).selectExpr(
            *trips.columns,
            f"IF(defect IS NULL, {capped_score}, {MAX_SCORE}D) AS anomaly_score",
            f"coalesce(defect, elt({main_signal_index}, {', '.join(map(repr, _SIGNALS))})) AS main_signal",
            f"anomaly_score > {ANOMALY_THRESHOLD}D AS is_anomaly",
        )
