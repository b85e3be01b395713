"""Alerts for zones whose pickup counts far exceed the baseline for the weekday and hour."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cubemill.functions.times import hour_of_week
from cubemill.operators.frames import aggregate
from cubemill.operators.pruning import prune_by_timestamp
from cubemill.operators.running import running_sum
from cubemill.operators.trips import filter_by_pickup_date, usable_trips
from cubemill.sinks.parquet import KeyedTable, ParquetTable, open_totals_table
from cubemill.streaming.order import BatchHighWaterMark
from cubemill.streaming.runner import MicroBatch
from cubemill.workspace import cached

_CELL = {"pickup_hour": "timestamp_ntz", "pulocationid": "int"}
_BASELINE_TYPES = {
    "pulocationid": "int",
    "hour_of_week": "int",
    "usual_trips": "double",
}


def compute_baseline_demand(
    archive: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the mean usable trip count per zone and hour of the week, over whole weeks."""
    n_weeks, remaining_days = divmod((last_day - first_day).days + 1, 7)
    if remaining_days or n_weeks < 1:
        raise ValueError("the usual demand is taken over whole weeks")
    return aggregate(
        usable_trips(filter_by_pickup_date(archive, first_day, last_day)),
        ["pulocationid", f"{hour_of_week('pickup_time')} AS hour_of_week"],
        f"count(*) / {n_weeks} AS usual_trips",
    )


class DemandAlerts:
    """One alert per zone and hour with at least ``min_trips`` and over ``factor`` times baseline.

    An alert's count is updated as trips arrive, however late. ``raised_at`` is the arrival time of
    the trip that first met both conditions, which requires micro-batches in arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_trips: int = 5, factor: float = 3
    ):
        self._needed = f"greatest({min_trips}, floor({factor} * usual_trips) + 1)"
        self.usual = ParquetTable(spark, f"{folder}/usual", _BASELINE_TYPES)
        self._frontier = BatchHighWaterMark(spark, f"{folder}/frontier")
        self._counts = open_totals_table(
            spark, f"{folder}/counts", _CELL, {"n_trips": "bigint"}
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/alerts",
            {
                **_CELL,
                "n_trips": "bigint",
                "usual_trips": "double",
                "raised_at": "timestamp_ntz",
            },
            tuple(_CELL),
            combine={"n_trips": "max", "usual_trips": "max", "raised_at": "min"},
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if not micro_batch.n_trips:
            return
        self._frontier.advance_in_order(micro_batch)
        trips = usable_trips(micro_batch.trips)
        self._counts.append(
            trips.selectExpr(*_CELL, "1L AS n_trips"), micro_batch.write_id
        )
        with cached(self._alerting_cells(micro_batch.write_id)) as alerts:
            if alerts.count():
                self.table.append(
                    self._with_raised_at(alerts, trips), micro_batch.write_id
                )

    def _alerting_cells(self, write_id: str) -> DataFrame:
        """Return the cells updated by a micro-batch that meet the alert threshold.

        ``n_lacked`` is the number of trips each cell was short of the threshold beforehand.
        """
        deltas = self._counts.written_by(write_id).withColumnRenamed(
            "n_trips", "n_added"
        )
        totals = self._counts.read_some(
            lambda df: prune_by_timestamp(df, deltas, "pickup_hour")
        )
        return (
            totals.join(deltas, list(_CELL))
            .selectExpr("*", f"{hour_of_week('pickup_hour')} AS hour_of_week")
            .join(self.usual.read(), ["pulocationid", "hour_of_week"], "left")
            .fillna({"usual_trips": 0.0})
            .filter(f"n_trips >= {self._needed}")
            .selectExpr(
                *_CELL,
                "n_trips",
                "usual_trips",
                f"{self._needed} - n_trips + n_added AS n_lacked",
            )
        )

    @staticmethod
    def _with_raised_at(alerts: DataFrame, trips: DataFrame) -> DataFrame:
        matched_trips = trips.join(alerts, list(_CELL), "left_semi")
        arrivals = aggregate(
            matched_trips, (*_CELL, "batch_start", "arrived_at"), "count(*) AS n"
        )
        running_counts = running_sum(
            arrivals, tuple(_CELL), "arrived_at", "batch_start", "n"
        )
        return aggregate(
            running_counts.join(alerts, list(_CELL)).filter("running_sum >= n_lacked"),
            (*_CELL, "n_trips", "usual_trips"),
            "min(arrived_at) AS raised_at",
        )
