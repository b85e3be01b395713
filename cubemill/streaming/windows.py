"""Cubes over tumbling, sliding and session windows of pickup time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cubemill.functions.times import floor_time, seconds_between
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.parsing import filter_valid_trips
from cubemill.operators.running import with_preceding_extreme
from cubemill.operators.trips import usable_trips
from cubemill.schema import BATCH_SECONDS, BATCH_TYPES
from cubemill.sinks.parquet import KeyedTable, ParquetTable, open_totals_table
from cubemill.sinks.trips import open_archive_table
from cubemill.streaming.order import BatchHighWaterMark
from cubemill.streaming.runner import MicroBatch, Source, start_upserts


class WatermarkedWindows:
    """A payment cube over tumbling windows that are finalized once the watermark passes them.

    Spark's built-in watermark is unsuitable here. It advances per micro-batch, so results depend on
    micro-batch boundaries; one meter whose clock runs ahead would close every window; and it drops
    late rows. Instead, each batch's watermark is derived from the data: the latest pickup of all
    earlier batches, ignoring pickups later than their arrival time, minus ``delay_seconds``. Trips
    whose window has already closed are counted separately and stored in ``late_trips``.
    Micro-batches must be processed in arrival order.
    """

    _KEY = {"window_start": "timestamp_ntz", "payment_type": "int", "ratecodeid": "int"}
    _SUMS = {
        "n_trips": "bigint",
        "n_late": "bigint",
        "sum_total_amount": "double",
        "sum_passenger_count": "bigint",
    }
    _CLOCK = {
        **BATCH_TYPES,
        "own_pickup": "timestamp_ntz",
        "earlier_pickup": "timestamp_ntz",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window_seconds: int = 900,
        delay_seconds: int = 7_200,
    ):
        self.window_seconds = window_seconds
        self.delay_seconds = delay_seconds
        self.table = open_totals_table(
            spark, f"{folder}/windows", self._KEY, self._SUMS
        )
        self.late_trips = open_archive_table(spark, f"{folder}/late_trips")
        self._clock = ParquetTable(spark, f"{folder}/clock", self._CLOCK)
        self._frontier = BatchHighWaterMark(spark, f"{folder}/frontier")

    def write(self, micro_batch: MicroBatch) -> None:
        if not micro_batch.n_trips:
            return
        self._frontier.advance_in_order(micro_batch)
        trips = usable_trips(micro_batch.trips)
        self._clock.replace(
            self._advance_clock(trips, micro_batch.write_id), micro_batch.write_id
        )
        closes_at = f"window_start + INTERVAL {self.window_seconds + self.delay_seconds} SECONDS"
        windowed_trips = (
            trips.join(self._clock.read(), "batch_start")
            .selectExpr(
                "*", f"{floor_time('pickup_time', self.window_seconds)} AS window_start"
            )
            .selectExpr("*", f"({closes_at} <= earlier_pickup) IS TRUE AS is_late")
        )
        self.late_trips.append(windowed_trips.filter("is_late"), micro_batch.write_id)
        cells = windowed_trips.selectExpr(
            *self._KEY,
            "BIGINT(NOT is_late) AS n_trips",
            "BIGINT(is_late) AS n_late",
            "IF(is_late, 0, total_amount) AS sum_total_amount",
            "IF(is_late, 0, passenger_count) AS sum_passenger_count",
        )
        self.table.append(cells, micro_batch.write_id)

    def cells(self) -> DataFrame:
        return self.table.read().selectExpr(
            *self._KEY,
            "n_trips",
            "n_late",
            "try_divide(sum_total_amount, n_trips) AS avg_total_amount",
            "sum_passenger_count",
        )

    def _advance_clock(self, trips: DataFrame, write_id: str) -> DataFrame:
        """Return the latest plausible pickup time in each batch and across all earlier batches."""
        # The last stored batch may continue in this micro-batch, so track it separately from
        # earlier batches.
        last_batch = (
            self._clock.read(before=write_id)
            .orderBy("batch_start", ascending=False)
            .limit(1)
        )
        previous_pickups = last_batch.selectExpr(
            f"stack(2, batch_start - INTERVAL {BATCH_SECONDS} SECONDS, earlier_pickup, "
            "batch_start, own_pickup) AS (batch_start, pickup)"
        )
        valid_pickup_expr = "IF(pickup_time <= arrived_at, pickup_time, NULL) AS pickup"
        pickups = union_all(
            [trips.selectExpr("batch_start", valid_pickup_expr), previous_pickups]
        )
        batches = aggregate(pickups, ["batch_start"], "max(pickup) AS own_pickup")
        day_expr = "CAST(batch_start AS DATE)"
        return with_preceding_extreme(
            batches, (), "batch_start", day_expr, "max", "own_pickup", "earlier_pickup"
        )


class SlidingZoneTotals:
    """Per-zone totals over sliding windows, computed as a streaming aggregation in update mode.

    There is no watermark because late trips are always accepted. The state holds one small row per
    zone and window, so it grows with the time range rather than the number of trips.
    """

    _TYPES = {
        "window_start": "timestamp_ntz",
        "pulocationid": "int",
        "window_end": "timestamp_ntz",
        "n_trips": "bigint",
        "sum_trip_distance": "double",
        "avg_total_amount": "double",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        length: str = "60 minutes",
        slide: str = "15 minutes",
    ):
        self.spark = spark
        self.folder = folder
        self._window = f"window(pickup_time, '{length}', '{slide}')"
        version_types = {"run_id": "bigint", "read_no": "bigint"}
        self.table = KeyedTable(
            spark,
            f"{folder}/windows",
            {**self._TYPES, **version_types},
            ["window_start", "pulocationid"],
            version=tuple(version_types),
            meaning=self._window,
        )

    def start(
        self, source: Source, trigger_seconds: float | None = None
    ) -> StreamingQuery:
        trips = usable_trips(
            filter_valid_trips(source.parse(source.stream(self.spark)))
        )
        totals = aggregate(
            trips.selectExpr("*", f"{self._window} AS span"),
            ["span.start AS window_start", "pulocationid", "span.end AS window_end"],
            "count(*) AS n_trips",
            "sum(trip_distance) AS sum_trip_distance",
            "avg(total_amount) AS avg_total_amount",
        )
        return start_upserts(
            totals, self.table.append, f"{self.folder}/progress", trigger_seconds
        )

    def cells(self) -> DataFrame:
        return self.table.read().selectExpr(*self._TYPES)


class ZoneSessionWindows:
    """Per-zone session windows whose consecutive pickups are at most ``max_gap_seconds`` apart.

    Time is bucketed into slots of that length. All pickups in a slot belong to one session, so only
    per-slot aggregates are stored, and they can be merged in any order. Sessions are built from
    slots on read, which lets a late trip merge two sessions. A zone has at most 144 ten-minute
    slots per day, regardless of trip volume.
    """

    _KEY = {"pulocationid": "int", "slot_start": "timestamp_ntz"}
    _TOTALS = {
        "first_pickup": ("timestamp_ntz", "min"),
        "last_pickup": ("timestamp_ntz", "max"),
        "n_trips": ("bigint", "sum"),
        "revenue": ("double", "sum"),
    }

    def __init__(self, spark: SparkSession, path: str, max_gap_seconds: int = 600):
        self.max_gap_seconds = max_gap_seconds
        self.table = KeyedTable(
            spark,
            path,
            {**self._KEY, **{name: dtype for name, (dtype, _) in self._TOTALS.items()}},
            tuple(self._KEY),
            combine={name: agg for name, (_, agg) in self._TOTALS.items()},
            meaning=f"slots of {max_gap_seconds} seconds",
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips:
            slots = usable_trips(micro_batch.trips).selectExpr(
                "pulocationid",
                f"{floor_time('pickup_time', self.max_gap_seconds)} AS slot_start",
                "pickup_time AS first_pickup",
                "pickup_time AS last_pickup",
                "1L AS n_trips",
                "total_amount AS revenue",
            )
            self.table.append(slots, micro_batch.write_id)

    def spells(self) -> DataFrame:
        over_clause = "OVER (PARTITION BY pulocationid ORDER BY slot_start)"
        gap = seconds_between(f"lag(last_pickup) {over_clause}", "first_pickup")
        slots = (
            self.table.read()
            .selectExpr("*", f"{gap} > {self.max_gap_seconds} AS follows_break")
            .selectExpr("*", f"count_if(follows_break) {over_clause} AS spell_no")
        )
        agg_exprs = (
            f"{agg}({name}) AS {name}" for name, (_, agg) in self._TOTALS.items()
        )
        return aggregate(slots, ["pulocationid", "spell_no"], *agg_exprs).drop(
            "spell_no"
        )
