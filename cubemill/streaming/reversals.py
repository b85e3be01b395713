"""Matches reversals (negative corrections) to the trips that they cancel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from cubemill.functions.times import time_literal, to_seconds
from cubemill.operators.frames import aggregate, union_all
from cubemill.operators.running import with_preceding_extreme
from cubemill.operators.trips import usable_trips
from cubemill.schema import (
    ARRIVAL_ORDER,
    ARRIVAL_TYPES,
    DROPOFF,
    PICKUP,
    POSITION,
    ROUTE,
    TRIP_TYPES,
)
from cubemill.sinks.archive import Archive
from cubemill.sinks.parquet import KeyedTable, ParquetTable
from cubemill.streaming.order import BatchHighWaterMark
from cubemill.streaming.runner import MicroBatch

_JOIN_KEYS = ("vendorid", *ROUTE, PICKUP, DROPOFF)
_REVERSAL_TYPES = {
    **ARRIVAL_TYPES,
    **{name: TRIP_TYPES[name] for name in (*_JOIN_KEYS, "total_amount")},
}
_ORIGINAL_COLUMN_MAP = {
    "original_partition_no": "partition_no",
    "original_offset": "msg_offset",
    "original_line_no": "line_no",
    "original_payment_type": "payment_type",
}


def match_reversals(
    reversals: DataFrame, trips: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Join each reversal to its earliest matching trip and add an ``is_matched`` flag.

    A matching trip has the negated total, the same vendor, zones and times, and arrived at most
    ``tolerance_seconds`` before or after the reversal. Duplicates on both sides would make a plain
    join quadratic, so this uses a forward as-of join: both sides are unioned in time order, and each
    reversal takes the first trip at or after the start of its tolerance window.
    """
    join_keys = [*_JOIN_KEYS, "amount"]
    tolerance = f"INTERVAL {tolerance_seconds} SECONDS"
    lookups = reversals.selectExpr(
        "*", "-total_amount AS amount", f"arrived_at - {tolerance} AS moment"
    )
    candidates = trips.selectExpr(
        *_JOIN_KEYS,
        "total_amount AS amount",
        "arrived_at AS moment",
        f"struct({', '.join(ARRIVAL_ORDER)}, payment_type) AS trip",
    ).join(lookups.select(*join_keys).distinct(), join_keys, "left_semi")

    events = union_all([candidates, lookups.select(*join_keys, "moment")])
    timeline = aggregate(events, (*join_keys, "moment"), "min(trip) AS trip")
    minute_bucket_desc = f"-({to_seconds('moment')} DIV 60)"
    next_trips = with_preceding_extreme(
        timeline,
        join_keys,
        "moment DESC",
        minute_bucket_desc,
        "min",
        "trip",
        "later_trip",
    )
    return (
        lookups.join(next_trips, [*join_keys, "moment"])
        .withColumn("original", coalesce("trip", "later_trip"))
        .selectExpr(
            *reversals.columns,
            f"(original.arrived_at <= arrived_at + {tolerance}) IS TRUE AS is_matched",
            *(
                f"IF(is_matched, original.{source_col}, NULL) AS {alias}"
                for alias, source_col in _ORIGINAL_COLUMN_MAP.items()
            ),
        )
    )


class ReversalMatches:
    """Stores one row per streamed reversal and updates it when the original trip arrives.

    Earlier trips are looked up in the archive that the same stream appends to, limited to those
    that arrived within the tolerance window. Micro-batches must be in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        archive: Archive,
        tolerance_seconds: int = 86_400,
    ):
        self.archive = archive
        self.reach_seconds = tolerance_seconds
        source_types = {**TRIP_TYPES, **ARRIVAL_TYPES}
        original_types = {
            alias: source_types[source_col]
            for alias, source_col in _ORIGINAL_COLUMN_MAP.items()
        }
        self._frontier = BatchHighWaterMark(spark, f"{folder}/frontier")
        self._open = ParquetTable(spark, f"{folder}/open", _REVERSAL_TYPES)
        self.table = KeyedTable(
            spark,
            f"{folder}/matches",
            {**_REVERSAL_TYPES, **original_types, "is_matched": "boolean"},
            ARRIVAL_ORDER,
            version=["is_matched"],
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if not micro_batch.n_trips:
            return
        self._frontier.advance_in_order(micro_batch)
        window_start = f"{time_literal(micro_batch.first_batch)} - INTERVAL {self.reach_seconds} SECONDS"
        in_window = f"arrived_at >= {window_start}"
        trips = usable_trips(micro_batch.trips)
        unmatched = self.table.read(before=micro_batch.write_id).filter(
            f"{in_window} AND NOT is_matched"
        )
        # Materialize the unmatched reversals so Spark knows their size and broadcasts them if small.
        self._open.replace(
            union_all([trips.filter("total_amount < 0"), unmatched]),
            micro_batch.write_id,
        )

        archived_trips = usable_trips(
            self.archive.read(without=micro_batch.write_id).filter(in_window)
        )
        candidates = union_all([trips, archived_trips])
        matches = match_reversals(self._open.read(), candidates, self.reach_seconds)
        self.table.append(matches, micro_batch.write_id)

    def matches(self) -> DataFrame:
        return self.table.read().selectExpr(
            *POSITION, "total_amount", *_ORIGINAL_COLUMN_MAP
        )
