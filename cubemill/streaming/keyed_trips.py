"""Upserts full trip records into a table keyed by total amount and pickup time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cubemill.operators.trips import readable_trips
from cubemill.schema import BATCH_TYPES, TRIP_COLUMNS
from cubemill.sinks.archive import Archive
from cubemill.sinks.parquet import open_totals_table
from cubemill.sinks.serving import TRIPS_LAYOUT, ServingStore
from cubemill.sinks.trips import TRIP_KEY, open_keyed_trip_table
from cubemill.streaming import runner
from cubemill.streaming.publishing import Publisher, ServingTable
from cubemill.streaming.runner import MicroBatch, Source


class KeyedTrips:
    """Upserts trips with a parseable pickup time, keeping the latest trip for each key.

    ``saved`` counts the trips written per batch. If ``store`` is given, the table is published to it.
    """

    def __init__(
        self, spark: SparkSession, folder: str, store: ServingStore | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.table = open_keyed_trip_table(spark, f"{folder}/trips")
        self.saved = open_totals_table(
            spark, f"{folder}/saved", BATCH_TYPES, {"n_saved": "bigint"}
        )
        self.publisher = store and Publisher(
            self.table,
            ServingTable(spark, store, TRIPS_LAYOUT, f"{folder}/rejects"),
            f"{folder}/published",
        )

    def load(self, trips: DataFrame) -> None:
        """Upsert trips from an archive. Streamed trips take precedence over them."""
        self.table.append(readable_trips(trips))

    def fill_from(self, archive: Archive) -> None:
        """Backfill the trips that the same stream archived while this output was disabled."""
        for missing_ids in self.saved.applied_writes().lacking(archive.write_ids()):
            self._upsert(archive.written_by(*missing_ids), missing_ids[-1])

    def start(
        self, source: Source, trigger_seconds: float | None = None, drop: bool = False
    ) -> StreamingQuery:
        """Start streaming. ``drop`` truncates the table and its serving copy, then replays."""
        if drop:
            for table in (self.table, self.saved):
                if table.last_write_id():
                    table.clear()
        if self.publisher:
            if drop:
                self.publisher.table.store.clear(TRIPS_LAYOUT)
            self.publisher.attach()
        checkpoint_dir = f"{self.folder}/progress"
        return runner.start(
            self.spark, source, [self], checkpoint_dir, trigger_seconds, replay=drop
        )

    def write(self, micro_batch: MicroBatch) -> None:
        if micro_batch.n_trips:
            self._upsert(micro_batch.trips, micro_batch.write_id)
            if self.publisher:
                self.publisher.write(micro_batch)

    def trips(self) -> DataFrame:
        """Return the stored trips, key columns first."""
        return self.table.read().selectExpr(*dict.fromkeys((*TRIP_KEY, *TRIP_COLUMNS)))

    def _upsert(self, trips: DataFrame, write_id: str) -> None:
        trips = readable_trips(trips)
        self.table.append(trips, write_id)
        self.saved.append(trips.selectExpr("batch_start", "1L AS n_saved"), write_id)
