"""Streaming jobs that ingest trips into the archive and the serving cubes."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cubemill.functions.times import time_literal
from cubemill.jobs.inputs import (
    read_archived_trips,
    feed,
    ordered_feed,
    read_retained_lines,
)
from cubemill.operators.cubes import union_serving_cubes
from cubemill.operators.frames import aggregate, union_and_sum
from cubemill.operators.trips import with_pickup_time
from cubemill.schema import BATCH_SECONDS, PICKUP, POSITION, TRIP_COLUMNS
from cubemill.sinks.serving import CassandraStore, ParquetStore
from cubemill.sinks.trips import open_archive_table, open_quarantine_table
from cubemill.sources.messages import KafkaTopics
from cubemill.streaming.deployment import Deployment, Locations
from cubemill.streaming.gates import BadLineError, TripDeduplicator
from cubemill.streaming.keyed_trips import KeyedTrips
from cubemill.streaming.landing import describe_lines, land_stream
from cubemill.streaming.metrics import BatchCounts
from cubemill.streaming.outputs import ArchiveOutput, QuarantineOutput
from cubemill.streaming.runner import ConcurrentOutput, catch_up
from cubemill.workspace import materialize, new_temp_folder

log = logging.getLogger(__name__)


def stream_archive_and_cubes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline over the retained log and return the stored serving cells.

    Every trip is archived. Each five-second batch is aggregated independently, and its cells
    overwrite stored cells with the same key.
    """
    locations = Locations.under(output_dir or new_temp_folder(spark, "deployment"))
    deployment = Deployment(spark, locations)
    deployment.catch_up(ordered_feed(data_dir))
    return deployment.serving_cells()


def stream_accumulated_cubes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline with cumulative cubes, so late trips are added to existing cell totals."""
    locations = Locations.under(output_dir or new_temp_folder(spark, "totals"))
    deployment = Deployment(spark, locations, accumulate=True)
    deployment.catch_up(ordered_feed(data_dir))
    return deployment.serving_cells()


def stream_fan_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline and reconcile the archive and both cubes by pickup hour.

    A cube total below the archive's indicates that a later batch overwrote cells.
    """
    locations = Locations.under(output_dir or new_temp_folder(spark, "deployment"))
    deployment = Deployment(spark, locations)
    deployment.catch_up(ordered_feed(data_dir))
    return deployment.reconcile()


def live_broker_to_keyed_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    brokers: str | None = None,
    keyspace: str | None = None,
) -> DataFrame:
    """Run the pipeline on a processing-time trigger until idle and return the published cells.

    Reads from Kafka if ``brokers`` is set, otherwise from the retained log. Writes to Cassandra if
    ``keyspace`` is set, otherwise to keyed Parquet tables with the same schema.
    """
    root = output_dir or new_temp_folder(spark, "live")
    source = KafkaTopics(brokers) if brokers else ordered_feed(data_dir)
    store = (
        CassandraStore(spark, keyspace)
        if keyspace
        else ParquetStore(spark, f"{root}/serving")
    )
    deployment = Deployment(spark, Locations.under(root), store=store)
    query = deployment.start(source, BATCH_SECONDS)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return union_serving_cubes(
        {
            spec: table.read().select(
                PICKUP, *spec.dimensions, *(m.name for m in spec.measures)
            )
            for spec, table in deployment.serving_tables.items()
        }
    )


def stream_raw_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append every valid streamed trip to a Parquet archive, and return the archive.

    The archive is the source of truth for rebuilding cubes, so it keeps duplicates, unparseable
    timestamps and implausible amounts. Malformed lines are quarantined.
    """
    archive_df, _ = _archive_and_quarantine(spark, data_dir, output_dir)
    return archive_df.selectExpr(*TRIP_COLUMNS)


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed lines with their position and reason while ingesting valid trips.

    This prevents a faulty producer from blocking the stream, without discarding its data.
    """
    _, quarantine_df = _archive_and_quarantine(spark, data_dir, output_dir)
    return quarantine_df.selectExpr(*POSITION, "line_text", "reason", "bad_column")


def _archive_and_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    locations = Locations.under(output_dir or new_temp_folder(spark, "lines"))
    archive = open_archive_table(spark, locations.archive)
    quarantine = open_quarantine_table(spark, locations.quarantine)
    outputs = ConcurrentOutput(ArchiveOutput(archive), QuarantineOutput(quarantine))
    catch_up(spark, feed(spark, data_dir), [outputs], locations.progress)
    return archive.read(), quarantine.read()


def subscribe_topic_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    topics: str = "yellow,yellow_east",
) -> DataFrame:
    """Write every line of the given topics with its position, field count and header flag.

    ``topics`` is a comma-separated list. Nothing is validated, so this shows exactly what was sent.
    """
    messages = feed(spark, data_dir, topics).stream(spark)
    return land_stream(
        describe_lines(messages), output_dir or new_temp_folder(spark, "topic-lines")
    )


def stream_drop_resent_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the stream, archiving each trip's first occurrence to avoid double counting.

    Trips are duplicates if all 17 typed columns match, regardless of producer or arrival time.
    """
    locations = Locations.under(output_dir or new_temp_folder(spark, "first-arrivals"))
    archive = open_archive_table(spark, locations.archive, searchable=True)
    deduplicator = TripDeduplicator(archive, ArchiveOutput(archive))
    catch_up(spark, ordered_feed(data_dir), [deduplicator], locations.progress)
    return archive.read().selectExpr(*POSITION, "arrived_at", *TRIP_COLUMNS)


def halt_on_bad_batch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest in fail-fast mode and report each batch as done, failed or waiting.

    Use this for feeds where one malformed line makes the whole batch suspect. No data from the
    failed batch or any later batch is written.
    """
    locations = Locations.under(output_dir or new_temp_folder(spark, "strict"))
    deployment = Deployment(spark, locations, strict=True)
    status_expr = "'done'"
    try:
        deployment.catch_up(ordered_feed(data_dir))
    except BadLineError as error:
        log.error("strict ingest stopped: %s", error)
        failed_batch_start = time_literal(error.line.batch_start)
        status_expr = (
            f"CASE WHEN batch_start < {failed_batch_start} THEN 'done' "
            f"WHEN batch_start = {failed_batch_start} THEN 'failed' ELSE 'waiting' END"
        )
    batch_counts = union_and_sum(
        ["batch_start"],
        BatchCounts.count(read_retained_lines(spark, data_dir)),
        deployment.archive.read().selectExpr("batch_start", "1L AS n_archived"),
    )
    return batch_counts.selectExpr(
        "batch_start",
        f"{status_expr} AS status",
        "n_trips",
        "n_bad_lines",
        "n_archived",
    )


def replay_from_earliest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = datetime(2016, 2, 4),
) -> DataFrame:
    """Replay the log from the earliest offset after a partial run and return totals per pickup day.

    Trips that arrived before ``stop_at`` are duplicated in the archive. Cube writes are idempotent,
    so the cubes match those of a single run.
    """
    locations = Locations.under(output_dir or new_temp_folder(spark, "replay"))
    source = ordered_feed(data_dir)
    Deployment(spark, locations).catch_up(replace(source, until=stop_at))
    deployment = Deployment(spark, locations)
    deployment.catch_up(source, replay=True)

    day_expr = "CAST(pickup_time AS DATE) AS pickup_day"
    payment, location = (
        deployment.cubes[name].read() for name in ("payment", "location")
    )
    daily_totals = union_and_sum(
        ["pickup_day"],
        with_pickup_time(deployment.archive.read()).selectExpr(
            "pickup_day", "1L AS archive_rows"
        ),
        payment.selectExpr(
            day_expr, "1L AS payment_cells", "sum_passenger_count AS stored_passengers"
        ),
        location.selectExpr(day_expr, "1L AS location_cells"),
    )
    return daily_totals.selectExpr("* EXCEPT (stored_passengers)", "stored_passengers")


def upsert_raw_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert streamed trips keyed by total amount and pickup time, keeping the latest arrival.

    Distinct trips can share a key. Run ``raw_key_collisions`` first to see how many would be
    overwritten.
    """
    store = KeyedTrips(spark, output_dir or new_temp_folder(spark, "keyed-trips"))
    store.start(feed(spark, data_dir)).awaitTermination()
    return store.trips()


def reload_raw_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop a keyed trip table loaded from the archive and reload it from the stream.

    Returns row counts per pickup day before and after the reload.
    """
    store = KeyedTrips(spark, output_dir or new_temp_folder(spark, "reloaded-trips"))

    def count_rows_by_day(alias: str) -> DataFrame:
        return aggregate(
            with_pickup_time(store.trips()), ["pickup_day"], f"count(*) AS {alias}"
        )

    store.load(read_archived_trips(spark, data_dir))
    counts_before = materialize(count_rows_by_day("rows_before"), "rows-before")
    store.start(feed(spark, data_dir), drop=True).awaitTermination()
    return union_and_sum(["pickup_day"], counts_before, count_rows_by_day("rows_after"))
