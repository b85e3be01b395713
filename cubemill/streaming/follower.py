"""A downstream consumer of the trip archive that depends only on its path and schema."""

from pyspark.sql import DataFrame, SparkSession

from cubemill.operators.frames import union_and_sum
from cubemill.operators.trips import with_pickup_time
from cubemill.schema import TRIP_TYPES, to_ddl
from cubemill.sources.files import UNLIMITED_FILE_AGE
from cubemill.streaming.landing import land_stream
from cubemill.workspace import materialize

_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": UNLIMITED_FILE_AGE}


def sync_archive(
    spark: SparkSession, archive_dir: str, target_dir: str, sync_id: int
) -> DataFrame:
    """Ingest trips archived since the last sync and reconcile them against the full archive.

    A plain Parquet file stream discovers new files and stores its output and checkpoint in
    ``target_dir``. Returns, per pickup hour, the totals ingested by this sync and ``n_archived``,
    the archive's current trip count.
    """
    stream = (
        spark.readStream.schema(to_ddl(TRIP_TYPES))
        .options(**_FILE_SOURCE_OPTIONS)
        .parquet(archive_dir)
    )
    ingested_df = land_stream(
        stream.selectExpr("*", f"{sync_id} AS visit_no"), target_dir
    )
    new_trips = with_pickup_time(
        ingested_df.filter(f"visit_no = {sync_id}")
    ).selectExpr(
        "pickup_hour",
        "1L AS n_new_trips",
        "passenger_count AS new_passengers",
        "total_amount AS new_revenue",
    )
    archive_df = (
        spark.read.schema(to_ddl(TRIP_TYPES))
        .options(**_FILE_SOURCE_OPTIONS)
        .parquet(archive_dir)
    )
    archived_trips = with_pickup_time(archive_df).selectExpr(
        "pickup_hour", "1L AS n_archived"
    )
    hourly_totals = union_and_sum(["pickup_hour"], new_trips, archived_trips)
    return materialize(hourly_totals.selectExpr(f"{sync_id} AS visit_no", "*"), "visit")
