"""Stream monitoring jobs: windowed aggregates, sessions, alerts, rankings and reversals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cubemill.jobs.inputs import read_archived_trips, feed, ordered_feed
from cubemill.sinks.trips import open_archive_table
from cubemill.sources.tables import read_table
from cubemill.streaming.alerts import DemandAlerts, compute_baseline_demand
from cubemill.streaming.leaders import DistrictTopZones, HeavyHitterRoutes
from cubemill.streaming.outputs import ArchiveOutput
from cubemill.streaming.reversals import ReversalMatches
from cubemill.streaming.runner import ConcurrentOutput, catch_up
from cubemill.streaming.windows import (
    ZoneSessionWindows,
    WatermarkedWindows,
    SlidingZoneTotals,
)
from cubemill.workspace import new_temp_folder


def stream_watermarked_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a payment cube over 15-minute windows with a two-hour watermark on pickup time.

    Finalized windows never change. Trips that arrive after their window is finalized are counted
    in ``n_late`` and written to a side table.
    """
    root = output_dir or new_temp_folder(spark, "closing-windows")
    windows = WatermarkedWindows(spark, root)
    catch_up(spark, ordered_feed(data_dir), [windows], f"{root}/progress")
    return windows.cells()


def stream_sliding_zone_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate trips per zone over 60-minute windows that slide every 15 minutes.

    This gives a current view of the last hour. Every valid trip is counted in four windows,
    regardless of how late it arrives.
    """
    totals = SlidingZoneTotals(
        spark, output_dir or new_temp_folder(spark, "sliding-windows")
    )
    totals.start(feed(spark, data_dir)).awaitTermination()
    return totals.cells()


def stream_zone_busy_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each zone's pickups into session windows with a maximum gap of ten minutes.

    A session is a period of continuous demand. A late trip that bridges the gap between two
    sessions merges them.
    """
    root = output_dir or new_temp_folder(spark, "spells")
    sessions = ZoneSessionWindows(spark, f"{root}/slots")
    catch_up(spark, feed(spark, data_dir), [sessions], f"{root}/progress")
    return sessions.spells()


def stream_demand_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    usual_weeks: tuple[date, date] = (date(2016, 1, 4), date(2016, 1, 31)),
) -> DataFrame:
    """Alert on zone-hours with at least five pickups and more than three times baseline demand.

    The baseline is the archive's mean for the same zone, weekday and hour over ``usual_weeks``.
    ``raised_at`` is the earliest time dispatchers could have been alerted.
    """
    root = output_dir or new_temp_folder(spark, "alerts")
    alerts = DemandAlerts(spark, root)
    alerts.usual.replace(
        compute_baseline_demand(read_archived_trips(spark, data_dir), *usual_weeks)
    )
    catch_up(spark, ordered_feed(data_dir), [alerts], f"{root}/progress")
    return alerts.table.read()


def stream_match_reversals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each reversal to the trip it cancels if they arrived within a day of each other.

    A reversal is a negative correction and may arrive before or after the original trip. Unmatched
    reversals are kept with nulls so they can be investigated.
    """
    root = output_dir or new_temp_folder(spark, "reversals")
    archive = open_archive_table(spark, f"{root}/archive")
    reversals = ReversalMatches(spark, root, archive)
    outputs = ConcurrentOutput(ArchiveOutput(archive), reversals)
    catch_up(spark, ordered_feed(data_dir), [outputs], f"{root}/progress")
    return reversals.matches()


def stream_district_leaders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the three busiest zones per district and day, with their names.

    Ties are broken by lowest zone ID, and zones without a district are ranked together.
    """
    root = output_dir or new_temp_folder(spark, "leaders")
    top_zones = DistrictTopZones(spark, root, read_table(spark, data_dir, "taxi_zones"))
    catch_up(spark, feed(spark, data_dir), [top_zones], f"{root}/progress")
    return top_zones.ranking()


def stream_heavy_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find heavy-hitter routes with at least 0.1% of all trips, using bounded memory.

    Counts may be slightly underestimated, so inclusion is guaranteed only at 0.2% or above.
    """
    root = output_dir or new_temp_folder(spark, "heavy-routes")
    heavy_hitters = HeavyHitterRoutes(spark, f"{root}/summary")
    catch_up(spark, feed(spark, data_dir), [heavy_hitters], f"{root}/progress")
    return heavy_hitters.routes()
