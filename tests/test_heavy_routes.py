"""Tests for the heavy-hitter route sketch against exact counts."""

import pyarrow.parquet as pq

from cubemill.jobs import monitors
from cubemill.sources.messages import MessageLog
from cubemill.streaming.leaders import HeavyHitterRoutes
from cubemill.streaming.runner import catch_up
from tests.compare import ask
from tests.made_up import add_to_log


def assert_within_bounds(routes_df, data_dir, one_in):
    exact_result = ask(
        data_dir,
        "SELECT pulocationid, dolocationid, count(*) FROM streamed GROUP BY ALL",
    )
    exact_counts = {row[:2]: row[2] for row in exact_result.fetchall()}
    total_trips = sum(exact_counts.values())
    rows = routes_df.collect()
    approx_counts = {row[:2]: row.approx_trips for row in rows}
    guaranteed_routes = {
        route for route, n in exact_counts.items() if n * one_in >= 2 * total_trips
    }
    assert len(exact_counts) > one_in and guaranteed_routes
    assert {row.total_trips for row in rows} == {total_trips}
    assert guaranteed_routes <= approx_counts.keys()
    for route, estimate in approx_counts.items():
        assert exact_counts[route] * one_in >= total_trips
        assert 0 <= (exact_counts[route] - estimate) * one_in <= total_trips


def test_error_bounds_hold_with_few_counters_across_micro_batches(
    spark, awkward_dir, tmp_path
):
    messages = pq.read_table(f"{awkward_dir}/trip_messages.parquet").to_pylist()
    for file_index in range(5):
        add_to_log(tmp_path / "log", messages[file_index::5])
    log = MessageLog(str(tmp_path / "log"), max_files_per_read=1)
    heavy_hitters = HeavyHitterRoutes(spark, str(tmp_path / "summary"), n_counters=45)
    catch_up(spark, log, [heavy_hitters, heavy_hitters], str(tmp_path / "progress"))
    assert heavy_hitters.table.read().count() <= 46
    assert_within_bounds(heavy_hitters.routes(one_in=45), awkward_dir, one_in=45)


def test_error_bounds_hold_for_realistic_feed(spark, sample_dir):
    assert_within_bounds(
        monitors.stream_heavy_routes(spark, sample_dir), sample_dir, one_in=1_000
    )
