"""Check that every job with a reference SQL query matches that query's result in DuckDB."""

import pytest

from cubemill.jobs import load_job_sql, has_job_sql
from cubemill.jobs.catalog import JOBS
from cubemill.workspace import new_temp_folder
from tests.compare import assert_same_rows, connect_duckdb
from tests.made_up import trip, write_tables

JOBS_WITH_SQL = [name for name in JOBS if has_job_sql(name)]
RERUN_JOBS = [
    "upsert_payment_cube",
    "merge_feed_into_hourly_cube",
    "halt_on_bad_batch",
    "subscribe_topic_lines",
    "stream_sliding_zone_totals",
    "conform_to_table",
    "fold_finished_batches",
    "dedupe_archive",
    "retract_archived_trips",
    "answer_range_requests",
]


@pytest.fixture(scope="module")
def folders(awkward_dir, sample_dir, empty_dir):
    return {"awkward": awkward_dir, "sample": sample_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, run_ahead):
    def run_job(tables, name):
        return JOBS[name](spark, folders[tables]).toArrow()

    def run_job_twice(name):
        output_dir = new_temp_folder(spark, name)
        JOBS[name](spark, folders["awkward"], output_dir=output_dir)
        return JOBS[name](spark, folders["awkward"], output_dir=output_dir).toArrow()

    return {
        **run_ahead(test_job_matches_its_sql, run_job),
        **run_ahead(
            test_other_jobs_cope_with_empty_tables, lambda name: run_job("empty", name)
        ),
        **run_ahead(
            test_running_again_on_the_same_stores_changes_nothing, run_job_twice
        ),
    }


@pytest.fixture
def result(request, results):
    return results.pop(request.node.nodeid).result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("tables", ["awkward", "sample", "empty"])
def test_job_matches_its_sql(result, folders, tables, name):
    # Unlike plain sums, least squares loses precision to floating-point cancellation.
    tolerance = 1e-6 if name == "fare_model" else 1e-9
    assert_same_rows(
        result, connect_duckdb(folders[tables]).sql(load_job_sql(name)), tolerance
    )


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_other_jobs_cope_with_empty_tables(result, name):
    fixed_row_counts = {"approx_cube_sizes": 64, "choose_cubes_greedy": 6}
    assert result.num_rows == fixed_row_counts.get(name, 0)


@pytest.mark.parametrize("name", RERUN_JOBS)
def test_running_again_on_the_same_stores_changes_nothing(result, awkward_dir, name):
    assert_same_rows(result, connect_duckdb(awkward_dir).sql(load_job_sql(name)))


def test_large_amounts_sum_exactly_in_cents_or_raise_on_overflow(spark, tmp_path):
    def compute_cell_cents(*amounts):
        data_dir = write_tables(
            tmp_path, trip_archive=[trip(total_amount=amount) for amount in amounts]
        )
        return {
            row.cell_cents
            for row in JOBS["drill_through_top_cells"](spark, data_dir).collect()
        }

    assert compute_cell_cents(2e16, 1.0) == {2 * 10**18 + 100}
    assert compute_cell_cents(1e20, -1e20, 1.0) == {100}
    with pytest.raises(Exception, match="does not fit"):
        compute_cell_cents(9e16, 9e16)
