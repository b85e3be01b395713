"""Tests for sketches, sampling and cube planning against exact and brute-force results."""

import itertools
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cubemill.functions.numbers import seeded_uniform
from cubemill.jobs import estimates
from cubemill.operators import sampling
from cubemill.operators.frames import top_per_group
from cubemill.operators.sampling import stratified_sample
from cubemill.plans.sizing import select_groupings_greedily, compute_exact_sizes
from cubemill.schema import ROUTE, TRIP_COLUMNS
from tests.compare import ask, connect_duckdb


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def trips(data_dir):
    query = "SELECT *, epoch(pickup_time)::BIGINT AS second FROM usable_archived"
    return ask(data_dir, query).df()


def is_count_within_tolerance(estimate, exact_count):
    return abs(estimate - exact_count) <= max(0.05 * exact_count, 2)


def n_cells(trips, columns):
    return len(trips[list(columns)].drop_duplicates()) if columns else 1


def members(dimensions, mask):
    return [name for bit, name in enumerate(dimensions) if mask & 2**bit]


def test_approx_route_counts_and_subtotals_are_within_tolerance(spark, data_dir):
    exact_result = ask(
        data_dir,
        "SELECT pickup_day, payment_type, count(*), count(DISTINCT (pulocationid, dolocationid)) "
        "FROM usable_archived GROUP BY CUBE (1, 2)",
    )
    expected = {tuple(row[:3]): row[3] for row in exact_result.fetchall()}
    actual = {
        row[:3]: row[3]
        for row in estimates.approx_distinct_routes(spark, data_dir).collect()
    }
    assert actual.keys() == expected.keys()
    assert all(
        is_count_within_tolerance(actual[cell], expected[cell]) for cell in expected
    )


def test_approx_quantiles_are_within_rank_error(spark, data_dir, trips):
    rows = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row.pulocationid for row in rows) == Counter(
        {*trips.pulocationid, None}
    )
    for zone, n_trips, *quantiles in rows:
        amounts = (
            trips if zone is None else trips[trips.pulocationid == zone]
        ).total_amount
        assert n_trips == len(amounts)
        assert quantiles == sorted(quantiles)
        for rank, estimate in zip((0.5, 0.9, 0.95), quantiles):
            assert (amounts < estimate).mean() <= rank + 0.02
            assert (amounts <= estimate).mean() >= rank - 0.02


def test_approx_cube_sizes_are_within_tolerance(spark, data_dir, trips):
    dimensions = ("payment_type", "ratecodeid", "pulocationid", "dolocationid")
    grain_seconds = {"second": 1, "minute": 60, "hour": 3_600, "day": 86_400}
    periods = trips.assign(
        **{grain: trips.second // seconds for grain, seconds in grain_seconds.items()}
    )
    rows = estimates.approx_cube_sizes(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(grain_seconds, range(16))
    )
    for grain, mask, n_trips, estimate in rows:
        assert n_trips == len(trips)
        assert is_count_within_tolerance(
            estimate, n_cells(periods, [grain, *members(dimensions, mask)])
        )


def test_greedy_selection_matches_brute_force(spark, data_dir, trips):
    dimensions = ("pickup_hour", "vendorid", "payment_type", "ratecodeid", *ROUTE)
    sizes = [n_cells(trips, members(dimensions, mask)) for mask in range(64)]

    def compute_cost(selected):
        return sum(
            min(sizes[s] for s in selected if mask | s == s) for mask in range(64)
        )

    selected = [63]
    expected = [(0, 63, sizes[63], compute_cost([63]))]
    for pick_no in range(1, 6):
        cost, mask = min(
            (compute_cost([*selected, mask]), mask)
            for mask in range(64)
            if mask not in selected
        )
        selected.append(mask)
        expected.append((pick_no, mask, sizes[mask], cost))
    assert sorted(estimates.choose_cubes_greedy(spark, data_dir).collect()) == expected


def test_exact_sizes_handle_high_cardinality_narrow_dimensions(spark):
    facts = pd.DataFrame(
        np.random.default_rng(1).integers(-40, 40, (3_000, 4)), columns=[*"abcd"]
    )
    sizes = compute_exact_sizes(
        spark.createDataFrame(facts), tuple("abcd"), narrow=("b", "d")
    )
    assert sizes == {mask: n_cells(facts, members("abcd", mask)) for mask in range(16)}


def test_greedy_selection_breaks_ties_by_smallest_mask():
    picks = select_groupings_greedily(dict.fromkeys(range(4), 1), count=5)
    assert [pick.dimension_mask for pick in picks] == [3, 0, 1, 2]


def test_iterative_proportional_fitting_matches_numpy(spark, data_dir, trips):
    dimensions = ["pickup_day", "pulocationid", "payment_type"]
    labels, codes = zip(
        *(np.unique(trips[name], return_inverse=True) for name in dimensions)
    )
    counts = np.zeros([len(values) for values in labels])
    np.add.at(counts, codes, 1)
    margins = {axis: counts.sum(axis, keepdims=True) for axis in (1, 2, 0)}
    support_mask = margins[0] * margins[1] * margins[2] > 0
    fitted = support_mask.astype(float)
    for axis in [*margins] * 10:
        fitted *= margins[axis] / np.maximum(fitted.sum(axis, keepdims=True), 1e-300)

    rows = sorted(estimates.estimate_cube_from_margins(spark, data_dir).collect())
    assert [row.n_trips for row in rows] == counts[support_mask].tolist()
    np.testing.assert_allclose(
        [row.est_trips for row in rows], fitted[support_mask], 1e-9
    )


def test_median_polish_matches_pandas(spark, data_dir, trips):
    counts = trips.groupby(["pickup_hour", "pulocationid"]).size()
    residuals = np.log(counts)
    for level in [0, 1] * 5:
        residuals -= residuals.groupby(level=level).transform("median")

    rows = sorted(estimates.cube_exceptions(spark, data_dir).collect())
    assert [row.n_trips for row in rows] == counts.tolist()
    np.testing.assert_allclose([row.residual for row in rows], residuals, atol=1e-9)
    np.testing.assert_allclose(
        [row.expected_trips for row in rows], counts / np.exp(residuals)
    )
    assert [row.is_exception for row in rows] == (residuals.abs() > 1).tolist()


def test_stratified_sample_is_weighted_subset_of_archive(spark, data_dir):
    connection = connect_duckdb(data_dir)
    connection.register(
        "drawn", estimates.stratified_trip_sample(spark, data_dir).toArrow()
    )
    archive = connection.table("trip_archive").df()
    sample = connection.table("drawn").df()
    extra_rows_sql = (
        f"SELECT {', '.join(TRIP_COLUMNS)} FROM drawn EXCEPT ALL FROM trip_archive"
    )
    assert not connection.sql(extra_rows_sql).fetchall()

    strata_cols = ["pulocationid", "ratecodeid"]
    sizes = archive.groupby(strata_cols).size()
    sample_groups = sample.groupby(strata_cols)
    assert sample_groups.stratum_rows.max().equals(sizes)
    assert sample_groups.draw_no.agg(sorted).tolist() == [
        [*range(1, min(n, 100) + 1)] for n in sizes
    ]
    assert sample.sample_weight.sum() == pytest.approx(len(archive))
    card_share = np.average(sample.payment_type == 1, weights=sample.sample_weight)
    assert card_share == pytest.approx((archive.payment_type == 1).mean(), abs=0.05)


def test_sample_depends_on_seed_but_not_on_partitioning(spark):
    input_df = spark.range(3_000).selectExpr("id AS row_id", "id", "id % 3 AS stratum")

    def collect_sample(df, seed):
        return sorted(stratified_sample(df, ["stratum"], 10, seed).collect())

    assert (
        collect_sample(input_df, 1)
        == collect_sample(input_df.repartition(5), 1)
        != collect_sample(input_df, 2)
    )


def test_sample_selects_lowest_random_keys_and_prefilters_before_ranking(
    spark, monkeypatch
):
    df = spark.range(50_000).selectExpr(
        "id AS row_id", "id", "length(STRING(id)) AS stratum"
    )
    keyed_df = df.selectExpr("*", f"{seeded_uniform(1, 'row_id')} AS lot")
    expected_df = top_per_group(keyed_df, ["stratum"], ["lot", "row_id"], 20, "draw_no")
    candidate_counts = []

    def spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return top_per_group(candidates_df, *args)

    def collect_draws(sample_df):
        return sorted(sample_df.select("stratum", "draw_no", "id").collect())

    monkeypatch.setattr(sampling, "top_per_group", spy)
    assert collect_draws(
        stratified_sample(df, ["stratum"], 20, seed=1)
    ) == collect_draws(expected_df)
    assert max(candidate_counts) < 250


def test_sampled_estimates_are_within_five_standard_errors(spark, data_dir):
    exact_rows = ask(
        data_dir,
        "SELECT pickup_day, payment_type, count(*), sum(passenger_count), "
        "sum(passenger_count ** 2) FROM usable_archived GROUP BY ALL HAVING count(*) >= 200",
    ).fetchall()
    rows = estimates.sampled_cube_estimates(spark, data_dir).collect()
    assert sorted(rows) == sorted(
        estimates.sampled_cube_estimates(spark, data_dir).collect()
    )
    rows_by_key = {row[:2]: row for row in rows}
    assert exact_rows
    for day, payment_type, n_trips, n_passengers, sum_of_squares in exact_rows:
        row = rows_by_key[day, payment_type]
        assert row.est_trips == 10 * row.n_sampled
        assert row.trips_std_error == pytest.approx((90 * row.n_sampled) ** 0.5)
        assert abs(row.est_trips - n_trips) <= 15 * n_trips**0.5
        assert abs(row.est_passengers - n_passengers) <= 15 * sum_of_squares**0.5
