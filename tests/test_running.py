"""Tests that two-level running aggregates match the equivalent window functions."""

import pytest

from cubemill.operators.running import (
    FLOAT_BUCKET,
    with_preceding_extreme,
    compute_exact_percentiles,
    running_sum,
)
from tests.compare import assert_same_rows

PRECEDING_ROWS_WINDOW = "ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with null keys in half its rows and runs of consecutive null values."""
    return spark.range(-300, 300).selectExpr(
        "id",
        "IF(id % 2 = 0, NULL, id % 7) AS key",
        "IF(pmod(id, 100) < 40, NULL, xxhash64(id) % 50) AS value",
    )


@pytest.mark.parametrize("bucket", ["0", "floor(id / 16)", "id"])
def test_running_aggregates_match_window_functions_for_any_bucket_size(rows, bucket):
    assert_same_rows(
        with_preceding_extreme(rows, ["key"], "id", bucket, "min", "value", "best"),
        rows.selectExpr(
            "*", f"min(value) OVER (PARTITION BY key {PRECEDING_ROWS_WINDOW}) AS best"
        ),
    )
    non_null_df = rows.filter("value IS NOT NULL")
    assert_same_rows(
        running_sum(non_null_df, ["key"], "id", bucket, "value"),
        non_null_df.selectExpr(
            "*",
            "sum(value) OVER (PARTITION BY key ORDER BY id) AS running_sum",
            "sum(value) OVER (PARTITION BY key) AS group_sum",
        ),
    )


def test_percentiles_are_exact_across_signs_and_magnitudes(spark):
    counts = {-1e300: 1, -0.5: 1, 0.0: 3, 1e-300: 1, 7.25: 3, 1e300: 1}
    histogram_df = spark.createDataFrame(list(counts.items()), "value double, n bigint")
    percentiles = {f"p{percent}": percent for percent in (1, 11, 50, 51, 90, 91)}
    actual = compute_exact_percentiles(
        histogram_df, (), percentiles, bucket=FLOAT_BUCKET
    ).collect()
    assert actual == [tuple(counts)]
