"""Tests that sharding writes every row exactly once, in a reproducible random order."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from cubemill.llm.sharding import fisher_yates_shuffle, write_shuffled_shards
from tests.llm.made_up import documents, make_edge_case_rows, make_text

ROWS = [(i, make_text(i, i % 30)) for i in range(1000)]


def test_fisher_yates_shuffle_is_uniform():
    counts = Counter(
        tuple(fisher_yates_shuffle([0, 1, 2, 3], [seed, 0])) for seed in range(4800)
    )
    assert (
        len(counts) == 24 and 150 < min(counts.values()) and max(counts.values()) < 250
    )


def test_shards_are_balanced_despite_duplicate_skew(spark, tmp_path):
    df = documents(spark, [*ROWS, *make_edge_case_rows(), *[(5000, "again")] * 500])
    actual = write_shuffled_shards(
        df, str(tmp_path / "out"), 7, bucket_bytes=20_000
    ).collect()
    assert Counter(row[:-2] for row in actual) == Counter(map(tuple, df.collect()))
    sizes = Counter(row.shard for row in actual)
    assert (
        sorted(sizes) == list(range(7))
        and max(sizes.values()) - min(sizes.values()) == 1
    )
    duplicates_per_shard = Counter(row.shard for row in actual if row.doc_id == 5000)
    assert all(45 < n < 100 for n in duplicates_per_shard.values())
    for shard, size in sizes.items():
        paths = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [pq.ParquetFile(path).read()["slot"].to_pylist() for path in paths]
        assert sum(slots, []) == list(range(size)) and max(map(len, slots)) < 100


def test_order_depends_on_seed_not_partitioning(spark, tmp_path):
    def shuffle_ids(df, seed, dir_name):
        shards_df = write_shuffled_shards(df, str(tmp_path / dir_name), 2, seed)
        return [row.doc_id for row in shards_df.orderBy("shard", "slot").collect()]

    df = documents(spark, ROWS)
    baseline = shuffle_ids(df, 1, "first")
    assert (
        shuffle_ids(df.repartition(5), 1, "again")
        == baseline
        != shuffle_ids(df, -2, "other")
    )
    assert abs(np.corrcoef(baseline, range(len(baseline)))[0, 1]) < 0.1


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    df = documents(spark, ROWS[:n_rows]).withColumnsRenamed(
        {"key": "shard", "row": "Slot"}
    )
    actual = write_shuffled_shards(df, str(tmp_path / "out"), 5).collect()
    assert len({row.shard for row in actual}) == n_rows and all(
        row.slot == 0 for row in actual
    )
