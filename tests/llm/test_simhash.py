"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from cubemill.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_groups,
)
from tests.llm.made_up import (
    components,
    documents,
    replace_words,
    null_last,
    make_edge_case_rows,
    make_text,
)

ROWS = [
    *((i, replace_words(make_text(i % 9, 500), i, i % 5)) for i in range(90)),
    (100, make_text(0, 500).upper()),
    (101, "Two  WORDS"),
    (102, "two\nwords"),
    *make_edge_case_rows(),
]


def fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = (
        [words[i : i + 4] for i in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    edges = ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance)
    return components(fingerprints, edges)


@pytest.fixture(scope="module")
def expected():
    """Return (doc_id, fingerprint, minimum doc_id in the cluster) for each row in ROWS."""
    hashes = [(row[0], fingerprint(row[1])) for row in ROWS]
    clusters = brute_force_clusters([value for _, value in hashes], 4)
    return [
        (
            doc_id,
            value,
            min((i for i, other in hashes if other in clusters[value]), key=null_last),
        )
        for doc_id, value in hashes
    ]


@pytest.mark.parametrize(
    ("distance", "slice_size"), [(0, 64), (1, 64), (4, 2**16), (4, 8), (5, 64)]
)
def test_connected_components_match_brute_force(spark, distance, slice_size):
    rng = random.Random(distance)

    def flip_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    fingerprints = [flip_bits(2**63 + 12345, rng.randint(1, 5)) for _ in range(150)]
    for i in range(420):
        positions = [range(64), range(32), range(32, 64), [0, 1, 30, 31, 32, 62, 63]][
            i % 4
        ]
        fingerprints += [base := rng.getrandbits(64), flip_bits(base, i % 7, positions)]
    signed = {(value + 2**63) % 2**64 - 2**63 for value in fingerprints}
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint bigint")
    edges = find_near_duplicate_edges(df, distance, slice_size).collect()
    assert components(signed, edges) == brute_force_clusters(signed, distance)


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    rows = [(1 << a | 1 << b,) for a, b in combinations(range(63), 2)]
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame(rows, "fingerprint bigint"), 4
    )
    assert len(rows) - 1 <= edges_df.distinct().count() < 0.1 * len(rows) ** 2 / 2


def test_simhash_groups_match_brute_force(spark, expected):
    actual = simhash_groups(documents(spark, ROWS)).collect()
    unsigned = [
        (row.key.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ]
    assert Counter(unsigned) == Counter(expected)
    assert len({value for _, value, min_id in expected if min_id == 0}) > 1


def test_keeps_one_row_per_cluster(spark, expected):
    df = documents(spark, ROWS)
    canonical = {
        row
        for row, (doc_id, _, min_id) in zip(df.collect(), expected)
        if doc_id == min_id
    }
    assert Counter(drop_near_duplicates(df).collect()) == Counter(canonical)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_drop_near_duplicates_shuffles_text_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    deduplicated_df = drop_near_duplicates(documents(session, ROWS[:2]))
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and plan.count("Exchange") == 2
