"""Tests for benchmark decontamination against brute-force window and fingerprint scans."""

import re
from collections import Counter

import numpy as np
import pytest

from cubemill.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from cubemill.llm.hamming import HammingIndex, SlidingSimHash
from tests.llm.made_up import documents, replace_words, make_edge_case_rows, make_text

BENCHMARK_ITEMS = [
    (i, make_text(f"item {i}", n)) for i, n in enumerate([6, 14, 23, 37, 59, 300])
]
EDGE_CASE_ITEMS = [
    (10, None),
    (11, " ?! "),
    (12, "Quux"),
    (13, "two words"),
    (None, "中文的考试题目"),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def best_similarity(item, text):
    item_words, doc_words = (re.findall(r"\w+", s.casefold()) for s in (item, text))

    def ngram_weights(words):
        ngrams = Counter(" ".join(words[i : i + 5]) for i in range(len(words) - 4))
        return Counter({ngram: n * len(ngram.encode()) for ngram, n in ngrams.items()})

    target = ngram_weights(item_words)
    size = len(item_words)
    windows = (
        doc_words[max(start, 0) : start + size]
        for start in range(1 - size, len(doc_words))
    )
    return (
        max((target & ngram_weights(window)).total() for window in windows)
        / target.total()
    )


@pytest.mark.parametrize("size", [1, 8, 255, 300])
def test_sliding_simhash_matches_bitwise_majority(size):
    features = np.random.default_rng(size).integers(
        0, 2**64, 1500, np.uint64
    ) | np.uint64(5)
    bits = features[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)
    expected = [
        sum(
            1 << int(bit)
            for bit in np.flatnonzero(2 * bits[i : i + size].sum(axis=0) > size)
        )
        for i in range(len(features) - size + 1)
    ]
    assert SlidingSimHash(features, size).fingerprints(size).tolist() == expected


@pytest.mark.parametrize("radius", [0, 3, 7, 9])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    indexed = rng.integers(0, 2**64, 200, np.uint64)
    masks = [
        sum(1 << int(bit) for bit in rng.permutation(64)[: i % 12]) for i in range(3000)
    ]
    queries = rng.choice(indexed, 3000) ^ np.array(masks, np.uint64)
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius)
    assert set(zip(*HammingIndex(indexed, radius).search(queries))) == set(
        zip(*expected)
    )
    allowed = np.nonzero(np.bitwise_count(queries[:, None] ^ indexed) <= radius + 2)
    slack_matches = set(zip(*HammingIndex(indexed, radius, slack=2).search(queries)))
    assert set(zip(*expected)) < slack_matches <= set(zip(*allowed))


@pytest.mark.parametrize("slice_bytes", [2**23, 1000])
def test_finds_verbatim_items_regardless_of_position_and_formatting(spark, slice_bytes):
    transforms = [
        lambda item: item,
        lambda item: f"{make_text(1, 40)} {item} {make_text(2, 40)}",
        lambda item: f"{make_text(3, 8185)} “{item.upper().replace(' ', '!! ')}”",
        lambda item: item.replace(" ", " |\n") + " " + make_text(4, 9),
    ]
    items = [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS[2:]]
    leaked = [
        (item_id, transform(text))
        for item_id, text in items
        for transform in transforms
    ]
    words = BENCHMARK_ITEMS[3][1].split(" ")
    clean = [
        (700, " ".join(words[:18])),
        (701, " ".join(words[18:])),
        (702, "two other words"),
    ]
    rows = [*enumerate(text for _, text in leaked), *clean, *make_edge_case_rows()]
    items_df = benchmark(
        spark, [*BENCHMARK_ITEMS, *EDGE_CASE_ITEMS, (99, BENCHMARK_ITEMS[0][1])]
    )
    actual = find_contamination(
        documents(spark, rows), items_df, slice_bytes=slice_bytes
    ).collect()
    assert Counter((row.key.doc_id, *row[1:]) for row in actual) == (
        Counter(
            (i, item_id, [0, 40, 8185, 0][i % 4], 1)
            for i, (item_id, _) in enumerate(leaked)
        )
    )


def test_flags_edited_items_with_high_recall_and_exact_scores(spark):
    items = [(i, make_text(f"item {i}", 35 + i % 25)) for i in range(200)]
    copies = (replace_words(text, i, 1 if i % 4 < 3 else 4) for i, text in items)
    texts = [
        f"{make_text(i, 9)} {copy} {make_text(-i, 9)}" for i, copy in enumerate(copies)
    ]
    df = documents(spark, enumerate(texts))
    actual = flag_contaminated(df, benchmark(spark, items)).collect()
    true_scores = [best_similarity(item, text) for (_, item), text in zip(items, texts)]
    flagged = [row for row in actual if row.contaminated]
    assert all(
        0.8 <= row.similarity == pytest.approx(true_scores[row.doc_id])
        for row in flagged
    )
    assert len(flagged) >= 0.95 * sum(score >= 0.8 for score in true_scores) > 100


@pytest.mark.parametrize("slice_bytes", [2**23, 200])
def test_drops_only_contaminated_rows(spark, slice_bytes):
    df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (9006, BENCHMARK_ITEMS[2][1]),
            (None, BENCHMARK_ITEMS[1][1]),
        ],
    )
    clean_df = drop_contaminated(
        df, benchmark(spark, BENCHMARK_ITEMS), slice_bytes=slice_bytes
    )
    assert Counter(clean_df.collect()) == Counter(
        documents(spark, make_edge_case_rows()).collect()
    )


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).count()
        == 0
    )
    for items in ([], EDGE_CASE_ITEMS[:2]):
        df = documents(spark, [(1, "text"), (2, "")])
        flagged_df = flag_contaminated(df, benchmark(spark, items))
        assert sorted(flagged_df.collect()) == [(1, False, 0, 0), (2, False, 0, 0)]
