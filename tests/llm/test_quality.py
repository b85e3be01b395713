"""Tests for quality counts against reference SQL, and for per-language and per-source thresholds."""

from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pytest

from cubemill.llm.quality import (
    COUNTS,
    QualitySignal,
    drop_low_quality,
    evaluate_quality,
    fit_outlier_bounds,
    measure,
    build_quantile_sketches,
)
from cubemill.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.made_up import documents, make_edge_case_rows, make_text


def make_symbol_heavy_text(seed):
    return make_text(seed, 80).replace(" ", "# ", 40)


def test_counts_match_reference_sql(spark, sample_dir):
    edge_cases = enumerate(
        ["a a a a", "a b c\na b c\n \n \na b c\r", "x y z q x y z", "<a> b"]
    )
    df = read_table(spark, sample_dir, "documents").drop("n_chars")
    df = df.union(
        documents(spark, [*edge_cases, *make_edge_case_rows()]).select(*df.columns)
    )
    connection = duckdb.connect()
    connection.register("documents", df.toArrow())
    expected = connection.sql(
        (files("cubemill.llm") / "sql/quality_counts.sql").read_text()
    )
    assert_same_rows(
        evaluate_quality(df).select("key.doc_id", *COUNTS, "base_failed"), expected
    )


def test_predictions_match_held_out_labels(spark, sample_dir):
    scored_df = evaluate_quality(read_table(spark, sample_dir, "documents")).filter(
        "n_words >= 50"
    )
    labels_df = read_table(spark, sample_dir, "labels")
    labelled_df = scored_df.select("key.doc_id", "kept").join(labels_df, "doc_id")
    confusion_matrix = Counter((row.quality, row.kept) for row in labelled_df.collect())
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.02 * confusion_matrix[0, False]


def test_thresholds_adapt_to_language_and_source(spark):
    rows = [
        *((i, make_text(i, 80), "en", "news") for i in range(150)),
        *((200 + i, make_symbol_heavy_text(i), "en", None) for i in range(30)),
        *((300 + i, make_symbol_heavy_text(i), "xx", f"small {i}") for i in range(20)),
        (400, make_symbol_heavy_text("judged by its source"), "en", "news"),
        (401, make_symbol_heavy_text("judged by its language"), "en", "rare"),
        (402, make_symbol_heavy_text("judged by the corpus"), None, "rare"),
        *((500 + i, make_text(i, 80), "de", "news") for i in range(60)),
    ]
    rejected = (
        evaluate_quality(documents(spark, rows), min_peers=20)
        .filter("NOT kept")
        .collect()
    )
    assert {row.key.doc_id: row.failed_signals for row in rejected} == dict.fromkeys(
        (400, 401, 402), ["symbols"]
    )


def test_merged_sketches_approximate_full_dataset_quartiles(spark):
    lengths = [50 + i * i % 977 for i in range(301)]
    counts_df = measure(
        documents(spark, [(i, make_text(i, n)) for i, n in enumerate(lengths)]), []
    )
    signals = [QualitySignal("length", "n_words", slack=0, reach=0, is_two_sided=True)]
    sketches = (
        build_quantile_sketches(counts_df.filter(f"key.doc_id % 2 = {i}"), signals)
        for i in (0, 1)
    )
    (bounds,) = fit_outlier_bounds(
        next(sketches).union(next(sketches)), signals
    ).collect()
    assert bounds.fences["length"] == pytest.approx(
        np.quantile(lengths, [0.25, 0.75]), rel=0.0101
    )


def test_drop_low_quality_returns_passing_rows_unchanged(spark):
    df = documents(spark, make_edge_case_rows())
    expected = [row for row in df.collect() if len((row.text or "").split()) >= 50]
    assert Counter(drop_low_quality(df).collect()) == Counter(expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_input_without_valid_documents(spark, rows):
    actual = evaluate_quality(documents(spark, rows)).collect()
    assert [row.kept for row in actual] == [False] * len(rows)
