"""Tests for fuzzy line deduplication against a brute-force pairwise comparison."""

from collections import Counter
from itertools import combinations

import pytest

from cubemill.llm import corpus, line_dedup
from cubemill.llm.line_dedup import LineSimilarity, drop_similar_lines
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    components,
    documents,
    replace_words,
    null_last,
    make_edge_case_rows,
    make_text,
)


def shingles(line):
    return {line[i : i + 8] for i in range(max(len(line) - 7, 1))}


def jaccard(left, right):
    return len(left & right) / len(left | right)


def brute_force_dedup(rows):
    unique_docs = {row[:2] for row in rows if row[1] is not None}
    occurrences = sorted(
        (null_last(doc_id), line_no, text, line)
        for doc_id, text in unique_docs
        for line_no, line in enumerate(text.split("\n"))
        if line.encode().split()
    )
    ngrams = {line: shingles(line) for *_, line in occurrences}
    edges = (
        (a, b)
        for a, b in combinations(ngrams, 2)
        if jaccard(ngrams[a], ngrams[b]) >= 0.8
    )
    clusters = components(ngrams, edges)
    first_pos = {
        clusters[line]: tuple(position) for *position, line in reversed(occurrences)
    }

    def deduplicate_text(doc_id, text):
        return text and "\n".join(
            line
            for line_no, line in enumerate(text.split("\n"))
            if line not in ngrams
            or first_pos[clusters[line]] == (null_last(doc_id), line_no, text)
        )

    return Counter(
        (doc_id, deduplicate_text(doc_id, text)) for doc_id, text, *_ in rows
    )


@pytest.fixture
def staged_plans(monkeypatch):
    plans, materialize = [], corpus.materialize

    def spy(df, purpose):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(corpus, "materialize", spy)
    return plans


def test_line_dedup_matches_brute_force(spark, monkeypatch, staged_plans):
    monkeypatch.setattr(line_dedup, "_LINES_PER_SLICE", 16)
    edit_chain = [make_text("chain", 50)]
    for step in range(12):
        edit_chain.append(replace_words(edit_chain[-1], step))
    variants = [
        replace_words(make_text("family", 60), i, 1 + i % 4) for i in range(120)
    ]
    rows = [
        *(
            (i, f"{make_text(i, 12)}\n\n{line}\nAll rights reserved")
            for i, line in enumerate(variants)
        ),
        *((500 - i, line) for i, line in enumerate(edit_chain)),
        (600, "ok\nok\nOk\n" + "=" * 40),
        (601, "=" * 3000 + "\n" + "la di da " * 400 + "\n" + "la di da " * 30),
        (
            602,
            "🙂" + make_text("astral", 30) + "🙃\n" + make_text("astral", 30) + "🙃🙃",
        ),
        *make_edge_case_rows(),
    ]
    # Use enough LSH bands to avoid false negatives.
    result = drop_similar_lines(
        documents(spark, rows), LineSimilarity(bands=24, rows_per_band=3)
    )
    actual = result.collect()

    assert Counter((row.doc_id, row.text) for row in actual) == brute_force_dedup(rows)
    assert jaccard(shingles(edit_chain[0]), shingles(edit_chain[-1])) < 0.6
    dropped = {row.doc_id: row.dropped_lines for row in actual}
    assert (dropped[500], dropped[600], dropped[9000]) == (
        [(0, 488, 0)],
        [(1, 600, 0)],
        [],
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
    assert not any(
        node in "".join(staged_plans) for node in ("Python", "Arrow", "Cartesian")
    )


def test_default_bands_have_high_recall_just_above_threshold(spark):
    lines = [make_text(i, 18 + i % 150) for i in range(2500)]
    pairs = [
        (line, replace_words(line, i, 1 + i % 150 // 19))
        for i, line in enumerate(lines)
    ]
    scored = [(jaccard(*map(shingles, pair)), "\n".join(pair)) for pair in pairs]
    result = drop_similar_lines(
        documents(spark, [(i, text) for i, (_, text) in enumerate(scored)])
    )
    detected = {
        row.doc_id for row in result.filter("size(dropped_lines) = 1").collect()
    }
    borderline = {i for i, (score, _) in enumerate(scored) if 0.8 <= score < 0.84}
    assert len(borderline) > 500 and len(borderline & detected) >= 0.97 * len(
        borderline
    )
    assert min(scored[i][0] for i in detected) >= 0.8


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, []).withColumnRenamed("line", "dropped_lines")
    result = drop_similar_lines(empty_df)
    assert result.count() == 0 and result.columns.count("dropped_lines") == 1


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="threshold"):
        LineSimilarity(threshold=0)
