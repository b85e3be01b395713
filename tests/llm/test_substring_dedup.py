"""Tests for content-defined chunking and chunk-based deduplication of repeated passages."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cubemill.llm.substring_dedup import (
    ChunkingConfig,
    chunk_text,
    drop_repeated_passages,
    gear_hashes,
)
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    make_edge_case_rows,
    make_text,
)


def chunks(text):
    data = text.encode()
    return [data[start:stop].decode() for start, stop, _ in chunk_text(data, 3)]


def test_gear_hashes_match_sequential_rolling_hash():
    data = np.frombuffer(make_text(0, 60).encode(), np.uint8)
    rolling_hash, expected = 0, []
    for i in range(len(data)):
        rolling_hash = (2 * rolling_hash + int(gear_hashes(data[i : i + 1])[0])) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(data).tolist() == expected


@settings(deadline=None, database=None)
@given(st.text("ab é中🙂\n", max_size=200))
def test_chunks_cover_text_without_splitting_characters(text):
    assert "".join(chunks(text)) == text and "" not in chunks(text)


def test_insertion_changes_only_nearby_chunks():
    text = make_text("shifted", 3000)
    shifted = f"new start {text[:9000]} inserted {text[9000:]}"
    assert (
        350 < len(chunks(text)) < 500
        and len(set(chunks(text)) - set(chunks(shifted))) <= 5
    )


def test_keeps_only_first_occurrence_of_each_chunk(spark):
    texts = [
        replace_words(make_text(i % 7, 150), i, 3) + " " + make_text(i % 7, 40)
        for i in range(40)
    ]
    seen, expected = set(), []
    for doc_id, text in enumerate(texts):
        new_chunks = [
            chunk for chunk in dict.fromkeys(chunks(text)) if chunk not in seen
        ]
        expected.append((doc_id, "".join(new_chunks)))
        seen.update(new_chunks)
    df = documents(spark, reversed(list(enumerate(texts))))
    result = drop_repeated_passages(df, ChunkingConfig(min_words=1))
    assert sorted(result.select("doc_id", "text").collect()) == expected


def test_removes_long_repeated_passages_and_keeps_short_phrases(spark):
    def make_document(i, passage):
        return (
            i,
            f"{make_text(f'before {i}', i % 40)} {passage}\n{make_text(f'after {i}', 30)}",
        )

    passage_docs = [
        make_document(i, make_text(f"passage {i % 150}", 51)) for i in range(300)
    ]
    phrase_docs = [
        make_document(i, make_text("a common phrase", 15)) for i in range(300, 400)
    ]
    texts = dict([*passage_docs, *phrase_docs])
    for row in drop_repeated_passages(documents(spark, texts.items())).collect():
        assert len(row.repeated_spans) == (row.doc_id < 300)
        assert len(row.removed_spans) == (150 <= row.doc_id < 300)
        data = texts[row.doc_id].encode()
        start, stop = row.removed_spans[0] if row.removed_spans else (0, 0)
        assert row.text == (data[:start] + data[stop:]).decode()
        assert data[start:stop].decode() in texts[row.doc_id % 150]


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, make_edge_case_rows()[5][1])]
    actual = drop_repeated_passages(documents(spark, rows)).collect()
    expected = [*make_edge_case_rows(), (None, "")]
    assert Counter(row[:2] for row in actual) == Counter(row[:2] for row in expected)
    assert Counter(row.doc_id for row in actual if row.repeated_spans) == {
        9005: 2,
        None: 1,
    }
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
    assert drop_repeated_passages(documents(spark, [])).count() == 0
