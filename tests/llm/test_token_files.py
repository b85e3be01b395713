"""Tests that token files round-trip the exact token IDs produced by the tokenizers library."""

import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cubemill.llm import token_files
from cubemill.llm.corpus import stored_order
from cubemill.llm.tasks import WordCache
from cubemill.llm.token_files import read_token_files, write_token_files
from cubemill.llm.token_format import TokenFile, pack, unpack
from cubemill.llm.tokenizing import TextEncoder
from tests.llm.made_up import (
    documents,
    null_last,
    make_edge_case_rows,
    make_text,
    tokenizer_file,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r.,'!-_09aZsé中🙂  ́\x1c\x85\xad",
    " ",
    " ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BYTE_BPE_FILE, "word_bpe_49k.json"])
def encoders(request):
    tokenizer = Tokenizer.from_file(tokenizer_file(request.param))
    return tokenizer, TextEncoder(tokenizer.to_str(), "I")


def assert_same_ids(tokenizer, encoder, texts):
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    packed = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "I").tolist() for ids in packed] == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), max_size=4
    )
)
def test_word_caching_preserves_token_ids(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_encoder_matches_tokenizer_on_unicode_whitespace(encoders):
    spaces = [
        chr(code_point) for code_point in range(0x10000) if chr(code_point).isspace()
    ]
    contexts = ["", "a", " ", "\n", "\n\n", "'s", "é"]
    assert_same_ids(
        *encoders, list(map("".join, product(contexts, spaces, contexts, contexts)))
    )


def test_encoder_supports_plain_words_as_added_tokens():
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_BPE_FILE))
    tokenizer.add_tokens(["kilo", "mu na"])
    encoder = TextEncoder(tokenizer.to_str(), "I")
    assert_same_ids(tokenizer, encoder, ["kilo", " bakilo", "de mu na", "mu", "de na"])


def test_cache_eviction_keeps_oldest_entries():
    cache = WordCache(str.upper, capacity=4)
    assert [cache[word] for word in "abcdefg"] == list("ABCDEFG")
    assert list(cache) == ["a", "b", "g"]


def test_pack_matches_known_bytes_and_unpack_rejects_truncation():
    control, data = pack(np.array([5, 0x100, 0x030201, 2**32 - 1, 7]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [5, 0, 1, 1, 2, 3, 255, 255, 255, 255, 7, 0, 0, 0]
    with pytest.raises(ValueError, match="cut short"):
        unpack(control, data[:-1])


@pytest.mark.parametrize("count", [0, 1, 4, 200_003])
def test_pack_round_trips_values_of_every_byte_width(count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)
    assert np.array_equal(unpack(*pack(values))[:count], values)


def test_writes_all_ids_in_order_when_tasks_run_twice(spark, tmp_path, monkeypatch):
    stage = token_files.stage
    monkeypatch.setattr(
        token_files, "stage", lambda *args: stage(*args) and stage(*args)
    )
    rows = [
        *((i * 37 % 101, make_text(i, i * 5)) for i in range(101)),
        *make_edge_case_rows(),
    ]
    out_dir = tmp_path / "token files, 100%"
    tokenizer = tokenizer_file(BYTE_BPE_FILE)
    write_token_files(
        documents(spark, rows), str(out_dir), tokenizer, 2, tokens_per_file=9_000
    )
    actual = read_token_files(spark, str(out_dir)).orderBy("start").collect()

    encode = Tokenizer.from_file(tokenizer).encode
    expected = [(null_last(row[0]), [*encode(row[1] or "").ids, 2]) for row in rows]
    assert sorted((null_last(row.doc_id), row.ids) for row in actual) == sorted(
        expected
    )
    assert [row.doc_id for row in actual] == sorted(
        (row[0] for row in rows), key=null_last
    )
    assert [row.start for row in actual] == [
        0,
        *accumulate(len(row.ids) for row in actual[:-1]),
    ]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in actual)

    rank_to_id = np.fromfile(out_dir / "ranks.bin", "<u4")
    paths = sorted(out_dir.glob("tokens-*"))
    stream = np.concatenate(
        [TokenFile.from_bytes(p.read_bytes(), rank_to_id).ids for p in paths]
    )
    assert len(paths) > 5 and stream.tolist() == [
        token for row in actual for token in row.ids
    ]
    assert (
        np.diff(np.bincount(stream, minlength=len(rank_to_id))[rank_to_id]) <= 0
    ).all()
    assert sum(path.stat().st_size for path in paths) < 1.5 * len(stream)


def test_stored_order_preserves_table_row_order(spark, tmp_path):
    table_dir = str(tmp_path / "table")
    out_dir = str(tmp_path / "tokens")
    skewed_text_expr = "repeat('a ', INT(id % 7 * id)) AS text"
    spark.range(300, 0, -1, 7).selectExpr(
        "id AS doc_id", skewed_text_expr
    ).write.parquet(table_dir)
    tokenizer = tokenizer_file(BYTE_BPE_FILE)
    write_token_files(
        spark.read.parquet(table_dir), out_dir, tokenizer, 70_000, stored_order()
    )
    actual = read_token_files(spark, out_dir).orderBy("start").collect()
    assert [(row.doc_id, row.ids[-1]) for row in actual] == [
        (i, 70_000) for i in range(300, 0, -1)
    ]


def test_empty_input_writes_no_token_files_and_rejects_overwrite(spark, tmp_path):
    args = (documents(spark, []), str(tmp_path), tokenizer_file(BYTE_BPE_FILE), 2)
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert not any(Path(tmp_path).glob("tokens-*"))
    with pytest.raises(FileExistsError):
        write_token_files(*args)
