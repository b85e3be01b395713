"""Substring deduplication using content-defined chunking with a Gear rolling hash."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    expr,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_128_digest, xxh64_intdigest

from cubemill.llm.corpus import (
    KEY_TYPE,
    to_keyed_bytes,
    to_keyed_rows,
    stage,
    unpack_rows,
)
from cubemill.llm.tasks import split_batches
from cubemill.operators.frames import aggregate

_DIGEST_COLUMNS = ["digest_high", "digest_low"]

# One pseudorandom value per byte value. A 16-bit hash gives a 16-byte rolling window.
_GEAR = np.array(
    [xxh64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_FIRST_LONG_LEAD_BYTE = 0xE0

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))
_REWRITE_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "repeated_spans": _SPANS_TYPE, "removed_spans": _SPANS_TYPE}
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for chunk boundaries and the minimum length of a duplicate passage.

    Candidate boundaries fall before each word and before each character of three or more bytes,
    since many such scripts have no spaces. A candidate is selected if the Gear hash of the
    preceding 16 bytes is a local minimum over ``horizon`` candidates on either side. Chunks
    therefore average ``2 * horizon + 1`` words, and an insertion only affects nearby boundaries.

    A passage is a run of duplicate chunks totaling at least ``min_words`` words. It is about 15
    words shorter than the full duplicate, whose ends share their chunks with surrounding text.
    """

    horizon: int = 3
    min_words: int = 20


def drop_repeated_passages(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove passages that already appear in an earlier document or earlier in the same text.

    Returns every row with its ``text`` deduplicated, plus two arrays of UTF-8 byte ranges into the
    original text: ``repeated_spans`` for all passages that occur more than once, and
    ``removed_spans`` for those removed. Input columns with these names are overwritten. The first
    occurrence of each distinct chunk is kept in the document with the lowest ``doc_id``
    (nulls last).

    Null and empty texts are unchanged. Rows tied for the lowest id, such as duplicate rows,
    all keep any passage they share.
    """
    chunks = chunk_documents(documents, config.horizon)
    chunk_owners = aggregate(
        chunks, _DIGEST_COLUMNS, "min(key.doc_id) AS owner", "count(*) AS n"
    )
    duplicates = chunks.join(
        stage(chunk_owners.where("n > 1").drop("n"), "owners"), _DIGEST_COLUMNS
    )
    chunk_struct = expr(
        "struct(start, stop, n_words, owner <=> key.doc_id AS is_owner)"
    )
    duplicates_by_doc = duplicates.groupBy("key").agg(
        sort_array(collect_set(chunk_struct)).alias("chunks"),
        F.sum("n_words").alias("n_words"),
    )
    affected_docs = stage(
        duplicates_by_doc.where(f"n_words >= {config.min_words}").drop("n_words"),
        "repeats",
    )

    @arrow_udf(from_arrow_type(_REWRITE_RESULT_TYPE))
    def deduplicate(texts: pa.Array, chunk_lists: pa.Array) -> pa.Array:
        results = (
            _remove_repeated_spans(
                text.as_py(), doc_chunks.as_py() or [], config.min_words
            )
            for text, doc_chunks in zip(texts, chunk_lists)
        )
        return pa.array(results, _REWRITE_RESULT_TYPE)

    rows = to_keyed_rows(documents).join(affected_docs, "key", "left")
    affected_text = when(col("chunks").isNotNull(), col("row.text").cast("binary"))
    rows = rows.select("row", deduplicate(affected_text, "chunks").alias("new")).select(
        "row", "new.*"
    )
    text = coalesce(col("text").cast("string"), col("row.text"))
    deduplicated = rows.withColumn("row", col("row").withField("text", text))
    return unpack_rows(deduplicated, "repeated_spans", "removed_spans")


def chunk_documents(documents: DataFrame, horizon: int = 3) -> DataFrame:
    """Return each chunk's ``key``, ``start`` and ``stop`` byte offsets, ``n_words`` and digest."""

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            doc_chunks, digests = [], []
            for text in batch["text"].to_pylist():
                doc_chunks.append(chunk_text(text, horizon))
                digests += [
                    xxh3_128_digest(text[start:stop])
                    for start, stop, _ in doc_chunks[-1].tolist()
                ]
            keys = batch["key"].take(
                np.repeat(np.arange(len(doc_chunks)), list(map(len, doc_chunks)))
            )
            digest_halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2).T
            columns = [
                keys,
                *map(pa.array, [*np.concatenate(doc_chunks).T, *digest_halves]),
            ]
            yield pa.record_batch(
                columns, ["key", "start", "stop", "n_words", *_DIGEST_COLUMNS]
            )

    span_schema = f"key {KEY_TYPE}, start int, stop int, n_words int"
    return to_keyed_bytes(documents).mapInArrow(
        chunk_partition, f"{span_schema}, digest_high long, digest_low long"
    )


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at each byte in four window-doubling passes."""
    hashes = _GEAR.take(data)
    for window in (1, 2, 4, 8):
        hashes[window:] += hashes[:-window] << window
    return hashes


def chunk_text(text: bytes, horizon: int) -> np.ndarray:
    """Split the whole text into contiguous chunks and return (start, stop, n_words) for each."""
    if not text:
        return np.zeros((0, 3), np.int32)
    data = np.frombuffer(text, np.uint8)
    is_space = _IS_SPACE.take(data)
    is_word_end = (is_space[:-1] & ~is_space[1:]) | (data[1:] >= _FIRST_LONG_LEAD_BYTE)
    candidates = np.flatnonzero(is_word_end)
    hashes = gear_hashes(data)[candidates]
    is_boundary = np.ones(len(candidates), bool)
    for distance in range(1, horizon + 1):
        is_boundary[distance:] &= hashes[distance:] <= hashes[:-distance]
        is_boundary[:-distance] &= hashes[:-distance] <= hashes[distance:]
    selected = np.flatnonzero(is_boundary)
    byte_offsets = np.concatenate([[0], candidates[selected] + 1, [len(text)]])
    word_offsets = np.concatenate([[0], selected + 1, [len(candidates) + 1]])
    return np.array(
        [byte_offsets[:-1], byte_offsets[1:], word_offsets[1:] - word_offsets[:-1]],
        np.int32,
    ).T


def _remove_repeated_spans(
    text: bytes | None, repeated_chunks: list[dict], min_words: int
) -> tuple:
    """Return the deduplicated text (None if unchanged), repeated spans and removed spans."""
    seen, redundant_chunks = set(), []
    for chunk in repeated_chunks:
        content = text[chunk["start"] : chunk["stop"]]
        if content in seen or not chunk["is_owner"]:
            redundant_chunks.append(chunk)
        seen.add(content)
    removed_spans = _merge_chunks_into_passages(redundant_chunks, min_words)
    bounds = [0, *(offset for span in removed_spans for offset in span), None]
    new_text = (
        b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
        if removed_spans
        else None
    )
    return (
        new_text,
        _merge_chunks_into_passages(repeated_chunks, min_words),
        removed_spans,
    )


def _merge_chunks_into_passages(
    chunks: list[dict], min_words: int
) -> list[tuple[int, int]]:
    runs = []
    for chunk in chunks:
        start, n_words = chunk["start"], 0
        if runs and runs[-1][1] == start:
            start, _, n_words = runs.pop()
        runs.append((start, chunk["stop"], n_words + chunk["n_words"]))
    return [(start, stop) for start, stop, n_words in runs if n_words >= min_words]
