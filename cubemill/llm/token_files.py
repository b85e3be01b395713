"""Read and write a tokenized corpus as binary files of token ids.

A token folder contains files in the :mod:`cubemill.llm.token_format` format, named to sort in
document order, and ``ranks.bin``, which maps each frequency rank to a 32-bit token id. The
``manifest`` Parquet table lists each ``file`` with its ``n_tokens`` and ``start`` token offset. The
manifest is written last, so a folder without one is incomplete.
"""

import uuid
import zlib
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8, xxhash64
from tokenizers import Tokenizer

from cubemill.folders import Folder
from cubemill.llm.corpus import stage, stage_with_ordinal, text_or_empty
from cubemill.llm.tasks import split_batches
from cubemill.llm.token_format import TokenFile
from cubemill.llm.tokenizing import TextEncoder, id_type
from cubemill.operators.running import running_sum

_RANKS_FILE = "ranks.bin"
_MANIFEST = "manifest"

# Larger batches have a lower proportion of distinct words to encode.
_BYTES_PER_BATCH = 2**23


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_id: int,
    order_by: Sequence[Column] = (),
    tokens_per_file: int = 2**22,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new folder at ``path``.

    Documents are sorted by ``order_by``, then ``doc_id`` (nulls last), then a hash of the text, and
    are never split across files. Null text is treated as empty and produces only the EOS token.
    Duplicate rows are preserved. Empty input produces a folder with an empty manifest.

    File names and contents depend only on the staged ids, and files are committed by rename, so
    failed or duplicate task attempts are safe. The folder must be on a file system that PyArrow
    can access.
    """
    folder = Folder(documents.sparkSession, path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    tokenizer = Tokenizer.from_file(tokenizer_file)
    vocab_size = max(eos_id, *tokenizer.get_vocab().values()) + 1
    encoded = _encode_texts(
        _sort_documents(documents, order_by), tokenizer.to_str(), eos_id, vocab_size
    )
    encoded = stage_with_ordinal(encoded, "token-ids")

    rank_to_id = np.argsort(
        -_count_token_frequencies(encoded, vocab_size), kind="stable"
    ).astype("<u4")
    folder.create()
    _write_bytes(folder.uri(), _RANKS_FILE, rank_to_id.tobytes())
    files = stage(
        _write_files(encoded, folder.uri(), rank_to_id, tokens_per_file), "token-files"
    )
    running_totals = running_sum(
        files, [], "ordinal", "shiftright(ordinal, 40)", "n_tokens"
    )
    manifest = running_totals.selectExpr(
        "file", "n_tokens", "running_sum - n_tokens AS start"
    )
    manifest.write.parquet(f"{folder.path}/{_MANIFEST}")


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32`` and ``ids`` for each document.

    ``start`` is the document's token offset in the corpus. The checksum covers the document's ids
    as little-endian unsigned 32-bit integers, so a folder can be verified even when
    ``with_ids=False``.
    """
    folder = Folder(spark, path).uri()
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank_to_id = np.frombuffer(_read_bytes(folder, _RANKS_FILE), "<u4")
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            token_file = TokenFile.from_bytes(
                _read_bytes(folder, entry["file"]), rank_to_id
            )
            offsets = np.append(0, np.cumsum(token_file.lengths))
            checksums = [
                zlib.crc32(ids) for ids in np.split(token_file.ids, offsets[1:-1])
            ]
            columns = [
                token_file.doc_ids,
                entry["start"] + offsets[:-1],
                token_file.lengths,
                checksums,
            ]
            batch = pa.record_batch(
                [pa.array(column, pa.int64()) for column in columns], names
            )
            if with_ids:
                ids = pa.ListArray.from_arrays(offsets, token_file.ids.astype(np.int32))
                batch = batch.append_column("ids", ids)
            yield batch

    # Repartition for parallelism: the manifest is tiny, but each row expands to a whole file.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    manifest = spark.read.parquet(f"{folder}/{_MANIFEST}").repartition(
        n_partitions, "file"
    )
    schema = [
        *(f"{name} bigint" for name in names),
        *(["ids array<int>"] if with_ids else []),
    ]
    return manifest.mapInArrow(read_partition, ", ".join(schema))


def _sort_documents(documents: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    sort_keys = [*order_by, asc_nulls_last("doc_id"), xxhash64("text")]
    return documents.orderBy(*sort_keys).select(
        col("doc_id").cast("bigint"), make_valid_utf8(text_or_empty()).alias("text")
    )


def _encode_texts(
    texts: DataFrame, definition: str, eos_id: int, vocab_size: int
) -> DataFrame:
    # Workers reuse the broadcast value across tasks, which preserves the encoder and its cache.
    broadcast = texts.sparkSession.sparkContext.broadcast({"definition": definition})
    eos_bytes = np.array([eos_id], id_type(vocab_size)).tobytes()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_PER_BATCH):
            if "encoder" not in broadcast.value:
                broadcast.value["encoder"] = TextEncoder(
                    broadcast.value["definition"], id_type(vocab_size)
                )
            ids = broadcast.value["encoder"].encode(batch["text"])
            ids_with_eos = pc.binary_join_element_wise(ids, eos_bytes, b"")
            yield pa.record_batch([batch["doc_id"], ids_with_eos], ["doc_id", "ids"])

    return texts.mapInArrow(encode_partition, "doc_id bigint, ids binary")


def _count_token_frequencies(encoded: DataFrame, vocab_size: int) -> np.ndarray:
    """Count the occurrences of each token id across the corpus."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids"):
            ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type(vocab_size))
            counts += np.bincount(ids, minlength=vocab_size)
        seen_ids = np.flatnonzero(counts)
        yield pa.record_batch([seen_ids, counts[seen_ids]], ["id", "n"])

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(vocab_size, np.int64)
    frequencies[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return frequencies


def _write_files(
    encoded: DataFrame, folder: str, rank_to_id: np.ndarray, tokens_per_file: int
) -> DataFrame:
    id_to_rank = np.argsort(rank_to_id).astype("<u4")
    dtype = np.dtype(id_type(len(rank_to_id)))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in split_batches(batches, "ids") for row in batch.to_pylist()
        )
        for run in _consecutive_runs(rows, tokens_per_file * dtype.itemsize):
            token_file = TokenFile(
                [row["doc_id"] for row in run],
                np.array([len(row["ids"]) // dtype.itemsize for row in run]),
                np.frombuffer(b"".join(row["ids"] for row in run), dtype),
            )
            ordinal = run[0]["ordinal"]
            name = f"tokens-{ordinal:016x}.bin"
            _write_bytes(folder, name, token_file.to_bytes(id_to_rank))
            entry = {"file": name, "ordinal": ordinal, "n_tokens": len(token_file.ids)}
            yield pa.RecordBatch.from_pylist([entry])

    return encoded.mapInArrow(
        write_partition, "file string, ordinal bigint, n_tokens bigint"
    )


def _consecutive_runs(rows: Iterator[dict], target_bytes: int) -> Iterator[list[dict]]:
    run, run_bytes = [], 0
    for row in rows:
        if run and (
            run_bytes >= target_bytes or row["ordinal"] != run[-1]["ordinal"] + 1
        ):
            yield run
            run, run_bytes = [], 0
        run.append(row)
        run_bytes += len(row["ids"])
    if run:
        yield run


def _write_bytes(folder: str, name: str, content: bytes) -> None:
    fs, path = _resolve_file_system(folder)
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as stream:
        stream.write(content)
    fs.move(temp_path, f"{path}/{name}")


def _read_bytes(folder: str, name: str) -> bytes:
    fs, path = _resolve_file_system(folder)
    with fs.open_input_file(f"{path}/{name}") as stream:
        return stream.read()


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    scheme, _, location = folder.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )
