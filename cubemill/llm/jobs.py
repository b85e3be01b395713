"""Predefined jobs over the ``documents`` and ``benchmark`` tables in a data directory.

Each job takes ``(spark, data_dir)``, applies one operator with default settings to all documents,
and returns one row per document. Jobs that write files use ``output_dir`` (by default a temporary
folder in the shared workspace) and build their result by reading the output back.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, crc32, expr, lit, octet_length

from cubemill.llm.corpus import stage, stage_with_ordinal, text_or_empty, word_count
from cubemill.llm.decontamination import flag_contaminated
from cubemill.llm.line_dedup import drop_similar_lines
from cubemill.llm.mixing import Schedules, mix_sources
from cubemill.llm.quality import evaluate_quality
from cubemill.llm.sharding import write_shuffled_shards
from cubemill.llm.simhash import simhash_groups
from cubemill.llm.substring_dedup import drop_repeated_passages
from cubemill.llm.token_counts import PieceAutomaton, count_tokens
from cubemill.llm.token_files import read_token_files, write_token_files
from cubemill.operators.frames import aggregate, repartition_small_input
from cubemill.sources.tables import read_table
from cubemill.workspace import new_temp_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
N_SHARDS = 16

# Each tier's weights at the start and end of training, averaging 1, 2 and 3 respectively.
_TIER_SCHEDULES = [(1.5, 0.5), (2.0, 2.0), (2.5, 3.5)]


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tiered_curriculum(sources: list[str | None]) -> Schedules:
    """Assign sources round-robin to three tiers whose weights start near uniform, then diverge."""
    return {
        source: _TIER_SCHEDULES[i % len(_TIER_SCHEDULES)]
        for i, source in enumerate(sources)
    }


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and report which lines were dropped."""
    cleaned = drop_similar_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.selectExpr(
        "doc_id", "text", "size(dropped_lines) AS n_dropped", "dropped_lines"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the highest similarity."""
    return flag_contaminated(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is typical of its language and source."""
    return evaluate_quality(_read_documents(spark, data_dir)).selectExpr(
        "key.doc_id", "* EXCEPT (key)"
    )


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write texts as token ids in ``doc_id`` order; return each one's location and checksum."""
    path = output_dir or new_temp_folder(spark, "tokens")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    write_token_files(
        read_table(spark, data_dir, "documents"),
        path,
        tokenizer_path,
        END_OF_DOCUMENT_ID,
    )
    return read_token_files(spark, path, with_ids=False)


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first position in the tiered curriculum."""
    sizes = _read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("size")
    )
    sizes = stage_with_ordinal(sizes, "sizes")
    mix = mix_sources(sizes, tiered_curriculum, size=col("size"))
    sample_stats = aggregate(
        stage(mix.documents, "mix"),
        ["ordinal"],
        "sum(size) AS taken",
        "min(position) AS first_position",
    )
    sources = broadcast(mix.sources.withColumnRenamed("source", "planned"))
    joined = sizes.join(sample_stats, "ordinal", "left").join(
        sources, expr("source <=> planned")
    )
    return joined.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "coalesce(taken, 0) AS taken",
        "first_position",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy subword tokenization."""
    automaton = PieceAutomaton.from_sentencepiece(
        get_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return count_tokens(_read_documents(spark, data_dir), automaton)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates of earlier passages, and report the repeated and removed byte counts."""
    cleaned = drop_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    sizes = (
        f"aggregate({kind}_spans, 0L, (n, span) -> n + span.stop - span.start) AS {kind}_bytes"
        for kind in ("repeated", "removed")
    )
    return cleaned.selectExpr(
        "doc_id", "size(repeated_spans) > 0 AS has_repeats", *sizes, "text"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    return simhash_groups(_read_documents(spark, data_dir)).selectExpr(
        "key.doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def shuffled_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Shuffle documents into shards of equal row count; return each row's location and checksum.

    ``law`` is the shard balancing criterion. ``grown_shard`` is always null because changing the
    shard count reassigns most rows.
    """
    path = output_dir or new_temp_folder(spark, "shards")
    shards = write_shuffled_shards(
        read_table(spark, data_dir, "documents"), path, N_SHARDS
    )
    return shards.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "documents"))
