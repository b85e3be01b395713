"""Shared helpers for the text operators: word counts, row keys and staging tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    xxhash64,
)

from cubemill.workspace import materialize

# Matches the same words that ``bytes.split()`` returns.
WORD = r"[^\x20\x09-\x0D]+"

KEY_TYPE = "struct<doc_id: bigint, content: bigint>"

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("bigint")


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def row_key(*extra_columns: str) -> Column:
    """Build a join key from ``doc_id`` and a hash of ``text`` and any ``extra_columns``.

    The key is never null and distinguishes rows with different texts even if their ids are equal or
    null, so results can be joined back to their source rows.
    """
    doc_id = col("doc_id").cast("bigint")
    return struct(
        doc_id.alias("doc_id"), xxhash64("text", *extra_columns).alias("content")
    )


def dedup_sort_key(*tiebreakers: str) -> Column:
    """Build a sort key that orders keyed rows by id, nulls last. Deduplication keeps the first."""
    return struct(col("key.doc_id").isNull().alias("unnamed"), "key", *tiebreakers)


def to_keyed_rows(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``key`` and ``row``, which nests the input columns to avoid column name collisions."""
    return documents.select(
        row_key(*extra_columns).alias("key"), struct("*").alias("row")
    )


def to_keyed_bytes(documents: DataFrame) -> DataFrame:
    """Return ``key`` and ``text``, with the text as UTF-8 bytes (empty if null)."""
    return documents.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )


def unpack_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, which replace same-named fields."""
    replaced = {name.lower() for name in extra_columns}
    fields = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in fields), *extra_columns
    )


def stage(rows: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared folder, read them back, and clean up the upstream shuffle files.

    Without the cleanup, every step's shuffle files would stay on the executors' disks until the
    next garbage collection, even though the materialized table has replaced them.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return materialize(rows, purpose)
    finally:
        conf.set(_FREE_SHUFFLES, previous_value)


def stage_with_ordinal(rows: DataFrame, purpose: str) -> DataFrame:
    """Stage rows with a unique, monotonically increasing ``ordinal`` that is stable once written.

    Ordinals are consecutive within a partition, with gaps between partitions.
    """
    return stage(rows.withColumn("ordinal", monotonically_increasing_id()), purpose)


def stored_order() -> list[Column]:
    """Return sort keys that restore the write order of a freshly read table."""
    return [input_file_name(), input_file_block_start(), monotonically_increasing_id()]
