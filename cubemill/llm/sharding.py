"""Corpus sharding with a two-pass external shuffle."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from cubemill.llm.corpus import stage, stage_with_ordinal, text_or_empty, unpack_rows
from cubemill.operators.frames import aggregate
from cubemill.operators.running import running_sum

# Capped because each bucket is a partition and its start offset is broadcast.
MAX_BUCKETS = 2**22

_BUCKETS_PER_SHARD = 2
_ROW_OVERHEAD_BYTES = 128


def write_shuffled_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    seed: int = 0,
    bucket_bytes: int = 2**25,
) -> DataFrame:
    """Write all rows to ``path`` in uniformly random order, as Parquet partitioned by ``shard``.

    The first pass partitions rows by a seeded hash into buckets of about ``bucket_bytes`` of text.
    The second shuffles each bucket in memory with Fisher-Yates and writes it. The concatenated
    buckets form one random permutation, split into shards whose row counts differ by at most one.
    ``slot`` is the 0-based row index within a shard, in file order. Returns the rows read back from
    ``path``; existing ``shard`` and ``slot`` columns are replaced.

    The order depends on the seed, bucket size, ids and texts, but not on input partitioning or
    order. Null ids and texts are treated as regular values. Rows with the same id and text are all
    kept and shuffled independently; their relative order is unspecified.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = documents.sparkSession
    rows, shuffle_keys = _assign_shuffle_keys(documents, seed)
    total_bytes = shuffle_keys.agg(F.sum("bytes")).first()[0] or 0
    n_buckets = max(-(-total_bytes // bucket_bytes), _BUCKETS_PER_SHARD * n_shards)
    if n_buckets > MAX_BUCKETS:
        raise ValueError(
            f"more than {MAX_BUCKETS} buckets are needed; raise bucket_bytes"
        )
    bucket = pmod("lot", lit(n_buckets)).cast("int").alias("bucket")

    counts_table = shuffle_keys.groupBy(bucket).count().toArrow()
    counts = np.zeros(n_buckets, np.int64)
    counts[counts_table["bucket"].to_numpy()] = counts_table["count"].to_numpy()
    bucket_starts = spark.sparkContext.broadcast(np.cumsum(counts) - counts)
    n_rows = int(counts.sum())
    shard_starts = np.array([shard * n_rows // n_shards for shard in range(n_shards)])
    schema = (
        StructType([rows.schema["row"]]).add("shard", "integer").add("slot", "long")
    )

    def shuffle_bucket(table: pa.Table) -> pa.Table:
        bucket_id = table["bucket"][0].as_py()
        order = fisher_yates_shuffle(
            np.argsort(table["lot"].to_numpy()).tolist(), [seed % 2**64, bucket_id]
        )
        positions = bucket_starts.value[bucket_id] + np.arange(len(table))
        shards = np.searchsorted(shard_starts, positions, "right") - 1
        slots = positions - shard_starts[shards]
        return pa.table(
            [table["row"].take(order), shards.astype(np.int32), slots], schema.names
        )

    partitioned = rows.select("row", "lot", bucket).repartitionById(n_buckets, "bucket")
    sharded = unpack_rows(
        partitioned.groupBy("bucket").applyInArrow(shuffle_bucket, schema),
        "slot",
        "shard",
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return spark.read.schema(sharded.schema).parquet(path)


def fisher_yates_shuffle(items: list, seed: list[int]) -> list:
    """Shuffle ``items`` in place with a seeded Fisher-Yates shuffle and return the list."""
    random_values = np.random.PCG64(seed).random_raw(len(items)).tolist()
    for i in range(len(items) - 1, 0, -1):
        j = random_values[i] * (i + 1) >> 64
        items[i], items[j] = items[j], items[i]
    return items


def _assign_shuffle_keys(
    documents: DataFrame, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return each ``row`` with a shuffle key ``lot``, and a DataFrame of just keys and ``bytes``.

    Duplicate rows would hash to the same key and overflow one bucket, so they are salted with a
    sequence number and rehashed.
    """
    rows = documents.select(
        struct("*").alias("row"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
        (octet_length(text_or_empty()).cast("bigint") + _ROW_OVERHEAD_BYTES).alias(
            "bytes"
        ),
    )
    shuffle_keys = stage(rows.drop("row"), "lots")
    duplicate_keys = stage(
        aggregate(shuffle_keys, ["lot"], "count(*) AS n").filter("n > 1"), "shared-lots"
    )
    if duplicate_keys.isEmpty():
        return rows, shuffle_keys
    duplicates = stage_with_ordinal(
        rows.join(duplicate_keys, "lot", "left_semi"), "repeats"
    )
    numbered = running_sum(
        duplicates, ["lot"], "ordinal", "shiftright(ordinal, 16)", "1"
    )
    salted = numbered.selectExpr("row", "xxhash64(lot, running_sum) AS lot", "bytes")
    salted = stage(salted, "redrawn")
    return (
        rows.join(duplicate_keys, "lot", "left_anti").unionByName(salted),
        shuffle_keys.join(duplicate_keys, "lot", "left_anti").unionByName(
            salted.drop("row")
        ),
    )
