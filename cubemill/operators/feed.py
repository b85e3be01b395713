"""Data quality checks on the message feed: offset gaps and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright

from cubemill.functions.times import to_seconds
from cubemill.operators.frames import aggregate
from cubemill.operators.running import compute_exact_percentiles
from cubemill.operators.trips import readable_trips

LATE_AFTER_SECONDS = 3 * 3_600

_PARTITION_KEYS = ("topic", "partition_no")


def find_offset_gaps(messages: DataFrame, block_bits: int = 14) -> DataFrame:
    """Return the offset range, size and gap statistics for each topic partition.

    To avoid sorting an entire partition, gaps are found hierarchically: within blocks of
    ``2 ** block_bits`` offsets, then within groups of that many blocks, and finally between groups.
    """
    ranges = messages.selectExpr(
        *_PARTITION_KEYS,
        "msg_offset AS first_offset",
        "msg_offset AS last_offset",
        "1L AS n_messages",
        "coalesce(octet_length(msg_value), 0) AS n_bytes",
        "0L AS n_gaps",
        "0L AS n_missing",
        "0L AS longest_gap",
    )
    for bits in (block_bits, 2 * block_bits):
        block_ranges = ranges.withColumn("block", shiftright("first_offset", bits))
        ranges = _merge_offset_ranges(block_ranges, (*_PARTITION_KEYS, "block"))
    return _merge_offset_ranges(ranges, _PARTITION_KEYS)


def _merge_offset_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    prev_offset = (
        f"lag(last_offset) OVER (PARTITION BY {', '.join(keys)} ORDER BY first_offset)"
    )
    return aggregate(
        ranges.selectExpr("*", f"greatest(first_offset - {prev_offset} - 1, 0) AS gap"),
        keys,
        "min(first_offset) AS first_offset",
        "max(last_offset) AS last_offset",
        "sum(n_messages) AS n_messages",
        "sum(n_bytes) AS n_bytes",
        "sum(n_gaps) + count_if(gap > 0) AS n_gaps",
        "sum(n_missing + gap) AS n_missing",
        "max(greatest(longest_gap, gap)) AS longest_gap",
    )


def compute_sender_delays(
    trips: DataFrame, late_after: int = LATE_AFTER_SECONDS
) -> DataFrame:
    """Summarize the delay from pickup to message arrival per sender, in seconds."""
    delay = f"{to_seconds('arrived_at')} - {to_seconds('pickup_time')}"
    histogram = aggregate(
        readable_trips(trips), ["sender", f"{delay} AS value"], "count(*) AS n"
    )
    return compute_exact_percentiles(
        histogram,
        ["sender"],
        {"median_delay": 50, "p95_delay": 95, "max_delay": 100},
        "sum(n) AS n_trips",
        "sum(IF(value < 0, n, 0)) AS n_early",
        f"sum(IF(value > {late_after}, n, 0)) AS n_late",
    )
