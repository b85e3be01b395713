"""Near-duplicate document detection with SimHash and an anchor-points similarity join.

The anchors are the codewords of the length-31 Hamming code, which has a codeword within one bit of
any value. Replicating a value to every anchor within that covering radius plus a threshold
co-locates it with every value within the threshold, at the latter's nearest anchor (Afrati et al.,
2014).

A code over all 64 bits would need thousands of replicas per fingerprint, so each half has its own
anchors: fingerprints within Hamming distance 4 differ by at most 2 bits in the lower half or by at
most 1 in the upper half. This takes about 172 replicas, distributed over 2 ** 27 anchors.
"""

import json
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    col,
    count,
    explode,
    from_json,
    lit,
    shiftright,
    xxhash64,
)
from xxhash import xxh64_intdigest

from cubemill.llm.components import connected_components, relabel
from cubemill.llm.corpus import (
    KEY_TYPE,
    to_keyed_bytes,
    to_keyed_rows,
    dedup_sort_key,
    stage,
    unpack_rows,
)
from cubemill.llm.tasks import split_batches, run_bounds
from cubemill.operators.frames import union_all

_SEED = 42
_CODE_BITS = 31
_COVERING_RADIUS = 1
_MAX_DISTANCE = 7
_SAMPLED_PER_SLICE = 64


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    slice_size: int = 2**16,
) -> DataFrame:
    """Return ``key``, ``fingerprint``, ``component_id`` and ``is_first`` (in its group) per row.

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    ``component_id`` is the group's minimum ``doc_id`` and is null only if all its ids are null.
    Null and blank texts have fingerprint zero and are grouped like any other. Duplicate rows get
    the same result.

    Skewed anchors with more than ``slice_size`` fingerprints are split across multiple tasks.
    """
    fingerprinted = stage(fingerprints(documents, shingle_words), "fingerprints")
    edges = find_near_duplicate_edges(
        fingerprinted.select("fingerprint").distinct(), max_distance, slice_size
    )
    grouped = fingerprinted.withColumn("group", col("fingerprint"))
    grouped = relabel(grouped, "group", connected_components(edges))
    first_keys = stage(
        grouped.groupBy("group").agg(F.min(dedup_sort_key()).key.alias("first")),
        "firsts",
    )
    return grouped.join(first_keys, "group").selectExpr(
        "key", "fingerprint", "first.doc_id AS component_id", "key = first AS is_first"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per :func:`simhash_groups` group, by lowest id (nulls last)."""
    groups = simhash_groups(documents, shingle_words, max_distance)
    first_keys = stage(groups.filter("is_first").select("key"), "kept")
    # Match the staged key's type exactly so that dropDuplicates reuses the join's shuffle.
    rows = to_keyed_rows(documents).withColumn("key", col("key").cast(KEY_TYPE))
    return unpack_rows(
        rows.join(first_keys, "key", "left_semi").dropDuplicates(["key"])
    )


def fingerprints(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingle hashes. Shingles are word
    n-grams, ASCII-lowercased, joined with spaces and hashed with XXH64. Repeated shingles count
    each time, and a text with fewer than ``shingle_words`` words is a single shingle.
    """

    def compute_simhash(text: bytes) -> bytes:
        words = text.lower().split()
        shingles = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        hashes = np.array(
            [xxh64_intdigest(b" ".join(shingle), _SEED) for shingle in shingles], "<u8"
        )
        counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(counts > len(hashes) // 2).tobytes()

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            values = np.frombuffer(
                b"".join(map(compute_simhash, batch["text"].to_pylist())), "<i8"
            )
            yield pa.record_batch(
                [batch["key"], pa.array(values)], ["key", "fingerprint"]
            )

    return to_keyed_bytes(documents).mapInArrow(
        fingerprint_batches, f"key {KEY_TYPE}, fingerprint bigint"
    )


def find_near_duplicate_edges(
    unique_fingerprints: DataFrame, max_distance: int, slice_size: int = 2**16
) -> DataFrame:
    """Return ``fingerprint`` edges (``a``, ``b``) with the same components as all matching pairs.

    Each anchor emits a spanning forest of its fingerprints, so there are never more edges than
    replicas, however dense a cluster is.
    """
    if not 0 <= max_distance <= _MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {_MAX_DISTANCE} bits")
    # Fingerprints are small but heavily replicated, so the scan alone gives too few partitions.
    n_partitions = int(
        unique_fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    unique_fingerprints = stage(unique_fingerprints, "distinct").repartition(
        n_partitions, "fingerprint"
    )
    skewed_anchors = _find_skewed_anchors(unique_fingerprints, max_distance, slice_size)
    replicas = _assign_anchors(unique_fingerprints, max_distance).join(
        skewed_anchors, "anchor", "left"
    )
    # Hash a skewed anchor's fingerprints into slices, with one cell for each pair of slices.
    sliced = replicas.selectExpr(
        "*",
        "pmod(xxhash64(fingerprint, anchor), n_slices) AS own",
        "explode_outer(sequence(0, n_slices - 1)) AS other",
    )
    slice_pair_id = "coalesce(least(own, other) * n_slices + greatest(own, other), 0)"
    cells = sliced.filter("own IS NULL OR own <> other").selectExpr(
        f"anchor | shiftleft({slice_pair_id}, 32) AS cell", "fingerprint", "is_home"
    )

    def find_cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_cells(batches):
            cell_ids, members, is_nearest = (
                column.to_numpy(zero_copy_only=False) for column in batch
            )
            starts, stops = run_bounds(cell_ids)
            has_candidates = (stops - starts > 1) & np.logical_or.reduceat(
                is_nearest, starts
            )
            roots = members.copy()
            for span in map(slice, starts[has_candidates], stops[has_candidates]):
                roots[span] = _find_component_roots(
                    members[span], is_nearest[span], max_distance
                )
            is_non_root = roots != members
            yield pa.record_batch(
                [members[is_non_root], roots[is_non_root]], ["a", "b"]
            )

    ordered = cells.repartition("cell").sortWithinPartitions("cell")
    return ordered.mapInArrow(find_cell_edges, "a bigint, b bigint")


def _assign_anchors(unique_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` in range; ``is_home`` marks the nearest."""
    halves = []
    for half, threshold in enumerate([max_distance // 2, (max_distance - 1) // 2]):
        if threshold >= 0:
            # Drop the top bit of each half, which can only reduce the Hamming distance.
            value = shiftright("fingerprint", 32 * half).bitwiseAND(2**_CODE_BITS - 1)
            flip_masks = _flips_by_syndrome(_COVERING_RADIUS + threshold)[
                _syndrome(value)
            ]
            replicas = unique_fingerprints.select(
                "*", value.alias("value"), explode(flip_masks).alias("flips")
            )
            halves.append(
                replicas.selectExpr(
                    "fingerprint",
                    f"(value ^ flips) | {half << _CODE_BITS}L AS anchor",
                    f"bit_count(flips) <= {_COVERING_RADIUS} AS is_home",
                )
            )
    return union_all(halves)


def _syndrome(value: Column) -> Column:
    """Return the Hamming syndrome: the XOR of the 1-based set-bit positions, zero for codewords."""
    positions = range(1, _CODE_BITS + 1)
    parity_checks = {
        2**k: sum(1 << (position - 1) for position in positions if position & 2**k)
        for k in range(_CODE_BITS.bit_length())
    }
    return sum(
        bit_count(value.bitwiseAND(mask)) % 2 * bit
        for bit, mask in parity_checks.items()
    )


def _flips_by_syndrome(radius: int) -> Column:
    """Build a lookup from syndrome to all XOR masks of up to ``radius`` bits giving a codeword."""
    masks = [[] for _ in range(_CODE_BITS + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, _CODE_BITS + 1), weight):
            masks[reduce(xor, positions, 0)].append(
                sum(1 << (p - 1) for p in positions)
            )
    return from_json(lit(json.dumps(masks)), "array<array<bigint>>")


def _find_skewed_anchors(
    unique_fingerprints: DataFrame, max_distance: int, slice_size: int
) -> DataFrame:
    """Return each skewed ``anchor`` and its ``n_slices``.

    Sizes are estimated by sampling, as in a range partitioner, and do not affect correctness.
    """
    sample_interval = max(slice_size // _SAMPLED_PER_SLICE, 1)
    sample = unique_fingerprints.filter(xxhash64("fingerprint") % sample_interval == 0)
    n_slices = ceil(count("*") * sample_interval / slice_size).alias("n_slices")
    slice_counts = _assign_anchors(sample, max_distance).groupBy("anchor").agg(n_slices)
    return stage(slice_counts.filter("n_slices > 1"), "crowded")


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by cell so that no cell spans multiple batches."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        cell_ids = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cell_ids, cell_ids[-1])
        if last_cell_start:
            yield rows[:last_cell_start]
        pending = [rows[last_cell_start:]]
    yield from pending


def _find_component_roots(
    members: np.ndarray, is_nearest: np.ndarray, max_distance: int
) -> np.ndarray:
    """Union members at their nearest anchor with their neighbors and return each member's root."""
    roots = members.copy()
    bits = members.view(np.uint64)
    for i in np.flatnonzero(is_nearest):
        neighbor_roots = roots[np.bitwise_count(bits ^ bits[i]) <= max_distance]
        roots_to_merge = neighbor_roots[neighbor_roots != roots[i]]
        if len(roots_to_merge):
            roots[np.isin(roots, roots_to_merge)] = roots[i]
    return roots
