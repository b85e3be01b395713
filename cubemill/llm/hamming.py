"""Vectorized sliding-window SimHash and Hamming radius search for 64-bit fingerprints."""

import numpy as np

from cubemill.llm.tasks import expand_ranges

_BLOCKS = 4
_BLOCK_VALUES = 2**16
_BLOCK_OFFSETS = np.arange(_BLOCKS) * _BLOCK_VALUES


class SlidingSimHash:
    """Sliding-window SimHash over feature hashes, for windows of up to ``max_window`` features.

    Per-bit prefix sums make each window cost one subtraction regardless of its size. The counters
    are packed into 64-bit words, and carries between adjacent lanes cancel out in the subtraction.
    """

    def __init__(self, features: np.ndarray, max_window: int):
        self._lane = np.min_scalar_type(max_window)
        bits = np.unpackbits(features.view(np.uint8), bitorder="little").reshape(-1, 64)
        packed = bits.astype(self._lane, copy=False).view(np.uint64)
        self._running = np.zeros((len(packed) + 1, packed.shape[1]), np.uint64)
        np.cumsum(packed, axis=0, out=self._running[1:])

    def fingerprints(self, size: int) -> np.ndarray:
        """Return a fingerprint for each window of ``size`` features, by strict majority per bit."""
        counts = (self._running[size:] - self._running[:-size]).view(self._lane)
        return np.packbits(counts > size // 2, bitorder="little").view(np.uint64)


class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012): finds all stored fingerprints within a radius.

    Fingerprints within Hamming distance r differ by at most r // 4 bits in at least one of their
    four 16-bit blocks. Each fingerprint is indexed under all block values within that distance, so
    a search takes four bucket lookups.

    These buckets also contain most fingerprints just outside the radius. A search includes those
    that exceed the radius by at most ``slack`` bits.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, slack: int = 0):
        self._fingerprints = fingerprints
        self._reach = radius + slack
        values = np.arange(_BLOCK_VALUES)
        flip_masks = values[np.bitwise_count(values) <= radius // _BLOCKS]
        buckets = (_bucket_indices(fingerprints)[:, None] ^ flip_masks).ravel()
        self._entries = (np.argsort(buckets) // (_BLOCKS * len(flip_masks))).astype(
            np.int32
        )
        counts = np.bincount(buckets, minlength=_BLOCKS * _BLOCK_VALUES)
        self._is_filled = counts > 0
        self._offsets = np.append(0, np.cumsum(counts)).astype(np.int32)

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching queries and stored fingerprints. Pairs may repeat."""
        buckets = _bucket_indices(queries)
        hits = np.flatnonzero(self._is_filled.take(buckets))
        starts = self._offsets[buckets[hits]]
        hit_idx, entry_idx = expand_ranges(
            starts, self._offsets[buckets[hits] + 1] - starts
        )
        query_idx = hits[hit_idx] // _BLOCKS
        stored_idx = self._entries[entry_idx]
        is_match = (
            np.bitwise_count(queries[query_idx] ^ self._fingerprints[stored_idx])
            <= self._reach
        )
        return query_idx[is_match], stored_idx[is_match]


def _bucket_indices(fingerprints: np.ndarray) -> np.ndarray:
    return (fingerprints.view(np.uint16).reshape(-1, _BLOCKS) + _BLOCK_OFFSETS).ravel()
