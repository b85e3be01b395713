"""Small helpers for the Python that runs inside tasks."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class WordCache(dict):
    """Results of a function by word. It skips long words.

    When it is full it forgets the newer half, since common words are among the first to come.
    """

    _LONGEST_WORD = 64

    def __init__(self, compute: Callable, capacity: int = 1_000_000):
        self._compute = compute
        self._capacity = capacity

    def __missing__(self, word: str | bytes):
        result = self._compute(word)
        if len(word) <= self._LONGEST_WORD:
            if len(self) >= self._capacity:
                while len(self) > self._capacity // 2:
                    self.popitem()
            self[word] = result
        return result


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str, size: int = 2**21
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows that hold about ``size`` bytes of a column, or a single row."""
    for batch in batches:
        filled = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
        for start, stop in zip(*run_bounds(filled // size)):
            yield batch[start:stop]


def run_bounds(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal values starts and stops."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    changes = np.flatnonzero(values[1:] != values[:-1]) + 1
    return np.append(0, changes), np.append(changes, len(values))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every element of the given ranges of integers, the number of its range and its value."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    shifts = starts - (np.cumsum(lengths) - lengths)
    return owners, np.arange(len(owners)) + shifts[owners]
