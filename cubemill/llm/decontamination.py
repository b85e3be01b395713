"""Detect benchmark contamination in documents using SimHash over item-sized sliding windows."""

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count_distinct, make_valid_utf8, struct

from cubemill.llm.corpus import KEY_TYPE, row_key, stage, text_or_empty
from cubemill.llm.hamming import HammingIndex, SlidingSimHash
from cubemill.llm.tasks import expand_ranges, split_batches
from cubemill.operators.frames import empty_dataframe, union_all

_MATCH_TYPES = dict(
    key=KEY_TYPE, item_id="bigint", first_word="bigint", similarity="double"
)

_SLICE_BYTES = 2**23
_WINDOWS_PER_BATCH = 2**13
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Splits scripts without spaces into single characters and replaces non-ASCII punctuation by spaces.
_WORD_SPLIT_PATTERN = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\p{L}\p{N}\p{M}\x00-\x7f]"
)


@dataclass(frozen=True)
class MatchingConfig:
    """Settings for matching document windows against benchmark items.

    Texts are compared as alphanumeric words, ignoring case and punctuation. Every window whose
    fingerprint is within Hamming distance ``radius`` of an item's is a candidate. It is a match if
    it contains at least ``threshold`` of the item's ``shingle_words``-word shingles, with each
    occurrence weighted by its length in bytes. A shorter item is treated as a single shingle.

    An exact copy has distance 0 and is always found. An edited copy can fall outside the radius, so
    windows up to ``slack`` bits further away are also candidates if they share an index bucket.
    This costs a few extra comparisons, whereas a larger radius would multiply the index size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 7
    slack: int = 5


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Find the best match of each item (``item_id``, ``text``) in each document that contains it.

    Returns ``key`` (``doc_id`` and a hash of the text), ``item_id``, the window's ``first_word``
    and its ``similarity``; ties go to the earliest window. Null texts and texts without words never
    match. Items with identical texts are reported under their smallest id. Duplicate document rows
    are reported separately.

    Documents are not shuffled. The benchmark is indexed and broadcast in slices of ``slice_bytes``
    of text, rounded up to a whole item, and each slice costs one scan of the documents.
    """
    spark = documents.sparkSession
    texts = documents.select(row_key().alias("key"), _valid_text().alias("text"))
    matches = [
        _find_matches(texts, index)
        for index in _indexes(benchmark, config, slice_bytes)
    ]
    return union_all(matches) if matches else empty_dataframe(spark, _MATCH_TYPES)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated``, ``n_items`` and max ``similarity`` (or 0)."""
    matches = find_contamination(documents, benchmark, config)
    stats = matches.groupBy("key").agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("similarity").alias("best"),
    )
    joined = documents.select(row_key().alias("key")).join(
        stage(stats, "found"), "key", "left"
    )
    return joined.selectExpr(
        "key.doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(best, 0) AS similarity",
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchingConfig = MatchingConfig(),
    slice_bytes: int = _SLICE_BYTES,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` matches, leaving the rest unchanged.

    Rows are filtered during the scan, without a join. The remaining rows are staged between
    benchmark slices, so a task holds only one index at a time.
    """
    for slice_idx, index in enumerate(_indexes(benchmark, config, slice_bytes)):
        documents = (stage(documents, "clean") if slice_idx else documents).filter(
            _is_clean(index)
        )
    return documents


def _valid_text() -> Column:
    return make_valid_utf8(text_or_empty())


def _indexes(
    benchmark: DataFrame, config: MatchingConfig, slice_bytes: int
) -> Iterator["_ItemIndex"]:
    items = benchmark.groupBy(_valid_text().alias("text")).agg(
        F.min("item_id").alias("item_id")
    )
    return (
        _ItemIndex(slice_items, config)
        for slice_items in _slice_benchmark(stage(items, "items"), slice_bytes)
    )


def _slice_benchmark(items: DataFrame, slice_bytes: int) -> Iterator[list[Row]]:
    slice_items, n_bytes = [], 0
    for item in items.toLocalIterator():
        slice_items.append(item)
        n_bytes += len(item.text.encode())
        if n_bytes >= slice_bytes:
            yield slice_items
            slice_items, n_bytes = [], 0
    if slice_items:
        yield slice_items


def _find_matches(texts: DataFrame, index: "_ItemIndex") -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            if matches := index.matches(_TokenizedTexts(batch["text"])):
                row_indices, item_ids, first_words, similarities = zip(*matches)
                columns = [
                    batch["key"].take(pa.array(row_indices)),
                    pa.array(item_ids, pa.int64()),
                    pa.array(first_words, pa.int64()),
                    pa.array(similarities, pa.float64()),
                ]
                yield pa.record_batch(columns, list(_MATCH_TYPES))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _MATCH_TYPES.items()
    )
    return stage(texts.mapInArrow(search, schema), "matches")


def _is_clean(index: "_ItemIndex") -> Column:
    @arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        clean_mask = []
        for batch in split_batches([pa.record_batch([texts], ["text"])], "text"):
            contaminated_rows = {
                row for row, *_ in index.matches(_TokenizedTexts(batch["text"]))
            }
            clean_mask += [row not in contaminated_rows for row in range(len(batch))]
        return pa.array(clean_mask, pa.bool_())

    return is_clean(_valid_text())


class _TokenizedTexts:
    """Concatenated normalized words of several texts. Text i spans ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        encoded = (
            pc.replace_substring_regex(casefolded, _WORD_SPLIT_PATTERN, r" \1 ")
            .cast("binary")
            .to_pylist()
        )
        self._data = b" ".join([b"", *encoded, bytes(8)])
        in_word = _IS_WORD_BYTE.take(np.frombuffer(self._data, np.uint8))
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self._starts = word_boundaries[::2].copy()
        self._stops = word_boundaries[1::2].copy()
        self.bounds = np.searchsorted(
            self._starts, np.cumsum([0, *(len(t) + 1 for t in encoded)])
        )
        self.hashes = self._hash_words()

    def features(self, start: int, stop: int, ngram_size: int) -> np.ndarray:
        """Return the unigram hashes of a word range, or bigram hashes if ``ngram_size`` is 2."""
        hashes = self.hashes[start:stop]
        return (
            hashes
            if ngram_size == 1
            else _mix64(hashes[:-1] * _HASH_MULTIPLIER + hashes[1:])
        )

    def shingles(self, start: int, stop: int, shingle_size: int) -> list[bytes]:
        byte_ranges = zip(
            self._starts[start:stop].tolist(), self._stops[start:stop].tolist()
        )
        words = [self._data[begin:end] for begin, end in byte_ranges]
        return list(map(b" ".join, zip(*(words[i:] for i in range(shingle_size)))))

    def _hash_words(self) -> np.ndarray:
        """Hash each word by summing position-dependent hashes of its 8-byte chunks."""
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        n_chunks = (self._stops - self._starts + 7) >> 3
        word_idx, chunk_idx = expand_ranges(np.zeros_like(n_chunks), n_chunks)
        offsets = self._starts[word_idx] + 8 * chunk_idx
        chunks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[np.minimum(self._stops[word_idx] - offsets, 8)]
        )
        prefix_sums = np.cumsum(
            _mix64(chunks + chunk_idx.view(np.uint64) * _HASH_MULTIPLIER)
        )[np.cumsum(n_chunks) - 1]
        return np.diff(prefix_sums, prepend=np.uint64(0))


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _window_size(item_words: int) -> int:
    """Round an item's word count down by at most 20% to one of a few shared window sizes."""
    size = 1
    while (next_size := max(size + 1, size * 5 // 8 * 2)) <= item_words:
        size = next_size
    return size


class _ItemIndex:
    """Index of the benchmark items' sliding-window fingerprints, grouped by window size.

    Fingerprints use word bigrams: unigrams would make all texts in a language look similar, and
    longer n-grams would let a single edit flip too many bits.
    """

    def __init__(self, items: list[Row], config: MatchingConfig):
        self._matching = config
        self._ids = [item.item_id for item in items]
        self._words = _TokenizedTexts(
            pa.array([item.text for item in items], pa.string())
        )
        fingerprints = defaultdict(list)
        origins = defaultdict(list)
        bounds = self._words.bounds.tolist()
        for item_idx, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            if stop > start:
                size = _window_size(stop - start)
                ngram_size = min(size, 2)
                hasher = SlidingSimHash(
                    self._words.features(start, stop, ngram_size), size
                )
                fingerprints[size].append(hasher.fingerprints(size - ngram_size + 1))
                origins[size] += [
                    (item_idx, offset) for offset in range(stop - start - size + 1)
                ]
        self._origins = {size: np.array(origins[size]) for size in origins}
        self._indexes = {
            size: HammingIndex(
                np.concatenate(fingerprints[size]), config.radius, config.slack
            )
            for size in fingerprints
        }

    def matches(self, words: _TokenizedTexts) -> list[tuple]:
        """Return (text index, item id, first word, similarity) for each matching text-item pair."""
        results = []
        for (text_idx, item_idx), starts in self._candidates(words).items():
            similarity, start = self._best_window(words, text_idx, item_idx, starts)
            if similarity >= self._matching.threshold:
                results.append(
                    (
                        text_idx,
                        self._ids[item_idx],
                        start - words.bounds[text_idx],
                        similarity,
                    )
                )
        return results

    def _candidates(self, words: _TokenizedTexts) -> dict[tuple[int, int], set[int]]:
        """Map each (text index, item index) to the word offsets where a match may start."""
        candidates = defaultdict(set)
        for size, starts, entries in self._near_windows(words):
            texts = np.searchsorted(words.bounds, starts, "right") - 1
            items, offsets = self._origins[size][entries].T
            in_bounds = starts + size <= words.bounds[texts + 1]
            for text_idx, item_idx, start in np.c_[texts, items, starts - offsets][
                in_bounds
            ].tolist():
                candidates[text_idx, item_idx].add(start)
        return candidates

    def _near_windows(
        self, words: _TokenizedTexts
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        max_window = max(self._indexes, default=1)
        ngram_sizes = {min(size, 2) for size in self._indexes}
        for start in range(0, len(words.hashes), _WINDOWS_PER_BATCH):
            stop = start + _WINDOWS_PER_BATCH + max_window
            hashers = {
                n: SlidingSimHash(words.features(start, stop, n), max_window)
                for n in ngram_sizes
            }
            for size, index in self._indexes.items():
                ngram_size = min(size, 2)
                fingerprints = hashers[ngram_size].fingerprints(size - ngram_size + 1)[
                    :_WINDOWS_PER_BATCH
                ]
                windows, entries = index.search(fingerprints)
                if len(windows):
                    yield size, start + windows, entries

    def _best_window(
        self, words: _TokenizedTexts, text_idx: int, item_idx: int, starts: set
    ) -> tuple[float, int]:
        """Return the similarity and start of the best item-sized window overlapping a candidate.

        The window slides one word at a time, updating its weight as shingles enter and leave.
        """
        item_start, item_stop = self._words.bounds[item_idx : item_idx + 2].tolist()
        text_start, text_stop = words.bounds[text_idx : text_idx + 2].tolist()
        size = item_stop - item_start
        shingle_size = min(self._matching.shingle_words, size)
        item_shingles = self._words.shingles(item_start, item_stop, shingle_size)
        best_weight, best_start = 0, text_start
        for begin, end in _merge_window_ranges(
            sorted(starts), size, text_start, text_stop
        ):
            shingles = words.shingles(begin, end, shingle_size)
            unmatched = Counter(item_shingles)
            weight = 0
            for i, incoming in enumerate(shingles):
                if i >= len(item_shingles):
                    unmatched[outgoing := shingles[i - len(item_shingles)]] += 1
                    weight -= len(outgoing) * (unmatched[outgoing] > 0)
                weight += len(incoming) * (unmatched[incoming] > 0)
                unmatched[incoming] -= 1
                if weight > best_weight:
                    best_weight = weight
                    best_start = begin + max(i + 1 - len(item_shingles), 0)
        return best_weight / sum(map(len, item_shingles)), best_start


def _merge_window_ranges(
    starts: list[int], size: int, text_start: int, text_stop: int
) -> list[list[int]]:
    """Pad each window by ``size`` words on both sides, clip to the text, and merge overlaps.

    ``starts`` must be sorted in ascending order.
    """
    merged = []
    for start in starts:
        begin = max(start - size, text_start)
        end = min(start + 2 * size, text_stop)
        if merged and begin <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([begin, end])
    return merged
