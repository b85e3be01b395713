"""Quality filters with thresholds fitted to the corpus, per language and source."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    ceil,
    coalesce,
    col,
    create_map,
    expr,
    lit,
    log,
    struct,
    when,
)

from cubemill.llm.corpus import row_key, stage, text_or_empty, unpack_rows
from cubemill.operators.frames import aggregate

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_ALL_COUNTS = [*COUNTS, "n_lines", "n_capitals"]

# Documents that are too short for reliable ratios or mostly repetition fail regardless of source.
_BASE_FAILED = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_SPACES_AND_CONTINUATION_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))

# Ratio of a sketch bucket's upper bound to its lower bound; gives quantiles 1% relative error.
_BUCKET_RATIO = 1.01 / 0.99


@dataclass(frozen=True)
class QualitySignal:
    """A ratio of counts that flags a document as low quality if it is an outlier in its peer group.

    The outlier bounds (Tukey fences) lie ``reach * IQR + slack`` beyond the group's quartiles.
    ``slack`` provides a margin when nearly all peers have the same value and the IQR is zero.
    """

    name: str
    ratio: str
    slack: float
    reach: float = 3.0
    is_two_sided: bool = False


SIGNALS = (
    QualitySignal("word_length", "word_chars / n_words", slack=0.8, is_two_sided=True),
    QualitySignal("symbols", "n_symbols / n_words", slack=0.1),
    QualitySignal("capitals", "n_capitals / word_chars", slack=0.25),
    QualitySignal("dup_lines", "n_dup_lines / n_lines", slack=0.4),
    QualitySignal("repeat_words", "n_repeat_words / n_words", slack=0.35),
)


def evaluate_quality(
    documents: DataFrame,
    peer_cols: Sequence[str] = ("lang", "source"),
    signals: Sequence[QualitySignal] = SIGNALS,
    min_peers: int = 100,
) -> DataFrame:
    """Return ``key``, the ``COUNTS``, ``base_failed``, ``kept`` and ``failed_signals`` per row.

    A document is kept if it passes the base rules and is within every signal's bounds (inclusive).
    Bounds are fitted on documents that pass the base rules, grouped by ``peer_cols`` with null
    treated as a regular value. Groups smaller than ``min_peers`` fall back to coarser groups by
    dropping the last column each time, up to the whole corpus. Null or empty text has all-zero
    counts and fails the base rules. Duplicate rows are counted separately and get the same result.
    """
    flagged = _with_quality_flags(
        measure(documents, peer_cols).drop("row"), signals, min_peers
    )
    return flagged.select("key", *COUNTS, "base_failed", "kept", "failed_signals")


def drop_low_quality(
    documents: DataFrame,
    peer_cols: Sequence[str] = ("lang", "source"),
    signals: Sequence[QualitySignal] = SIGNALS,
    min_peers: int = 100,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, unchanged.

    Rows are staged with their counts while the bounds are fitted, then joined to the bounds only.
    Text statistics are thus computed once, and text is not shuffled to join with per-row results.
    """
    flagged = _with_quality_flags(
        measure(documents, peer_cols).drop("key"), signals, min_peers
    )
    return unpack_rows(flagged.filter("kept"))


def measure(documents: DataFrame, peer_cols: Sequence[str]) -> DataFrame:
    """Return each ``row`` with its ``key``, ``peers`` values, text counts and ``base_failed``."""
    peer_values = array(*(col(name).cast("string") for name in peer_cols))
    stats_udf = arrow_udf(
        _compute_text_stats, ", ".join(f"{name} bigint" for name in _ALL_COUNTS)
    )
    with_counts = documents.select(
        row_key(*peer_cols).alias("key"),
        struct("*").alias("row"),
        peer_values.cast("array<string>").alias("peers"),
        stats_udf(text_or_empty().cast("binary")).alias("counts"),
    )
    stats = with_counts.select("key", "row", "peers", "counts.*")
    return stats.withColumn("base_failed", expr(_BASE_FAILED))


def build_quantile_sketches(
    stats: DataFrame, signals: Sequence[QualitySignal] = SIGNALS
) -> DataFrame:
    """Build a DDSketch (Masson et al., 2019) per ``peers`` and ``signal``.

    A sketch consists of (``value``, ``n``) rows. Values are counted in logarithmic buckets, so each
    sketch has at most a few hundred rows. Sketches from different tasks, sources or earlier crawls
    can be merged losslessly by union, in any order.
    """
    ratios = ", ".join(f"'{signal.name}', double({signal.ratio})" for signal in signals)
    values = stats.filter("NOT base_failed").selectExpr(
        "peers", f"stack({len(signals)}, {ratios}) AS (signal, exact)"
    )
    bucket = ceil(log("exact") / math.log(_BUCKET_RATIO))
    bucket_value = F.pow(lit(_BUCKET_RATIO), bucket) * (2 / (_BUCKET_RATIO + 1))
    bucketed = values.withColumn("value", coalesce(bucket_value, lit(0.0)))
    return aggregate(bucketed, ["peers", "signal", "value"], "count(*) AS n")


def fit_outlier_bounds(
    sketches: DataFrame,
    signals: Sequence[QualitySignal] = SIGNALS,
    min_peers: int = 100,
) -> DataFrame:
    """Return ``fences`` per ``peers`` group, mapping each signal to ``low`` and ``high`` bounds."""
    sketches = stage(sketches, "sketches")
    scopes = (
        "explode(transform(sequence(0, size(peers)), n -> slice(peers, 1, n))) AS scope"
    )
    signal_quartiles = aggregate(
        sketches.selectExpr("*", scopes),
        ["scope", "signal"],
        "sum(n) AS n",
        "percentile(value, array(0.25, 0.75), n) AS quartiles",
    )
    scope_quartiles = aggregate(
        signal_quartiles,
        ["scope"],
        "max(n) AS n",
        "map_from_entries(collect_list(struct(signal, quartiles))) AS quartiles",
    )
    eligible_scopes = scope_quartiles.filter(f"n >= {min_peers} OR size(scope) = 0")
    peer_scopes = (
        sketches.select("peers")
        .distinct()
        .selectExpr("*", scopes)
        .join(eligible_scopes, "scope")
    )
    peer_quartiles = aggregate(
        peer_scopes, ["peers"], "max_by(quartiles, size(scope)) AS quartiles"
    )
    entries = (
        part
        for signal in signals
        for part in (lit(signal.name), _outlier_bounds(signal))
    )
    return peer_quartiles.select("peers", create_map(*entries).alias("fences"))


def _with_quality_flags(
    stats: DataFrame, signals: Sequence[QualitySignal], min_peers: int
) -> DataFrame:
    stats = stage(stats, "signals")
    bounds = stage(
        fit_outlier_bounds(build_quantile_sketches(stats, signals), signals, min_peers),
        "fences",
    )
    flagged = stats.join(bounds, "peers", "left").withColumn(
        "failed_signals", array_compact(array(*map(_name_if_failed, signals)))
    )
    return flagged.withColumn(
        "kept", expr("NOT base_failed AND size(failed_signals) = 0")
    )


def _outlier_bounds(signal: QualitySignal) -> Column:
    q1, q3 = (col("quartiles")[signal.name][i] for i in (0, 1))
    margin = signal.reach * (q3 - q1) + signal.slack
    low = q1 - margin if signal.is_two_sided else lit(-math.inf)
    return struct(low.alias("low"), (q3 + margin).alias("high"))


def _name_if_failed(signal: QualitySignal) -> Column:
    bounds = col("fences")[signal.name]
    is_in_bounds = expr(signal.ratio).between(bounds.low, bounds.high)
    return when(~col("base_failed"), when(~is_in_bounds, signal.name))


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    counts = [_count(text.as_py()) for text in texts]
    return pa.array(counts, pa.struct(dict.fromkeys(_ALL_COUNTS, pa.int64())))


def _count(text: bytes) -> tuple[int, ...]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(text.translate(None, _SPACES_AND_CONTINUATION_BYTES)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(words),
        len(lines),
        len(text) - len(text.translate(None, _CAPITALS)),
    )


def _count_repeated_trigram_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return np.count_nonzero(np.convolve(is_repeated, [1, 1, 1]))
