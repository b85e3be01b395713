"""Fuzzy line deduplication with MinHash LSH, using only DataFrame operations."""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
)

from cubemill.llm.components import connected_components, relabel
from cubemill.llm.corpus import (
    to_keyed_rows,
    row_key,
    dedup_sort_key,
    stage,
    unpack_rows,
)
from cubemill.operators.frames import aggregate, compute_once

# 128-bit digest of a line's text. Candidate generation uses only the high 64 bits, since a
# collision there can add or hide a candidate but never merge two distinct lines.
_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# 1,024-bit parity mask that gives a lower bound on the symmetric difference of two shingle sets.
_MASK_COLUMNS = [f"mask_{i}" for i in range(16)]

_RANK_BITS = 24
_BIN_SHIFT = 48
_CANDIDATES_PER_BIN = 3
_PROBE_BYTES = 12
_LINES_PER_SLICE = 512
_SHINGLES_PER_BLOCK = 32
_ROUNDING = 1e-9

# Catalyst will not inline an expression containing this into a filter, so it is evaluated once.
_OPAQUE_ZERO = "(spark_partition_id() & 0)"

# Bucket size threshold -> tie-breaker. For each threshold it exceeds, a bucket picks its most
# central line as a pivot. The tie-breakers favor, respectively, the original of many edits, the
# shortest form of a shared passage, and a random line.
_PIVOT_ORDERS = {1: "n_copies, -n_chars", 8: "-n_chars", 64: "hash(bucket, node)"}


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and LSH parameters for near-duplicate line detection.

    Lines are similar if the Jaccard similarity of their ``shingle_chars``-character shingle sets
    is at least ``threshold``; a shorter line is a single shingle. A pair with similarity s becomes
    a candidate with probability about ``1 - (1 - s ** rows_per_band) ** bands``.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    rows_per_band: int = 4

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if min(self.shingle_chars, self.bands, self.rows_per_band) < 1:
            raise ValueError("shingles, bands and their rows must number at least 1")


def drop_similar_lines(
    documents: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Remove duplicate and near-duplicate lines within and across documents.

    Text is split on line feeds and lines are numbered from 0. In each connected component of equal
    or similar lines, the first line by ``doc_id`` (nulls last) and position is kept. Returns every
    row with the other lines removed from ``text``, plus ``dropped_lines``, which lists each removed
    ``line_no`` with the ``kept_doc_id`` and ``kept_line_no`` of the retained line. An existing
    ``dropped_lines`` column is replaced.

    Blank lines are always kept, null text stays null, and text with all its lines removed becomes
    empty. Rows with the same id and text count as one document and are rewritten identically.
    """
    lines = _explode_lines(documents)
    members = _filter_shared_buckets(
        stage(_assign_lsh_buckets(lines, similarity), "bands")
    )
    candidates = _get_candidate_lines(lines, members)
    member_nodes = members.join(candidates.drop("line"), "digest_high").drop(
        *_DIGEST_COLUMNS
    )
    clusters = _cluster_similar_lines(
        stage(member_nodes, "members"), candidates, similarity
    )

    rows = to_keyed_rows(documents).join(
        _hint_hash_join(_find_lines_to_drop(lines, clusters)), "key", "left"
    )
    rows = rows.withColumn("dropped_lines", coalesce("dropped_lines", array()))
    lines_if_affected = r"IF(size(dropped_lines) > 0, split(row.text, '\n'), NULL)"
    rows = compute_once(rows, {"lines": lines_if_affected})
    kept_line_nos = "array_except(sequence(0, size(lines) - 1), dropped_lines.line_no)"
    deduped_text = expr(
        rf"array_join(transform({kept_line_nos}, line_no -> lines[line_no]), '\n')"
    )
    text = when(col("lines").isNull(), col("row.text")).otherwise(deduped_text)
    rewritten = rows.withColumn("row", col("row").withField("text", text))
    return unpack_rows(rewritten, "dropped_lines")


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return ``key``, ``line_no``, ``line`` and the digest columns for each non-blank line."""
    texts = documents.select(row_key().alias("key"), "text")
    lines = texts.select(
        "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return _with_digest(lines.filter(ltrim("line", lit(string.whitespace)) != ""))


def _with_digest(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {name: xxhash64(lit(name), "line") for name in _DIGEST_COLUMNS}
    )


def _hint_hash_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join on the much smaller, unique-key side to avoid sorting the other."""
    return df.hint("shuffle_hash")


def _estimate_shingle_count(shingle_chars: int) -> str:
    """Build a SQL expression that estimates the number of distinct shingles in ``line``.

    Length is a good enough estimate unless the line is repetitive, meaning the substring at 50% or
    75% of its length occurs again later. Repetitive lines are estimated from their distinct word
    count or, if they have very few distinct words, by counting shingles exactly.
    """
    probe_offsets = (
        f"octet_length(line) DIV 4 * {quarters} + 1" for quarters in (2, 3)
    )
    repeat_checks = (
        f"contains(STRING(substring(BINARY(line), {offset} + 1)), "
        f"STRING(substring(BINARY(line), {offset}, {_PROBE_BYTES})))"
        for offset in probe_offsets
    )
    n_words = "size(array_distinct(split(line, ' ')))"
    exact_count = f"size(array_distinct(regexp_extract_all(line, '(?s)(?=({'.' * shingle_chars})).', 1)))"
    return (
        f"greatest(CASE WHEN NOT ({' OR '.join(repeat_checks)}) THEN length(wide) DIV 2 - {shingle_chars - 1} "
        f"WHEN {n_words} > 4 THEN {shingle_chars} * {n_words} ELSE {exact_count} END, 1)"
    )


def _assign_lsh_buckets(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return ``digest_high`` and an LSH ``bucket`` for each distinct line and MinHash band.

    Rather than hashing each shingle once per signature value, one hash gives a signature bin and a
    rank, and each bin keeps its minimum rank (Dahlgaard et al., 2017). Short lines hash their
    shingles for several rounds, at increasing ranks, to fill the bins. In long lines high ranks are
    unlikely to be a minimum, so they are filtered out before the aggregation. Taking the minimum of
    ``(bin XOR i, rank)`` fills an empty bin i from another bin in the same band (densification).
    """
    shingle_chars = similarity.shingle_chars
    bands = similarity.bands
    rows_per_band = similarity.rows_per_band
    n_candidates = _CANDIDATES_PER_BIN * bands * rows_per_band
    # Never null, but without coalesce Catalyst would evaluate it again in an inferred null filter.
    max_rank = f"coalesce({(n_candidates << _RANK_BITS) - 1}L DIV {_estimate_shingle_count(shingle_chars)}, 0)"
    # With two bytes per character, a shingle can be sliced by offset without scanning the line.
    encoded = lines.dropDuplicates(["digest_high"]).selectExpr(
        "digest_high", "encode(line, 'UTF-16BE') AS wide", f"{max_rank} AS last_rank"
    )
    rounds = encoded.selectExpr(
        "*", f"explode(sequence(0, INT(last_rank >> {_RANK_BITS}))) AS throw"
    )
    starts = f"explode(sequence(1, greatest(length(wide) - {2 * shingle_chars - 1}, 1), 2)) AS start"
    shingle_hash = (
        f"xxhash64(substring(wide, start, {2 * shingle_chars}), nullif(throw, 0))"
    )
    hashed = rounds.selectExpr("*", starts).selectExpr(
        "*", f"{shingle_hash} | {_OPAQUE_ZERO} AS hash"
    )
    rank = f"((BIGINT(throw) << {_RANK_BITS}) | (hash & {2**_RANK_BITS - 1}))"
    binned_ranks = hashed.filter(f"{rank} <= last_rank").selectExpr(
        "digest_high",
        f"((hash >>> 44) * {bands}) >> 20 AS band",
        f"(((hash >> {_RANK_BITS}) & {2**20 - 1}) * {rows_per_band}) >> 20 AS bin",
        f"(bin << {_BIN_SHIFT}) | {rank} AS ticket",
    )
    min_hashes = (
        expr(f"min(ticket ^ {i << _BIN_SHIFT}L)") for i in range(rows_per_band)
    )
    bucket = xxhash64("band", *min_hashes).alias("bucket")
    return binned_ranks.groupBy("digest_high", "band").agg(bucket).drop("band")


def _filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Return ``bucket``, ``bucket_size`` and member digests for buckets with at least two lines."""
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("bucket_size"))
    shared_buckets = stage(bucket_sizes.filter("bucket_size > 1"), "buckets")
    return stage(members.join(_hint_hash_join(shared_buckets), "bucket"), "members")


def _get_candidate_lines(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return distinct lines that share a bucket, with a ``node`` id and pivot selection columns.

    Centrality is the total size of a line's buckets, so variants with the most collisions rank top.
    """
    centrality = F.sum("bucket_size").alias("centrality")
    candidate_digests = stage(members.groupBy("digest_high").agg(centrality), "wanted")
    occurrences = lines.select("digest_high", "line").join(
        _hint_hash_join(candidate_digests), "digest_high"
    )
    # Grouping by the join key would stop Spark from splitting a skewed key across tasks.
    line_counts = aggregate(occurrences, ["line", "centrality"], "count(*) AS n_copies")
    line_stats = _with_digest(line_counts).selectExpr("*", "length(line) AS n_chars")
    return stage(
        line_stats.withColumn("node", monotonically_increasing_id()), "suspects"
    )


def _build_shingle_sets(
    lines: DataFrame, group_cols: list[str], shingle_chars: int
) -> DataFrame:
    """Collect the distinct 64-bit shingle hashes of each group's lines into ``shingles``.

    A higher-order function over positions would run interpreted, and a regex is nearly as slow.
    Shingles are instead hashed in fixed-size blocks, which supports codegen, and then flattened.
    """
    encoded = lines.selectExpr(
        *group_cols,
        "encode(line, 'UTF-32') AS wide",
        f"greatest(length(wide) - {4 * shingle_chars - 1}, 1) AS last_start",
    )
    starts = f"explode(sequence(1, last_start, {4 * _SHINGLES_PER_BLOCK})) AS start"
    block_hashes = ", ".join(
        f"xxhash64(substring(wide, least(start + {4 * i}, last_start), {4 * shingle_chars}))"
        for i in range(_SHINGLES_PER_BLOCK)
    )
    blocks = compute_once(
        encoded.selectExpr("*", starts), {"block": f"array({block_hashes})"}
    )
    return aggregate(
        blocks, group_cols, "array_distinct(flatten(collect_list(block))) AS shingles"
    )


def _build_parity_masks(lines: DataFrame, shingle_chars: int) -> DataFrame:
    """Return ``node``, ``n_shingles`` and a mask in which each distinct shingle flips one bit."""
    shingle_sets = _build_shingle_sets(
        lines.repartition("node"), ["node"], shingle_chars
    )
    mask_words = aggregate(
        shingle_sets.selectExpr("node", "explode_outer(shingles) AS shingle"),
        ["node", f"(shingle >> 6) & {len(_MASK_COLUMNS) - 1} AS word"],
        "bit_xor(1L << INT(shingle & 63)) AS flips",
        "count(*) AS n",
    )
    mask_exprs = (
        f"bit_xor(IF(word = {i}, flips, 0)) AS {name}"
        for i, name in enumerate(_MASK_COLUMNS)
    )
    return aggregate(mask_words, ["node"], "sum(n) AS n_shingles", *mask_exprs)


def _may_be_similar(similarity: LineSimilarity) -> Column:
    """Build a prefilter on the masks of aliases ``one`` and ``other``, with no false negatives.

    Each differing mask bit implies at least one shingle that appears in only one of the lines.
    """
    bit_diffs = (f"bit_count(one.{name} ^ other.{name})" for name in _MASK_COLUMNS)
    lower_bound = expr(
        f"greatest(abs(one.n_shingles - other.n_shingles), {' + '.join(bit_diffs)})"
    )
    return lower_bound <= _max_symmetric_difference(
        expr("one.n_shingles + other.n_shingles"), similarity
    )


def _max_symmetric_difference(total_size: Column, similarity: LineSimilarity) -> Column:
    """Return the maximum symmetric difference of similar sets whose sizes sum to ``total_size``."""
    return (
        total_size * ((1 - similarity.threshold) / (1 + similarity.threshold))
        + _ROUNDING
    )


def _cluster_similar_lines(
    members: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the digest and ``component`` of each line that has a near-duplicate.

    Produces the same components as an all-pairs comparison within buckets, without generating every
    pair. Lines are first compared with their bucket's pivots (a few central lines), which connects
    most of any large cluster. Only lines that remain in different components are then compared
    pairwise.
    """
    masks = stage(_build_parity_masks(candidates, similarity.shingle_chars), "masks")
    pivot_edges = _verify_pairs(
        _find_pivot_pairs(members, masks, similarity), candidates, similarity
    )
    pivot_components = connected_components(pivot_edges)

    cross_edges = _verify_pairs(
        _find_cross_component_pairs(members, pivot_components, masks, similarity),
        candidates,
        similarity,
    )
    merged = connected_components(
        relabel(relabel(cross_edges, "a", pivot_components), "b", pivot_components)
    )
    new_nodes = merged.join(pivot_components, "node", "left_anti")
    components = relabel(pivot_components, "component", merged).unionByName(new_nodes)
    return stage(
        candidates.join(components, "node").select(*_DIGEST_COLUMNS, "component"),
        "groups",
    )


def _find_pivot_pairs(
    members: DataFrame, masks: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Pair lines with their buckets' pivots, as ``one`` and ``other``, and prefilter by mask."""
    pivot_exprs = (
        f"IF(count(*) > {size}, max(struct(centrality, {order}, node)).node, NULL)"
        for size, order in _PIVOT_ORDERS.items()
    )
    pivots = aggregate(
        members, ["bucket"], f"array({', '.join(pivot_exprs)}) AS pivots"
    )
    edges = members.join(stage(pivots, "pivots"), "bucket")
    edges = edges.selectExpr("node AS own", "explode(pivots) AS chosen").filter(
        "own <> chosen"
    )
    edges = edges.selectExpr(
        "least(own, chosen) AS node", "greatest(own, chosen) AS partner"
    )
    pairs = edges.distinct().join(masks, "node").alias("one")
    pairs = pairs.join(masks.alias("other"), expr("one.partner = other.node"))
    return pairs.filter(_may_be_similar(similarity))


def _find_cross_component_pairs(
    members: DataFrame,
    components: DataFrame,
    masks: DataFrame,
    similarity: LineSimilarity,
) -> DataFrame:
    """Return candidate pairs (``one``, ``other``) in the same bucket but different components.

    Only lines outside a bucket's largest component are on the left side of the self-join. Large
    buckets are salted into slices.
    """
    large_bucket_members = members.filter("bucket_size > 2").select(
        "bucket", "bucket_size", "node"
    )
    labeled = relabel(
        large_bucket_members.withColumn("family", col("node")), "family", components
    )
    counts = labeled.groupBy("bucket", "family").count()
    largest = F.max(struct("count", "family")).family.alias("largest")
    mixed_buckets = (
        counts.groupBy("bucket")
        .agg(largest, count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    unresolved = stage(
        labeled.join(stage(mixed_buckets, "mixed"), "bucket"), "unsettled"
    )
    n_slices = expr(f"INT(bucket_size DIV {_LINES_PER_SLICE} + 1)")
    with_masks = unresolved.join(masks, "node").withColumn("n_slices", n_slices)
    left = with_masks.filter("family <> largest")
    left = left.selectExpr("*", "explode(sequence(0, n_slices - 1)) AS slice")
    right = with_masks.selectExpr("*", "pmod(hash(node), n_slices) AS slice")
    pairs = left.alias("one").join(right.alias("other"), ["bucket", "slice"])
    is_cross_component = expr(
        "other.family = other.largest OR other.family > one.family"
    )
    return pairs.filter(is_cross_component & _may_be_similar(similarity))


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return edges (``a``, ``b``) for pairs whose full shingle sets meet the Jaccard threshold."""
    pairs = pairs.selectExpr(
        "least(one.node, other.node) AS a",
        "greatest(one.node, other.node) AS b",
        "one.n_shingles + other.n_shingles AS n_both",
    )
    pair_nodes = stage(pairs.distinct(), "candidates").selectExpr(
        "*", "explode(array(a, b)) AS node"
    )
    pair_lines = pair_nodes.join(candidates, "node").repartition("a", "b")
    unions = _build_shingle_sets(
        pair_lines, ["a", "b", "n_both"], similarity.shingle_chars
    )
    n_different = expr("2 * size(shingles) - n_both")
    similar_pairs = unions.filter(
        n_different <= _max_symmetric_difference(col("n_both"), similarity)
    )
    return stage(similar_pairs.select("a", "b"), "links")


def _find_lines_to_drop(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Return ``key`` and ``dropped_lines`` for each document that has lines to remove."""
    occurrences = stage(lines.drop("line"), "places")
    exact_duplicates = occurrences.groupBy(*_DIGEST_COLUMNS).count().filter("count > 1")
    # Exact duplicates outside any cluster get negative group ids; component ids are never negative.
    group_expr = "coalesce(component, -1 - monotonically_increasing_id()) AS group"
    digest_groups = stage(
        exact_duplicates.join(clusters, _DIGEST_COLUMNS, "full").selectExpr(
            *_DIGEST_COLUMNS, group_expr
        ),
        "involved",
    )
    duplicates = stage(
        occurrences.join(_hint_hash_join(digest_groups), _DIGEST_COLUMNS).drop(
            *_DIGEST_COLUMNS
        ),
        "copies",
    )
    first_lines = stage(
        duplicates.groupBy("group").agg(F.min(dedup_sort_key("line_no")).alias("kept")),
        "firsts",
    )
    lines_to_drop = duplicates.join(first_lines, "group").filter(
        dedup_sort_key("line_no") != col("kept")
    )
    entry = expr(
        "struct(line_no, kept.key.doc_id AS kept_doc_id, kept.line_no AS kept_line_no)"
    )
    dropped_by_doc = lines_to_drop.groupBy("key").agg(
        sort_array(collect_set(entry)).alias("dropped_lines")
    )
    return stage(dropped_by_doc, "surplus")
