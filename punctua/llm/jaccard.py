"""Exact similarity self-join of documents using Jaccard similarity over word shingles.

1. Collapse documents with identical shingle sets into one node.
2. Prune nodes that have too many unique shingles to match any other node. For most of a corpus, a
   subset of the hash range is enough to prove this, so the other shingles are never shuffled.
3. Partition the remaining nodes into bounded-size blocks, co-locating near-duplicates. A node is
   replicated to another block only if they share one of their rarest shingles, as any matching pair
   must (prefix filtering, Xiao et al., WWW 2008). Boilerplate therefore generates no candidates.
4. The candidate nodes from each pair of blocks form a tile, which is searched with DivideSkip. Only
   pairs within an oversized group's clique are skipped, since they are already known to match.

Shingles are compared as 64-bit hashes. Nothing else is approximate and nothing is capped.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    posexplode,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from punctua.llm.batches import (
    Fields,
    to_list_array,
    limit_arrow_batch_size,
    lengths_to_offsets,
    apply_text_udf,
    split_oversized_text,
    split_words,
    window_hashes,
)
from punctua.llm.columns import ceil_div, row_key, unique_column_name
from punctua.llm.divide_skip import InvertedIndex
from punctua.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    summarise_clique_links,
    find_cliques,
    summarise_tile_links,
    collapse_exact_duplicates,
    find_candidate_pivots,
    deduplicate_by_key,
    with_duplicate_groups,
)
from punctua.operators.lookups import broadcast_if_small
from punctua.scratch import materialize, working_tables

BLOCK_SHINGLES = 1 << 19

# Step 2 samples this multiple of the number of shingles a document may have that its match lacks.
_SCREEN_MARGIN = 1.5
# A rarity key is a shingle's frequency bucket followed by this many bits of its hash.
_HASH_BITS = 56
_NO_CLIQUE = -1


def _padded_word_hashes(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes with ``padding`` zeros after each text, and the word count per text."""
    chunks = (
        split_words(pc.ascii_lower(chunk)) for chunk in split_oversized_text(texts)
    )
    hashes, counts = zip(*[(words.hashes(), words.counts) for words in chunks])
    hashes = np.concatenate(hashes)
    counts = sum(counts)
    return (
        np.insert(hashes, np.repeat(lengths_to_offsets(counts)[1:], padding), 0),
        counts,
    )


def _sorted_unique(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorts the input in place to avoid a copy."""
    hashes.sort()
    is_new = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_new[1:])
    return hashes[is_new]


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    # Pad each text so that one with fewer than `width` words still produces a single shingle.
    hashes, counts = _padded_word_hashes(texts, width - 1)
    hashes = window_hashes(hashes, width)
    starts = lengths_to_offsets(counts + width - 1)[:-1]
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    return [
        _sorted_unique(hashes[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _compute_shingle_fields(texts: pa.Array, width: int, share: float) -> Fields:
    """Return each text's set size, fingerprint and shingles in the lowest ``share`` of hashes."""
    sets = _hash_shingles(texts, width)
    max_hash = np.uint64(min(int(share * 2**64), 2**64 - 1))
    fingerprints = [xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets]
    sampled = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
    return {
        "size": np.array([len(hashes) for hashes in sets]),
        "fingerprint": pa.array(fingerprints, pa.binary()),
        "shingles": to_list_array(
            np.concatenate(sampled).view(np.int64),
            np.array([len(hashes) for hashes in sampled]),
        ),
    }


def _shingle_set_column(width: int, share: float = 1.0) -> Column:
    shingle_fn = partial(_compute_shingle_fields, width=width, share=share)
    return apply_text_udf(
        shingle_fn, "size long, fingerprint binary, shingles array<long>"
    ).alias("set")


def _find_candidate_nodes(
    rows: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the nodes left after pruning those with too many unique shingles to have a match."""
    duplicates = materialize(
        nodes.filter(col("copies") > 1).select("fingerprint", "node", "copies")
    )
    distinct = (
        rows.join(broadcast_if_small(duplicates), "fingerprint", "left")
        .withColumn("node", coalesce("node", "row_no"))
        .withColumn("copies", coalesce("copies", lit(1)))
        .filter((col("node") == col("row_no")) & (col("size") > 0))
    )
    unique_counts = (
        distinct.select("node", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), count("*").alias("holders"))
        .filter(col("holders") == 1)
        .groupBy("node")
        .agg(count("*").alias("private"))
    )
    max_overlap = col("size") - coalesce("private", lit(0))
    return materialize(
        distinct.join(unique_counts, "node", "left")
        .filter(
            max_overlap * threshold.denominator >= col("size") * threshold.numerator
        )
        .select("row_key", "node", "copies")
    )


def _build_prefixes(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build each set's ``prefix``: rarity keys of its rarest shingles, excluding unique ones.

    Any two matching sets share a key among the first ``indexed`` keys of the smaller set.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    doc_freqs = postings.groupBy("shingle").count().filter(col("count") > 1)
    shared = materialize(
        doc_freqs.select("shingle", ceil(log2("count")).alias("frequency"))
    )
    key = shiftleft("frequency", _HASH_BITS) + shiftrightunsigned(
        "shingle", 64 - _HASH_BITS
    )
    sorted_keys = (
        postings.join(shared, "shingle")
        .groupBy("node", "size")
        .agg(sort_array(collect_list(key)).alias("keys"))
    )

    def prefix_length(overlap_ratio: Fraction) -> Column:
        min_overlap = ceil_div(
            col("size") * overlap_ratio.numerator, overlap_ratio.denominator
        )
        return (F.size("keys") - min_overlap + 1).cast("int")

    return materialize(
        sorted_keys.filter(prefix_length(threshold) > 0).select(
            "node",
            "size",
            F.slice("keys", 1, prefix_length(threshold)).alias("prefix"),
            prefix_length(2 * threshold / (1 + threshold)).alias("indexed"),
        )
    )


def _with_anchors(prefixes: DataFrame, block_documents: int) -> DataFrame:
    """Add ``load`` (fraction of a block used) and ``anchor`` (blocking key for near-duplicates).

    The anchor is the smallest key in the prefix's highest frequency bucket, so few edits change it.
    """
    bucket_start = shiftleft(
        shiftright(element_at("prefix", -1), _HASH_BITS), _HASH_BITS
    )
    return prefixes.withColumns(
        {
            "anchor": F.filter("prefix", lambda key: key >= bucket_start)[0],
            "load": greatest(col("size") / BLOCK_SHINGLES, lit(1 / block_documents)),
        }
    )


def _find_anchor_cliques(
    anchored: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find nodes within half the max Jaccard distance of an oversized group's most typical node."""
    pivot_rank = struct(F.size("prefix") / col("size"), col("prefix")[0], "node")
    anchor_groups = anchored.groupBy("anchor").agg(
        F.sum("load").alias("load"), F.max(pivot_rank).node.alias("node")
    )
    postings = anchored.select("node", explode("prefix").alias("key"))
    pivots = find_candidate_pivots(postings, anchor_groups.filter(col("load") > 1))
    min_similarity = (1 + threshold) / 2
    overlap_ratio = min_similarity / (1 + min_similarity)
    overlap = F.size(array_intersect("shingles", "pivot_value")).cast("long")
    total_size = col("size") + F.size("pivot_value")
    is_near_pivot = (
        overlap * overlap_ratio.denominator >= total_size * overlap_ratio.numerator
    )
    return find_cliques(sets, pivots, "shingles", is_near_pivot)


def _with_blocks(anchored: DataFrame, cliques: DataFrame) -> DataFrame:
    """Assign each node a ``block`` by clique or anchor, salting groups too large for one block."""
    members = anchored.join(broadcast_if_small(cliques), "node", "left").withColumns(
        {
            "family": coalesce("pivot", "anchor"),
            "pivot": coalesce("pivot", lit(_NO_CLIQUE)),
        }
    )
    block_counts = members.groupBy("family").agg(ceil(F.sum("load")).alias("parts"))
    oversized = broadcast_if_small(materialize(block_counts.filter(col("parts") > 1)))
    block = xxhash64("family", pmod(xxhash64("node"), col("parts")))
    return members.join(oversized, "family", "left").withColumn("block", block)


def _visits(blocked: DataFrame) -> DataFrame:
    """Pair each node with every ``host`` block that may contain a match outside its clique."""
    postings = blocked.select(
        "node", "pivot", "block", "indexed", posexplode("prefix").alias("place", "key")
    ).withColumn("indexed", col("place") < col("indexed"))
    hosts = materialize(
        postings.groupBy(
            "key", col("pivot").alias("clique"), col("block").alias("host")
        ).agg(bool_or("indexed").alias("indexed_by_host"))
    )
    # Filter out a node's own clique first, so the join does not fan out to its many blocks.
    return (
        postings.join(materialize(hosts.select("key", "clique").distinct()), "key")
        .filter((col("clique") != col("pivot")) | (col("clique") == _NO_CLIQUE))
        .join(hosts, ["key", "clique"])
        .filter(col("indexed") | col("indexed_by_host"))
        .select("node", "block", "host")
        .distinct()
    )


def _search_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Find matching pairs within one block or between two blocks."""
    tile = tile.sort_by([("block", "ascending"), ("size", "ascending")])
    sizes = tile["size"].to_pylist()
    blocks = tile["block"].to_pylist()
    sets = np.split(
        pc.list_flatten(tile["shingles"]).to_numpy(), lengths_to_offsets(sizes)[1:-1]
    )
    n_indexed = blocks.count(blocks[0])
    index = InvertedIndex(sets[:n_indexed])
    is_self_join = tile["host"][0].as_py() == blocks[0]
    overlap_ratio = threshold / (1 + threshold)

    left, right = [], []
    for row in range(1 if is_self_join else n_indexed, len(sets)):
        size, limit = sizes[row], min(row, n_indexed)
        candidate_range = range(
            bisect_left(sizes, math.ceil(size * threshold), hi=limit),
            bisect_right(sizes, math.floor(size / threshold), hi=limit),
        )
        if candidate_range:
            min_overlap = math.ceil(
                (size + sizes[candidate_range.start]) * overlap_ratio
            )
            candidates, overlaps = index.search(sets[row], candidate_range, min_overlap)
            unions = size + np.take(sizes, candidates) - overlaps
            matches = candidates[
                overlaps * threshold.denominator >= unions * threshold.numerator
            ]
            left += matches.tolist()
            right += [row] * len(matches)
    return summarise_tile_links(
        tile, np.array(left, np.int64), np.array(right, np.int64)
    )


def _group_near_duplicates(
    docs: DataFrame, width: int, similarity: float, block_documents: int
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(10_000)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").alias("id"), row_key().alias("row_key"), "text")
    sampled = texts.select(
        "id", "row_key", _shingle_set_column(width, _SCREEN_MARGIN * (1 - similarity))
    )
    rows = materialize(
        sampled.select(
            "id", "row_key", "set.*", monotonically_increasing_id().alias("row_no")
        )
    )
    nodes = collapse_exact_duplicates(rows)

    candidates = broadcast_if_small(_find_candidate_nodes(rows, nodes, threshold))
    duplicate_keys = materialize(
        rows.groupBy("row_key").count().filter(col("count") > 1)
    )
    sets = materialize(
        deduplicate_by_key(texts.join(candidates, "row_key"), duplicate_keys, "row_key")
        .select("node", "copies", _shingle_set_column(width))
        .select("node", "copies", "set.size", "set.shingles")
    )
    anchored = _with_anchors(_build_prefixes(sets, threshold), block_documents)
    cliques = _find_anchor_cliques(anchored, sets, threshold)
    assignments = _visits(_with_blocks(anchored, cliques))
    tiles = assignments.join(sets, "node").groupBy(
        least("block", "host"), greatest("block", "host")
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _search_tile(tile, threshold), LINK_SUMMARY_SCHEMA
    )
    return with_duplicate_groups(
        rows, nodes, tile_links.union(summarise_clique_links(cliques))
    )


def group_by_jaccard(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = 200,
) -> DataFrame:
    """Link and group documents whose shingle sets have Jaccard similarity >= ``threshold``.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    in the connected component), ``n_links`` (the number of other rows linked directly) and ``kept``
    (true for one row per component). Other columns are ignored. Empty input gives an empty result.

    The full text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words produces one shingle. Null or blank texts have no shingles and no links.
    Duplicate rows link to each other. Rows with a null id link normally, but ``component_id`` is
    null only if the component has no other id. Very long texts are shingled in full, using a few
    times their size in memory. ``block_documents`` bounds the work per tile and does not affect
    results. Calls ``limit_arrow_batch_size`` on the session.
    """
    with working_tables(docs.sparkSession) as persist:
        groups = _group_near_duplicates(docs, shingle_words, threshold, block_documents)
        renamed = groups.withColumnsRenamed({"id": "doc_id", "size": "n_shingles"})
        return persist(
            renamed.select("doc_id", "n_shingles", "component_id", "n_links", "kept")
        )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_documents: int = 200,
) -> DataFrame:
    """Return the row with the smallest id in each ``group_by_jaccard`` group, unchanged."""
    key = unique_column_name(docs, "_row_key")
    with working_tables(docs.sparkSession) as persist:
        affected_keys = materialize(
            _group_near_duplicates(docs, shingle_words, threshold, block_documents)
            .groupBy(col("row_key").alias(key))
            .agg(bool_and("kept").alias("all_stay"), bool_or("kept").alias("one_stays"))
            .filter(~col("all_stay"))
        )
        dropped_keys, duplicate_keys = (
            persist(affected_keys.filter(col("one_stays") == keep_one))
            for keep_one in (False, True)
        )
    remaining = docs.withColumn(key, row_key()).join(
        broadcast_if_small(dropped_keys), key, "anti"
    )
    return deduplicate_by_key(remaining, duplicate_keys, key).drop(key)
