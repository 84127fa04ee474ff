"""Group spelling variants by searching for each word's neighbours at edit distance 1.

A word has hundreds of possible edits, and very few are in the vocabulary. Edits are therefore
generated as hashes within each task and probed against blocked Bloom filters of the vocabulary,
one per word length. Only the positives are converted to strings and shuffled for a join with the
vocabulary, which removes false positives. There are no false negatives, so the result is exact.

The filters are stored contiguously. If too large for one broadcast, they are probed in block ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    make_valid_utf8,
    overlay,
    regexp_extract_all,
    split,
    struct,
    when,
)

from punctua.llm.batches import (
    HASH_MULTIPLIER,
    encode_utf8,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_text_chunks,
)
from punctua.llm.bloom import BLOCK_BYTES, LANES, build_blocks, probe, mix_hashes
from punctua.llm.columns import ascii_lower, floor_div
from punctua.scratch import materialize, working_tables

LATIN_LETTERS = r"[A-Za-zÀ-ÿ]+"

# Words of this length or longer share the last filter.
_LAST_SHARD = 240
# Filter bits per word, plus one per letter. Longer words have more edits, and the extra bits keep
# their number of false positives from growing.
_BASE_BITS = 16
# Number of filter blocks built per task.
_BUILD_BLOCKS = 1 << 14
_DELETED = -1


class _EncodedWords(NamedTuple):
    """The code points of a batch of words, with precomputed terms for hashing any single edit.

    Words use a polynomial hash: the sum of their code points, weighted by powers of a fixed base.
    """

    points: np.ndarray
    words: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    tails: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def _encode_words(words: pa.Array) -> _EncodedWords:
    code_points = np.frombuffer(
        b"".join(encode_utf8(words)).decode().encode("utf-32-le"), "<u4"
    )
    lengths = pc.utf8_length(words).to_numpy()
    word_idx = lengths_to_parent_indices(lengths)
    offsets = lengths_to_offsets(lengths)
    positions = np.arange(len(code_points)) - offsets[word_idx]
    weights = np.cumprod(np.full(lengths.max(), HASH_MULTIPLIER))[positions]
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(code_points * weights)]
    )
    suffix_sums = prefix_sums[offsets[1:]][word_idx] - prefix_sums[1:]
    return _EncodedWords(
        code_points,
        word_idx,
        positions,
        weights,
        suffix_sums,
        lengths,
        np.diff(prefix_sums[offsets]),
    )


def _generate_edits(
    encoded: _EncodedWords, alphabet: list[int]
) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """Yield groups of edits as (edited letter indices, new code point, resulting hashes).

    Each pair of neighbours is generated once: a deletion from the longer word (only the first
    letter of a repeated run), or a substitution in the word with the smaller code point.
    """
    code_points = encoded.points
    word_hashes = encoded.hashes[encoded.words]
    partial_hashes = word_hashes - code_points * encoded.weights
    deletion_hashes = partial_hashes + encoded.tails * np.uint64(
        pow(int(HASH_MULTIPLIER), -1, 1 << 64) - 1
    )
    indices = np.flatnonzero(
        (encoded.places == 0) | (code_points != np.roll(code_points, 1))
    )
    yield indices, _DELETED, deletion_hashes[indices]
    for code_point in alphabet:
        indices = np.flatnonzero(code_points < code_point)
        yield indices, code_point, partial_hashes[indices] + encoded.weights[
            indices
        ] * code_point


def _locate_in_filter(
    shards: np.ndarray, lengths: np.ndarray, hashes: np.ndarray
) -> tuple:
    """Return each word's block index and filter hash. ``shards`` holds block offsets by length."""
    shard = np.minimum(lengths, _LAST_SHARD)
    hashes = mix_hashes(hashes)
    return shards[shard] + (hashes >> 1).view(np.int64) % np.diff(shards)[shard], hashes


def _plan_shards(vocabulary: DataFrame) -> np.ndarray:
    """Return the block offset of each word length's filter, followed by the total block count."""
    block_counts = np.ones(_LAST_SHARD + 1, np.int64)
    shard = least(F.length("word"), lit(_LAST_SHARD))
    for length, word_count in vocabulary.groupBy(shard).count().collect():
        block_counts[length] += word_count * (_BASE_BITS + length) // (8 * BLOCK_BYTES)
    return lengths_to_offsets(block_counts)


def _build_filter(members: DataFrame, shards: np.ndarray, stretch: range) -> np.ndarray:
    """Build the Bloom filter blocks in the range ``stretch``, distributing the work across tasks."""

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words in iter_text_chunks(batch["word"]):
                encoded = _encode_words(words)
                blocks, hashes = _locate_in_filter(
                    shards, encoded.lengths, encoded.hashes
                )
                yield pa.record_batch(
                    {"block": blocks - stretch.start, "hash": hashes.view("i8")}
                )

    def build_part(group: pa.Table) -> pa.Table:
        blocks = group["block"].to_numpy()
        hashes = group["hash"].to_numpy().view(np.uint64)
        first_block = blocks.min()
        lanes = build_blocks(
            blocks.max() - first_block + 1, blocks - first_block, hashes
        )
        return pa.table({"first": [first_block], "lanes": [lanes.tobytes()]})

    parts = (
        members.select("word")
        .mapInArrow(assign_blocks, "block long, hash long")
        .filter(col("block").between(0, len(stretch) - 1))
        .groupBy(floor_div(col("block"), _BUILD_BLOCKS))
        .applyInArrow(build_part, "first long, lanes binary")
    )
    bloom_filter = np.zeros((len(stretch), LANES), np.uint32)
    for first_block, data in parts.collect():
        lanes = np.frombuffer(data, np.uint32).reshape(-1, LANES)
        bloom_filter[first_block : first_block + len(lanes)] = lanes
    return bloom_filter


def _probe_edits(
    batches: Iterator[pa.RecordBatch],
    lanes: Broadcast,
    first_block: int,
    shards: np.ndarray,
    alphabet: list[int],
) -> Iterator[pa.RecordBatch]:
    """Emit one row per word and edit (``place``, ``letter``) that passes the Bloom filter."""
    for batch in batches:
        for row_slice, words in iter_text_chunks(batch["word"]):
            encoded = _encode_words(words)
            positives = []
            replacements = []
            for indices, code_point, hashes in _generate_edits(encoded, alphabet):
                lengths = encoded.lengths[encoded.words[indices]] - (
                    code_point == _DELETED
                )
                blocks, hashes = _locate_in_filter(shards, lengths, hashes)
                positives.append(
                    indices[probe(lanes.value, blocks - first_block, hashes)]
                )
                replacements += [
                    "" if code_point == _DELETED else chr(code_point)
                ] * len(positives[-1])
            edit_idx = np.concatenate(positives)
            yield (
                batch.take(row_slice.start + encoded.words[edit_idx])
                .append_column("place", pa.array(encoded.places[edit_idx], pa.int32()))
                .append_column("letter", pa.array(replacements, pa.string()))
            )


def _positives(vocabulary: DataFrame, max_filter_bytes: int) -> DataFrame:
    """Pair each ``word`` and its count ``n`` with every ``other`` spelling that passes the filters."""
    shards = _plan_shards(vocabulary)
    distinct_letters = vocabulary.select(
        explode(array_distinct(split("word", "")))
    ).distinct()
    alphabet = sorted(ord(letter) for (letter,) in distinct_letters.collect())
    edited_word = overlay("word", "letter", col("place") + 1, 1).alias("other")

    def probe_block_range(stretch: range) -> DataFrame:
        min_shard, max_shard = (
            np.searchsorted(shards, [stretch[0], stretch[-1]], "right") - 1
        )
        shard = least(F.length("word"), lit(_LAST_SHARD))
        members = vocabulary.filter(shard.between(int(min_shard), int(max_shard)))
        probe_words = vocabulary.filter(
            shard.between(int(min_shard), int(max_shard) + 1)
        )
        sc = vocabulary.sparkSession.sparkContext
        lanes = sc.broadcast(_build_filter(members, shards, stretch))
        probe_batches = partial(
            _probe_edits,
            lanes=lanes,
            first_block=stretch.start,
            shards=shards,
            alphabet=alphabet,
        )
        try:
            edits = probe_words.mapInArrow(
                probe_batches, "word string, n long, place int, letter string"
            )
            return materialize(edits.select("word", "n", edited_word))
        finally:
            lanes.destroy()

    blocks = range(shards[-1])
    step = max_filter_bytes // BLOCK_BYTES
    return reduce(
        DataFrame.union,
        [probe_block_range(blocks[start : start + step]) for start in blocks[::step]],
    )


def _find_neighbours(vocabulary: DataFrame, max_filter_bytes: int) -> DataFrame:
    """For each word with neighbours, return their count ``n_near`` and the most frequent as ``best``."""
    pairs = _positives(vocabulary, max_filter_bytes).join(
        vocabulary.toDF("other", "m"), "other"
    )

    def make_edge(word_col: str, neighbour_col: str, count_col: str) -> Column:
        sort_key = struct(
            (-col(count_col)).alias("rarity"), col(neighbour_col).alias("word")
        )
        return struct(col(word_col).alias("word"), sort_key.alias("partner"))

    symmetric_edges = array(
        make_edge("word", "other", "m"), make_edge("other", "word", "n")
    )
    return (
        pairs.select(inline(symmetric_edges))
        .groupBy("word")
        .agg(count("*").alias("n_near"), F.min("partner").alias("best"))
    )


def _with_roots(words: DataFrame) -> DataFrame:
    """Propagate ``root`` from each parent ``form`` to its variants, one tree level at a time.

    Only a word's direct neighbours join to it, so there are no hot join keys even if one group
    holds most of the vocabulary. Counts grow geometrically along a chain, so the trees are shallow.
    """
    levels = [words.filter(col("form").isNull()).withColumn("root", col("word"))]
    unresolved = words.filter(col("form").isNotNull())
    while not unresolved.isEmpty():
        parents = levels[-1].select(col("word").alias("form"), "root")
        joined = materialize(unresolved.join(parents, "form", "left"))
        levels.append(joined.filter(col("root").isNotNull()))
        unresolved = joined.filter(col("root").isNull()).drop("root")
    return reduce(DataFrame.unionByName, levels)


def extract_words(docs: DataFrame, pattern: str = LATIN_LETTERS) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern`` in the ASCII-lowercased text.

    Null and empty texts produce no words, and duplicate rows are not deduplicated. Texts are never
    truncated, and the cost is linear in their length. Other columns are ignored.
    """
    words = regexp_extract_all(ascii_lower(col("text")), lit(pattern), 0)
    return docs.select("doc_id", explode(words).alias("word"))


def find_spelling_variants(
    uses: DataFrame,
    *,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Map each ``word`` in ``uses`` to the more frequent spelling that it is a variant of.

    Only words with at least ``min_length`` code points and a count ``n`` of at least ``min_count``
    are included. Neighbours differ by one inserted, deleted or substituted code point; ``n_near``
    is a word's neighbour count. Its ``form`` is the most frequent neighbour, with ties broken by
    code point order, provided that its count ``form_n`` is at least ``dominance`` times ``n``.
    Otherwise both are null. Following ``form`` transitively gives ``root``, the group identifier.

    Null and empty words are dropped, and long words are never truncated. Every row counts as one
    occurrence, including duplicates. Other columns are ignored, and empty input produces empty
    output. ``max_filter_bytes`` caps the size of each broadcast and does not affect the result.
    """
    if min_length < 1 or dominance <= 1 or max_filter_bytes < BLOCK_BYTES:
        raise ValueError(
            "min_length must be positive, dominance above 1 and a filter not empty"
        )
    with working_tables(uses.sparkSession) as persist_result:
        vocabulary = materialize(
            uses.filter(F.length("word") >= min_length)
            .groupBy(make_valid_utf8("word").alias("word"))
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        is_variant = -col("best.rarity") >= col("n") * dominance
        neighbours = _find_neighbours(vocabulary, max_filter_bytes)
        words = vocabulary.join(neighbours, "word", "left").select(
            "word",
            "n",
            coalesce("n_near", lit(0)).alias("n_near"),
            when(is_variant, col("best.word")).alias("form"),
            when(is_variant, -col("best.rarity")).alias("form_n"),
        )
        resolved = _with_roots(materialize(words))
        return persist_result(
            resolved.select("word", "form", "root", "n", "n_near", "form_n")
        )
