"""Split a large table by key membership without shuffling it.

The key set may be too large to broadcast, so a Bloom filter is broadcast instead. The filter is a
table of 64-bit words, and each key sets a few bits in one word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# Gives a false positive rate of about 1 in 30.
KEYS_PER_WORD = 8
# Caps the broadcast size. More keys raise the false positive rate but cause no false negatives.
MAX_WORDS = 2_000_000

_BITS_PER_KEY = 4


def _bloom_word_and_mask(key_hash: Column, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index and bit mask. Six hash bits select each bit, the rest the word."""
    *bit_hashes, word_hash = (
        shiftrightunsigned(key_hash, 6 * n) for n in range(_BITS_PER_KEY + 1)
    )
    one = lit(1).cast("long")
    bits = [
        call_function("shiftleft", one, h.bitwiseAND(63).cast("int"))
        for h in bit_hashes
    ]
    return word_hash % num_words, reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys_df`` and rows whose key is not.

    Each row appears in exactly one output, with all other rows of its key; null matches null. The
    first output includes false positives. Materialize ``keys_df``, as it is evaluated repeatedly.
    """
    # Cast to a common type, because equal numbers of different types hash differently.
    common_type = df.select(key).union(keys_df.select(key)).schema[key].dataType
    num_words = min(keys_df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
    word_index, mask = _bloom_word_and_mask(
        xxhash64(col(key).cast(common_type)), num_words
    )

    bloom = keys_df.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    probed = df.join(broadcast(bloom), word_index == col("_word"), "left")
    may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed.filter(may_match).drop(*bloom.columns), probed.filter(
        ~may_match
    ).drop(*bloom.columns)
