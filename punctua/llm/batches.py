"""Helpers for processing text as NumPy arrays in size-bounded chunks within a Spark task."""

import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest

# Intermediate arrays are tens of times larger than the chunk or text segment they are built from.
PIECE_BYTES = 1 << 20
MAX_CHUNK_ROWS = 1024
BATCH_BYTES = 4 * PIECE_BYTES
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# 2**64 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WHITE_SPACE = re.compile(rb"\s")

Fields = Mapping[str, np.ndarray | pa.Array]


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at ``BATCH_BYTES`` unless the session already configures a limit.

    By default a text batch is tens of megabytes, and each task holds several copies of it in
    off-heap memory.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row slice, chunk)`` pairs without splitting any text. Nulls become empty strings.

    Chunks are capped at ``MAX_CHUNK_ROWS`` rows and, except for a single text, at ``PIECE_BYTES``.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + PIECE_BYTES, "right")) - 1
        )
        row_slice = slice(start, min(max(max_end, start + 1), start + MAX_CHUNK_ROWS))
        yield row_slice, texts[row_slice]
        start = row_slice.stop


def split_oversized_text(texts: pa.Array) -> Iterator[pa.Array]:
    """Split a single-text chunk over ``PIECE_BYTES`` at whitespace; yield others unchanged."""
    if len(texts) != 1 or pc.binary_length(texts)[0].as_py() <= PIECE_BYTES:
        yield texts
        return
    text, start = memoryview(texts[0].as_buffer()), 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + PIECE_BYTES)
        end = separator.end() if separator else len(text)
        yield pa.array([bytes(text[start:end])], pa.binary()).cast(
            texts.type, safe=False
        )
        start = end


def apply_text_udf(
    compute_fields: Callable[[pa.Array], Fields],
    schema: str,
    text: Column | str = "text",
) -> Column:
    """Apply ``compute_fields`` to each text chunk in an Arrow UDF and return a struct column."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_chunks(batch):
                yield pa.record_batch(dict(compute_fields(texts))).to_struct_array()

    return arrow_udf(process_batches, schema)(text)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Return an ``n_rows`` by ``n_bins`` matrix counting each (row, bin) pair."""
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def encode_utf8(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts in input order, encoded as vocabulary indices."""

    vocabulary: pa.Array
    ids: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        vocab_hashes = map(xxh3_64_intdigest, encode_utf8(self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.ids]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    rows = pc.list_parent_indices(token_lists).to_numpy()[is_word]
    ids = encoded.indices.to_numpy()[is_word]
    return TokenizedTexts(
        encoded.dictionary, ids, rows, np.bincount(rows, minlength=len(texts))
    )


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash for each sliding window of ``width`` input hashes."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        hashes += values[offset : offset + n_windows]
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIER
    return hashes


def byte_windows(
    texts: pa.Array, width: int, pad_byte: bytes
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ``width``-byte sliding windows ending at each byte, and the window count per text.

    Each window is packed into a little-endian integer. Texts are left-padded with ``pad_byte`` and
    terminated by one more. A single text is yielded in chunks of up to ``PIECE_BYTES`` windows.
    """
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    padded = (pad_byte * width).join([b"", *encode_utf8(texts), pad_byte * 8])
    strided = np.ndarray(len(padded) - 8, "<i8", padded, offset=1, strides=1)
    mask = (1 << 8 * width) - 1
    views = [
        strided[i : i + n]
        for i, n in zip(lengths_to_offsets(lengths + width - 1), lengths)
    ]
    if len(views) > 1:
        windows = np.concatenate(views)
        windows &= mask
        yield windows, lengths
    else:
        for chunk in np.split(views[0], range(PIECE_BYTES, lengths[0], PIECE_BYTES)):
            yield chunk & mask, np.array([len(chunk)])
