"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from punctua.llm.batches import (
    TokenizedTexts,
    encode_utf8,
    limit_arrow_batch_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_text_chunks,
    concat_ranges,
    split_oversized_text,
    split_words,
)

ID_TYPE = np.dtype("<u4")

_CACHE_SLOTS = 1 << 21
_IDS_PER_SLOT = 7
_CACHE_SLOT_DTYPE = np.dtype(
    [("tag", "<u8"), ("length", "<i4"), ("ids", ID_TYPE, _IDS_PER_SLOT)]
)
_WORDS_PER_CALL = 256
_SEPARATOR = "^"
_ORDINARY_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+[.,]?$"


def _normalise_words(words: pa.Array) -> pa.Array:
    """ASCII-lowercase words matching ``_ORDINARY_WORD`` and split off a trailing comma or full stop."""
    normalised = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
    )
    return pc.if_else(
        pc.match_substring_regex(words, _ORDINARY_WORD), normalised, words
    )


def _gather_token_ids(
    words: TokenizedTexts,
    id_buffer: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand per-word token ids into the texts' concatenated ids and per-text token counts."""
    starts = starts[words.ids]
    lengths = lengths[words.ids]
    return id_buffer[concat_ranges(starts, lengths)], np.diff(
        lengths_to_offsets(lengths)[lengths_to_offsets(words.counts)]
    )


class _Encoder:
    """A caching tokenizer wrapper that produces the same ids as the tokenizer itself.

    A tokenizer that uses an end-of-word suffix and drops whitespace encodes each word independently
    of its context. In that case, recent words are served from a fixed-size cache, which is several
    times faster. The cache is stored in ``worker_state``, which may outlive the encoder. If the
    tokenizer also ignores case and splits off punctuation, the capitalised and punctuated forms of
    a word share one cache entry.
    """

    def __init__(
        self, tokenizer: Tokenizer, worker_state: dict[str, np.ndarray]
    ) -> None:
        self._tokenizer = tokenizer
        if "cache" not in worker_state:
            worker_state["cache"] = np.zeros(_CACHE_SLOTS, _CACHE_SLOT_DTYPE)
        self._cache = worker_state["cache"]
        self._divider = self._ids(_SEPARATOR)
        word_suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        self._by_word = (
            word_suffix
            and len(self._divider) == 1
            and not len(self._ids(" \t\n\v\f\r"))
        )
        self._folds = np.array_equal(
            self._ids("The, ÉTÉ. I."), self._ids("the , ÉtÉ . i .")
        )

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)

    def _encode_each(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [self._ids(text) for text in texts]
        return np.concatenate(ids_per_text), np.array(
            [len(ids) for ids in ids_per_text]
        )

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode words in one tokenizer call, or individually if any contains the separator token."""
        ids = self._ids(f" {_SEPARATOR} ".join([*words, ""]))
        separator_idx = np.flatnonzero(ids == self._divider)
        if len(separator_idx) != len(words):
            return self._encode_each(words)
        return np.delete(ids, separator_idx), np.diff(separator_idx, prepend=-1) - 1

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct words via the cache; return an id buffer and per-word offsets and lengths."""
        digests = b"".join(map(xxh3_128_digest, encode_utf8(words)))
        slot_hashes, tags = np.frombuffer(digests, "<u8").reshape(-1, 2).T
        slots = self._cache[slot_hashes % _CACHE_SLOTS]
        misses = np.flatnonzero(slots["tag"] != tags)
        uncached_words = words.take(misses).to_numpy(zero_copy_only=False)
        word_batches = np.array_split(
            uncached_words, len(uncached_words) // _WORDS_PER_CALL + 1
        )
        ids, lengths = map(np.concatenate, zip(*map(self._encode_words, word_batches)))

        id_buffer = np.concatenate([slots["ids"].ravel(), ids])
        starts = np.arange(len(words)) * _IDS_PER_SLOT
        starts[misses] = slots["ids"].size + lengths_to_offsets(lengths)[:-1]
        slots["tag"], slots["length"][misses] = tags, lengths
        cacheable = misses[lengths <= _IDS_PER_SLOT]
        slots["ids"][cacheable] = id_buffer.take(
            starts[cacheable, None] + np.arange(_IDS_PER_SLOT), mode="clip"
        )
        self._cache[slot_hashes[cacheable] % _CACHE_SLOTS] = slots[cacheable]
        return id_buffer, starts, slots["length"]

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = split_words(
            _normalise_words(words.vocabulary) if self._folds else words.vocabulary
        )
        id_buffer, lengths = _gather_token_ids(parts, *self._look_up(parts.vocabulary))
        return _gather_token_ids(words, id_buffer, lengths_to_offsets(lengths), lengths)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if not self._by_word:
            return self._encode_each(texts.to_pylist())
        ids, counts = zip(*map(self._encode_by_word, split_oversized_text(texts)))
        return np.concatenate(ids), sum(counts)


def _to_binary_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` into a zero-copy Arrow binary array."""
    offsets = pa.array(
        lengths_to_offsets(lengths) * ID_TYPE.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(ids)]
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], shared: Broadcast, max_length: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = _Encoder(*shared.value)
    for batch in batches:
        for row_slice, texts in iter_text_chunks(batch["text"]):
            ids, token_counts = encoder.encode(texts)
            ids = np.insert(ids, lengths_to_offsets(token_counts)[1:], end_id)
            doc_lengths = token_counts + 1
            piece_counts = -(-doc_lengths // max_length)
            doc_idx = lengths_to_parent_indices(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                doc_lengths[doc_idx] - piece_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": _to_binary_array(ids, lengths),
                }
            )


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    max_length: int = 2048,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each text in full, append ``end_id``, and split it if it exceeds ``max_length``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (packed little-endian uint32). A null or empty text produces only ``end_id``.
    Duplicate rows and null ids are processed like any other row. Other columns are ignored, and
    empty input produces empty output. The tokenizer file is read only on the driver.
    Also caps the session's Arrow batch size via ``limit_arrow_batch_size``.

    If the tokenizer encodes words independently, a very long text needs a few times its size in
    memory. Other tokenizers receive the whole text in one call, as splitting could change its ids.
    """
    if max_length < 1:
        raise ValueError("max_length must be at least 1")
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # Workers reuse the broadcast value, so the word cache stored in it persists across tasks.
    shared = docs.sparkSession.sparkContext.broadcast((tokenizer, {}))
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        partial(
            _tokenize_and_split, shared=shared, max_length=max_length, end_id=end_id
        ),
        "doc_id long, piece int, start long, length long, ids binary",
    )
