"""Quality filters that keep documents resembling ordinary prose in one of the corpus's languages.

Each language has a reference profile: its character class distribution and the frequencies of its
most common words. Markup, all-caps text and numeric tables diverge from the former; keyword lists
and gibberish diverge from the latter. Both are measured with the Jensen-Shannon distance.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    make_valid_utf8,
    percentile,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from punctua.functions.punctuality import total
from punctua.llm.batches import (
    PIECE_BYTES,
    HASH_MULTIPLIER,
    Fields,
    TokenizedTexts,
    encode_utf8,
    histograms,
    limit_arrow_batch_size,
    lengths_to_offsets,
    lengths_to_parent_indices,
    apply_text_udf,
    iter_text_chunks,
    split_oversized_text,
    split_words,
    window_hashes,
)
from punctua.llm.columns import with_struct_fields
from punctua.llm.duplicates import deduplicate_by_key
from punctua.llm.hot_keys import join_skewed
from punctua.operators.lookups import broadcast_if_small
from punctua.operators.ordering import top_n_per_group
from punctua.scratch import materialize, working_tables

MAX_REFERENCES = 1000

_CHAR_CLASSES = _SPACE, _LOWER, _UPPER, _DIGIT, _PUNCTUATION, _SYMBOL, _OTHER = range(7)
_WHITE_SPACE = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"
# Maps the first letter of a Unicode category to a character class.
_CLASS_OF_CATEGORY = {"L": _LOWER, "M": _LOWER, "N": _DIGIT, "P": _PUNCTUATION}
_TRIM_CHARS = "!\"'(),.:;?¡¿«»“”"
_ALPHANUMERIC = r"[\p{L}\p{N}]"
_REPEAT_WINDOW = 3
_SHARE_STEPS = 1000
# Total weight per document, divided among its words so that long documents do not dominate.
_WORD_WEIGHT_SCALE = 1 << 20

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, nearest_lang string, char_distance double, word_distance double"
)
_COUNTS_SCHEMA = "lang string, word string, char_class long, share long, count long"


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and settings for fitting language references."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.35
    max_word_distance: float = 0.3
    common_words: int = 16
    min_reference_documents: int = 10


class LanguageReference(NamedTuple):
    """Reference character class and word distributions for a language.

    ``word_shares`` has one entry per word in ``words``, then one for all other words, and finally
    one for symbol-only tokens such as menu separators.
    """

    lang: str | None
    class_shares: np.ndarray
    words: list[str]
    word_shares: np.ndarray


def _classify_char(character: str) -> int:
    if character in _WHITE_SPACE:
        return _SPACE
    if character in _SYMBOLS:
        return _SYMBOL
    category = unicodedata.category(character)
    return _UPPER if category == "Lu" else _CLASS_OF_CATEGORY.get(category[0], _OTHER)


def _class_counts(texts: pa.Array) -> np.ndarray:
    characters = b"".join(encode_utf8(texts)).decode()
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    counts = np.zeros((len(texts), len(_CHAR_CLASSES)), np.int64)
    for start in range(0, len(characters), PIECE_BYTES):
        code_points = np.frombuffer(
            characters[start : start + PIECE_BYTES].encode("utf-32-le"), "<i4"
        )
        classes = np.bincount(code_points)
        present = np.flatnonzero(classes)
        classes[present] = [_classify_char(chr(code_point)) for code_point in present]
        rows = lengths_to_parent_indices(
            np.diff(offsets.clip(start, start + PIECE_BYTES))
        )
        counts += histograms(rows, classes[code_points], len(texts), len(_CHAR_CLASSES))
    return counts


def _count_repeated_words(hashes: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text.

    Word hashes must be salted per text so that an n-gram spanning two texts never matches another.
    """
    ngram_hashes = window_hashes(hashes, _REPEAT_WINDOW)
    order = np.argsort(ngram_hashes)
    ngram_hashes.sort()
    is_duplicate = ngram_hashes[1:] == ngram_hashes[:-1]
    covered = np.zeros(len(hashes), bool)
    for starts in (order[1:], order[:-1]):
        for offset in range(_REPEAT_WINDOW):
            covered[offset:][starts[is_duplicate]] = True
    return np.diff(
        np.searchsorted(np.flatnonzero(covered), lengths_to_offsets(word_counts))
    )


def _read(
    texts: pa.Array, section_fn: Callable[[TokenizedTexts], Any]
) -> tuple[np.ndarray, np.ndarray, list]:
    """Return total and repeated word counts per text, and the ``section_fn`` result per section."""
    counts, hashes, section_results = 0, [], []
    for words in map(split_words, split_oversized_text(texts)):
        counts += words.counts
        hashes.append(words.hashes() + words.rows.view(np.uint64) * HASH_MULTIPLIER)
        section_results.append(section_fn(words))
    hashes = np.concatenate(hashes)
    return counts, _count_repeated_words(hashes, counts), section_results


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _fails_base_rules(
    n_words: np.ndarray, n_repeated: np.ndarray, rules: QualityRules
) -> np.ndarray:
    return (n_words < rules.min_words) | (
        100 * n_repeated > rules.max_repeat_percent * n_words
    )


def _normalise_vocabulary(words: TokenizedTexts) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words.vocabulary), _TRIM_CHARS)


def _build_count_batch(
    lang: str | None, counts: np.ndarray, **key_columns: object
) -> pa.RecordBatch:
    size = len(counts)
    return pa.record_batch(
        {
            "lang": pa.repeat(pa.scalar(lang, pa.string()), size),
            "word": pa.nulls(size, pa.string()),
            "char_class": pa.nulls(size, pa.int64()),
            "share": pa.nulls(size, pa.int64()),
            **key_columns,
            "count": counts,
        }
    )


def _count_chunk(lang: str | None, texts: pa.Array, rules: QualityRules) -> Iterator:
    n_words, n_repeated, sections = _read(texts, lambda words: words)
    is_valid = ~_fails_base_rules(n_words, n_repeated, rules) & (n_words > 0)
    weights = is_valid * np.ceil(_WORD_WEIGHT_SCALE / np.maximum(n_words, 1))
    for words in sections:
        counts = np.bincount(
            words.ids, weights[words.rows], len(words.vocabulary)
        ).astype(np.int64)
        yield _build_count_batch(
            lang,
            counts[counts > 0],
            word=_normalise_vocabulary(words).filter(counts > 0),
        )

    class_counts = _class_counts(texts)[is_valid]
    shares = _SHARE_STEPS * class_counts // class_counts.sum(axis=1, keepdims=True)
    class_ids = np.tile(_CHAR_CLASSES, len(shares))
    yield _build_count_batch(
        lang, np.ones_like(class_ids), char_class=class_ids, share=shares.ravel()
    )


def _count_by_language(
    batches: Iterator[pa.RecordBatch], rules: QualityRules
) -> Iterator[pa.RecordBatch]:
    """Yield weighted word counts and document counts by character class share, per language."""
    for batch in batches:
        labels = batch["lang"].dictionary_encode(null_encoding="encode")
        for lang_idx, lang in enumerate(labels.dictionary.to_pylist()):
            for _, texts in iter_text_chunks(
                batch["text"].filter(pc.equal(labels.indices, lang_idx))
            ):
                yield from _count_chunk(lang, texts, rules)


def _distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate texts within each language, identifying duplicates by hash."""
    content_key = struct("lang", xxhash64("text").alias("hash")).alias("content")
    keyed = docs.select(struct(content_key, "doc_id").alias("key"), "text")
    key_counts = materialize(keyed.groupBy("key").count().select("*", "key.content"))
    duplicate_groups = materialize(
        key_counts.groupBy("content")
        .agg(F.sum("count").alias("copies"), F.min("key.doc_id").alias("delegate"))
        .filter(col("copies") > 1)
    )
    duplicates = join_skewed(key_counts, duplicate_groups, "content", "copies")
    keys_to_drop = materialize(
        duplicates.filter("NOT (key.doc_id <=> delegate)").select("key")
    )
    duplicate_keys = materialize(key_counts.filter(col("count") > 1).select("key"))
    deduplicated = deduplicate_by_key(
        keyed.join(broadcast_if_small(keys_to_drop), "key", "anti"),
        duplicate_keys,
        "key",
    )
    return deduplicated.select("key.content.lang", "text")


def _language_profiles(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return median class shares and word counts for each language with enough documents."""
    texts = _distinct_texts(docs).withColumn("text", make_valid_utf8("text"))
    counts = materialize(
        texts.mapInArrow(partial(_count_by_language, rules=rules), _COUNTS_SCHEMA)
        .groupBy("lang", "word", "char_class", "share")
        .agg(F.sum("count").alias("count"))
    )
    medians = [
        percentile(when(col("char_class") == class_id, col("share")), 0.5, col("count"))
        for class_id in _CHAR_CLASSES
    ]
    language_stats = counts.groupBy("lang").agg(
        array(*medians).alias("medians"),
        total("count", col("char_class") == _SPACE).alias("documents"),
        total("count", col("word").isNotNull()).alias("all_uses"),
        total("count", ~col("word").rlike(_ALPHANUMERIC)).alias("bare_uses"),
    )
    alphabetic_words = counts.filter(col("word").rlike(r"^[\p{L}\p{M}]+\z"))
    top_words = (
        top_n_per_group(
            alphabetic_words, ["lang"], [desc("count"), "word"], rules.common_words
        )
        .groupBy(col("lang").alias("of_lang"))
        .agg(sort_array(collect_list(struct("word", "count"))).alias("common"))
    )
    return (
        language_stats.filter(col("documents") >= rules.min_reference_documents)
        .join(top_words, col("lang").eqNullSafe(col("of_lang")), "left")
        .orderBy(asc_nulls_last("lang"))
    )


def fit_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> list[LanguageReference]:
    """Fit a reference for each ``lang``, including null, on documents that pass the base rules.

    Class shares are medians across documents, word shares are means, and texts are deduplicated
    first, so very long or heavily duplicated low-quality documents cannot skew the reference.
    Languages with fewer than ``rules.min_reference_documents`` texts get no reference. Also calls
    ``limit_arrow_batch_size`` on the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with working_tables(docs.sparkSession):
        profiles = _language_profiles(docs, rules).take(MAX_REFERENCES + 1)
    if len(profiles) > MAX_REFERENCES:
        raise ValueError(f"lang has more than {MAX_REFERENCES} frequent values")

    references = []
    for row in profiles:
        word_counts = dict(row.common or [])
        other_count = row.all_uses - row.bare_uses - sum(word_counts.values())
        word_shares = (
            np.array([*word_counts.values(), other_count, row.bare_uses]) / row.all_uses
        )
        midpoints = np.array(row.medians) + 0.5
        references.append(
            LanguageReference(
                row.lang, midpoints / midpoints.sum(), list(word_counts), word_shares
            )
        )
    return references


def jensen_shannon_distance(counts: np.ndarray, expected: np.ndarray) -> np.ndarray:
    """Return each row's Jensen-Shannon distance from ``expected``: 0 if equal, 1 if disjoint."""

    def entropy(values: np.ndarray) -> np.ndarray:
        return -np.sum(values * np.log2(np.where(values > 0, values, 1)), axis=-1)

    observed = counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)
    divergence = (
        entropy((observed + expected) / 2) - (entropy(observed) + entropy(expected)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _count_reference_words(
    words: TokenizedTexts, references: Sequence[LanguageReference]
) -> list[np.ndarray]:
    """For each reference, count its words, other words and symbol-only tokens in each text."""
    vocabulary = _normalise_vocabulary(words)
    word_counts = []
    is_symbol_only = ~pc.match_substring_regex(vocabulary, _ALPHANUMERIC).to_numpy(
        zero_copy_only=False
    )
    for reference in references:
        n_common = len(reference.words)
        indices = pc.index_in(
            vocabulary, pa.array(reference.words, vocabulary.type)
        ).fill_null(n_common)
        bins = (indices.to_numpy() + is_symbol_only)[words.ids]
        word_counts.append(
            histograms(words.rows, bins, len(words.counts), n_common + 2)
        )
    return word_counts


def _nearest_reference_distances(
    uses: Iterable, class_counts: np.ndarray, references: Sequence[LanguageReference]
) -> Fields:
    """Return each text's nearest reference language by word distance, with both distances to it."""
    nearest_lang = np.full(len(class_counts), None, object)
    char_distance = np.zeros(len(class_counts))
    word_distance = np.full(len(class_counts), np.inf)
    for reference, counts in zip(references, uses):
        distance = jensen_shannon_distance(counts, reference.word_shares)
        is_closer = (distance < word_distance) & counts.any(axis=1)
        nearest_lang[is_closer], word_distance[is_closer] = (
            reference.lang,
            distance[is_closer],
        )
        char_distance[is_closer] = jensen_shannon_distance(
            class_counts[is_closer], reference.class_shares
        )
    null_mask = np.isinf(word_distance)
    return {
        "nearest_lang": pa.array(nearest_lang, pa.string()),
        "char_distance": pa.array(char_distance, mask=null_mask),
        "word_distance": pa.array(word_distance, mask=null_mask),
    }


def _compute_metrics(
    texts: pa.Array, references: Sequence[LanguageReference], rules: QualityRules
) -> Fields:
    n_words, n_repeated, section_counts = _read(
        texts, partial(_count_reference_words, references=references)
    )
    class_counts = _class_counts(texts)
    return {
        "n_words": n_words,
        "word_chars": class_counts.sum(axis=1) - class_counts[:, _SPACE],
        "n_symbols": class_counts[:, _SYMBOL].copy(),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, encode_utf8(texts)), np.int64
        ),
        "n_repeat_words": n_repeated,
        "base_failed": _fails_base_rules(n_words, n_repeated, rules),
        **_nearest_reference_distances(
            map(sum, zip(*section_counts)), class_counts, references
        ),
    }


def _exceeds_distance_limit(
    distance: Column, limit: float, n_bins: int, sample_size: Column
) -> Column:
    """Return whether a distance exceeds ``limit`` after correcting for small-sample bias."""
    bias = try_divide(lit((n_bins - 1) / (8 * math.log(2))), sample_size)
    return coalesce(distance * distance - bias > limit**2, lit(False))


def _evaluate_quality(
    references: Sequence[LanguageReference], rules: QualityRules
) -> Column:
    metrics_fn = partial(_compute_metrics, references=references, rules=rules)
    metrics = apply_text_udf(metrics_fn, _METRICS_SCHEMA, make_valid_utf8("text"))
    is_char_outlier = _exceeds_distance_limit(
        metrics["char_distance"],
        rules.max_char_distance,
        len(_CHAR_CLASSES),
        metrics["word_chars"],
    )
    is_word_outlier = _exceeds_distance_limit(
        metrics["word_distance"],
        rules.max_word_distance,
        rules.common_words + 2,
        metrics["n_words"],
    )
    known_langs = [
        reference.lang for reference in references if reference.lang is not None
    ]
    word_rule_applies = col("lang").isNull() | col("lang").isin(known_langs)
    is_rejected = (
        metrics["base_failed"] | is_char_outlier | (word_rule_applies & is_word_outlier)
    )
    return metrics.withField("kept", ~is_rejected)


def with_quality(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics computed over each full text, and a ``kept`` flag.

    ``base_failed`` flags texts that are too short or consist mostly of repeated word trigrams. This
    includes null and empty texts, which get zero counts and null distances. Other texts are kept if
    both distances are within their thresholds. Each text is compared with the nearest reference
    (the first on ties), so a ``lang`` that is null or matches a different reference does not affect
    the result. A ``lang`` with no reference is assumed correct: the language's common words may be
    unknown, so only the character distance is checked. With no references, only base rules apply.

    Rows are evaluated independently, so duplicate rows get the same result and empty input produces
    empty output. Very long texts are processed in sections. Also calls ``limit_arrow_batch_size``
    on the session.
    """
    limit_arrow_batch_size(docs.sparkSession)
    return with_struct_fields(docs, _evaluate_quality(references, rules))


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit references on ``docs`` and return, unchanged, the rows that ``with_quality`` keeps."""
    return docs.filter(_evaluate_quality(fit_references(docs, rules), rules)["kept"])
