"""Test quality rules against a reference implementation, synthetic junk and sample labels."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, sequence

from punctua.llm.quality import (
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
    with_quality,
)
from punctua.llm.queries import document_quality, read_table
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    generate_prose,
    with_colliding_columns,
    split_words,
)

BASE = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def counted_by_hand(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    ]


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(1)
    return [
        (n, generate_prose(rng, 50 + 5 * n, lang), lang)
        for n, lang in enumerate(["en", "fr"] * 30)
    ]


def test_jensen_shannon_distance_matches_known_values():
    counts = np.array([[5, 5, 0], [0, 0, 7], [4, 0, 0]])
    distances = jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, 0.311278**0.5], abs=1e-6)


def test_base_metrics_match_python_implementation_on_edge_cases(spark):
    distinct = [f"w{n}" for n in range(200_000)]
    texts = [
        None,
        "",
        " \t\n\v\f\r",
        "a b",
        "c a b c",
        "a a a a",
        "A b c a b c",
        "x\ny\nx\n\n\n \n \nx\r\nx",
        "é🚌 a\u00a0b\x1c\x85 <#*$%&|> \0",
        " ".join(distinct[:49]),
        " ".join(distinct[:15] * 2 + distinct[15:45]),
        " ".join(distinct[:15] * 2 + distinct[15:44]),
        " ".join(distinct + distinct[:3]),
        "a b",
    ]
    docs = with_colliding_columns(
        make_documents(spark, [(None, text) for text in texts], 1), "kept", "n_words"
    )
    actual = with_quality(docs, fit_references(docs)).drop("text").collect()
    assert [[row[name] for name in BASE] for row in actual] == list(
        map(counted_by_hand, texts)
    )
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in actual
    )
    assert_colliding_columns_preserved(actual[0])


def test_drops_junk_and_keeps_prose_regardless_of_language_label(spark, clean):
    rng = random.Random(2)
    words = generate_prose(rng, 300).split()
    valid_rows = [
        (100, generate_prose(rng, 200, "fr"), "en"),
        (101, generate_prose(rng, 200), None),
        (102, generate_prose(rng, 200, "de"), "de"),
        (None, generate_prose(rng, 200) + " write to made.up@example.com", "en"),
        clean[0],
    ]
    # Synthetic text, deliberately corrupted for this test.
    junk_texts = [
        " ".join(words).upper(),
        " ".join(f"{word}$$$###" for word in words),
        " ".join(word for word in words if len(word) > 5),
        " | ".join(words),
        " ".join(str(rng.randrange(10**6)) for _ in words),
        "buy now " * 100,
        None,
    ]
    docs = with_colliding_columns(
        make_documents(
            spark, [*clean, *valid_rows, *[(200, text, "en") for text in junk_texts]]
        )
    )
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert [row[:3] for row in filtered_df.collect()] == [*clean, *valid_rows]


def test_dominant_junk_does_not_skew_language_reference(spark, clean):
    # Synthetic text, deliberately corrupted for this test.
    menu, huge_menu = (
        " | ".join(f"ITEM{n}" for n in range(size)) for size in (60, 50_000)
    )
    junk_rows = [(doc_id, menu, "fr") for doc_id in range(100, 200)] + [
        (200, huge_menu, "en")
    ]
    filtered_df = filter_by_quality(make_documents(spark, [*clean, *junk_rows]))
    assert [row[:3] for row in filtered_df.collect()] == clean


@pytest.mark.parametrize("doc_id", [100, None])
def test_junk_with_duplicate_ids_does_not_skew_reference(spark, clean, doc_id):
    # Synthetic text, deliberately corrupted for this test.
    menu = " | ".join(f"ITEM{n}" for n in range(60))
    filtered_df = filter_by_quality(
        make_documents(spark, [*clean, *[(doc_id, menu, "fr")] * 100])
    )
    assert [row[:3] for row in filtered_df.collect()] == clean


def test_references_are_independent_of_duplicate_count(spark):
    rng = random.Random(3)
    valid_df = make_documents(
        spark, [(n, generate_prose(rng, 50), "en") for n in range(2500)]
    )
    # Synthetic text, deliberately corrupted for this test.
    menus = [" | ".join(f"ITEM{menu}x{n}" for n in range(30)) for menu in range(600)]
    junk_df = make_documents(
        spark, [(5000 + n, menu, "en") for n, menu in enumerate(menus)]
    )

    def fit_with_duplicates(copies):
        ids = explode(sequence(col("doc_id") * 1000, col("doc_id") * 1000 + copies - 1))
        [reference] = fit_references(valid_df.union(junk_df.withColumn("doc_id", ids)))
        return reference.words, *reference.class_shares, *reference.word_shares

    baseline = fit_with_duplicates(1)
    assert all(fit_with_duplicates(copies) == baseline for copies in (2, 6, 100))


def test_references_and_distances_match_python_implementation(spark, clean):
    def count_char_classes(text):
        predicates = [
            str.isspace,
            str.islower,
            str.isupper,
            str.isdigit,
            ",.".__contains__,
        ]
        return np.array(
            [*[sum(map(predicate, text)) for predicate in predicates], 0, 0]
        )

    def tokenize(text):
        return [word.strip(",.") for word in text.split()]

    def compute_distance(counts, shares):
        observed = np.array(counts) / sum(counts)
        terms = [
            p * np.log2(2 * p / (a + b))
            for a, b in zip(observed, shares)
            for p in (a, b)
            if p
        ]
        return (sum(terms) / 2) ** 0.5

    docs = make_documents(spark, clean)
    rows_by_id = {
        row.doc_id: row for row in with_quality(docs, fit_references(docs)).collect()
    }
    for lang in ("en", "fr"):
        texts, weights = {
            n: text for n, text, doc_lang in clean if doc_lang == lang
        }, Counter()
        for words in map(tokenize, texts.values()):
            for word in words:
                weights[word] += -(-(1 << 20) // len(words))
        top_words = sorted(weights, key=lambda word: (-weights[word], word))[:16]
        word_shares = [weights[word] / weights.total() for word in top_words]
        class_medians = (
            np.median(
                [1000 * count_char_classes(t) // len(t) for t in texts.values()], axis=0
            )
            + 0.5
        )
        for doc_id, text in texts.items():
            word_counts, row = [
                tokenize(text).count(word) for word in top_words
            ], rows_by_id[doc_id]
            other_bucket = len(tokenize(text)) - sum(word_counts), 1 - sum(word_shares)
            word_distance = compute_distance(
                [*word_counts, other_bucket[0]], [*word_shares, other_bucket[1]]
            )
            char_distance = compute_distance(
                count_char_classes(text), class_medians / class_medians.sum()
            )
            assert (row.nearest_lang, row.kept) == (lang, True)
            assert (row.word_distance, row.char_distance) == pytest.approx(
                (word_distance, char_distance)
            )


def test_word_frequency_ties_are_broken_alphabetically(spark):
    words = [first + second for first in "hgfedcba" for second in "abcdefgh"]
    rotations = [(n, " ".join(words[n:] + words[:n]), "xx") for n in range(10)]
    assert fit_references(make_documents(spark, rotations[:1] * 10)) == []
    [reference] = fit_references(make_documents(spark, rotations))
    assert reference.words == sorted(words)[:16]
    assert reference.word_shares == pytest.approx([1 / 64] * 16 + [0.75, 0])


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(make_documents(spark, [])).collect() == []


def test_sample_matches_expected_metrics_and_held_out_labels(spark, sample):
    texts = dict(
        read_table(spark, sample, "documents").select("doc_id", "text").collect()
    )
    rows = {row.doc_id: row for row in document_quality(spark, sample).collect()}
    assert {doc_id: [row[name] for name in BASE] for doc_id, row in rows.items()} == {
        doc_id: counted_by_hand(text) for doc_id, text in texts.items()
    }
    labels = read_table(spark, sample, "labels").collect()
    outcomes = [
        (x.quality, rows[x.doc_id].kept)
        for x in labels
        if not rows[x.doc_id].base_failed
    ]
    assert all(is_kept for quality, is_kept in outcomes if quality)
    assert np.mean([is_kept for quality, is_kept in outcomes if not quality]) <= 0.1
