"""Test spelling variant groups against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from punctua.llm import spelling
from punctua.llm.bloom import build_blocks, probe
from punctua.llm.spelling import find_spelling_variants, extract_words
from tests.comparing import sort_rows, rows_of
from tests.llm.corpus import (
    make_documents,
    capture_returned_rows,
    with_colliding_columns,
)


def is_one_edit_apart(first, second):
    shorter, longer = sorted([first, second], key=len)
    if len(shorter) == len(longer):
        return sum(left != right for left, right in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def brute_force(counts, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {word: [] for word in counts}
    for first, second in combinations(counts, 2):
        if is_one_edit_apart(first, second):
            neighbors[first].append(second)
            neighbors[second].append(first)
    parents = {}
    for word, candidates in neighbors.items():
        best = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        parents[word] = best if best and counts[best] >= 2 * counts[word] else None

    def find_root(word):
        return find_root(parents[word]) if parents[word] else word

    return sort_rows(
        (
            word,
            parent,
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parent),
        )
        for word, parent in parents.items()
    )


def run_spelling_variants(spark, counts, **options):
    texts = [f"{word} " * count for word, count in counts.items()]
    words_df = extract_words(make_documents(spark, enumerate(texts)), "[^ ]+")
    return rows_of(find_spelling_variants(words_df, **options))


def test_variant_chain_resolves_to_root(spark):
    counts = {"colour": 24, "color": 12, "colon": 6, "colons": 4}
    counts |= {"apple": 3, "appl": 9, "apply": 2}
    assert run_spelling_variants(spark, counts) == [
        ("apple", None, "apple", 3, 0, None),
        ("colon", "color", "colour", 6, 2, 12),
        ("colons", None, "colons", 4, 1, None),
        ("color", "colour", "colour", 12, 2, 24),
        ("colour", None, "colour", 24, 1, None),
    ]


def test_ties_break_lexicographically_and_doubled_letters_count_once(spark):
    counts = {"caffe": 3, "caffé": 6, "caffz": 6, "cafffe": 3, "cafef": 9}
    assert run_spelling_variants(spark, counts)[1] == (
        "caffe",
        "caffz",
        "caffz",
        3,
        3,
        6,
    )


@pytest.mark.parametrize(("min_length", "max_filter_bytes"), [(5, 1 << 20), (1, 2048)])
def test_random_vocabulary_matches_brute_force(spark, min_length, max_filter_bytes):
    rng = random.Random(min_length)
    words = ["".join(rng.choices("abé😀", k=rng.randint(1, 7))) for _ in range(1500)]
    counts = {word: rng.choice([1, 3, 3, 6, 12, 25, 50]) for word in words}
    actual = run_spelling_variants(
        spark, counts, min_length=min_length, max_filter_bytes=max_filter_bytes
    )
    assert actual == brute_force(counts, min_length)
    assert any(parent and parent != root for _, parent, root, *_ in actual)


def test_only_bloom_positives_are_shuffled_and_join_drops_false_positives(
    spark, monkeypatch
):
    rng = random.Random(0)
    counts = {
        "".join(rng.choices("abcdefghijkl", k=5)): rng.randint(3, 9)
        for _ in range(1200)
    }
    expected = brute_force(counts)
    pair_count = sum(row[4] for row in expected) // 2

    positives = capture_returned_rows(monkeypatch, spelling, "_positives")
    assert run_spelling_variants(spark, counts) == expected
    assert pair_count <= len(positives) < pair_count + len(counts) / 20

    monkeypatch.setattr(spelling, "_BASE_BITS", -3)
    assert run_spelling_variants(spark, counts) == expected
    assert len(positives) > 10 * len(counts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    rng = np.random.default_rng(0)
    hashes = rng.integers(1 << 63, size=110_000, dtype=np.uint64)
    blocks = rng.integers(1000, size=len(hashes))
    positives = probe(
        build_blocks(1000, blocks[:10_000], hashes[:10_000]), blocks, hashes
    )
    assert positives[:10_000].tolist() == list(range(10_000))
    assert len(positives) < 10_050


def test_very_long_words_are_matched_without_truncation(spark):
    rng = random.Random(0)
    long_word = "".join(rng.choices("abcd", k=300_000))
    counts = {long_word: 6, long_word[:-1]: 3, long_word[:-9] + "z" + long_word[-8:]: 3}
    counts |= {
        long_word[:length]: 3 * 2 ** (length - 238) for length in range(238, 243)
    }
    actual = {
        word: (root, n_neighbors)
        for word, _, root, _, n_neighbors, _ in run_spelling_variants(spark, counts)
    }
    assert Counter(root for root, _ in actual.values()) == {
        long_word: 3,
        long_word[:242]: 5,
    }
    assert (actual[long_word][1], actual[long_word[:240]][1]) == (2, 2)


def test_handles_edge_case_rows_and_colliding_columns(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "Émile,ÉMILE3émile"),
        *[(4, "Émile")] * 2,
        (5, "ĀĀĀĀĀ"),
    ]
    words_df = extract_words(
        with_colliding_columns(make_documents(spark, rows), "word", "n")
    )
    with_blanks_df = with_colliding_columns(
        words_df.union(spark.sql("SELECT 9L, NULL UNION ALL SELECT 9L, ''")), "n"
    )
    assert rows_of(find_spelling_variants(with_blanks_df)) == [
        ("Émile", None, "Émile", 4, 0, None)
    ]
    assert find_spelling_variants(words_df.limit(0)).isEmpty()


def test_rejects_dominance_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        find_spelling_variants(extract_words(make_documents(spark, [])), dominance=1)
