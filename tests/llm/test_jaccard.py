"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from punctua.llm import jaccard
from punctua.llm.divide_skip import InvertedIndex, merge_skip
from punctua.llm.jaccard import drop_near_duplicates, group_by_jaccard
from punctua.llm.queries import read_table, similar_documents
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    brute_force_components,
    make_documents,
    lower_ascii,
    generate_prose,
    capture_returned_rows,
    with_colliding_columns,
    split_words,
)

SETS = st.lists(
    st.sets(st.integers(0, 12), min_size=1).map(sorted), min_size=1, max_size=9
)


def brute_force(rows, width, percent):
    shingle_sets = []
    for _, text in rows:
        words = split_words(lower_ascii(text))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append(
            {" ".join(words[start : start + width]) for start in starts}
        )

    def is_similar(i, j):
        smaller, larger = sorted([shingle_sets[i], shingle_sets[j]], key=len)
        if not smaller or 100 * len(smaller) < percent * len(larger):
            return False
        overlap = len(smaller & larger)
        return 100 * overlap >= percent * (len(smaller) + len(larger) - overlap)

    groups = brute_force_components([row[0] for row in rows], is_similar)
    return [
        (row[0], len(shingles), *group)
        for row, shingles, group in zip(rows, shingle_sets, groups)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = rng.choices(
            ["the", f"x{rng.random()}"], k=pos % 2
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def tangled():
    rng = random.Random(1)
    base = generate_prose(rng, 150)
    passage = generate_prose(rng, 80)
    long_text = generate_prose(rng, 120_000)
    chain = [generate_prose(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    numbered_words = [f"w{n}" for n in range(30)]
    texts = [
        *[apply_random_edits(rng, base, rng.randrange(6)) for _ in range(90)],
        *[f"{passage} {generate_prose(rng, rng.randrange(1, 40))}" for _ in range(40)],
        *[" ".join(rng.choices("ab", k=rng.randrange(1, 25))) for _ in range(60)],
        *[" ".join(numbered_words[:length]) for length in range(12, 26)],
        *chain,
        *[None, None, "", " ", "One two", "one\tTWO\n", "É", "é", "one two three"],
        *[
            long_text,
            apply_random_edits(rng, long_text, 50),
            long_text[: len(long_text) // 2],
        ],
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (None, base),
        (None, "alone"),
        (rows[1][0], "an id used twice"),
    ]


@settings(database=None, deadline=None)
@given(SETS, st.integers(1, 5))
def test_merge_skip_matches_naive_counting(posting_lists, min_count):
    counts = Counter(value for values in posting_lists for value in values)
    assert list(merge_skip(posting_lists, min_count)) == sorted(
        x for x in counts.items() if x[1] >= min_count
    )


@settings(database=None, deadline=None)
@given(SETS, st.sets(st.integers(-2, 14)), st.integers(1, 6), st.integers(0, 3))
def test_search_finds_all_sets_meeting_min_overlap(sets, query, min_overlap, first_id):
    candidate_ids = range(min(first_id, len(sets)), len(sets))
    index = InvertedIndex([np.array(tokens) for tokens in sets])
    matches = zip(
        *index.search(np.array(sorted(query), int), candidate_ids, min_overlap)
    )
    overlaps = [(set_id, len(query & set(sets[set_id]))) for set_id in candidate_ids]
    assert list(matches) == [pair for pair in overlaps if pair[1] >= min_overlap]


@pytest.mark.parametrize(
    ("width", "percent", "block"), [(4, 85, 7), (5, 80, 200), (2, 30, 20)]
)
def test_groups_match_brute_force(spark, tangled, width, percent, block):
    groups = group_by_jaccard(
        with_colliding_columns(make_documents(spark, tangled)),
        shingle_words=width,
        threshold=percent / 100,
        block_documents=block,
    )
    assert_same_rows(rows_of(groups.drop("kept")), brute_force(tangled, width, percent))


def test_sample_matches_brute_force(spark, sample):
    rows = read_table(spark, sample, "documents").select("doc_id", "text").collect()
    actual = rows_of(similar_documents(spark, sample))
    assert_same_rows([row[:4] for row in actual], brute_force(rows, 4, 85))
    assert all(
        is_kept == (doc_id == component_id)
        for doc_id, _, component_id, _, is_kept in actual
    )


def test_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(3)
    base = generate_prose(rng, 300)
    texts = [f"{apply_random_edits(rng, base, 1)} n{i}" for i in range(2000)] + [
        base
    ] * 500
    visits = capture_returned_rows(monkeypatch, jaccard, "_visits")
    groups = group_by_jaccard(
        make_documents(spark, enumerate(texts)), block_documents=20
    )
    assert rows_of(groups.select("component_id", "n_links").distinct()) == [(0, 2499)]
    assert len(visits) < len(texts)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = generate_prose(random.Random(2), 200)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (7, None),
        (8, None),
    ]
    docs = with_colliding_columns(make_documents(spark, rows), "one_stays")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = deduplicated.collect()
    assert sorted(row[:2] for row in actual) == [rows[1], (7, None), (8, None)]
    assert_colliding_columns_preserved(actual[0])


def test_empty_table_has_no_groups(spark):
    assert group_by_jaccard(make_documents(spark, [])).collect() == []
