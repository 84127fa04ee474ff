"""Tests for source mixing against a reference water-filling allocation."""

import random
from collections import Counter
from itertools import cycle

import pytest

from punctua.llm.columns import seeded_uniform
from punctua.llm.mixing import cyclic_weights, mix_sources, mixture_counts
from punctua.llm.queries import read_table, source_mixture
from tests.comparing import rows_of
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
    split_words,
)


def expected_allocation(sizes, weights, budget):
    targets, remaining_weights = {}, dict(weights)
    while remaining_weights:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            remaining_weights.values()
        )
        capped_sources = [
            source
            for source in remaining_weights
            if budget_per_weight * remaining_weights[source] > 3 * sizes[source]
        ]
        for source in capped_sources or list(remaining_weights):
            targets[source] = min(
                budget_per_weight * remaining_weights.pop(source), 3 * sizes[source]
            )
    return targets


def assert_mixed(actual, input_rows):
    sizes = Counter()
    for _, text, _, source in input_rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    targets = expected_allocation(
        sizes, zip(sorted_sources, cycle([5, 2, 1])), sizes.total()
    )
    assert Counter((row.doc_id, row.size) for row in actual) == Counter(
        (row[0], len(split_words(row[1]))) for row in input_rows
    )
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert [(row.source_size, row.target) for row in source_rows] == [
            (sizes[source], pytest.approx(target))
        ] * len(source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        repeats = {row.repeats for row in source_rows}
        assert max(repeats) <= min(3, min(repeats) + 1)
    return targets


@pytest.fixture(scope="module")
def uneven():
    rng = random.Random(1)
    counts = {"B": 3, "a": 25, "b": 400, "é": 70, "\uffff": 30, "🚌": 60, None: 9}
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (n, "w\t" * rng.randrange(1, 40), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (700, None, None, "b"),
        (701, "", None, "🚌🚌"),
        (None, "one", None, "b"),
    ]
    return [*rows, *edge_cases, edge_cases[-1]]


def test_redistributes_excess_budget_from_capped_sources(spark, uneven):
    docs = with_colliding_columns(make_documents(spark, uneven))
    actual = mixture_counts(docs, cyclic_weights(docs, [5, 2, 1])).collect()
    targets = assert_mixed(actual, uneven)
    sizes = {row.source: row.source_size for row in actual}
    assert {"B", "a", None} <= {
        source for source in sizes if targets[source] == 3 * sizes[source]
    }

    reordered_df = with_colliding_columns(make_documents(spark, uneven[::-1], 5))
    mixed_df = mix_sources(reordered_df, cyclic_weights(reordered_df, [5, 2, 1]))
    assert mixed_df.columns == docs.columns
    sampled_rows = mixed_df.collect()
    assert Counter(row.doc_id for row in sampled_rows) == Counter(
        row.doc_id for row in actual for _ in range(row.repeats)
    )
    assert_colliding_columns_preserved(sampled_rows[0])


def test_seed_changes_selection_among_identical_texts(spark):
    docs = make_documents(
        spark, [(doc_id, "same text", None, "a") for doc_id in range(100)]
    )
    weights = spark.sql("VALUES ('a', 1) AS t(source, weight)")
    first, second = (
        rows_of(mix_sources(docs, weights, share=0.4, seed=seed).select("doc_id"))
        for seed in (1, 2)
    )
    assert len(first) == len(second) == 40 and first != second


def test_oversized_budget_caps_weighted_sources_at_max_epochs(spark):
    rows = [(1, "w " * 400_000, None, "long"), (2, "a b", None, "unweighted")]
    weights = spark.sql("VALUES ('long', 1), ('absent', 9) AS t(source, weight)")
    counts = mixture_counts(
        make_documents(spark, rows), weights, share=10, max_epochs=2
    )
    assert rows_of(counts.select("doc_id", "target", "taken")) == [
        (1, 8e5, 800_000),
        (2, 0.0, 0),
    ]


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert mix_sources(docs, cyclic_weights(docs, [1])).collect() == []


def test_sample_mixture_meets_source_targets(spark, sample):
    rows = read_table(spark, sample, "documents").drop("n_chars").collect()
    assert_mixed(source_mixture(spark, sample).collect(), rows)


def test_sampling_matches_sequential_scan_of_each_source_in_seeded_order(spark, uneven):
    docs = make_documents(
        spark, {row[0]: row for row in uneven if split_words(row[1])}.values()
    )
    sort_keys = dict(
        docs.select("doc_id", seeded_uniform(5, "doc_id", "text")).collect()
    )
    actual = mixture_counts(docs, cyclic_weights(docs, [5, 2, 1]), seed=5).collect()
    expected = Counter()
    for source, target in assert_mixed(
        actual, [row[:4] for row in docs.collect()]
    ).items():
        ordered_rows = sorted(
            (sort_keys[row.doc_id], row) for row in actual if row.source == source
        )
        for _, row in cycle(ordered_rows):
            if row.size / 2 >= target:
                break
            expected[row.doc_id] += 1
            target -= row.size
    assert Counter({row.doc_id: row.repeats for row in actual}) == expected
