"""Test the random projection forest against brute-force pairwise comparison."""

import math
from functools import partial

import numpy as np
import pytest

from punctua.llm import embedding_dedup
from punctua.llm.embedding_dedup import (
    group_similar_embeddings,
    fit_forest,
    plan_forest,
)
from punctua.llm.queries import read_table, similar_embeddings
from tests.comparing import assert_same_rows, rows_of
from tests.llm.corpus import (
    brute_force_components,
    capture_returned_rows,
    with_colliding_columns,
)


def table(spark, rows, element_type="double"):
    return with_colliding_columns(
        spark.createDataFrame(rows, f"vec_id long, embedding array<{element_type}>")
    )


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force(ids, vectors):
    is_similar = normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    groups = brute_force_components(ids, lambda i, j: is_similar[i, j])
    return [
        (vec_id, n_links, min_id, vec_id == min_id)
        for vec_id, (min_id, n_links) in zip(ids, groups)
    ]


def test_recalls_pairs_at_threshold_without_false_positives(spark):
    rng = np.random.default_rng(1)
    base = normalize_vectors(rng.normal(size=(2000, 32)))
    noise = rng.normal(size=(2000, 32))
    orthogonal = normalize_vectors(
        noise - base * np.sum(noise * base, axis=1, keepdims=True)
    )
    cosines = np.repeat([0.9001, 0.8999], 1000)[:, None]
    vectors = np.vstack(
        [base, 7 * (cosines * base + np.sqrt(1 - cosines**2) * orthogonal)]
    )
    true_links = (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9).sum(
        axis=1
    ) - 1

    groups = group_similar_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), leaf_size=64
    )
    links = np.array([row[1] for row in rows_of(groups)])
    assert true_links.sum() == 2000 and np.all(links <= true_links)
    assert links.sum() >= 0.98 * true_links.sum()


def test_anisotropic_vectors_get_balanced_leaves_without_losing_recall(spark):
    rng = np.random.default_rng(4)
    base = normalize_vectors(1 + rng.normal(size=(6000, 64)))
    noise = rng.normal(size=(500, 64))
    orthogonal = normalize_vectors(
        noise - base[:500] * np.sum(noise * base[:500], axis=1, keepdims=True)
    )
    vectors = np.vstack(
        [base, 0.9001 * base[:500] + math.sqrt(1 - 0.9001**2) * orthogonal]
    )
    true_links = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1

    groups = group_similar_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), leaf_size=64
    )
    links = np.array([row[1] for row in rows_of(groups)])
    assert np.all(links <= true_links) and links.sum() >= 0.98 * true_links.sum() >= 980

    def get_max_leaf_fraction(forest):
        leaf_ids = embedding_dedup._assign_leaves(vectors, forest, {}).values
        return np.unique(leaf_ids, return_counts=True)[1].max() / len(vectors)

    planner = partial(
        plan_forest, 50_000, recall=0.99, leaf_size=512, spill=0.1, seed=0
    )
    assert (
        get_max_leaf_fraction(fit_forest(vectors[:2048], 50_000, 0.9, 1024, planner))
        < 0.1
    )
    assert get_max_leaf_fraction(planner(0.9)) > 0.25


def test_oversized_leaves_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=16)
    arc = [[math.cos(n / 4), math.sin(n / 4), *[0] * 14] for n in range(12)]
    cluster = (
        centroid + rng.normal(size=(200, 16)) / np.repeat([20, 3], [150, 50])[:, None]
    )
    vectors = np.vstack(
        [cluster, [centroid] * 40, arc, rng.normal(size=(100, 16))]
    ).astype(np.float32)
    ids = rng.permutation(len(vectors)).tolist()
    df = table(spark, list(zip(ids, vectors.tolist())), "float")
    groups = group_similar_embeddings(df, leaf_size=25, recall=0.9999)
    assert_same_rows(rows_of(groups), brute_force(ids, vectors.astype(float)))


def test_near_duplicate_cluster_avoids_pairwise_comparison(spark, monkeypatch):
    vectors = 1 + np.random.default_rng(3).normal(size=(3000, 8)) / 100
    tile_rows = capture_returned_rows(monkeypatch, embedding_dedup, "_tiles")
    groups = group_similar_embeddings(
        table(spark, list(enumerate(vectors.tolist()))), leaf_size=20
    )
    assert rows_of(groups.select("component_id", "n_links").distinct()) == [(0, 2999)]
    assert len(tile_rows) == len({(row.node, row.leaf) for row in tile_rows})


def test_edge_case_vectors_have_well_defined_groups(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        *[
            (20, [1e300, 1e299]),
            (21, [1e-300, 0.0]),
            (21, [1e-300, 0.0]),
            (None, [5.0, 0.0]),
        ],
        (22, [1.0, 0.0, 0.0]),
    ]
    linked = [
        (None, 3, 20, False),
        (20, 3, 20, True),
        (21, 3, 20, False),
        (21, 3, 20, False),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 22)]
    assert_same_rows(
        rows_of(group_similar_embeddings(table(spark, rows))), linked + singletons
    )


def test_empty_table_has_no_groups(spark):
    assert group_similar_embeddings(table(spark, [])).collect() == []


def test_tree_count_without_spill_matches_angular_collision_probability():
    forest = plan_forest(1 << 20, 0.9, 0.99, 1 << 10, 0.0, 0)
    collision_prob = (1 - math.acos(0.9) / math.pi) ** 10
    assert forest.depth == 10
    assert forest.trees == pytest.approx(
        math.log(0.01) / math.log(1 - collision_prob), abs=1
    )


def test_sample_matches_brute_force(spark, sample):
    ids, vectors = zip(*read_table(spark, sample, "embeddings").drop("label").collect())
    expected = brute_force(ids, np.array(vectors))
    assert_same_rows(rows_of(similar_embeddings(spark, sample)), expected)
