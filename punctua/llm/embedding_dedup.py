"""Near-duplicate detection for embeddings, using a forest of random-projection spill trees.

Each tree recursively splits the normalised vectors by random hyperplanes through a common centre.
A vector close to a hyperplane goes to both children. Vectors sharing a leaf are compared exactly.

The centre is the origin, unless a bounded sample shows that the vectors are skewed in one direction
and would fall into few leaves. The probability of finding a pair depends on its angle from the
centre, and the number of trees is derived from the target recall. Tasks route vectors independently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
    zip_with,
)

from punctua.llm.batches import HASH_MULTIPLIER, to_list_array
from punctua.llm.columns import seeded_uniform
from punctua.llm.duplicates import (
    LINK_SUMMARY_SCHEMA,
    summarise_clique_links,
    find_cliques,
    summarise_tile_links,
    collapse_exact_duplicates,
    find_candidate_pivots,
    with_duplicate_groups,
)
from punctua.operators.lookups import broadcast_if_small
from punctua.scratch import materialize, working_tables

_MIN_DEPTH = 3
# Splits draw hyperplanes from a pool of 2**11, so a forest of any depth fits in task memory.
_POOL_BITS = 11
_ROWS_PER_BATCH = 2048
# Prevent rounding error or overflow from wrongly adding a vector to a clique.
_ROUNDING_TOLERANCE = 1e-9
_SAFE_SQUARED_RANGE = (1e-100, 1e100)
# Candidate centres, as fractions of the mean. None may widen a link's angle past _WIDEST_COSINE.
_CENTRE_SHIFTS = (0.25, 0.5, 0.75, 0.95)
_WIDEST_COSINE = 0.5
_MIN_SAMPLE = 100
# Replicating a vector to one more tile costs about as much as this many comparisons.
_COMPARISONS_PER_COPY = 1000


class ForestConfig(NamedTuple):
    """Forest parameters. ``spill`` is in standard deviations of a unit vector's projection."""

    trees: int
    depth: int
    spill: float
    seed: int
    centre: tuple[float, ...] = ()


def plan_forest(
    vectors: int,
    threshold: float,
    recall: float,
    leaf_size: int,
    spill: float,
    seed: int,
) -> ForestConfig:
    """Return the smallest forest that finds a pair at the threshold with probability ``recall``."""
    depth = max(math.ceil(math.log2(max(vectors, 1) / leaf_size)), _MIN_DEPTH)
    # A split separates a pair when its jointly normal projections fall beyond opposite margins.
    projections = np.linspace(spill, 8, 4000)
    scale = math.sqrt(2 * (1 - threshold**2)) or 1e-9
    tails = [math.erfc((spill + threshold * x) / scale) for x in projections]
    separation_prob = np.trapezoid(
        np.exp(-(projections**2) / 2) * tails, projections
    ) / math.sqrt(2 * math.pi)
    miss_prob = max(1 - (1 - separation_prob) ** depth, 1e-9)
    return ForestConfig(
        math.ceil(math.log(1 - recall) / math.log(miss_prob)), depth, spill, seed
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as doubles, scaled by powers of two to keep squares in range."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _assign_leaves(
    vectors: np.ndarray, forest: ForestConfig, plane_cache: dict
) -> pa.Array:
    """Return the leaf ids for each vector, caching the hyperplanes in ``plane_cache``."""
    unit_vectors = _normalise_vectors(vectors)
    dim = vectors.shape[1]
    if dim == len(forest.centre):
        unit_vectors = _normalise_vectors(unit_vectors - forest.centre)
    if dim not in plane_cache:
        plane_cache.clear()
        rng = np.random.default_rng([forest.seed, dim])
        planes = rng.standard_normal((1 << _POOL_BITS, dim))
        plane_cache[dim] = planes, rng.integers(
            1 << 63, size=forest.trees, dtype=np.uint64
        )
    (planes, roots), assignments = plane_cache[dim], []
    for root in roots:
        row_idx = np.arange(len(unit_vectors))
        leaf_ids = np.full(len(unit_vectors), root)
        for _ in range(forest.depth):
            projections = np.einsum(
                "ij,ij->i", unit_vectors[row_idx], planes[leaf_ids >> 64 - _POOL_BITS]
            )
            below = projections <= forest.spill
            above = projections >= -forest.spill
            row_idx = np.concatenate([row_idx[below], row_idx[above]])
            leaf_ids = np.concatenate([leaf_ids[below] + 1, leaf_ids[above] + 2])
            leaf_ids = (leaf_ids ^ leaf_ids >> 32) * HASH_MULTIPLIER
        assignments.append((row_idx, leaf_ids.view(np.int64)))
    row_idx, leaf_ids = map(np.concatenate, zip(*assignments))
    return to_list_array(
        leaf_ids[np.argsort(row_idx, kind="stable")], np.bincount(row_idx)
    )


def _sample_vectors(
    distinct_vectors: DataFrame, count: int, size: int, seed: int
) -> np.ndarray:
    """Sample up to ``size`` of ``count`` vectors by value, keeping the most common dimension."""
    with_draws = distinct_vectors.select(
        "vector", seeded_uniform(seed, "vector").alias("draw")
    )
    vectors = (
        with_draws.filter(col("draw") * count < size)
        .orderBy("draw")
        .limit(size)
        .toArrow()[0]
    )
    if not len(vectors):
        return np.zeros((0, 0))
    dims = pc.list_value_length(vectors)
    return _to_scaled_matrix(vectors.filter(pc.equal(dims, pc.mode(dims)[0]["mode"])))


def fit_forest(
    sample: np.ndarray,
    vectors: int,
    threshold: float,
    block: int,
    planner: Callable[[float], ForestConfig],
) -> ForestConfig:
    """Pick the forest with the lowest estimated cost, trying centres from origin to sample mean.

    Moving the centre towards similar vectors widens their angle, so more trees are needed.
    ``planner`` receives the cosine of that angle at the sample's 10th-percentile distance from the
    centre. Leaves larger than ``block`` span several tiles, which adds replication cost.
    """
    if len(sample) < _MIN_SAMPLE:
        return planner(threshold)
    unit_vectors = _normalise_vectors(sample)
    candidates = [planner(threshold)]
    for centre in np.outer(_CENTRE_SHIFTS, unit_vectors.mean(axis=0)):
        squared_distance = np.quantile(
            np.sum((unit_vectors - centre) ** 2, axis=1), 0.1
        )
        if squared_distance * (1 - _WIDEST_COSINE) > 1 - threshold:
            forest = planner(1 - (1 - threshold) / squared_distance)
            candidates.append(forest._replace(centre=tuple(centre.tolist())))

    def estimate_cost(forest: ForestConfig) -> float:
        sample_counts = np.unique(
            _assign_leaves(sample, forest, {}).values, return_counts=True
        )[1]
        leaf_sizes = (sample_counts - 1) * vectors / len(sample)
        return np.sum(
            sample_counts
            * (leaf_sizes + _COMPARISONS_PER_COPY * np.maximum(leaf_sizes / block, 1))
        )

    return min(candidates, key=estimate_cost)


def _route_to_leaves(
    batches: Iterator[pa.RecordBatch], forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    plane_cache = {}
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims):
            same_dim_rows = batch.filter(pc.equal(dims, dim))
            for start in range(0, len(same_dim_rows), _ROWS_PER_BATCH):
                chunk = same_dim_rows.slice(start, _ROWS_PER_BATCH)
                yield chunk.append_column(
                    "leaves",
                    _assign_leaves(
                        _to_scaled_matrix(chunk["vector"]), forest, plane_cache
                    ),
                )


def _find_leaf_cliques(
    routed: DataFrame, node_leaves: DataFrame, threshold: float, block: int
) -> DataFrame:
    """Find the nodes within half the threshold angle of a random pivot from an oversized leaf."""

    def dot(left_col: str, right_col: str) -> Column:
        products = zip_with(
            left_col, right_col, lambda left, right: left.cast("double") * right
        )
        return aggregate(products, lit(0.0), lambda acc, x: acc + x)

    leaf_stats = node_leaves.groupBy("key").agg(
        F.count("*").alias("load"), min_by("node", xxhash64("node")).alias("node")
    )
    pivots = find_candidate_pivots(node_leaves, leaf_stats.filter(col("load") > block))
    norm_sq = dot("vector", "vector")
    pivot_norm_sq = dot("pivot_value", "pivot_value")
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + _ROUNDING_TOLERANCE
    is_near = dot("vector", "pivot_value") >= half_angle_cosine * sqrt(
        norm_sq * pivot_norm_sq
    )
    in_safe_range = norm_sq.between(*_SAFE_SQUARED_RANGE) & pivot_norm_sq.between(
        *_SAFE_SQUARED_RANGE
    )
    return find_cliques(routed, pivots, "vector", is_near & in_safe_range)


def _tiles(
    routed: DataFrame, node_leaves: DataFrame, cliques: DataFrame, block_size: int
) -> DataFrame:
    """Replicate each vector per leaf and per ``host`` block that its own block is compared with.

    Most leaves fit in one block. An oversized leaf is split into several, with its largest clique
    in the last blocks, which are not compared with each other.
    """
    pivots = broadcast_if_small(cliques).drop("copies")
    members = routed.join(pivots, "node", "left").withColumn("leaf", explode("leaves"))
    largest_clique = F.max(when(col("pivot").isNotNull(), struct("count", "pivot")))
    clique_size = coalesce(col("largest.count"), lit(0))
    oversized_leaves = materialize(
        node_leaves.join(pivots, "node", "left")
        .groupBy(col("key").alias("leaf"), "pivot")
        .count()
        .groupBy("leaf")
        .agg(F.sum("count").alias("size"), largest_clique.alias("largest"))
        .filter(col("size") > block_size)
        .select(
            "leaf",
            col("largest.pivot").alias("clique"),
            ceil(clique_size / block_size).alias("tight"),
            ceil((col("size") - clique_size) / block_size).alias("loose"),
        )
    )
    n_clique_blocks = greatest("tight", lit(0))
    n_other_blocks = greatest("loose", lit(1))
    in_clique = col("pivot") == col("clique")
    node_hash = xxhash64("node")
    block = when(
        in_clique, n_other_blocks + pmod(node_hash, n_clique_blocks)
    ).otherwise(pmod(node_hash, n_other_blocks))
    hosts = sequence(
        lit(0),
        when(in_clique, n_other_blocks).otherwise(n_other_blocks + n_clique_blocks) - 1,
    )
    return members.join(broadcast_if_small(oversized_leaves), "leaf", "left").select(
        *members.drop("leaves").columns,
        block.alias("block"),
        explode(hosts).alias("host"),
    )


def _shares_earlier_leaf(
    tile: pa.Table, forest: ForestConfig, plane_cache: dict
) -> np.ndarray:
    """Return a mask of pairs that also share a leaf with a smaller id, where their link is counted.

    Few vectors have links, so their leaves are recomputed instead of shuffled with every replica.
    """
    leaves = _assign_leaves(_to_scaled_matrix(tile["vector"]), forest, plane_cache)
    leaf_ids = leaves.values.to_numpy()
    row_idx = pc.list_parent_indices(leaves).to_numpy()
    is_earlier = leaf_ids < tile["leaf"][0].as_py()
    _, leaf_idx, leaf_sizes = np.unique(
        leaf_ids[is_earlier], return_inverse=True, return_counts=True
    )
    rows_by_leaf = np.split(
        row_idx[is_earlier][np.argsort(leaf_idx)], np.cumsum(leaf_sizes)[:-1]
    )
    shares_leaf = np.zeros((len(tile), len(tile)), bool)
    for leaf_rows in rows_by_leaf:
        if len(leaf_rows) > 1:
            shares_leaf[np.ix_(leaf_rows, leaf_rows)] = True
    return shares_leaf


def _compare_tile(
    tile: pa.Table, threshold: float, forest: ForestConfig, plane_cache: dict
) -> pa.Table:
    """Find the links within one block of a leaf, or between two of its blocks."""
    vectors = _to_scaled_matrix(tile["vector"])
    norms_sq = np.einsum("ij,ij->i", vectors, vectors)
    blocks = tile["block"].to_numpy()
    hosts = tile["host"].to_numpy()
    lower = np.flatnonzero(blocks <= hosts)
    upper = np.flatnonzero(blocks >= hosts)
    cosines = (
        vectors[lower]
        @ vectors[upper].T
        / np.sqrt(np.outer(norms_sq[lower], norms_sq[upper]))
    )
    clique_ids = pc.coalesce(tile["pivot"], pc.bit_wise_not(tile["node"])).to_numpy()
    is_match = (cosines >= threshold) & (clique_ids[lower, None] != clique_ids[upper])
    left, right = np.nonzero(
        np.triu(is_match, 1) if blocks[0] == hosts[0] else is_match
    )
    left, right = lower[left], upper[right]
    if len(left):
        linked_rows, endpoints = np.unique([left, right], return_inverse=True)
        tile, (left, right) = tile.take(linked_rows), endpoints.reshape(2, -1)
        is_new = ~_shares_earlier_leaf(tile, forest, plane_cache)[left, right]
        left, right = left[is_new], right[is_new]
    return summarise_tile_links(tile, left, right)


def _fingerprint(vector: Column) -> Column:
    """Return a 128-bit hash of a finite, non-zero vector, or null for any other vector."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    hashes = struct(
        xxhash64(vector).alias("low"), xxhash64(lit(1), vector).alias("high")
    )
    return when(is_finite & exists(vector, lambda value: value != 0), hashes)


def _find_similarity_links(
    distinct_vectors: DataFrame, forest: ForestConfig, threshold: float, block_size: int
) -> DataFrame:
    """Return ``LINK_SUMMARY_SCHEMA`` rows, given distinct vectors with ``node`` and ``copies``."""
    schema = distinct_vectors.withColumn("leaves", lit(None).cast("array<long>")).schema
    routed = materialize(
        distinct_vectors.mapInArrow(partial(_route_to_leaves, forest=forest), schema)
    )
    node_leaves = materialize(routed.select("node", explode("leaves").alias("key")))
    plane_cache = {}
    cliques = _find_leaf_cliques(routed, node_leaves, threshold, block_size)
    tiles = _tiles(routed, node_leaves, cliques, block_size).groupBy(
        "leaf", least("block", "host"), greatest("block", "host")
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, threshold, forest, plane_cache),
        LINK_SUMMARY_SCHEMA,
    )
    return tile_links.union(summarise_clique_links(cliques))


def group_similar_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.99,
    leaf_size: int = 512,
    spill: float = 0.1,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link and group rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (smallest id
    in the connected component) and ``kept`` (true for one row per component) for each row. Every
    link is verified in double precision. A pair at the threshold is found with probability
    ``recall``, and closer pairs with higher probability. Leaves hold about ``leaf_size`` vectors;
    oversized leaves are split across tasks without losing links. The forest's centre is fitted on
    at most ``sample_size`` vectors, but all vectors are indexed. If the centre is not the origin,
    the 10% of vectors nearest to it may fall short of ``recall``.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate rows link to each other. A component's id is
    null only if all its ids are null. Other columns are ignored, and empty input returns an empty
    result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    numbered = embeddings.select(
        col("vec_id").alias("id"),
        col("embedding").alias("vector"),
        _fingerprint(col("embedding")).alias("fingerprint"),
        monotonically_increasing_id().alias("row_no"),
    )
    with working_tables(embeddings.sparkSession) as keep_result:
        rows = materialize(numbered)
        nodes = collapse_exact_duplicates(rows)
        vectors = rows.select(col("row_no").alias("node"), "vector")
        distinct_vectors = vectors.join(nodes.select("node", "copies"), "node")
        n_nodes, block_size = nodes.count(), 2 * leaf_size
        planner = partial(
            plan_forest,
            n_nodes,
            recall=recall,
            leaf_size=leaf_size,
            spill=spill,
            seed=seed,
        )
        sample = _sample_vectors(distinct_vectors, n_nodes, sample_size, seed)
        forest = fit_forest(sample, n_nodes, threshold, block_size, planner)
        groups = with_duplicate_groups(
            rows,
            nodes,
            _find_similarity_links(distinct_vectors, forest, threshold, block_size),
        )
        return keep_result(
            groups.select(col("id").alias("vec_id"), "n_links", "component_id", "kept")
        )
