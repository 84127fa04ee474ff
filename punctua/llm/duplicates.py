"""Shared helpers for near-duplicate detection.

Exact duplicates are collapsed into one node before a search, so they add no search cost. Nodes are
compared in tiles of bounded size, and each tile emits one link summary per linked node instead of
every pair. That is enough to count all links and to rebuild the connected components.

A large cluster of near duplicates would still need pairwise comparisons. However, by the triangle
inequality, nodes within half the distance threshold of a pivot are all linked. Such a clique takes
one comparison per member, and its members are then compared only with nodes outside it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from punctua.operators.components import with_components
from punctua.operators.lookups import broadcast_if_small
from punctua.scratch import materialize

LINK_SUMMARY_SCHEMA = "node long, hub long, n_links long"


def collapse_exact_duplicates(df: DataFrame) -> DataFrame:
    """Return one ``node`` per non-null ``fingerprint``, with its ``copies`` count and ``first`` row.

    ``df`` must also have an ``id`` and a unique ``row_no``. The first row is the one with the
    smallest id (nulls last), and its row number becomes the node id.
    """
    sort_key = struct(col("id").isNull().alias("nameless"), "id", "row_no")
    nodes = (
        df.filter(col("fingerprint").isNotNull())
        .groupBy("fingerprint")
        .agg(F.min(sort_key).alias("first"), count("*").alias("copies"))
    )
    return materialize(nodes.withColumn("node", col("first.row_no")))


def deduplicate_by_key(df: DataFrame, duplicate_keys: DataFrame, key: str) -> DataFrame:
    """Keep one row per key in the materialized ``duplicate_keys``, sorting only matching rows."""
    if duplicate_keys.isEmpty():
        return df
    key_lookup = broadcast_if_small(duplicate_keys)
    deduplicated = df.join(key_lookup, key, "semi").dropDuplicates([key])
    return df.join(key_lookup, key, "anti").union(deduplicated)


def find_candidate_pivots(node_keys: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pick a ``pivot`` for each ``node``: the highest-load candidate it shares a key with, if any.

    ``node_keys`` has ``node`` and ``key`` columns, and ``candidates`` has ``node`` and ``load``.
    """
    candidate_keys = node_keys.join(
        broadcast_if_small(materialize(candidates.select("node", "load"))), "node"
    )
    best_per_key = candidate_keys.groupBy("key").agg(
        F.max(struct("load", "node")).alias("claim")
    )
    matched = node_keys.join(broadcast_if_small(materialize(best_per_key)), "key")
    return materialize(matched.groupBy("node").agg(F.max("claim").node.alias("pivot")))


def find_cliques(
    nodes: DataFrame, pivots: DataFrame, value_col: str, is_near: Column
) -> DataFrame:
    """Return ``node``, ``pivot`` and ``copies`` where the value ``is_near`` the ``pivot_value``."""
    pivot_lookup = broadcast_if_small(pivots)
    pivot_values = nodes.select(
        col("node").alias("pivot"), col(value_col).alias("pivot_value")
    )
    paired = nodes.join(pivot_lookup, "node").join(
        pivot_values.join(pivot_lookup, "pivot", "semi"), "pivot"
    )
    return materialize(paired.filter(is_near).select("node", "pivot", "copies"))


def summarise_clique_links(cliques: DataFrame) -> DataFrame:
    """Summarise the links within each clique as ``LINK_SUMMARY_SCHEMA`` rows."""
    clique_stats = cliques.groupBy("pivot").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("hub")
    )
    return cliques.join(broadcast_if_small(materialize(clique_stats)), "pivot").select(
        "node", "hub", (col("rows") - col("copies")).alias("n_links")
    )


def summarise_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Summarise links between tile rows ``left[i]`` and ``right[i]`` as ``LINK_SUMMARY_SCHEMA``.

    A node's ``hub`` is the smallest node in its connected component within the tile, and
    ``n_links`` is the sum of ``copies`` over its direct neighbours.
    """
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    np.add.at(n_links, left, copies[right])
    np.add.at(n_links, right, copies[left])

    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    hubs = nodes.copy()
    np.minimum.at(hubs, roots, nodes)
    return pa.table({"node": nodes, "hub": hubs[roots], "n_links": n_links}).filter(
        n_links > 0
    )


def with_duplicate_groups(
    df: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept``, which is true for one row per component.

    Each link must be reported exactly once. A row without a fingerprint forms its own component.
    """
    link_summaries = materialize(link_summaries)
    linked_nodes = nodes.join(
        link_summaries.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node"
    )
    components = with_components(
        linked_nodes.select("node", "first", "n_links"),
        "node",
        link_summaries.select("node", "hub"),
        F.min("first").alias("keeper"),
    )
    groups = nodes.join(components.drop("first"), "node", "left").select(
        "fingerprint",
        coalesce("keeper", "first").alias("keeper"),
        (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
    )
    joined = df.join(
        materialize(groups.filter(col("n_links") > 0)), "fingerprint", "left"
    )
    return joined.withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("keeper.id", "id"),
            "kept": coalesce(col("keeper.row_no") == col("row_no"), lit(True)),
        }
    ).drop("keeper")
