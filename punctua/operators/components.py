"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from punctua.scratch import checkpoint, materialize

# Key order contracts a star centred on its smallest node in one step; hash order takes several.
_STEPS_IN_KEY_ORDER = 3


def _materialize_symmetric_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Materialize and count the distinct edges in both directions, excluding self-loops.

    A checkpoint would retain the planner's size estimate, which each step's joins cube. After a
    dozen steps, computing the estimates would take longer than running the query.
    """
    directions = array(
        struct(col("a").alias("node"), col("b").alias("neighbour")),
        struct(col("b").alias("node"), col("a").alias("neighbour")),
    )
    symmetric_edges = (
        edges.filter(col("a") != col("b")).select(inline(directions)).distinct()
    )
    metrics = Observation()
    return (
        materialize(symmetric_edges.observe(metrics, count("*").alias("links"))),
        metrics.get["links"],
    )


def _select_leaders(edges: DataFrame, step: int) -> DataFrame:
    """Select each node's leader: the minimum of itself and its neighbours in this step's order."""
    node_rank, neighbour_rank = (
        col(name) if step <= _STEPS_IN_KEY_ORDER else xxhash64(lit(step), name)
        for name in ("node", "neighbour")
    )
    candidate = when(neighbour_rank < node_rank, col("neighbour")).otherwise(
        col("node")
    )
    return edges.groupBy("node").agg(
        min_by(candidate, least(node_rank, neighbour_rank)).alias("leader")
    )


def _follow(later: DataFrame, earlier: DataFrame) -> DataFrame:
    """Replace each leader in ``earlier`` with the leader it merged into in ``later``, if any."""
    merged = earlier.join(later.toDF("leader", "_merged_into"), "leader", "left")
    return merged.withColumn("leader", coalesce("_merged_into", "leader")).select(
        earlier.columns
    )


def with_components(
    nodes: DataFrame, key: str, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``aggregates`` per connected component and add them to each of its nodes.

    ``nodes`` has one row per integer ``key``; ``edges`` has two columns of such keys.

    Each step merges every node into an adjacent leader and remaps the edges to the leaders.
    Rehashing the order at each step shrinks any graph, including long chains, by a constant factor.
    A high-degree node's neighbours are only aggregated or joined, never collected into a list.
    """
    steps = [nodes.withColumn("leader", col(key))]
    active_edges, edge_count = _materialize_symmetric_edges(edges.toDF("a", "b"))
    while edge_count:
        leaders = checkpoint(_select_leaders(active_edges, len(steps)))
        steps.append(leaders)
        remapped = active_edges.join(leaders.toDF("node", "a"), "node")
        active_edges, edge_count = _materialize_symmetric_edges(
            remapped.join(leaders.toDF("neighbour", "b"), "neighbour")
        )

    # Starting from the last and smallest step keeps all but the final join small.
    members = checkpoint(reduce(_follow, reversed(steps)))
    components = checkpoint(members.groupBy("leader").agg(*aggregates))
    return members.join(components, "leader").drop("leader")
