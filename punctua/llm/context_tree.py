"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) over a table of n-gram counts.

Each byte is encoded as eight binary decisions. A decision has one node per context depth, keyed by
the preceding bytes and the current byte's bit prefix. A node's Krichevsky-Trofimov estimate is
mixed with its children's prediction, weighted by the likelihood of the node's counts under each.
The weights depend only on counts, not on input order, so the tree can be built by aggregation.

A ``gram`` is a byte and its context packed into a little-endian integer.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, log2, pmod, shiftright, xxhash64

from punctua.llm.batches import to_list_array
from punctua.scratch import materialize

MAX_DEPTH = 6

_BITS = range(8)
# With two levels per pass, only one context byte and the encoded byte vary within a subtree. This
# caps a subtree at 65,536 n-grams, regardless of how frequent its context is.
_DEPTHS_PER_PASS = 2
_GRAMS_PER_GROUP = 4096
_MIXTURE_SCHEMA = "gram long, count long, own array<double>, deeper array<double>, evidence array<double>"


def _log_gamma(values: np.ndarray) -> np.ndarray:
    distinct, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in distinct])[inverse].reshape(
        values.shape
    )


def _log_kt_probability(counts: np.ndarray) -> np.ndarray:
    """Return the Krichevsky-Trofimov log probability for each row of (zeros, ones) counts."""
    return (
        _log_gamma(counts + 0.5).sum(axis=1)
        - _log_gamma(counts.sum(axis=1) + 1)
        - math.log(math.pi)
    )


def _mix_subtrees(table: pa.Table, depth: int) -> pa.Table:
    """Compute one pass of mixture weights for complete subtrees, from ``depth`` toward the root.

    At the subtree's root, each bit of an n-gram has probability ``own + deeper * p``, where ``p``
    is the prediction of the nodes below ``depth``. ``evidence`` is the log of a root node's
    weighted probability, stored on only one of its n-grams to avoid double counting when summed.
    """
    grams = table["gram"].to_numpy()[:, None]
    counts = np.repeat(table["count"].to_numpy(), len(_BITS))
    paths = (grams >> 8 * depth | 256) >> np.array(_BITS)[::-1]
    bits = (paths & 1).ravel()
    contexts = grams & (1 << 8 * depth) - 1
    is_leaf_level = "evidence" not in table.column_names
    evidence = None if is_leaf_level else pc.list_flatten(table["evidence"]).to_numpy()

    partial_prob = np.zeros(len(bits))
    child_weight = np.ones(len(bits))
    for dropped_bytes in range(min(_DEPTHS_PER_PASS, depth + 1)):
        node_keys = (contexts >> 8 * dropped_bytes << 8 | paths >> 1).ravel()
        _, first_indices, node_ids = np.unique(
            node_keys, return_index=True, return_inverse=True
        )
        bit_counts = np.bincount(
            2 * node_ids + bits, counts, 2 * len(first_indices)
        ).reshape(-1, 2)
        log_prob = _log_kt_probability(bit_counts)
        kt_weight = 1.0
        if evidence is not None:
            log_total = np.logaddexp(log_prob, np.bincount(node_ids, evidence))
            log_prob, kt_weight = (
                log_total - math.log(2),
                np.exp(log_prob - log_total)[node_ids],
            )
        kt_prob = (bit_counts[node_ids, bits] + 0.5) / (
            bit_counts.sum(axis=1)[node_ids] + 1
        )
        partial_prob = kt_weight * kt_prob + (1 - kt_weight) * partial_prob
        child_weight = (1 - kt_weight) * child_weight
        evidence = np.bincount(first_indices, log_prob, len(bits))

    lengths = np.full(len(grams), len(_BITS))
    per_bit = {"own": partial_prob, "deeper": child_weight, "evidence": evidence}
    list_columns = {
        name: to_list_array(values, lengths) for name, values in per_bit.items()
    }
    return pa.table({"gram": table["gram"], "count": table["count"], **list_columns})


def _run_mixing_pass(grams_df: DataFrame, depth: int, n_groups: int) -> DataFrame:
    dropped_bytes = min(_DEPTHS_PER_PASS - 1, depth)
    root_context = shiftright(col("gram") % (1 << 8 * depth), 8 * dropped_bytes)
    subtrees = grams_df.groupBy(pmod(xxhash64(root_context), lit(n_groups)))
    return materialize(
        subtrees.applyInArrow(
            lambda table: _mix_subtrees(table, depth), _MIXTURE_SCHEMA
        )
    )


def code_lengths(grams_df: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each ``gram``'s last byte, given its context.

    N-grams with a ``count`` of 0 are scored but do not affect the model. The tree is weighted
    bottom-up, a few levels per pass, and is never collected on a single machine.
    """
    n_groups = grams_df.count() // _GRAMS_PER_GROUP + 1
    mixed_df = _run_mixing_pass(grams_df.select("gram", "count"), depth, n_groups)
    probs_df = mixed_df.select("gram", col("own").alias("chances"))
    for level in range(depth - _DEPTHS_PER_PASS, -1, -_DEPTHS_PER_PASS):
        suffix_df = mixed_df.groupBy(
            shiftright("gram", 8 * _DEPTHS_PER_PASS).alias("gram")
        ).agg(
            F.sum("count").alias("count"),
            array(*[F.sum(col("evidence")[bit]) for bit in _BITS]).alias("evidence"),
        )
        mixed_df = _run_mixing_pass(suffix_df, level, n_groups)
        parent_df = mixed_df.select(col("gram").alias("ending"), "own", "deeper")
        probs = [col("own")[n] + col("deeper")[n] * col("chances")[n] for n in _BITS]
        probs_df = probs_df.withColumn(
            "ending", shiftright("gram", 8 * (depth - level))
        )
        probs_df = probs_df.join(parent_df, "ending").select(
            "gram", array(*probs).alias("chances")
        )
    return probs_df.select(
        "gram", sum(-log2(col("chances")[n]) for n in _BITS).alias("bits")
    )
