"""Top-k inner product search within score windows, pruned with per-segment statistics.

Over a segment of ``m`` components, ``x·y`` lies within ``m·σx·σy`` of ``m·μx·μy``, by the
Cauchy-Schwarz inequality (Hwang, Han and Ahn, CVPR 2012). Summing over the segments gives lower and
upper bounds on a score, which tighten as the segments get finer. A pair is pruned at the first
level whose bounds fall outside the windows, and only pairs that pass every level are scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Every bound is widened by the square of this tolerance times both norms, which is several times
# the rounding error from storing the summaries in single precision.
_BOUND_TOLERANCE = 1e-3
_VALUES_PER_BATCH = 1 << 15
# Above this fraction of all pairs, a dense matrix product is cheaper than per-pair lookups.
_DENSE_SHARE = 1 / 8

Pairs = tuple[np.ndarray, np.ndarray]


def _segment_counts(segments: Sequence[int], width: int) -> list[int]:
    return sorted({min(count, width) for count in segments})


def summarise_segments(
    vectors: np.ndarray, segments: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each level's means and standard deviations of near-equal segments, scaled by ``sqrt(m)``."""
    values = vectors.astype(np.float64)
    width = vectors.shape[1]
    means, deviations = [], []
    for count in _segment_counts(segments, width):
        starts = np.arange(count) * width // count
        sizes = np.diff(starts, append=width)
        segment_means = np.add.reduceat(values, starts, axis=1) / sizes
        sum_squares = np.add.reduceat(
            (values - segment_means.repeat(sizes, axis=1)) ** 2, starts, axis=1
        )
        means.append(segment_means * np.sqrt(sizes))
        deviations.append(np.sqrt(sum_squares))
    return np.hstack(means, dtype=np.float32), np.hstack(deviations, dtype=np.float32)


class SummarisedVectors(NamedTuple):
    """Integer vectors with the per-level means and deviations used to bound their scores."""

    vectors: np.ndarray
    levels: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(
        cls,
        vectors: np.ndarray,
        means: np.ndarray,
        deviations: np.ndarray,
        segments: Sequence[int],
    ) -> SummarisedVectors:
        """Build an instance from vectors and their ``summarise_segments`` output."""
        tolerance = _BOUND_TOLERANCE * np.linalg.norm(vectors, axis=1, keepdims=True)
        offsets = np.cumsum(_segment_counts(segments, vectors.shape[1]))[:-1]
        padded_deviations = [
            np.hstack([level, tolerance]) for level in np.hsplit(deviations, offsets)
        ]
        levels = zip(np.hsplit(means.astype(np.float64), offsets), padded_deviations)
        return cls(vectors.astype(np.int64), list(levels))


class Hits(NamedTuple):
    """Search results as parallel arrays of anchor index, window index, row id and score."""

    anchors: np.ndarray
    windows: np.ndarray
    ids: np.ndarray
    scores: np.ndarray


def _inner_products(left: np.ndarray, right: np.ndarray, pairs: Pairs) -> np.ndarray:
    """Compute the inner products of the given row pairs in batches."""
    left_idx, right_idx = pairs
    products = np.empty(len(left_idx), left.dtype)
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for start in range(0, len(left_idx), batch_size):
        batch = slice(start, start + batch_size)
        products[batch] = np.einsum(
            "ij,ij->i", left[left_idx[batch]], right[right_idx[batch]]
        )
    return products


class WindowSearch:
    """Tracks the top ``limit`` rows per anchor and score window, breaking ties by smallest id.

    ``floors`` and ``ceilings`` are inclusive score bounds, with a row per anchor and a column per
    window. Once a window is full, its floor rises to its lowest retained score to prune more pairs.
    """

    def __init__(
        self,
        anchors: SummarisedVectors,
        floors: np.ndarray,
        ceilings: np.ndarray,
        limit: int,
    ) -> None:
        self._anchors, self._limit = anchors, limit
        self._floors = floors.copy()
        self._ceilings = ceilings
        self._last_ids = np.full(floors.shape, np.iinfo(np.int64).max)
        self.best = Hits(*np.zeros((4, 0), np.int64))

    def unrefuted(self, candidates: SummarisedVectors, mask: np.ndarray) -> Pairs:
        """Return the (anchor, candidate) pairs in ``mask`` that survive pruning at every level."""
        floors = self._floors.min(axis=1)
        ceilings = self._ceilings.max(axis=1)

        def overlaps_range(
            centres: np.ndarray, radii: np.ndarray, anchor_idx: np.ndarray
        ) -> np.ndarray:
            return (centres + radii >= floors[anchor_idx]) & (
                centres - radii <= ceilings[anchor_idx]
            )

        levels = [
            list(zip(*level)) for level in zip(self._anchors.levels, candidates.levels)
        ]
        while levels and np.count_nonzero(mask) >= _DENSE_SHARE * mask.size:
            products = [
                anchor_stats @ candidate_stats.T
                for anchor_stats, candidate_stats in levels.pop(0)
            ]
            mask = mask & overlaps_range(*products, np.arange(len(mask))[:, None])
        pairs = np.nonzero(mask)
        for level in levels:
            overlaps = overlaps_range(
                *[_inner_products(*stats, pairs) for stats in level], pairs[0]
            )
            pairs = pairs[0][overlaps], pairs[1][overlaps]
        return pairs

    def offer(
        self, candidates: SummarisedVectors, ids: np.ndarray, eligible: np.ndarray
    ) -> None:
        """Update the top hits from the (anchor, candidate) pairs where ``eligible`` is true."""
        anchor_idx, candidate_idx = pairs = self.unrefuted(candidates, eligible)
        scores = _inner_products(self._anchors.vectors, candidates.vectors, pairs)
        ids = ids[candidate_idx]
        min_scores = self._floors[anchor_idx] + (
            ids[:, None] > self._last_ids[anchor_idx]
        )
        in_window = (scores[:, None] >= min_scores) & (
            scores[:, None] <= self._ceilings[anchor_idx]
        )
        hit_idx, windows = np.nonzero(in_window)
        if len(hit_idx):
            self._keep_best(
                np.hstack(
                    [
                        self.best,
                        [anchor_idx[hit_idx], windows, ids[hit_idx], scores[hit_idx]],
                    ]
                )
            )

    def _keep_best(self, columns: np.ndarray) -> None:
        hits = Hits(*columns)
        groups = hits.anchors * self._floors.shape[1] + hits.windows
        order = np.lexsort((hits.ids, -hits.scores, groups))
        ranks = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
        self.best = Hits(*columns[:, order[ranks < self._limit]])
        cutoff = Hits(*columns[:, order[ranks == self._limit - 1]])
        self._floors[cutoff.anchors, cutoff.windows] = cutoff.scores
        self._last_ids[cutoff.anchors, cutoff.windows] = cutoff.ids
