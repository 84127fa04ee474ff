"""T-occurrence search over the inverted lists of one tile (Li, Lu and Lu, ICDE 2008)."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from punctua.llm.batches import lengths_to_parent_indices

# The paper's coefficient for splitting lists into long and short. It is small because probes are
# vectorised, which makes them far cheaper than heap operations.
_PROBE_COST = 0.001


def merge_skip(
    posting_lists: Sequence[Sequence[int]], min_count: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for each value in at least ``min_count`` of the ascending lists."""
    heap = [
        (postings[0], list_id, 0)
        for list_id, postings in enumerate(posting_lists)
        if postings
    ]
    heapify(heap)
    while len(heap) >= min_count:
        value, popped = heap[0][0], []
        while heap and heap[0][0] == value:
            popped.append(heappop(heap))
        if len(popped) >= min_count:
            yield value, len(popped)
            target = value + 1
        else:
            # No value below the min_count-th smallest list head can occur in enough lists.
            popped += [heappop(heap) for _ in range(min_count - 1 - len(popped))]
            target = heap[0][0]
        for _, list_id, position in popped:
            postings = posting_lists[list_id]
            position = bisect_left(postings, target, position)
            if position < len(postings):
                heappush(heap, (postings[position], list_id, position))


class InvertedIndex:
    """Index of non-empty sets that maps each element to the sorted ids of the sets containing it.

    All posting lists share one sorted array, encoded as ``list id * set count + set id``.
    """

    def __init__(self, sets: Sequence[np.ndarray]) -> None:
        self._stride = len(sets)
        self._elements, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._postings = np.sort(
            list_ids * self._stride
            + lengths_to_parent_indices([len(items) for items in sets])
        )

    def search(
        self, query: np.ndarray, id_range: range, min_overlap: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the sets in ``id_range`` that share at least ``min_overlap`` elements with the query.

        Returns their ids and overlap counts. Candidates come from a heap merge of the short posting
        lists, with the threshold reduced by the number of long lists. Only those candidates are
        looked up in the long lists.
        """
        positions = np.searchsorted(self._elements, query)
        bases = (
            positions[self._elements.take(positions, mode="clip") == query]
            * self._stride
        )
        starts = np.searchsorted(self._postings, bases + id_range.start)
        lengths = np.searchsorted(self._postings, bases + id_range.stop) - starts
        longest_first = np.argsort(-lengths)[: np.count_nonzero(lengths)]
        if len(longest_first) < min_overlap:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)

        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long_idx = longest_first[:n_long]
        short_idx = longest_first[n_long:]
        short_lists = [
            (self._postings[starts[i] :][: lengths[i]] - bases[i]).tolist()
            for i in short_idx
        ]
        merged = np.array(
            list(merge_skip(short_lists, min_overlap - n_long)), np.int64
        ).reshape(-1, 2)
        candidates, overlaps = merged.T

        probes = np.sort(bases[long_idx])[:, None] + candidates
        hits = (
            self._postings.take(np.searchsorted(self._postings, probes), mode="clip")
            == probes
        )
        overlaps = overlaps + hits.sum(axis=0)
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]
