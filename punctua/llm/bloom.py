"""Blocked Bloom filters over 64-bit hashes (Putze, Sanders and Singler, WEA 2007).

Each block has eight 32-bit lanes, and an insert sets one bit in each lane of one block. A lookup
therefore touches one cache line, and any range of blocks can be built and probed independently.
"""

from __future__ import annotations

import numpy as np

from punctua.llm.batches import HASH_MULTIPLIER

LANES = 8
BLOCK_BYTES = 4 * LANES


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply avalanche mixing so that every output bit depends on all input bits."""
    for _ in range(2):
        hashes = (hashes ^ hashes >> 32) * HASH_MULTIPLIER
    return hashes ^ hashes >> 32


def _lane_bit_mask(mixed_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint32(1) << (mixed_hashes >> 5 * lane).astype(np.uint32) % 32


def build_blocks(
    n_blocks: int, block_ids: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Build a Bloom filter of ``n_blocks`` blocks, inserting each hash into its assigned block."""
    lanes = np.zeros((n_blocks, LANES), np.uint32)
    mixed_hashes = mix_hashes(hashes)
    for lane in range(LANES):
        np.bitwise_or.at(lanes[:, lane], block_ids, _lane_bit_mask(mixed_hashes, lane))
    return lanes


def probe(lanes: np.ndarray, block_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that may be in the filter. Out-of-range blocks never match."""
    indices = np.flatnonzero((block_ids >= 0) & (block_ids < len(lanes)))
    mixed_hashes = mix_hashes(hashes[indices])
    for lane in range(LANES):
        is_set = (
            lanes[block_ids[indices], lane] & _lane_bit_mask(mixed_hashes, lane) > 0
        )
        indices = indices[is_set]
        mixed_hashes = mixed_hashes[is_set]
    return indices
