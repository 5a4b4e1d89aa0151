"""Vectorized lookup and grouping of 64-bit hashes.

Probing a hash table one key at a time stalls on memory for every key. Gathering and sorting whole
arrays lets the CPU overlap those memory accesses.
"""

from __future__ import annotations

import numpy as np

from tripflow.llm.arrays import GOLDEN_RATIO


class HashIndex:
    """A chained hash table that maps each hash to the index of its first occurrence."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = (2 * len(hashes) + 1).bit_length()
        self._shift = 64 - bits
        # Index -1 terminates a chain. Append a sentinel so it is readable even for empty input.
        self._hashes = np.append(hashes, 0)
        slots, indices = sort_with_indices(self._slots(hashes))
        self._heads = np.full(2**bits, -1, np.int32)
        self._next = np.full(len(hashes), -1, np.int32)
        is_head = mark_run_starts(slots)
        self._heads[slots[is_head]] = indices[is_head]
        chained = np.flatnonzero(~is_head)
        self._next[indices[chained - 1]] = indices[chained]

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not found."""
        indices = self._heads.take(self._slots(hashes)).astype(np.int64)
        collisions = np.flatnonzero(self._holds_another(indices, hashes))
        while len(collisions):
            indices[collisions] = next_indices = self._next.take(indices[collisions])
            collisions = collisions[
                self._holds_another(next_indices, hashes[collisions])
            ]
        return indices

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (_rehash(hashes) >> self._shift).view(np.int64)

    def _holds_another(self, indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return (self._hashes.take(indices) != hashes) & (indices >= 0)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a permutation that makes equal hashes adjacent, and a mask of the group starts."""
    hashes = _rehash(hashes).view(np.int64)
    _, order = sort_with_indices(hashes >> len(hashes).bit_length())
    sorted_hashes = hashes.take(order)
    # Hashes that differ only in the truncated low bits may still be interleaved.
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        exact_order = np.argsort(sorted_hashes, kind="stable")
        order = order[exact_order]
        sorted_hashes = sorted_hashes[exact_order]
    return order, mark_run_starts(sorted_hashes)


def sort_with_indices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort `values` and return them with their original indices.

    Each value and its index are packed into one sort key, so together they must fit in 64 bits.
    """
    index_bits = len(values).bit_length()
    keys = values << index_bits
    keys |= np.arange(len(values))
    keys.sort()
    return keys >> index_bits, keys & 2**index_bits - 1


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def _rehash(hashes: np.ndarray) -> np.ndarray:
    """Remix the high bits bijectively, since hashes in one shard share their original high bits."""
    return hashes.view(np.uint64) * GOLDEN_RATIO
