"""Compute shingle sets and fast similarity sketches for batches of texts."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import hash_windows, mix_hashes, sizes_to_offsets, ranges
from tripflow.llm.words import WHITESPACE_SPLIT_TABLE, Words

_EMPTY_BIN = np.iinfo(np.uint64).max
# The top bits of a coordinate store the round number, so earlier rounds always compare lower.
_ROUND_BITS = 16


def compute_shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct hashes of each text's `size`-word shingles, and the set offsets.

    A text with fewer than `size` words yields one shingle; a text with no words yields none.
    """
    words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], size - 1), 0)
    counts = np.maximum(words.counts - size + 1, words.counts > 0)
    text_starts = words.offsets[:-1] + np.arange(len(texts)) * (size - 1)
    shingles = hash_windows(padded_hashes, size)[ranges(text_starts, counts)]
    offsets = sizes_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    distinct_indices = np.flatnonzero(is_first_occurrence)
    return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)


def sketch(elements: np.ndarray, offsets: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute a similarity sketch for each set, as one row of `n_bins` coordinates.

    In each of the first `n_bins` rounds, every element is hashed into one bin, and each bin keeps
    the minimum hash from the earliest round. A set is finished once it has no empty bins, so large
    sets need only one round. Each of the next `n_bins` rounds assigns all elements to one fixed
    bin, which guarantees that every coordinate of a non-empty set is filled. The probability that
    two sketches match in a coordinate equals the sets' Jaccard similarity, and the number of
    matches obeys Chernoff bounds (Dahlgaard, Knudsen and Thorup, "Fast similarity sketching",
    2017).
    """
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    unfilled = np.flatnonzero(sizes)
    for round_index, seed in enumerate(
        mix_hashes(np.arange(2 * n_bins, dtype=np.uint64))
    ):
        if not len(unfilled):
            break
        hashes = mix_hashes(elements[ranges(offsets[unfilled], sizes[unfilled])] ^ seed)
        hashed_bins = ((hashes & 0xFFFFFFFF) * n_bins >> 32).view(np.int64)
        bins = hashed_bins if round_index < n_bins else round_index - n_bins
        flat_indices = np.repeat(unfilled * n_bins, sizes[unfilled]) + bins
        np.minimum.at(
            sketches.ravel(),
            flat_indices,
            hashes >> _ROUND_BITS | round_index << 64 - _ROUND_BITS,
        )
        unfilled = unfilled[sketches[unfilled].max(axis=1) == _EMPTY_BIN]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of each sketch to a key. Different bands collide only by chance."""
    bands = sketches.reshape(len(sketches), n_bands, -1)
    keys = np.arange(n_bands, dtype=np.uint64)
    for coordinates in np.moveaxis(bands, 2, 0):
        keys = mix_hashes(keys) ^ coordinates
    return keys.view(np.int64)
