"""Flat NumPy views of Arrow columns, for vectorized processing of many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task processes at once. A single longer text can exceed it.
BLOCK_BYTES = 2**21

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to uint64 values."""
    mixed = values + GOLDEN_RATIO
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return one hash per sliding window of `length` hashes, indexed by window start."""
    n_windows = max(0, len(hashes) - length + 1)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, length):
        window_hashes *= GOLDEN_RATIO
        window_hashes += hashes[offset : offset + n_windows]
    return mix_hashes(window_hashes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def select_alternate_positions(positions: np.ndarray) -> np.ndarray:
    """Keep the first, third and so on from each run of consecutive ascending positions."""
    is_run_start = np.diff(positions, prepend=-2) != 1
    if is_run_start.all():
        return positions
    run_starts = np.maximum.accumulate(np.where(is_run_start, positions, 0))
    return positions[(positions - run_starts) & 1 == 0]


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and per-text offsets. Nulls are treated as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and per-list offsets. Null lists are treated as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), sizes_to_offsets(sizes)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def compute_block_slices(texts: pa.Array, n_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices that split a text column into blocks of about `n_bytes`."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    block_starts = np.flatnonzero(np.diff(starts // n_bytes, prepend=-1)).tolist()
    return [slice(*bounds) for bounds in pairwise([*block_starts, len(texts)])]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], n_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that the `text` column of each holds about `n_bytes`."""
    for batch in batches:
        for row_slice in compute_block_slices(batch["text"], n_bytes):
            yield batch[row_slice]
