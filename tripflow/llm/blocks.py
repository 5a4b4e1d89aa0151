"""Pack integer columns into compressed blocks, for shuffles with one entry per token.

An entry costs about 30 shuffle bytes as its own row, but only a few inside a block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import zstandard

from tripflow.llm.arrays import GOLDEN_RATIO
from tripflow.llm.hash_index import group_hashes

# A compressed block and its partition key, `slot`.
BLOCK_SCHEMA = "slot int, block array<binary>"

# Values below this take three bytes before compression. Others are stored separately in eight.
_ESCAPE = 2**24 - 1
_MAX_CHUNK_ENTRIES = 400_000
# Number of entries that stay in the CPU cache between vectorized operations.
_CACHED_ENTRIES = 2**15


def pack(columns: Iterable[np.ndarray]) -> list[bytes]:
    """Compress each int64 column into three low byte planes and a buffer of escaped values."""
    compressor, buffers = zstandard.ZstdCompressor(level=1), []
    for column in columns:
        clamped = np.minimum(column.view(np.uint64), _ESCAPE).astype(np.uint32)
        escaped = column[clamped == _ESCAPE].astype("<i8")
        buffers += [(clamped >> shift).astype(np.uint8) for shift in (0, 8, 16)]
        buffers.append(escaped.view(np.uint8).reshape(-1, 8).T.ravel())
    return [compressor.compress(buf) if len(buf) else b"" for buf in buffers]


def unpack(block: Sequence[bytes]) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    columns = []
    buffers = (
        np.frombuffer(buf and decompressor.decompress(buf), np.uint8) for buf in block
    )
    for low, middle, high, escaped in batched(buffers, 4):
        clamped = (high.astype(np.uint32) << 8 | middle) << 8 | low
        columns.append(clamped.astype(np.int64))
        if len(escaped):
            columns[-1][clamped == _ESCAPE] = (
                escaped.reshape(8, -1).T.ravel().view("<i8")
            )
    return columns


def partition_into_blocks(entries: np.ndarray, slots: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one block per slot. `entries` has shape (n_columns, n_entries)."""
    order = np.argsort(
        slots.astype(np.min_scalar_type(slots.max(initial=0))), kind="stable"
    )
    entries, slots = entries.take(order, axis=1), slots[order]
    bounds = np.flatnonzero(np.diff(slots, prepend=-1, append=-1))
    blocks = [pack(entries[:, start:stop]) for start, stop in pairwise(bounds)]
    return pa.record_batch(
        {
            "slot": slots[bounds[:-1]].astype(np.int32),
            "block": pa.array(blocks, pa.list_(pa.binary())),
        }
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield batch.slice(row_index, 1).to_pylist()[0]


def read_block_entries(rows: Iterable[dict]) -> Iterator[np.ndarray]:
    """Unpack each row's block and yield the entries in chunks of bounded size."""
    return rebatch_entries(np.array(unpack(row["block"])) for row in rows)


def rebatch_entries(
    chunks: Iterable[np.ndarray], n_entries: float = _MAX_CHUNK_ENTRIES
) -> Iterator[np.ndarray]:
    """Coalesce chunks into batches of about `n_entries` entries."""
    buffered, n_buffered = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        n_buffered += chunk.shape[1]
        if n_buffered >= n_entries:
            batch = np.hstack(buffered)
            buffered = []
            n_buffered = 0
            yield batch
    if n_buffered:
        batch, buffered = np.hstack(buffered), []
        yield batch


def cache_sized(entries: np.ndarray) -> Iterator[np.ndarray]:
    """Yield views of `entries` small enough to fit in the CPU cache."""
    for start in range(0, entries.shape[-1], _CACHED_ENTRIES):
        yield entries[..., start : start + _CACHED_ENTRIES]


def hash_entries(entries: np.ndarray, seeds: np.ndarray | None = None) -> np.ndarray:
    """Hash each entry's columns, continuing from `seeds`, the hashes of any preceding columns."""
    hashes = (
        np.zeros(entries.shape[1], np.uint64)
        if seeds is None
        else seeds.astype(np.uint64)
    )
    for hash_chunk, columns in zip(cache_sized(hashes), cache_sized(entries)):
        for column in columns:
            hash_chunk ^= column.view(np.uint64)
            hash_chunk *= GOLDEN_RATIO
            hash_chunk ^= hash_chunk >> 29
    return hashes.view(np.int64)


def hash_to_bucket(hashes: np.ndarray, n_buckets: int | np.ndarray) -> np.ndarray:
    """Map each hash to a bucket in `[0, n_buckets)`."""
    return (hashes.view(np.uint64) >> 33).view(np.int64) * n_buckets >> 31


def sum_by_key(chunks: Iterable[np.ndarray], n_keys: int) -> np.ndarray | None:
    """Group entries by the first `n_keys` columns and sum the remaining columns."""
    totals = None
    for chunk in rebatch_entries(chunks, 4 * _MAX_CHUNK_ENTRIES):
        entries = chunk if totals is None else np.hstack([totals, chunk])
        order, is_group_start = group_hashes(hash_entries(entries[:n_keys]))
        totals = entries.take(order.compress(is_group_start), axis=1)
        duplicates = np.flatnonzero(~is_group_start)
        group_ids = duplicates - np.arange(1, len(duplicates) + 1)
        indices = order.take(duplicates)
        for sums, column in zip(totals[n_keys:], entries[n_keys:]):
            np.add.at(sums, group_ids, column.take(indices))
    return totals
