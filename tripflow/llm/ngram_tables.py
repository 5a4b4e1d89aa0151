"""N-gram extraction and routing of lookup queries to the shards of an n-gram table."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripflow.llm.arrays import ranges
from tripflow.llm.blocks import iter_rows, read_block_entries
from tripflow.llm.hash_index import HashIndex
from tripflow.llm.katz_tables import OrderMetadata, Shard, ShardReader
from tripflow.llm.rows import LARGE_ROW_WRITE_OPTIONS
from tripflow.llm.words import WHITESPACE_SPLIT_TABLE, Words

# Sentinel hash that terminates each text and pads the context of its first words.
BOUNDARY_TOKEN = -1
# Text is processed in chunks small enough for their arrays to fit in the CPU cache.
PIECE_BYTES = 2**18
# Parquet write options for blocks, which are already compressed.
PACKED_ROW_WRITE_OPTIONS = {**LARGE_ROW_WRITE_OPTIONS, "compression": "none"}

Batches = Iterator[pa.RecordBatch]
ShardLookupFn = Callable[[ShardReader, Iterator[np.ndarray]], Batches]


class WordEncoder:
    """Encode words as small `codebook` indices, which compress well, falling back to their hashes."""

    def __init__(self, codebook: pd.Series) -> None:
        self._index = HashIndex(codebook.index.to_numpy())

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._index(hashes)
        return np.where(indices < 0, hashes, indices)


def extract_ngrams(
    texts: pa.Array, order: int, encoder: WordEncoder
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, in text order, and the token count of each text."""
    words = Words.split(texts, WHITESPACE_SPLIT_TABLE)
    padded = np.insert(
        words.hashes().view(np.int64), np.repeat(words.offsets, order), BOUNDARY_TOKEN
    )
    codes = encoder(padded)
    starts = ranges(
        words.offsets[:-1] + np.arange(len(texts)) * order + 1, words.counts + 1
    )
    return (
        np.vstack([codes[offset:][starts] for offset in range(order)]),
        words.counts + 1,
    )


@dataclass(frozen=True)
class NgramTable:
    """The `shards` for one n-gram order of a model, with their metadata in `level`."""

    shards: DataFrame
    level: OrderMetadata

    def consult(
        self,
        queries: DataFrame,
        lookup_fn: ShardLookupFn,
        schema: str,
        waves: range,
        n_replicas: int = 1,
    ) -> DataFrame:
        """Stream `queries` through `lookup_fn`, with one task per replica of each shard in `waves`.

        Replica `r` of shard `s` receives the query blocks with slot `s * n_replicas + r`.
        """
        metadata = self.level
        start, stop = (
            wave * metadata.shards_per_wave for wave in (waves.start, waves.stop)
        )
        n_slots = (stop - start) * n_replicas
        replicas = self.shards.filter(f"slot >= {start} AND slot < {stop}").selectExpr(
            f"explode(sequence(slot * {n_replicas}, (slot + 1) * {n_replicas} - 1)) AS slot",
            "block",
            "false AS asks",
        )
        wave_queries = queries.filter(
            f"slot >= {start * n_replicas} AND slot < {stop * n_replicas}"
        )

        def process_partition(batches: Batches) -> Batches:
            rows = iter_rows(batches)
            if first_row := next(rows, None):
                shard = Shard.unpack([] if first_row["asks"] else first_row["block"])
                query_rows = chain([first_row], rows) if first_row["asks"] else rows
                yield from lookup_fn(
                    ShardReader(metadata, shard), read_block_entries(query_rows)
                )

        return (
            replicas.union(wave_queries.selectExpr("slot", "block", "true AS asks"))
            .repartitionById(n_slots, col("slot") % n_slots)
            .sortWithinPartitions("asks")
            .mapInArrow(process_partition, schema)
        )
