"""On-disk token id storage with per-shard Re-Pair compression and random access.

A token store is a directory with two Parquet tables. Each row of `shards` holds the grammar for a
few million token ids (rules, expansion lengths, compressed sequence and sampled positions, all as
little-endian integers), along with the ids and lengths of its documents. `index` records each
shard's `start` offset in the full token stream. It is written last, so a store without it is
incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from tripflow.llm.arrays import to_binary_array, sizes_to_offsets, iter_text_blocks
from tripflow.llm.grammar import Grammar, get_symbol_dtype
from tripflow.llm.rows import (
    LARGE_ROW_WRITE_OPTIONS,
    limit_arrow_batch_size,
    estimate_num_tasks,
)
from tripflow.llm.word_encoder import WordEncoder
from tripflow.operators.groups import Groups, preceding_sum
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage, staging_scope, write_and_reload

SHARD_TEXT_BYTES = 2**23

# Target input size per task. Large tasks see more repeated words, so fewer need to be tokenized.
_BYTES_PER_TASK = 2**26
_EXPAND_CHUNK_SIZE = 2**18
_SHARD_SCHEMA = (
    "shard bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
    "n_terminals bigint, rules binary, expansion_lengths binary, sequence binary, positions binary"
)


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str,
    end_id: int,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize `docs`, append `end_id` to each, and write the ids in ascending `doc_id` order.

    Each shard holds whole documents up to about `shard_text_bytes`, so a very long text produces
    an oversized shard. A null or empty text is encoded as just `end_id`. Null `doc_id`s sort last;
    rows with a duplicate `doc_id` are all written, ordered by text hash. Other columns are ignored,
    and empty input produces an empty store. Fails if `store_dir` already contains a store.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    compress = partial(
        _compress_shards,
        tokenizer_json=Path(tokenizer_file).read_text(encoding="utf-8"),
        end_id=end_id,
        shard_text_bytes=shard_text_bytes,
    )
    partitioned_df = texts_df.repartitionByRange(
        estimate_num_tasks(docs, _BYTES_PER_TASK), *sort_keys
    )
    compressed_df = partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
        compress, _SHARD_SCHEMA
    )
    shards_df = write_and_reload(
        compressed_df, f"{store_dir}/shards", **LARGE_ROW_WRITE_OPTIONS
    )
    with staging_scope():
        shard_sizes = Groups.of(stage(shards_df.select("shard", "n_ids"))).ordered_by(
            "shard"
        )
        write_and_reload(
            shard_sizes.scan(start=preceding_sum("n_ids")).rows, f"{store_dir}/index"
        )


def read_documents(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32)."""
    shards_df = _read_shards(spark, store_dir, spark.read.parquet(f"{store_dir}/index"))
    return shards_df.mapInArrow(
        _decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_range(spark: SparkSession, store_dir: str, start: int, stop: int) -> DataFrame:
    """Read the tokens in `[start, stop)`, as one row of `start` and `ids` per overlapping shard.

    Only overlapping shards are read, and only the requested part of each is decompressed.
    """
    index_df = spark.read.parquet(f"{store_dir}/index")
    overlapping_df = index_df.filter(
        f"greatest(start, {start}) < least(start + n_ids, {stop})"
    )
    min_shard, max_shard = overlapping_df.selectExpr("min(shard)", "max(shard)").first()
    shards_df = _read_shards(spark, store_dir, overlapping_df).filter(
        col("shard").between(min_shard, max_shard)
    )
    return shards_df.mapInArrow(
        partial(_decode_range, start=start, stop=stop), "start bigint, ids binary"
    )


def _read_shards(spark: SparkSession, store_dir: str, index_df: DataFrame) -> DataFrame:
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(f"{store_dir}/shards")
    return lookup_join(shards_df, index_df.select("shard", "start"), ["shard"])


def _compress_shards(
    batches: Iterator[pa.RecordBatch],
    tokenizer_json: str,
    end_id: int,
    shard_text_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoder = None
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, block in enumerate(
        iter_text_blocks(batches, shard_text_bytes), first_shard_id
    ):
        if encoder is None:
            encoder = WordEncoder(tokenizer_json)
            n_terminals = max(encoder.n_ids, end_id + 1)
        ids, offsets = encoder.encode(block["text"])
        grammar = Grammar.compress(np.insert(ids, offsets[1:], end_id), n_terminals)
        yield pa.record_batch(
            {
                "shard": [shard_id],
                "n_ids": grammar.positions[-1:],
                "doc_ids": pa.ListArray.from_arrays([0, len(block)], block["doc_id"]),
                "doc_lengths": [np.diff(offsets) + 1],
                "n_terminals": [n_terminals],
                "rules": [grammar.rules.tobytes()],
                "expansion_lengths": [
                    grammar.expansion_lengths.astype("<u4").tobytes()
                ],
                "sequence": [grammar.sequence.tobytes()],
                "positions": [grammar.positions.astype("<i8").tobytes()],
            }
        )


def _iter_shard_grammars(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, Grammar]]:
    for batch in batches:
        for shard in batch.to_struct_array():
            n_terminals = shard["n_terminals"].as_py()
            symbol_dtype = get_symbol_dtype(n_terminals)
            grammar = Grammar(
                n_terminals,
                np.frombuffer(shard["rules"].as_py(), symbol_dtype).reshape(-1, 2),
                np.frombuffer(shard["expansion_lengths"].as_py(), "<u4"),
                np.frombuffer(shard["sequence"].as_py(), symbol_dtype),
                np.frombuffer(shard["positions"].as_py(), "<i8"),
            )
            yield shard, grammar


def _decompress_ids(grammar: Grammar, start: int, stop: int) -> np.ndarray:
    chunk_starts = range(start, stop, _EXPAND_CHUNK_SIZE)
    chunks = [
        grammar.expand(offset, min(offset + _EXPAND_CHUNK_SIZE, stop))
        for offset in chunk_starts
    ]
    return np.concatenate(chunks, dtype="<u4").view(np.uint8)


def _decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        lengths = shard["doc_lengths"].values.to_numpy()
        offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].values,
                "start": shard["start"].as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids": to_binary_array(
                    _decompress_ids(grammar, 0, offsets[-1]), 4 * offsets
                ).cast(pa.binary()),
            }
        )


def _decode_range(
    batches: Iterator[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for shard, grammar in _iter_shard_grammars(batches):
        shard_start = shard["start"].as_py()
        n_ids = shard["n_ids"].as_py()
        ids = _decompress_ids(
            grammar, max(start - shard_start, 0), min(stop - shard_start, n_ids)
        )
        yield pa.record_batch(
            {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
        )
