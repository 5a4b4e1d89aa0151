"""Encode and decode text columns with byte-level BPE. Neither direction needs a shuffle."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from tripflow.llm.arrays import (
    BLOCK_BYTES,
    to_binary_array,
    to_list_array,
    compute_block_slices,
    flatten_texts,
    flatten_lists,
    sizes_to_offsets,
)
from tripflow.llm.merge_list import MergeList
from tripflow.llm.rows import limit_arrow_batch_size, unique_column_name
from tripflow.llm.transducers import TEXT_END, Decoder, Encoder

_BLOCK_IDS = BLOCK_BYTES // 4


def encode(
    docs: DataFrame, merges: MergeList, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize `text` into `token_ids`, matching the tokenizers library without added tokens.

    Each task streams its texts through one transducer in blocks of `block_bytes`. The block size
    bounds working memory, even for very long texts, and does not affect the result. Null and empty
    texts produce no ids, and invalid UTF-8 is read as U+FFFD. All rows, including duplicates, and
    all other columns are preserved; an existing `token_ids` column is overwritten. Empty input
    returns an empty DataFrame.
    """

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _encode_columns(batches, merges, block_bytes)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("token_ids", encode_udf(make_valid_utf8("text")))


def decode(
    docs: DataFrame,
    merges: MergeList,
    output_col: str = "text",
    block_ids: int = _BLOCK_IDS,
) -> DataFrame:
    """Decode `token_ids` into `output_col`, processing `block_ids` ids at a time.

    Special tokens are decoded to their literal text. A null list decodes to an empty string, null
    and out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD. Rows and other columns
    are preserved as in `encode`.
    """
    token_bytes = merges.spellings

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _decode_lists(id_lists, token_bytes, block_ids)

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn(output_col, decode_udf("token_ids"))


def encode_and_decode(
    docs: DataFrame, merges: MergeList, output_col: str, packed: bool = False
) -> DataFrame:
    """Run `encode`, then `decode` into `output_col`, using one Python worker instead of two.

    If `packed` is true, `token_ids` is a binary column of little-endian uint32 values.
    """

    @arrow_udf(f"struct<ids: {'binary' if packed else 'array<int>'}, text: string>")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in _encode_columns(batches, merges, BLOCK_BYTES):
            texts = _decode_lists(id_lists, merges.spellings, _BLOCK_IDS)
            fields = [_pack_token_ids(id_lists) if packed else id_lists, texts]
            yield pa.StructArray.from_arrays(fields, ["ids", "text"])

    limit_arrow_batch_size(docs.sparkSession)
    struct_col = unique_column_name(docs, "_round_trip")
    columns = {
        "token_ids": col(f"{struct_col}.ids"),
        output_col: col(f"{struct_col}.text"),
    }
    round_trip_df = docs.withColumn(struct_col, round_trip_udf(make_valid_utf8("text")))
    return round_trip_df.withColumns(columns).drop(struct_col)


def _encode_columns(
    batches: Iterator[pa.Array], merges: MergeList, block_bytes: int
) -> Iterator[pa.ListArray]:
    encoder = Encoder(merges)
    end_id = merges.byte_ids[TEXT_END]
    for texts in batches:
        blocks = (
            texts[row_slice]
            for row_slice in compute_block_slices(texts, 4 * block_bytes)
        )
        yield pa.concat_arrays(
            [_encode_texts(encoder, block, end_id, block_bytes) for block in blocks]
        )


def _encode_texts(
    encoder: Encoder, texts: pa.Array, end_id: int, block_bytes: int
) -> pa.ListArray:
    data, offsets = flatten_texts(texts)
    stream = np.insert(data, offsets[1:], TEXT_END)
    blocks = (
        stream[i : i + block_bytes].tobytes()
        for i in range(0, len(stream), block_bytes)
    )
    ids = np.concatenate([*map(encoder.feed, blocks), encoder.feed(b"", last=True)])
    ends = np.flatnonzero(ids == end_id)
    return to_list_array(
        np.delete(ids, ends), np.append(0, ends - np.arange(len(ends)))
    )


def _pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    ids, offsets = flatten_lists(id_lists)
    return to_binary_array(ids.astype("<u4").view(np.uint8), 4 * offsets).cast(
        pa.binary()
    )


def _decode_lists(
    id_lists: pa.Array, token_bytes: pa.Array, block_ids: int
) -> pa.StringArray:
    decoder = Decoder(token_bytes)
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).tolist()
    texts = (
        _decode_ids(decoder, ids[start:stop], block_ids)
        for start, stop in pairwise(offsets)
    )
    return pa.array(texts, pa.string())


def _decode_ids(decoder: Decoder, ids: np.ndarray, block_ids: int) -> str:
    return "".join(
        decoder.feed(ids[i : i + block_ids], last=i + block_ids >= len(ids))
        for i in range(0, len(ids), block_ids)
    )
