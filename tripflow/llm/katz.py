"""Train a word-level Katz backoff language model and store it in partitioned tables.

    P(w | h) = d(c) * c(h w) / c(h)          if h w was seen c times
             = weight(h) * P(w | shorter h)  otherwise

Here d is the Good-Turing discount ratio, and the backoff weights normalize each context to sum to
one (Katz, "Estimation of probabilities from sparse data", 1987). The remaining unigram probability
mass is assigned to the unknown word. No n-grams are pruned. Orders are built from 1 upward because
each order's weights depend on the probabilities of the next lower order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tripflow.functions.expressions import named_exprs
from tripflow.llm.arrays import iter_text_blocks
from tripflow.llm.blocks import (
    BLOCK_SCHEMA,
    sum_by_key,
    cache_sized,
    partition_into_blocks,
    iter_rows,
    read_block_entries,
    hash_entries,
    rebatch_entries,
)
from tripflow.llm.katz_tables import (
    LOG_UNIT,
    MAX_DISCOUNTED_COUNT,
    OrderMetadata,
    HashLookup,
    Shard,
    ShardReader,
    good_turing_ratios,
    normalize_contexts,
)
from tripflow.llm.ngram_tables import (
    BOUNDARY_TOKEN,
    PACKED_ROW_WRITE_OPTIONS,
    PIECE_BYTES,
    Batches,
    NgramTable,
    WordEncoder,
    extract_ngrams,
)
from tripflow.llm.rows import (
    limit_arrow_batch_size,
    repartition_small_input,
    estimate_num_tasks,
)
from tripflow.llm.words import WHITESPACE_SPLIT_TABLE, Words
from tripflow.staging import (
    create_scratch_folder,
    stage,
    staging_scope,
    write_and_reload,
)

TASK_BYTES = 12 * 2**20
# Number of most frequent words to broadcast, so they can be shuffled as small integer codes.
CODEBOOK_WORDS = 2**20

_WORDS_PER_CHUNK = 2**22
# Maximum number of frequent n-grams per order, which bounds the metadata sent to every task.
_MAX_FREQUENT_NGRAMS = 2**20
_DRAFT_SHARD_SCHEMA = f"{BLOCK_SCHEMA}, n_seen array<bigint>, frequent array<struct<hash: bigint, n: bigint>>"
_SPLIT_CONTEXT_DDL = "struct<hash: bigint, n: bigint, freed: double, seen: double>"


@dataclass(frozen=True)
class KatzModel:
    """N-gram `tables` in ascending order, trained on `n_tokens` tokens (`n_types` distinct)."""

    tables: tuple[NgramTable, ...]
    codebook: Broadcast[pd.Series]
    n_tokens: int
    n_types: int


def train_katz(
    docs: DataFrame,
    order: int = 3,
    task_bytes: int = TASK_BYTES,
    n_coded: int = CODEBOOK_WORDS,
) -> KatzModel:
    """Train a Katz backoff model on the `text` column.

    Each text is split on ASCII whitespace, lowercased and terminated with an end token. The tables
    are written to the shared folder, with one shard per wave for every `task_bytes` of input.
    Neither `task_bytes` nor `n_coded` affects the probabilities. A null or empty text contributes
    only the end token, long texts are not truncated, duplicate rows are all counted, and other
    columns are ignored. Empty input yields a model that contains only the unknown word.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = repartition_small_input(docs.select("text"))
    limit_arrow_batch_size(spark)
    partial_counts_df = texts.mapInArrow(_count_words, "word bigint, n bigint")
    vocabulary = stage(partial_counts_df.groupBy("word").agg(*named_exprs(n="sum(n)")))
    n_tokens, n_types, n_texts = vocabulary.selectExpr(
        "coalesce(sum(n), 0)",
        "count(*)",
        f"coalesce(sum(n) FILTER (WHERE word = {BOUNDARY_TOKEN}), 0)",
    ).first()
    codebook = spark.sparkContext.broadcast(_build_codebook(vocabulary, n_coded))
    n_tasks = estimate_num_tasks(docs, task_bytes)
    skew_threshold = n_tokens // min(16 * n_tasks, _MAX_FREQUENT_NGRAMS) + 1

    encoder = WordEncoder(codebook.value)
    tables: list[NgramTable] = []
    frequent_counts: dict[int, int] = {}
    for n in range(1, order + 1):
        start_context_hash = hash_entries(
            encoder(np.full(n - 1, BOUNDARY_TOKEN))[:, None]
        ).item()
        context_counts = frequent_counts | {
            start_context_hash: n_texts if tables else n_tokens
        }
        level = OrderMetadata(
            n,
            n_tasks,
            skew_threshold,
            HashLookup.of([*context_counts], [*context_counts.values()]),
        )
        if tables:
            count_wave = partial(_count_ngrams, texts, codebook, tables[-1], level)
        else:
            count_wave = partial(_partition_unigrams, vocabulary, codebook, level)
        table, frequent_counts = _fit_table(
            spark, level, count_wave, tables[-1].level if tables else None
        )
        tables.append(table)
    return KatzModel(tuple(tables), codebook, n_tokens, n_types)


def _count_words(batches: Batches) -> Batches:
    def tokenize(texts: pa.Array) -> np.ndarray:
        hashes = Words.split(texts, WHITESPACE_SPLIT_TABLE).hashes().view(np.int64)
        return np.append(hashes, [BOUNDARY_TOKEN] * len(texts))[None]

    token_chunks = (
        tokenize(block["text"]) for block in iter_text_blocks(batches, PIECE_BYTES)
    )
    for chunk in rebatch_entries(token_chunks, _WORDS_PER_CHUNK):
        yield pa.record_batch(
            [*np.unique(chunk, return_counts=True)], names=["word", "n"]
        )


def _build_codebook(vocabulary: DataFrame, n_coded: int) -> pd.Series:
    """Return the counts of at most `n_coded` words, indexed by hash, most frequent first."""
    histogram_df = (
        vocabulary.groupBy(*named_exprs(n=f"least(n, {n_coded})"))
        .count()
        .orderBy(desc("n"))
    )
    histogram = histogram_df.toArrow()
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > n_coded
    ]
    top_words = vocabulary.filter(
        f"least(n, {n_coded}) > {excluded_counts.max(initial=0)}"
    ).toArrow()
    words, counts = top_words.sort_by(
        [("n", "descending"), ("word", "ascending")]
    ).columns
    return pd.Series(counts.to_numpy(), words.to_numpy())


def _partition_unigrams(
    vocabulary: DataFrame, codebook: Broadcast, level: OrderMetadata, wave: int
) -> DataFrame:
    """Return blocks like `_count_ngrams` for unigrams, which have no lower-order probability."""

    def partition_by_shard(batches: Batches) -> Batches:
        encoder = WordEncoder(codebook.value)
        for hashes, counts in rebatch_entries(
            np.vstack(batch.columns) for batch in batches
        ):
            lower_stats = np.zeros_like(counts), np.ones_like(counts)
            entries = np.vstack([encoder(hashes), counts, *lower_stats])
            yield partition_into_blocks(entries, level.shard(entries[:1]))

    return vocabulary.mapInArrow(partition_by_shard, BLOCK_SCHEMA)


def _count_ngrams(
    texts: DataFrame,
    codebook: Broadcast,
    lower: NgramTable,
    level: OrderMetadata,
    wave: int,
) -> DataFrame:
    """Return blocks of a wave's distinct n-grams with their count and lower-order count and total.

    Counts are aggregated on the lower-order shard of each n-gram's suffix, which holds the
    lower-order count and context total, and are then repartitioned by this order's shards.
    """
    lower_level, order = lower.level, level.order

    def extract_wave_ngrams(batches: Batches) -> Iterator[np.ndarray]:
        encoder = WordEncoder(codebook.value)
        for block in iter_text_blocks(batches, PIECE_BYTES):
            ngrams, _ = extract_ngrams(block["text"], order, encoder)
            ngrams = ngrams.compress(level.wave(ngrams) == wave, axis=1)
            yield np.vstack([ngrams, np.ones_like(ngrams[0])])

    def pre_aggregate(batches: Batches) -> Batches:
        for chunk in rebatch_entries(extract_wave_ngrams(batches)):
            entries = sum_by_key([chunk], order)
            yield partition_into_blocks(
                entries, lower_level.shard(entries[1:order], salt=entries[0])
            )

    def join_lower_order(reader: ShardReader, chunks: Iterator[np.ndarray]) -> Batches:
        if (entries := sum_by_key(chunks, order)) is not None:
            joined_chunks = (
                np.vstack(
                    [chunk, *reader(chunk[1:order])[:2], level.shard(chunk[:order])]
                )
                for chunk in cache_sized(entries)
            )
            for chunk in rebatch_entries(joined_chunks, entries.shape[1] / 2):
                yield partition_into_blocks(chunk[:-1], chunk[-1])

    return lower.consult(
        texts.mapInArrow(pre_aggregate, BLOCK_SCHEMA),
        join_lower_order,
        BLOCK_SCHEMA,
        lower_level.waves,
    )


def _fit_table(
    spark: SparkSession,
    level: OrderMetadata,
    count_wave: Callable[[int], DataFrame],
    lower: OrderMetadata | None,
) -> tuple[NgramTable, dict[int, int]]:
    """Build the table for one order and return it with its frequent n-gram counts, keyed by hash.

    The discounts depend on all counts of the order, so draft shards are built without them first.
    """
    folder = create_scratch_folder(spark)
    n_tasks = level.shards_per_wave

    def stage_drafts(wave: int) -> DataFrame:
        partitioned_df = count_wave(wave).repartitionById(
            n_tasks, col("slot") % n_tasks
        )
        build_shard = partial(_build_draft_shard, level=level, lower=lower, wave=wave)
        return stage(
            partitioned_df.mapInArrow(build_shard, _DRAFT_SHARD_SCHEMA),
            **PACKED_ROW_WRITE_OPTIONS,
        )

    with staging_scope():
        drafts_df = reduce(DataFrame.union, map(stage_drafts, level.waves))
        n_seen_exprs = [
            f"coalesce(sum(n_seen[{r}]), 0)" for r in range(MAX_DISCOUNTED_COUNT + 2)
        ]
        level = replace(
            level,
            ratios=good_turing_ratios(drafts_df.selectExpr(*n_seen_exprs).first()),
        )
        frequent_counts = dict(drafts_df.selectExpr("inline(frequent)").collect())
        finalized_df = drafts_df.select("slot", "block").mapInArrow(
            partial(_finalize_shards, level=level),
            f"{BLOCK_SCHEMA}, split array<{_SPLIT_CONTEXT_DDL}>",
        )
        shards_df = write_and_reload(
            finalized_df, folder, "append", **PACKED_ROW_WRITE_OPTIONS
        )
    split_stats = (
        shards_df.selectExpr("inline(split)")
        .groupBy("hash")
        .sum("n", "freed", "seen")
        .toArrow()
    )
    hashes, n, discounted_mass, seen_mass = (
        column.to_numpy() for column in split_stats.columns
    )
    level = replace(
        level,
        frequent_counts=HashLookup.of([*frequent_counts], [*frequent_counts.values()]),
        split_contexts=HashLookup.of(
            hashes, *normalize_contexts(n, discounted_mass, 1 - seen_mass)
        ),
    )
    return NgramTable(shards_df.select("slot", "block"), level), frequent_counts


def _build_draft_shard(
    batches: Batches, level: OrderMetadata, lower: OrderMetadata | None, wave: int
) -> Batches:
    for entries in rebatch_entries(read_block_entries(iter_rows(batches)), math.inf):
        ngrams, (counts, lower_counts, lower_totals) = entries[:-3], entries[-3:]
        lower_probs = (
            lower.discounted(lower_counts) if lower else lower_counts
        ) / lower_totals
        is_frequent = counts >= level.quota
        overflow_bin = MAX_DISCOUNTED_COUNT + 2
        shard_id = wave * level.shards_per_wave + TaskContext.get().partitionId()
        yield pa.record_batch(
            {
                "slot": np.array([shard_id], np.int32),
                "block": [Shard.draft(ngrams, counts, lower_probs).pack()],
                "n_seen": [
                    np.bincount(
                        np.minimum(counts, overflow_bin), minlength=overflow_bin
                    )
                ],
                "frequent": _to_single_list_array(
                    hash=hash_entries(ngrams[:, is_frequent]), n=counts[is_frequent]
                ),
            }
        )


def _finalize_shards(batches: Batches, level: OrderMetadata) -> Batches:
    for row in iter_rows(batches):
        shard = Shard.unpack(row["block"])
        counts, discounted_mass = shard.masses(level)
        unseen_mass = 10 ** (shard.weights * LOG_UNIT)
        hashes = hash_entries(shard.contexts)
        is_split = level.context_counts(hashes)[0] >= level.quota
        yield pa.record_batch(
            {
                "slot": np.array([row["slot"]], np.int32),
                "block": [
                    Shard.with_weights(
                        row["block"],
                        normalize_contexts(counts, discounted_mass, unseen_mass)[1],
                    )
                ],
                "split": _to_single_list_array(
                    hash=hashes[is_split],
                    n=counts[is_split],
                    freed=discounted_mass[is_split],
                    seen=1 - unseen_mass[is_split],
                ),
            }
        )


def _to_single_list_array(**fields: np.ndarray) -> pa.ListArray:
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)
