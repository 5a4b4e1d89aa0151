"""Score texts with a Katz model by applying the backoff recursion to its partitioned tables.

Each token is looked up in the shard of its longest n-gram. If that n-gram is unseen, the context's
log backoff weight is added to the document's score and the lookup falls back to the next lower
order. A query consists of a document ID and an n-gram; lookups return partial sums per document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tripflow.llm.arrays import iter_text_blocks
from tripflow.llm.blocks import (
    BLOCK_SCHEMA,
    sum_by_key,
    cache_sized,
    partition_into_blocks,
    iter_rows,
    read_block_entries,
    hash_entries,
    hash_to_bucket,
    rebatch_entries,
)
from tripflow.llm.katz import TASK_BYTES, KatzModel
from tripflow.llm.katz_tables import LOG_UNIT, OrderMetadata, ShardReader, to_log_units
from tripflow.llm.ngram_tables import (
    PACKED_ROW_WRITE_OPTIONS,
    PIECE_BYTES,
    Batches,
    NgramTable,
    WordEncoder,
    extract_ngrams,
)
from tripflow.llm.rows import repartition_small_input, estimate_num_tasks
from tripflow.staging import stage, stage_with_cleanup

_NULL_DOC_ID = -(2**63)
# Queries are scored in chunks that fit the CPU cache, then emitted in larger batches.
_MAX_CONCURRENT_PARTS = 60
# `settled` is true for blocks of partial sums and false for blocks of pending queries.
_LOOKUP_RESULT_SCHEMA = f"{BLOCK_SCHEMA}, settled boolean"
_SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "base_score", "score")


def score_texts(
    docs: DataFrame, model: KatzModel, task_bytes: int = TASK_BYTES
) -> DataFrame:
    """Return `n_tokens`, `n_known`, `base_score` and `score` for each `doc_id`.

    `score` is the model's log10 probability of the full text, including the end token.
    `base_score` is the same under a baseline unigram model with add-0.5 smoothing. A null or empty
    text is scored as the end token only. Rows with the same ID, or with a null ID, are summed into
    one result. Other columns are ignored, and empty input yields empty output.
    """
    texts = repartition_small_input(
        docs.selectExpr(f"coalesce(bigint(doc_id), {_NULL_DOC_ID}L) AS doc_id", "text")
    )
    unigram_table = model.tables[0]
    top_order_table = model.tables[-1]
    n_tasks = estimate_num_tasks(docs, task_bytes)
    # Replicate each shard when the corpus is larger than the training data.
    n_copies = math.ceil(n_tasks / unigram_table.level.shards_per_wave)
    tasks = _ScoringTasks(
        model.codebook, model.n_tokens + (model.n_types + 1) / 2, n_tasks, n_copies
    )

    def score_with_backoff(
        tables: tuple[NgramTable, ...], get_queries: Callable[[int], DataFrame]
    ) -> DataFrame:
        *lower_tables, table = tables
        lookup = partial(
            tasks.answer,
            level=table.level,
            lower=lower_tables[-1].level if lower_tables else None,
        )
        wave_dfs = (
            table.consult(
                get_queries(wave),
                lookup,
                _LOOKUP_RESULT_SCHEMA,
                range(wave, wave + 1),
                n_copies,
            )
            for wave in table.level.waves
        )
        results_df = reduce(
            DataFrame.union,
            (stage(wave_df, **PACKED_ROW_WRITE_OPTIONS) for wave_df in wave_dfs),
        )
        sums_df = results_df.filter("settled")
        pending_df = results_df.filter("NOT settled")
        return (
            sums_df.union(score_with_backoff(tuple(lower_tables), lambda _: pending_df))
            if lower_tables
            else sums_df
        )

    def build_queries(wave: int) -> DataFrame:
        return texts.mapInArrow(
            partial(tasks.ask, level=top_order_table.level, wave=wave), BLOCK_SCHEMA
        )

    def compute_scores() -> DataFrame:
        katz_df = score_with_backoff(model.tables, build_queries)
        baseline_df = texts.mapInArrow(
            partial(tasks.start_base, level=unigram_table.level), _LOOKUP_RESULT_SCHEMA
        )
        staged_df = stage(baseline_df, **PACKED_ROW_WRITE_OPTIONS)
        rare_queries_df = staged_df.filter("NOT settled")
        rare_sums_df = unigram_table.consult(
            rare_queries_df,
            tasks.finish_base,
            _LOOKUP_RESULT_SCHEMA,
            range(1),
            n_copies,
        )
        terms_df = (
            katz_df.union(staged_df.filter("settled"))
            .union(rare_sums_df)
            .repartitionById(n_tasks, "slot")
        )
        return terms_df.mapInArrow(
            _sum_terms, ", ".join(f"{name} bigint" for name in _SCORE_COLUMNS)
        )

    return stage_with_cleanup(docs.sparkSession, compute_scores).selectExpr(
        f"nullif(doc_id, {_NULL_DOC_ID}L) AS doc_id",
        "n_tokens",
        "n_known",
        f"base_score * {LOG_UNIT}D AS base_score",
        f"score * {LOG_UNIT}D AS score",
    )


@dataclass(frozen=True)
class _ScoringTasks:
    """Scoring functions that run on the executors."""

    codebook: Broadcast
    base_total: float
    n_tasks: int
    n_copies: int

    def ask(self, batches: Batches, level: OrderMetadata, wave: int) -> Batches:
        chunks = self._tokens(batches, level.order)
        for queries in rebatch_entries(
            q.compress(level.wave(q[1:]) == wave, axis=1) for q in chunks
        ):
            yield self._send(queries, level)

    def answer(
        self,
        reader: ShardReader,
        chunks: Iterator[np.ndarray],
        level: OrderMetadata,
        lower: OrderMetadata | None,
    ) -> Batches:
        def score_chunk(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            counts, totals, weights = reader(queries[1:])
            log_probs = to_log_units(
                level.discounted(np.maximum(counts, 1)) / np.maximum(totals, 1)
            )
            backoff_queries = np.delete(
                queries.compress(counts == 0, axis=1), 1, axis=0
            )
            return (
                _sum_by_document(
                    queries[0], score=np.where(counts > 0, log_probs, weights)
                ),
                backoff_queries,
            )

        return self._pass_on(
            map(score_chunk, chain.from_iterable(map(cache_sized, chunks))), lower
        )

    def start_base(self, batches: Batches, level: OrderMetadata) -> Batches:
        """Compute baseline scores for codebook words locally and emit count queries for the rest."""
        counts = self.codebook.value.to_numpy()

        def score_chunk(queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            in_codebook = queries[1].view(np.uint64) < len(counts)
            doc_ids, codes = queries.compress(in_codebook, axis=1)
            return self._base_sums(doc_ids, counts[codes]), queries.compress(
                ~in_codebook, axis=1
            )

        return self._pass_on(map(score_chunk, self._tokens(batches, 1)), level)

    def finish_base(self, reader: ShardReader, chunks: Iterator[np.ndarray]) -> Batches:
        return (
            self._settle(self._base_sums(chunk[0], reader(chunk[1:])[0]))
            for chunk in chunks
        )

    def _tokens(self, batches: Batches, order: int) -> Iterator[np.ndarray]:
        encoder = WordEncoder(self.codebook.value)
        for block in iter_text_blocks(batches, PIECE_BYTES):
            ngrams, n_tokens = extract_ngrams(block["text"], order, encoder)
            yield np.vstack([np.repeat(block["doc_id"].to_numpy(), n_tokens), ngrams])

    def _send(self, queries: np.ndarray, level: OrderMetadata) -> pa.RecordBatch:
        replica_ids = hash_to_bucket(hash_entries(queries[:1]), self.n_copies)
        return partition_into_blocks(
            queries, level.shard(queries[1:], queries[0]) * self.n_copies + replica_ids
        )

    def _base_sums(self, doc_ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        log_probs = to_log_units((counts + 0.5) / self.base_total)
        return _sum_by_document(
            doc_ids, n_tokens=counts >= 0, n_known=counts > 0, base_score=log_probs
        )

    def _settle(self, sums: np.ndarray) -> pa.RecordBatch:
        return _with_settled_flag(
            partition_into_blocks(
                sums, hash_to_bucket(hash_entries(sums[:1]), self.n_tasks)
            ),
            settled=True,
        )

    def _pass_on(
        self,
        results: Iterator[tuple[np.ndarray, np.ndarray]],
        next_level: OrderMetadata | None,
    ) -> Batches:
        """Emit partial sums and pending queries, combining chunks to produce fewer blocks."""
        for result_group in batched(results, _MAX_CONCURRENT_PARTS):
            sums, queries = zip(*result_group)
            yield from map(self._settle, rebatch_entries(sums))
            for chunk in rebatch_entries(queries if next_level else ()):
                yield _with_settled_flag(self._send(chunk, next_level), settled=False)


def _sum_by_document(doc_ids: np.ndarray, **terms: np.ndarray) -> np.ndarray:
    """Sum each term over consecutive runs of the same document ID; omitted terms default to 0."""
    run_starts = np.flatnonzero(np.diff(doc_ids, prepend=~doc_ids[:1]))
    sums = np.zeros((len(_SCORE_COLUMNS), len(run_starts)), np.int64)
    sums[0] = doc_ids[run_starts]
    for name, values in terms.items():
        sums[_SCORE_COLUMNS.index(name)] = np.add.reduceat(
            values, run_starts, dtype=np.int64
        )
    return sums


def _with_settled_flag(blocks: pa.RecordBatch, settled: bool) -> pa.RecordBatch:
    return blocks.append_column("settled", pa.array(np.full(len(blocks), settled)))


def _sum_terms(batches: Batches) -> Batches:
    if (sums := sum_by_key(read_block_entries(iter_rows(batches)), 1)) is not None:
        yield pa.record_batch(dict(zip(_SCORE_COLUMNS, sums)))
