"""Detect benchmark contamination in training documents using winnowing.

Each sliding window of words is fingerprinted by its minimum k-gram hash. Identical windows select
the same k-gram, so there are no false negatives, while adjacent windows usually share a fingerprint,
leaving about one per three words (Schleimer, Wilkerson and Aiken, "Winnowing: local algorithms for
document fingerprinting", 2003). Matching fingerprints are expanded to full windows and verified by
exact comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripflow.functions.expressions import named_exprs
from tripflow.llm.arrays import (
    to_list_array,
    hash_windows,
    mix_hashes,
    ranges,
    iter_text_blocks,
)
from tripflow.llm.rows import ROW_KEY_TYPE, join_results, select_keyed_texts, row_key
from tripflow.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage

WINDOW_WORDS = 10

_GRAMS_PER_WINDOW = 5
# The prefilter (`screen`) is a bitmap of benchmark fingerprints, capped at 32 MiB. A denser bitmap
# only passes more false positives to the join; it does not affect the results.
_FILTER_BITS_PER_WINDOW = 1024
_MAX_SCREEN_BITS = 2**28

_WINDOW_SCHEMA = "item_id string, length int, fingerprint bigint, passage string"
_FINGERPRINT_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, n_words bigint, "
    "marks array<struct<length: int, fingerprint: bigint, context_start: bigint, context: string>>"
)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the overlap with `benchmark` for each row of `docs` (`doc_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A match
    is any `window` consecutive words of an item (`item_id`, `text`), or all words of a shorter item.
    Returns `doc_id`, `n_words`, `spans` (maximal ranges of matched words, zero-based, `stop`
    exclusive), `n_hit` (the number of matched words) and `item_ids` (sorted strings).

    Null and empty texts have no words and match nothing; long texts are not truncated. Each row is
    evaluated independently, even if its id is null or duplicated. Item ids are deduplicated, and an
    item with a null id produces matches but is not listed. Other columns are ignored. Empty `docs`
    returns no rows, and an empty benchmark produces no matches.
    """
    fingerprinted, leaks = _find_matches(docs, benchmark, window)
    return lookup_join(
        fingerprinted.drop("marks"), leaks, ["row_key"], "left"
    ).selectExpr(
        "row_key.doc_id",
        "n_words",
        "coalesce(spans, array()) AS spans",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of `docs` for which `find_leaks` finds no match, preserving all columns."""
    _, leaks = _find_matches(docs, benchmark, window)
    return join_results(docs, row_key(), leaks.select("row_key"), "left_anti")


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return all fingerprinted documents, and a match summary for each contaminated document."""
    if window < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
    windows = stage(
        items.mapInArrow(
            partial(_extract_benchmark_windows, window=window), _WINDOW_SCHEMA
        )
    )
    counts_by_length = dict(windows.groupBy("length").count().collect())
    screen = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(windows, sum(counts_by_length.values()))
    )
    fingerprint_fn = partial(
        _fingerprint_documents,
        lengths=sorted(counts_by_length) or [window],
        screen=screen,
    )
    fingerprinted = stage(
        select_keyed_texts(docs).mapInArrow(fingerprint_fn, _FINGERPRINT_SCHEMA)
    )

    candidates = fingerprinted.selectExpr("row_key", "inline(marks)")
    benchmark_fingerprints = windows.select("length", "fingerprint").distinct()
    hits = lookup_join(
        candidates, benchmark_fingerprints, benchmark_fingerprints.columns, "left_semi"
    )
    passages = windows.groupBy("passage").agg(
        *named_exprs(item_ids="array_sort(collect_set(item_id))")
    )
    matches = lookup_join(_expand_hits_to_windows(hits), passages, ["passage"]).drop(
        "passage"
    )
    return fingerprinted, stage(_merge_spans(matches.distinct()))


def _expand_hits_to_windows(hits: DataFrame) -> DataFrame:
    """Return every document window that contains a matching k-gram."""
    return (
        hits.selectExpr(
            "row_key", "length", "context_start", "split(context, ' ') AS words"
        )
        .selectExpr("*", "explode(sequence(0, size(words) - length)) AS shift")
        .selectExpr(
            "row_key",
            "context_start + shift AS start",
            "context_start + shift + length AS stop",
            "array_join(slice(words, shift + 1, length), ' ') AS passage",
        )
    )


def _merge_spans(matches: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("row_key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        matches.withColumn("opens", when(col("start") <= prev_max_stop, 0).otherwise(1))
        .withColumn("span", F.sum("opens").over(window_spec))
        .groupBy("row_key", "span")
        .agg(
            *named_exprs(
                start="min(start)",
                stop="max(stop)",
                items="flatten(collect_set(item_ids))",
            )
        )
    )
    return spans.groupBy("row_key").agg(
        *named_exprs(
            spans="array_sort(collect_list(struct(start, stop)))",
            n_hit="sum(stop - start)",
            item_ids="array_sort(array_distinct(flatten(collect_list(items))))",
        )
    )


def _build_bitmap_filter(windows: DataFrame, n_windows: int) -> np.ndarray:
    n_bits = min(_MAX_SCREEN_BITS, _FILTER_BITS_PER_WINDOW << n_windows.bit_length())
    nonzero_cells = (
        windows.selectExpr(f"fingerprint & {n_bits - 1} AS slot")
        .groupBy(*named_exprs(cell="slot div 64"))
        .agg(*named_exprs(bits="bit_or(shiftleft(1L, CAST(slot % 64 AS int)))"))
        .toArrow()
    )
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bitmap


def _might_contain(screen: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bit_indices = fingerprints & (64 * len(screen) - 1)
    return (screen[bit_indices >> 6] >> (bit_indices & 63)) & 1 == 1


def _kgram_size(length: int) -> int:
    """Return k for a window of `length` words: over half of it, so short windows stay selective."""
    return max(length - _GRAMS_PER_WINDOW + 1, length // 2 + 1)


def winnow(
    hashes: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and fingerprint of the minimum-hash k-gram in each window at `starts`."""
    if not len(starts):
        return starts, starts
    k = _kgram_size(length)
    kgram_hashes = hash_windows(hashes, k)
    positions = (
        starts
        + sliding_window_view(kgram_hashes, length - k + 1).argmin(axis=1)[starts]
    )
    return positions, mix_hashes(kgram_hashes[positions]).view(np.int64)


def _extract_benchmark_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.split(block["text"], PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        lengths = np.minimum(words.counts, window)
        for length in np.unique(lengths[lengths > 0]).tolist():
            item_indices = np.flatnonzero(lengths == length)
            n_windows = words.counts[item_indices] - length + 1
            starts = ranges(words.offsets[item_indices], n_windows)
            yield pa.record_batch(
                {
                    "item_id": block["item_id"].take(
                        np.repeat(item_indices, n_windows)
                    ),
                    "length": np.full(len(starts), length, np.int32),
                    "fingerprint": winnow(hashes, starts, length)[1],
                    "passage": words.passages(starts, starts + length),
                }
            )


def _fingerprint_documents(
    batches: Iterator[pa.RecordBatch], lengths: list[int], screen: Broadcast
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = Words.split(block["text"], PUNCTUATION_SPLIT_TABLE)
        hashes = words.hashes()
        doc_indices, candidates = zip(
            *(
                _find_candidate_fingerprints(words, hashes, length, screen.value)
                for length in lengths
            )
        )
        doc_indices = np.concatenate(doc_indices)
        order = np.argsort(doc_indices, kind="stable")
        offsets = np.searchsorted(doc_indices[order], np.arange(len(block) + 1))
        yield pa.record_batch(
            {
                "row_key": block["row_key"],
                "n_words": words.counts,
                "marks": to_list_array(
                    pa.concat_arrays(candidates).take(order), offsets
                ),
            }
        )


def _find_candidate_fingerprints(
    words: Words, hashes: np.ndarray, length: int, screen: np.ndarray
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the document indices and fingerprints that pass the bitmap filter.

    Each fingerprint includes a context spanning every window that contains its k-gram.
    """
    starts = ranges(words.offsets[:-1], np.maximum(words.counts - length + 1, 0))
    positions, fingerprints = winnow(hashes, starts, length)
    is_candidate = (np.diff(positions, prepend=-1) != 0) & _might_contain(
        screen, fingerprints
    )
    positions = positions[is_candidate]
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    context_starts = np.maximum(
        positions + _kgram_size(length) - length, words.offsets[doc_indices]
    )
    context_stops = np.minimum(positions + length, words.offsets[doc_indices + 1])
    candidates = {
        "length": np.full(len(positions), length, np.int32),
        "fingerprint": fingerprints[is_candidate],
        "context_start": context_starts - words.offsets[doc_indices],
        "context": words.passages(context_starts, context_stops),
    }
    return doc_indices, pa.record_batch(candidates).to_struct_array()
