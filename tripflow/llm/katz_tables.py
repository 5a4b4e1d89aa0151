"""Discounting, n-gram partitioning and shard lookups for one order of a Katz model."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tripflow.llm.arrays import sizes_to_offsets
from tripflow.llm.blocks import hash_entries, pack, hash_to_bucket, unpack
from tripflow.llm.hash_index import (
    HashIndex,
    group_hashes,
    mark_run_starts,
    sort_with_indices,
)

# Counts above this threshold are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Logarithms are stored as integer multiples of this unit, so sums are independent of term order.
LOG_UNIT = 2.0**-32

# Word values above this are hashes rather than codes, so sorting them does not help compression.
_MAX_LEAD = 2**24


def to_log_units(probabilities: np.ndarray) -> np.ndarray:
    return np.rint(np.log10(probabilities) / LOG_UNIT).astype(np.int64)


def good_turing_ratios(count_of_counts: Sequence[int]) -> np.ndarray:
    """Return Katz's discount ratio for each count r, given `count_of_counts[r]` n-grams with it.

    The last ratio is 1 and applies to all larger counts. A count is not discounted if the data is
    too irregular to give it a ratio between 0 and 1.
    """
    k = MAX_DISCOUNTED_COUNT
    n = np.array(count_of_counts, float)
    r = np.arange(1, k + 1)
    with np.errstate(all="ignore"):
        correction = (k + 1) * n[k + 1] / n[1]
        ratios = ((r + 1) * n[r + 1] / (r * n[r]) - correction) / (1 - correction)
    return np.concatenate([[1], np.where((ratios > 0) & (ratios < 1), ratios, 1), [1]])


def normalize_contexts(
    counts: np.ndarray, discounted_mass: np.ndarray, unseen_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and log backoff weight that make each context's probabilities sum to 1.

    The weight redistributes the `discounted_mass` removed from `counts` over the words never seen
    after the context, whose total probability in the next lower order is `unseen_mass`. A context
    with no discounted mass gets one pseudocount, so that no word has zero probability.
    """
    totals = counts + (discounted_mass == 0)
    backoff_mass = np.where(discounted_mass == 0, 1, discounted_mass) / totals
    return totals, to_log_units(
        backoff_mass / np.maximum(unseen_mass, np.finfo(float).eps)
    )


@dataclass(frozen=True)
class HashLookup:
    """Lookup table from hashes to values that returns 0 for missing hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, hashes: Sequence[int], *values: Sequence[int]) -> HashLookup:
        rows = np.zeros((len(hashes) + 1, len(values)), np.int64)
        for i, column in enumerate(values):
            rows[:-1, i] = column
        return cls(np.asarray(hashes, np.int64), rows)

    def overridden_by(self, other: HashLookup) -> HashLookup:
        values = np.concatenate([other.values[:-1], self.values])
        return HashLookup(np.concatenate([other.hashes, self.hashes]), values)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        return self.values.take(self._index(hashes), axis=0).T

    @cached_property
    def _index(self) -> HashIndex:
        return HashIndex(self.hashes)


@dataclass(frozen=True)
class OrderMetadata:
    """Metadata for one n-gram order, sent to every task. Its lookups hold only frequent keys.

    N-grams are partitioned by context. To limit skew, a context is split over one extra shard in
    its wave for every `quota` occurrences, and its total and weight are then stored here instead.
    """

    order: int
    shards_per_wave: int
    quota: int
    context_counts: HashLookup
    frequent_counts: HashLookup | None = None
    split_contexts: HashLookup | None = None
    ratios: np.ndarray | None = None

    @property
    def waves(self) -> range:
        """The waves in which shards are processed, each shuffling about two words per token."""
        return range(math.ceil(self.order / 2))

    def wave(self, ngrams: np.ndarray) -> np.ndarray:
        return hash_to_bucket(hash_entries(ngrams[:-1]), len(self.waves))

    def shard(self, ngrams: np.ndarray, salt: np.ndarray | None = None) -> np.ndarray:
        """Return each n-gram's shard ID. `salt` spreads frequent n-grams, which any shard can serve."""
        context_hashes = hash_entries(ngrams[:-1])
        ngram_hashes = hash_entries(ngrams[-1:], context_hashes)
        shard_ids = hash_to_bucket(
            context_hashes, self.shards_per_wave * len(self.waves)
        )
        self._spread(shard_ids, self.context_counts(context_hashes)[0], ngram_hashes)
        if salt is not None:
            self._spread(shard_ids, self.frequent_counts(ngram_hashes)[0], salt)
        return shard_ids

    def _spread(
        self, shard_ids: np.ndarray, counts: np.ndarray, salt: np.ndarray
    ) -> None:
        skewed_indices = np.flatnonzero(counts >= self.quota)
        wave_size = self.shards_per_wave
        offsets = hash_to_bucket(
            hash_entries(salt[None, skewed_indices]),
            counts[skewed_indices] // self.quota + 1,
        )
        waves, positions = np.divmod(shard_ids[skewed_indices], wave_size)
        shard_ids[skewed_indices] = (
            waves * wave_size + (positions + offsets) % wave_size
        )

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.ratios.take(counts, mode="clip")


@dataclass(frozen=True)
class Shard:
    """A partition of contexts, each with a weight and `sizes[i]` successor words and their counts.

    `weights` holds the log of each backoff weight or, in a draft shard, the log of its denominator.
    """

    contexts: np.ndarray
    sizes: np.ndarray
    weights: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def draft(
        cls, ngrams: np.ndarray, counts: np.ndarray, lower_probs: np.ndarray
    ) -> Shard:
        """Build a draft from distinct n-grams and their last words' lower-order probabilities."""
        indices, is_group_start = group_hashes(hash_entries(ngrams[:-1]))
        # Contexts are sorted by their first word only to improve compression.
        first_words = np.minimum(
            ngrams[0].take(indices).view(np.uint64), _MAX_LEAD
        ).view(np.int64)
        _, by_first_word = sort_with_indices(first_words)
        indices = indices.take(by_first_word)
        starts = np.flatnonzero(
            mark_run_starts(
                np.cumsum(is_group_start, dtype=np.int32).take(by_first_word)
            )
        )
        unseen_mass = np.maximum(
            1 - np.add.reduceat(lower_probs[indices], starts), np.finfo(float).eps
        )
        sizes = np.diff(starts, append=len(indices))
        contexts = ngrams[:-1].take(indices[starts], axis=1)
        return cls(
            contexts,
            sizes,
            to_log_units(unseen_mass),
            ngrams[-1][indices],
            counts[indices],
        )

    @classmethod
    def unpack(cls, block: Sequence[bytes]) -> Shard:
        weights, *contexts, sizes, words, counts = unpack(block) or np.zeros(
            (4, 0), np.int64
        )
        contexts = np.array(contexts, np.int64).reshape(len(contexts), len(sizes))
        return cls(contexts, sizes, weights, words, counts)

    def pack(self) -> list[bytes]:
        return pack([self.weights, *self.contexts, self.sizes, self.words, self.counts])

    @staticmethod
    def with_weights(block: Sequence[bytes], weights: np.ndarray) -> list[bytes]:
        """Return the packed shard with new weights, without repacking its other arrays."""
        packed = pack([weights])
        return [*packed, *block[len(packed) :]]

    def masses(self, level: OrderMetadata) -> tuple[np.ndarray, np.ndarray]:
        """Return each context's count and the amount removed from it by discounting."""
        starts = sizes_to_offsets(self.sizes)[:-1]
        discounted_mass = self.counts - level.discounted(self.counts)
        return np.add.reduceat(self.counts, starts), np.add.reduceat(
            discounted_mass, starts
        )


class ShardReader:
    """Looks up the n-grams that `OrderMetadata.shard` routes to one shard."""

    def __init__(self, level: OrderMetadata, shard: Shard) -> None:
        context_hashes = hash_entries(shard.contexts)
        counts, discounted_mass = shard.masses(level)
        local_contexts = HashLookup.of(
            context_hashes, counts + (discounted_mass == 0), shard.weights
        )
        self._contexts = local_contexts.overridden_by(level.split_contexts)
        ngram_hashes = hash_entries(
            shard.words[None], np.repeat(context_hashes, shard.sizes)
        )
        self._counts = HashLookup.of(ngram_hashes, shard.counts).overridden_by(
            level.frequent_counts
        )

    def __call__(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's count and its context's total and log weight, or 0 if unseen."""
        context_hashes = hash_entries(ngrams[:-1])
        return *self._counts(
            hash_entries(ngrams[-1:], context_hashes)
        ), *self._contexts(context_hashes)
