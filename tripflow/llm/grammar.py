"""Re-Pair grammar compression: encode a sequence of ids as pair rules and a shorter sequence.

Re-Pair repeatedly replaces the most frequent adjacent pair with a new symbol (Larsson and
Moffat, "Off-line dictionary-based compression", 2000). This implementation replaces the few
thousand most frequent pairs in each pass, so only a few vectorized passes are needed (Claude and
Navarro, "Fast and compact web graph representations", 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.arrays import select_alternate_positions, mix_hashes, sizes_to_offsets

# The uncompressed offset of every SAMPLE_STEP-th symbol is stored to allow random access.
SAMPLE_STEP = 1024

# A rule costs about as much storage as four symbols, so replacing a rarer pair saves nothing.
_MIN_COUNT = 5
_PAIRS_PER_PASS = 4096
_MIN_SAVING = 0.01


@dataclass(frozen=True)
class Grammar:
    """A Re-Pair compressed sequence of ids.

    Symbols below `n_terminals` are literal ids; symbol `n_terminals + r` expands to `rules[r]`.
    """

    n_terminals: int
    rules: np.ndarray
    expansion_lengths: np.ndarray
    sequence: np.ndarray
    positions: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray, n_terminals: int) -> Grammar:
        """Replace pairs until a pass saves too little or the symbol dtype runs out of values."""
        dtype = get_symbol_dtype(n_terminals)
        sequence = ids.astype(dtype)
        lengths = np.ones(n_terminals, np.uint32)
        rules = [np.zeros((0, 2), dtype)]
        prev_len = math.inf
        while (
            len(sequence) < (1 - _MIN_SAVING) * prev_len
            and len(lengths) <= np.iinfo(dtype).max
        ):
            prev_len = len(sequence)
            n_free = np.iinfo(dtype).max + 1 - len(lengths)
            sequence, new_rules = _replace_pairs(
                sequence, len(lengths), min(n_free, _PAIRS_PER_PASS)
            )
            rules.append(new_rules)
            lengths = np.concatenate(
                [lengths, lengths[new_rules[:, 0]] + lengths[new_rules[:, 1]]]
            )
        segment_sizes = np.add.reduceat(
            lengths[sequence], np.arange(0, len(sequence), SAMPLE_STEP)
        )
        positions = sizes_to_offsets(segment_sizes)
        return cls(
            n_terminals,
            np.concatenate(rules),
            lengths[n_terminals:],
            sequence,
            positions,
        )

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in `[start, stop)`, expanding only the symbols that cover that range."""
        stop = min(stop, int(self.positions[-1]))
        if start >= stop:
            return self.sequence[:0]
        first_sample = np.searchsorted(self.positions, start, "right") - 1
        last_sample = np.searchsorted(self.positions, stop)
        symbols = self.sequence[first_sample * SAMPLE_STEP : last_sample * SAMPLE_STEP]
        lengths = np.concatenate(
            [np.ones(self.n_terminals, np.uint32), self.expansion_lengths]
        )
        offsets = self.positions[first_sample] + sizes_to_offsets(lengths[symbols])
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, stop)
        base_offset = offsets[low]
        ids = np.empty(offsets[high] - base_offset, self.sequence.dtype)
        symbols = symbols[low:high]
        offsets = offsets[low:high] - base_offset
        # Write each symbol at its start offset, then overwrite nonterminals with their children.
        lefts, rights = self.rules.T
        while len(symbols):
            ids[offsets] = symbols
            nonterminals = np.flatnonzero(symbols >= self.n_terminals)
            rule_ids = symbols[nonterminals].astype(np.intp) - self.n_terminals
            offsets = offsets[nonterminals]
            symbols = np.concatenate([lefts[rule_ids], rights[rule_ids]])
            offsets = np.concatenate(
                [offsets, offsets + lengths[symbols[: len(rule_ids)]]]
            )
        return ids[start - base_offset : stop - base_offset]


def get_symbol_dtype(n_terminals: int) -> np.dtype:
    """Return little-endian uint16 if it leaves at least 4096 values for rules, else uint32."""
    return np.dtype("<u2" if n_terminals <= 2**16 - 2**12 else "<u4")


def _replace_pairs(
    sequence: np.ndarray, next_symbol: int, max_rules: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the new sequence and up to `max_rules` new rules."""
    width = sequence.itemsize
    pair_dtype = np.dtype(f"<u{2 * width}")
    if len(sequence) <= _MIN_COUNT:
        return sequence, sequence[:0].reshape(0, 2)
    pairs = np.ndarray(len(sequence) - 1, pair_dtype, sequence, strides=(width,)).copy()
    unique_pairs, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= _MIN_COUNT)
    # Break ties by hash. Breaking them by value would replace only one pair per ascending run.
    tiebreakers = mix_hashes(unique_pairs[frequent].astype(np.uint64))
    top_pairs = unique_pairs[
        frequent[np.lexsort((tiebreakers, -counts[frequent]))[:max_rules]]
    ]

    # Resolve overlaps in favor of the more frequent pair, or the leftmost in a run of one symbol.
    rank = pc.index_in(pairs, pa.array(top_pairs)).fill_null(len(top_pairs)).to_numpy()
    is_candidate = rank < len(top_pairs)
    is_candidate[1:] &= rank[1:] <= rank[:-1]
    is_candidate[:-1] &= rank[:-1] <= rank[1:]
    positions = select_alternate_positions(np.flatnonzero(is_candidate))
    is_used = np.bincount(rank[positions], minlength=len(top_pairs)) > 0
    sequence[positions] = (next_symbol - 1 + np.cumsum(is_used)).astype(sequence.dtype)[
        rank[positions]
    ]
    keep_mask = np.ones(len(sequence), bool)
    keep_mask[positions + 1] = False
    return np.compress(keep_mask, sequence), top_pairs[is_used].view(
        sequence.dtype
    ).reshape(-1, 2)
