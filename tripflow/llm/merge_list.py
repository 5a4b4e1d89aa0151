"""Load and apply byte-level BPE merges, and compute the lookahead they require."""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripflow.llm.arrays import (
    to_list_array,
    select_alternate_positions,
    flatten_texts,
    sizes_to_offsets,
    offsets_to_segment_ids,
)

# Bytes that a tokenizer file stores as their own code point. The rest map to code points from 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Pieces up to this many bytes are merged in vectorized rounds; longer ones individually with a heap.
_SHORT_PIECE = 48


def compute_required_lookahead(merges: Sequence[tuple[str, str]]) -> int:
    """Return how many trailing bytes of a prefix may tokenize differently when text is appended.

    Appended text affects earlier tokens through a chain of merges of increasing rank, each of which
    consumes one more token to the left (Berglund and van der Merwe, "Formalizing BPE tokenization",
    2023). A single pass in rank order therefore finds the longest unstable suffix that can start
    with each token. This requires every token to be created exactly once, before it is used;
    any other merge list raises a ValueError.
    """
    lookahead_by_token: dict[str, int] = defaultdict(int)
    merged_tokens: set[str] = set()
    for left, right in merges:
        undefined_tokens = [
            token
            for token in (left, right)
            if len(token) > 1 and token not in merged_tokens
        ]
        if undefined_tokens or left + right in merged_tokens:
            raise ValueError(f"the merge of {left!r} and {right!r} is out of order")
        merged_tokens.add(left + right)
        lookahead_by_token[left] = lookahead_by_token[left + right] = max(
            lookahead_by_token[left], len(left) + lookahead_by_token[right]
        )
    return max(lookahead_by_token.values(), default=0)


@dataclass(frozen=True)
class MergeList:
    """BPE merge rules, where the merge of rank `r` replaces `pairs[r]` with token ID `merged[r]`."""

    spellings: pa.LargeBinaryArray
    byte_ids: np.ndarray
    pairs: pa.Int64Array
    merged: np.ndarray
    special_ids: dict[bytes, int]
    lookahead: int

    @classmethod
    def read(cls, path: str) -> MergeList:
        """Read a byte-level BPE file in the Hugging Face `tokenizers` format."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        unprintable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable_bytes)}
        special_ids = {
            token["content"].encode(): token["id"] for token in spec["added_tokens"]
        }
        id_to_bytes = {
            id_: bytes(map(char_to_byte.get, token)) for token, id_ in vocab.items()
        }
        id_to_bytes |= {id_: text for text, id_ in special_ids.items()}
        return cls(
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.large_binary()
            ),
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            pairs=pa.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], pa.int64()
            ),
            merged=np.array([vocab[left + right] for left, right in merges], np.int64),
            special_ids=special_ids,
            lookahead=compute_required_lookahead(merges),
        )

    def apply(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Return the token IDs of each piece after applying all merges."""
        is_special = pc.is_in(pieces, pa.array(self.special_ids.keys(), pieces.type))
        needs_fallback = pc.or_(
            is_special, pc.greater(pc.binary_length(pieces), _SHORT_PIECE)
        )
        ids = self._merge_in_rounds(pieces.filter(pc.invert(needs_fallback)))
        if not needs_fallback.true_count:
            return ids
        ranks = {pair: rank for rank, pair in enumerate(self.pairs.to_numpy().tolist())}
        fallback_ids = [
            (
                [self.special_ids[piece]]
                if piece in self.special_ids
                else self._merge(piece, ranks)
            )
            for piece in pieces.filter(needs_fallback).to_pylist()
        ]
        combined_ids = pa.concat_arrays([ids, pa.array(fallback_ids, ids.type)])
        return combined_ids.take(pc.sort_indices(pc.sort_indices(needs_fallback)))

    def _merge_in_rounds(self, pieces: pa.LargeBinaryArray) -> pa.ListArray:
        """Apply each piece's lowest-rank merge once per round, until no merges remain."""
        data, offsets = flatten_texts(pieces)
        ids = self.byte_ids[data]
        piece_indices = offsets_to_segment_ids(offsets)
        no_merge = len(self.merged)
        done_ids = [ids[:0]]
        done_piece_indices = [piece_indices[:0]]
        while len(ids):
            matches = pc.index_in(ids << 32 | np.roll(ids, -1), self.pairs)
            ranks = matches.fill_null(no_merge).to_numpy().copy()
            bounds = np.flatnonzero(np.diff(piece_indices, prepend=-1, append=-1))
            ranks[bounds[1:] - 1] = no_merge
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            is_active = min_ranks != no_merge
            done_ids.append(ids[~is_active])
            done_piece_indices.append(piece_indices[~is_active])
            merge_positions = select_alternate_positions(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            ids[merge_positions] = self.merged[ranks[merge_positions]]
            is_active[merge_positions + 1] = False
            remaining = np.flatnonzero(is_active)
            ids = ids[remaining]
            piece_indices = piece_indices[remaining]
        piece_indices = np.concatenate(done_piece_indices)
        ids = np.concatenate(done_ids, dtype=np.int32)[
            np.argsort(piece_indices, kind="stable")
        ]
        return to_list_array(
            ids, sizes_to_offsets(np.bincount(piece_indices, minlength=len(pieces)))
        )

    def _merge(self, piece: bytes, ranks: dict[int, int]) -> list[int]:
        ids = [*self.byte_ids[list(piece)].tolist(), -1]
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(piece)))
        pairs = enumerate(left << 32 | right for left, right in pairwise(ids))
        heap = sorted((ranks[pair], pos) for pos, pair in pairs if pair in ranks)
        while heap:
            rank, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if ranks.get(ids[pos] << 32 | ids[right_pos]) != rank:
                continue
            ids[pos], ids[right_pos] = int(self.merged[rank]), -1
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left_pos in (prev_pos[pos], pos):
                if (
                    left_pos >= 0
                    and (pair := ids[left_pos] << 32 | ids[next_pos[left_pos]]) in ranks
                ):
                    heapq.heappush(heap, (ranks[pair], left_pos))
        return [id_ for id_ in ids if id_ >= 0]


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer["use_regex"]
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token[option]
            for token in spec["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
