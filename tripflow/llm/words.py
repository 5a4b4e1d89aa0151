"""Split a block of texts into words, represented as byte offsets and 64-bit hashes."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tripflow.llm.arrays import flatten_texts, mix_hashes

_SPACE = ord(" ")
# Words up to this many bytes use vectorized hashing in 8-byte chunks; longer ones are hashed singly.
_SHORT_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte table that lower-cases A-Z, then maps bytes matching `separators` to spaces."""
    return re.sub(separators, b" ", bytes(range(256)).lower())


WHITESPACE_SPLIT_TABLE = _build_translation_table(rb"[\x20\x09-\x0D]")
PUNCTUATION_SPLIT_TABLE = _build_translation_table(rb"[\x00-\x2F\x3A-\x60\x7B-\x7F]")


@dataclass(frozen=True)
class Words:
    """Word boundaries in a case-folded byte buffer.

    Word `i` is `folded[starts[i]:ends[i]]`; text `t` has words `offsets[t]:offsets[t + 1]`.
    """

    folded: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, split_table: bytes) -> Words:
        """Lower-case A-Z and split `texts` into words. Null texts have no words.

        `split_table` is `WHITESPACE_SPLIT_TABLE` or `PUNCTUATION_SPLIT_TABLE`.
        """
        data, text_offsets = flatten_texts(texts)
        delimited = np.insert(data, text_offsets[:-1], _SPACE)
        folded = delimited.tobytes().translate(split_table) + b" " * 8
        is_word_byte = np.frombuffer(folded, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        offsets = np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
        return cls(folded, starts, ends, offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `prefix_bytes` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        hashes = mix_hashes(lengths.view(np.uint64))
        hashes = mix_hashes(
            hashes
            ^ (uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        )
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            chunks = (
                uint64_view[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = mix_hashes(hashes[pending] ^ chunks)
            pending = pending[remaining_bytes > 8]
        for word_index, start, length in zip(
            pending, self.starts[pending], lengths[pending]
        ):
            digest = hashlib.blake2b(self.folded[start : start + length], digest_size=8)
            hashes[word_index] = int.from_bytes(digest.digest())
        return hashes

    def passages(
        self, start_indices: np.ndarray, stop_indices: np.ndarray
    ) -> pa.StringArray:
        """Return the words in each `[start, stop)` index range, joined by single spaces."""
        spans = zip(
            self.starts[start_indices].tolist(), self.ends[stop_indices - 1].tolist()
        )
        return pa.array(
            (b" ".join(self.folded[start:end].split()) for start, end in spans),
            pa.string(),
        )
