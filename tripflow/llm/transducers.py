"""Constant-memory streaming byte-level BPE encoder (bytes to ids) and decoder (ids to text)."""

from __future__ import annotations

import codecs
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from tripflow.llm.arrays import to_binary_array, flatten_texts
from tripflow.llm.merge_list import MergeList

# Delimiter between texts in a stream. This byte never occurs in valid UTF-8.
TEXT_END = 0xFF

_UNKNOWN, _LETTER, _NUMBER, _SYMBOL, _WHITE, _END = range(6)
# English contraction suffixes, which form separate pre-tokens.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# A pre-token boundary depends on at most this many bytes of context on either side.
_SPLIT_CONTEXT = 16


class Encoder:
    """Encodes arbitrarily chunked UTF-8, emitting each token once no later byte can change it.

    Between calls it buffers only the merge list's lookahead and a small context window, regardless
    of the length of the stream, a text or a single word.
    """

    def __init__(self, merges: MergeList) -> None:
        self._merges = merges
        self._token_bytes = pc.binary_length(merges.spellings).fill_null(0).to_numpy()
        special_tokens = sorted(merges.special_ids, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, special_tokens)) or b"(?!)")
        self._context = _SPLIT_CONTEXT + max(map(len, special_tokens), default=0)
        self._lookahead = max(merges.lookahead, self._context)
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        ascii_kinds = self._kinds_of(np.arange(128)).tobytes()
        self._byte_kinds = ascii_kinds.ljust(TEXT_END, bytes([_UNKNOWN])) + bytes(
            [_END]
        )
        self.held = b""
        self._n_emitted = 0

    def feed(self, chunk: bytes, last: bool = False) -> np.ndarray:
        """Consume `chunk` and return the newly finalized ids, or all remaining ids if `last`."""
        stream = self.held + chunk
        pending_start = self._n_emitted
        split_end = len(stream) if last else len(stream) - self._context
        ids = np.zeros(0, np.int32)
        if split_end > pending_start:
            is_start = self._piece_starts(stream)
            is_start[[pending_start, split_end]] = True
            boundaries = pending_start + np.flatnonzero(
                is_start[pending_start : split_end + 1]
            )
            pre_tokens = to_binary_array(
                np.frombuffer(stream, np.uint8), boundaries
            ).dictionary_encode()
            ids = (
                self._merges.apply(pre_tokens.dictionary)
                .take(pre_tokens.indices)
                .flatten()
                .to_numpy()
            )
        if last:
            self.held, self._n_emitted = b"", 0
            return ids

        token_ends = pending_start + np.cumsum(self._token_bytes[ids])
        n_stable = np.searchsorted(token_ends, split_end - self._lookahead, "right")
        emitted_end = int(token_ends[n_stable - 1]) if n_stable else pending_start
        n_discarded = max(0, emitted_end - self._context)
        self.held, self._n_emitted = stream[n_discarded:], emitted_end - n_discarded
        return ids[:n_stable]

    def _piece_starts(self, stream: bytes) -> np.ndarray:
        """Return a mask of the bytes that start a pre-token under the standard byte-level pattern.

        Pre-tokens are runs of letters, numbers, symbols or whitespace. The last whitespace
        character before another run is split off, and joins that run if it is a plain space.
        """
        data = np.frombuffer(stream + bytes([TEXT_END] * 4), np.uint8).copy()
        special_spans = [match.span() for match in self._special.finditer(stream)]
        for start, stop in special_spans:
            data[start:stop] = TEXT_END
        lead_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        lead_bytes = data[lead_offsets]
        kinds = np.frombuffer(
            lead_bytes.tobytes().translate(self._byte_kinds), np.uint8
        ).copy()
        multibyte_indices = np.flatnonzero(kinds == _UNKNOWN)
        kinds[multibyte_indices] = self._kinds_of(
            _decode_code_points(data, lead_offsets[multibyte_indices])
        )

        is_boundary = (kinds != np.roll(kinds, 1)) | (kinds == _END)
        is_last_whitespace = (kinds[:-1] == _WHITE) & (kinds[1:] < _WHITE)
        is_boundary[:-1] |= is_last_whitespace
        is_boundary[1:] &= ~(is_last_whitespace & (lead_bytes[:-1] == ord(" ")))
        is_start = np.zeros(len(data), bool)
        is_start[lead_offsets[np.flatnonzero(is_boundary)]] = True
        for match in _CONTRACTION.finditer(data.tobytes()):
            if is_start[match.start()]:
                is_start[match.start() + 1], is_start[match.end()] = False, True
        for start, stop in special_spans:
            is_start[start + 1 : stop] = False
        return is_start

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._kinds[code_points] == _UNKNOWN]
        ).tolist():
            self._kinds[code_point] = _classify_character(chr(code_point))
        return self._kinds[code_points]


class Decoder:
    """Incrementally decodes ids to text, buffering at most three bytes of an incomplete character.

    Invalid byte sequences are replaced with U+FFFD, and out-of-vocabulary ids are skipped.
    """

    def __init__(self, spellings: pa.LargeBinaryArray) -> None:
        self._spellings = spellings
        self.open_bytes = b""

    def feed(self, ids: np.ndarray, last: bool = False) -> str:
        """Return the characters completed by `ids`. If `last`, flush and reset for a new text."""
        valid_ids = ids[(ids >= 0) & (ids < len(self._spellings))]
        data = (
            self.open_bytes
            + flatten_texts(self._spellings.take(valid_ids))[0].tobytes()
        )
        text, n_consumed = codecs.utf_8_decode(data, "replace", last)
        self.open_bytes = data[n_consumed:]
        return text


def _decode_code_points(data: np.ndarray, lead_offsets: np.ndarray) -> np.ndarray:
    """Decode the multi-byte characters at `lead_offsets`. Truncated ones give arbitrary results."""
    first, second, third, fourth = (
        data[lead_offsets + i].astype(np.int32) for i in range(4)
    )
    bits = (
        (first & 0x1F) << 18
        | (second & 0x3F) << 12
        | (third & 0x3F) << 6
        | fourth & 0x3F
    )
    code_points = np.select(
        [first < 0xE0, first < 0xF0], [bits >> 12, bits >> 6], bits & 0x1FFFFF
    )
    is_invalid = (code_points > sys.maxunicode) | (code_points >> 11 == 0xD800 >> 11)
    return np.where(is_invalid, 0xFFFD, code_points)


def _classify_character(character: str) -> int:
    """Classify `character` using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for kind, example in ((_LETTER, "a"), (_NUMBER, "1"), (_SYMBOL, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return kind
    return _WHITE
