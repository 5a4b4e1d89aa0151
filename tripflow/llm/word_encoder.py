"""Batch-encode texts with a Hugging Face tokenizer, tokenizing each distinct word only once."""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tripflow.llm.arrays import to_list_array, flatten_lists, sizes_to_offsets

# Cache size limit. The earliest pieces seen are retained, as they tend to be the most frequent.
_MAX_CACHE_BYTES = 2**22
_WORD_LEVEL_NORMALIZERS = {"Sequence", "NFC", "Lowercase"}
# Latin letters plus optional trailing punctuation. Lower-cased letters need no further normalization.
_PLAIN_WORD_PATTERN = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&*,.:;?]*)$"
_LOWERCASE_PATTERN = re.compile("[a-zß-öø-ÿ]+")
_PROBE_TEXT = "It's  a\tSMALL\nprobe, 12 wörds . Été?! Straße#$%&*:;"


class WordEncoder:
    """Encode texts to the tokenizer's ids, without special tokens, using a bounded cache.

    A tokenizer that lower-cases, strips whitespace and splits off punctuation encodes each word
    independently, so its results can be cached. If a probe text shows that the tokenizer behaves
    differently, the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.n_ids = max(tokenizer.get_vocab().values()) + 1
        self._pieces = pa.array([], pa.string())
        self._piece_ids = pa.array([], pa.list_(pa.int32()))
        self._model = tokenizer.model
        pre_tokenizer = tokenizer.pre_tokenizer
        self._wordwise = bool(pre_tokenizer) and _is_word_level_normalizer(
            json.loads(tokenizer_json)["normalizer"]
        )
        if self._wordwise:
            letters = filter(_LOWERCASE_PATTERN.match, map(chr, range(256)))
            self._spelling = {
                ord(c): pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters
            }
            self._wordwise = self.encode(pa.array([_PROBE_TEXT]))[
                0
            ].tolist() == self._ids(_PROBE_TEXT)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are treated as empty strings."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._wordwise:
            return flatten_lists(
                pa.array(map(self._ids, texts.to_pylist()), self._piece_ids.type)
            )
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids, word_offsets = flatten_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return (
            ids,
            word_offsets[sizes_to_offsets(pc.list_value_length(word_lists).to_numpy())],
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        letters, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        word_parts = [
            pc.coalesce(pc.utf8_lower(letters), words),
            punctuation.fill_null(""),
        ]
        n_cached = len(self._pieces)
        pieces = pa.concat_arrays([self._pieces, *word_parts]).dictionary_encode()
        new_ids = map(
            self._encode_piece,
            pieces.dictionary[n_cached:].to_numpy(zero_copy_only=False),
        )
        piece_ids = pa.concat_arrays(
            [self._piece_ids, pa.array(new_ids, self._piece_ids.type)]
        )
        cumulative_bytes = np.cumsum(pc.binary_length(pieces.dictionary).to_numpy())
        n_to_cache = np.searchsorted(cumulative_bytes, _MAX_CACHE_BYTES)
        self._pieces, self._piece_ids = (
            pieces.dictionary[:n_to_cache],
            piece_ids[:n_to_cache],
        )
        interleaved_indices = (
            pieces.indices[n_cached:].to_numpy().reshape(2, -1).T.ravel()
        )
        ids, offsets = flatten_lists(piece_ids.take(interleaved_indices))
        return to_list_array(ids, offsets[::2])

    def _encode_piece(self, piece: str) -> list[int]:
        if _LOWERCASE_PATTERN.fullmatch(piece):
            return [
                token.id
                for token in self._model.tokenize(piece.translate(self._spelling))
            ]
        return self._ids(piece)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _is_word_level_normalizer(step: dict | None) -> bool:
    if step is None or step.get("pattern") == {"Regex": r"\s+"}:
        return True
    return step["type"] in _WORD_LEVEL_NORMALIZERS and all(
        map(_is_word_level_normalizer, step.get("normalizers", []))
    )
