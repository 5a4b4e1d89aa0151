"""Test streaming BPE against the tokenizers library, with arbitrary block boundaries."""

import random
from functools import cache, reduce
from itertools import accumulate, batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    create_corpus_df,
)
from tripflow.llm import bpe
from tripflow.llm.merge_list import MergeList, compute_required_lookahead
from tripflow.llm.tables import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from tripflow.llm.transducers import Decoder, Encoder

examples = settings(max_examples=100, deadline=None, derandomize=True, database=None)
EDGE_CASE_FRAGMENTS = [
    *"ast1.' \n\t\x85\u00a0é日😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "=" * 60,
]


@cache
def merges() -> MergeList:
    return MergeList.read(get_tokenizer_path(BYTE_BPE_FILE))


@cache
def library() -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))


def stream(text: str, block_bytes: int) -> tuple[list[int], int]:
    """Encode `text` in blocks and return the token ids and the peak buffer size in bytes."""
    encoder = Encoder(merges())
    ids = []
    max_buffered = 0
    for block in batched(text.encode(), block_bytes):
        ids += encoder.feed(bytes(block)).tolist()
        max_buffered = max(max_buffered, len(encoder.held))
    return ids + encoder.feed(b"", last=True).tolist(), max_buffered


@examples
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=60),
    st.integers(30, 300),
)
def test_encoding_matches_reference_tokenizer(fragments, block_bytes):
    text = "".join(fragments) * 3
    assert stream(text, block_bytes)[0] == library().encode(text).ids


@pytest.mark.parametrize("letters", ["a", " ", "0", "etaoinsh", "日本é"])
def test_encodes_long_word_in_constant_memory(letters):
    text = "".join(random.Random(0).choices(letters, k=2_000))
    ids, max_buffered = stream(text, 211)
    assert ids == library().encode(text).ids
    assert max_buffered < 2 * merges().lookahead


@examples
@given(
    st.lists(st.tuples(st.integers(), st.integers()), max_size=9),
    st.text("ab", max_size=40),
)
def test_tokens_before_lookahead_window_are_stable(index_pairs, text):
    tokens, rules = ["a", "b"], []
    for left, right in index_pairs:
        pair = tokens[left % len(tokens)], tokens[right % len(tokens)]
        if "".join(pair) not in tokens:
            rules.append(pair)
            tokens.append("".join(pair))

    def get_token_end_offsets(prefix: str) -> list[int]:
        delimited = "".join(f"<{letter}>" for letter in prefix)
        merged = reduce(
            lambda acc, rule: acc.replace("<%s><%s>" % rule, "<%s%s>" % rule),
            rules,
            delimited,
        )
        return [*accumulate(map(len, merged[1:-1].split("><")))]

    lookahead = compute_required_lookahead(rules)
    for prefix_len in range(len(text)):
        stable_ends = [
            end
            for end in get_token_end_offsets(text[:prefix_len])
            if 0 < end <= prefix_len - lookahead
        ]
        assert get_token_end_offsets(text)[: len(stable_ends)] == stable_ends


@examples
@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=30))
def test_incremental_decoding_matches_reference_tokenizer(ids):
    decoder, text = Decoder(merges().spellings), ""
    for position, token_id in enumerate(ids, start=1):
        text += decoder.feed(np.array([token_id]), last=position == len(ids))
        assert len(decoder.open_bytes) <= 3
    assert text == library().decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        MergeList.read(get_tokenizer_path(WORD_BPE_FILE))
    with pytest.raises(ValueError, match="out of order"):
        compute_required_lookahead([("ab", "c"), ("a", "b")])


def test_edge_case_rows_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "it'", "s <|endof", "text|> ", " x", " x"]
    docs = create_corpus_df(spark, "documents", [(None, text) for text in texts])
    docs = docs.selectExpr("*", "1 AS token_ids")
    result_df = bpe.decode(
        bpe.encode(docs, merges(), 20_000), merges(), "back", block_ids=7
    )
    assert_preserves_other_columns(result_df)
    rows = collect_records(result_df)
    assert [row.back for row in rows] == [text or "" for text in texts]
    assert [row.token_ids for row in rows] == [
        library().encode(row.back).ids for row in rows
    ]


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = spark.sql(
        "SELECT explode(array(NULL, array(64, NULL, -1, 99999, 65))) AS token_ids"
    )
    assert [
        row.text for row in collect_records(bpe.decode(token_ids_df, merges()))
    ] == ["", "ab"]
