"""Round-trip tests for Re-Pair compression and the token store."""

from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus_df, prose
from tripflow.llm.grammar import Grammar
from tripflow.llm.tables import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from tripflow.llm.token_shards import read_documents, read_range, write_token_store


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.integers(1, 40),
    st.integers(1, 6_000),
    st.sampled_from([40, 61_440, 70_000]),
    st.data(),
)
def test_any_range_expands_to_original_ids(n_distinct, n_ids, n_terminals, data):
    ids = (
        n_terminals - 1 - np.random.default_rng(n_ids).integers(n_distinct, size=n_ids)
    )
    grammar = Grammar.compress(ids, n_terminals)
    start, stop = (data.draw(st.integers(0, n_ids + 5)) for _ in range(2))
    assert np.array_equal(grammar.expand(0, n_ids), ids)
    assert np.array_equal(grammar.expand(start, stop), ids[start:stop])


def test_most_frequent_pair_is_first_rule_and_repeats_are_compressed():
    assert Grammar.compress(np.array([1, 2, 3, 1, 2, 4] * 5), 5).rules[0].tolist() == [
        1,
        2,
    ]
    grammar = Grammar.compress(np.tile(np.arange(100), 1_000), 100)
    assert len(grammar.sequence) + 2 * len(grammar.rules) < 400


def test_rule_count_is_capped_by_symbol_space():
    ids = np.random.default_rng(0).integers(100, size=300_000)
    grammar = Grammar.compress(ids, 61_440)
    assert len(grammar.rules) == 2**16 - 61_440
    assert np.array_equal(grammar.expand(0, len(ids)), ids)


@pytest.mark.parametrize("name", [WORD_BPE_FILE, BYTE_BPE_FILE])
def test_store_matches_reference_token_ids_in_order(spark, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ^ b^ <|endoftext|> ΟΔΟΣ e\u0301 \u0301",
        *map(prose, range(30)),
    ]
    sorted_docs = [*enumerate(texts, -3), (99, "twice"), (99, "twice"), (None, "last")]
    docs_df = create_corpus_df(spark, "documents", sorted_docs[::-1])
    store_dir = str(tmp_path)
    write_token_store(
        docs_df, store_dir, get_tokenizer_path(name), end_id=2, shard_text_bytes=2_000
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, store_dir, get_tokenizer_path(name), end_id=2)

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [[*tokenizer.encode(text or "").ids, 2] for _, text in sorted_docs]
    rows = sorted(
        collect_records(read_documents(spark, store_dir)), key=lambda row: row.start
    )
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in sorted_docs]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == expected
    assert [row.start + row.n_tokens for row in rows] == [
        *accumulate(map(len, expected))
    ]

    all_ids = [*chain(*expected)]
    start = len(all_ids) - 9_000
    stop = len(all_ids) - 50
    chunks = sorted(collect_records(read_range(spark, store_dir, start, stop)))
    assert len(chunks) > 2 and chunks[0].start == start
    assert (
        np.frombuffer(b"".join(row.ids for row in chunks), "<u4").tolist()
        == all_ids[start:stop]
    )
    assert read_range(spark, store_dir, len(all_ids), len(all_ids) + 9).isEmpty()
