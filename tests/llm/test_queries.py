"""Test the queries against reference SQL, and the corpus pipeline end to end."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.helpers import to_multiset, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    assert_preserves_other_columns,
    create_corpus_df,
    prose,
    sql,
    write_corpus,
)
from tripflow.llm import queries, queries_sql
from tripflow.llm.tables import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from tripflow.staging import stage

EDGE_CASE_URLS = [
    None,
    "",
    "no-scheme.com/en/",
    "http://a.com",
    "HTTP://WWW.Example.COM/en/x?y=/z#w",
    "http://notexample.com/en/",
    "http://É.net/es/a://b",
    "http://a.net?/es/",
    "http://net/fr/",
]


@pytest.fixture(scope="module")
def mixed_dir(sample_dir, tmp_path_factory) -> str:
    """Write the sample tables plus edge-case rows and return their directory."""
    tables = {
        name: collect_records(pq.read_table(f"{sample_dir}/{name}.parquet"))
        for name in SCHEMAS
    }
    tables["documents"] += enumerate(EDGE_CASE_TEXTS[:-1] * 2, 10_000)
    tables["benchmark"] += [(900, None), (1000, "..."), (95, "two, words!")]
    tables["pages"] += enumerate(EDGE_CASE_URLS, 10_000)
    return write_corpus(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.benchmark_leaks, queries_sql.BENCHMARK_LEAKS),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
        (queries.near_duplicate_groups, queries_sql.NEAR_DUPLICATE_GROUPS),
    ],
    ids=["leaks", "quality", "near duplicates"],
)
def test_matches_sql(spark, mixed_dir, query, statement):
    expected = sql(mixed_dir, statement)
    actual = query(spark, mixed_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert to_multiset(actual) == to_multiset(expected)


def test_url_rules_match_sql(spark, mixed_dir):
    rows = collect_records(queries.url_verdicts(spark, mixed_dir))
    assert {row.verdict for row in rows} == {"allow", "block"}
    rule_matches = to_multiset((*row[:4], row.rule and row.verdict) for row in rows)
    assert rule_matches == to_multiset(sql(mixed_dir, queries_sql.FITTING_URL_RULES))


def test_unigram_scores_match_sql_and_trigrams_score_higher_on_held_out_text(
    spark, mixed_dir
):
    actual = sorted(collect_records(queries.language_model_scores(spark, mixed_dir)))
    expected = sorted(collect_records(sql(mixed_dir, queries_sql.UNIGRAM_SCORES)))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], 1e-9
    )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0


def get_reference_token_ids(
    data_dir: str, tokenizer_file: str
) -> list[tuple[int, bytes, bytes]]:
    """Return each document's ID, UTF-8 text and reference token IDs as little-endian uint32."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    docs = collect_records(
        sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY 1")
    )
    return [
        (doc_id, text.encode(), np.array(tokenizer.encode(text).ids, "<u4").tobytes())
        for doc_id, text in docs
    ]


def test_bpe_digests_match_reference_tokenizer(spark, mixed_dir):
    assert to_multiset(queries.bpe_round_trip(spark, mixed_dir)) == to_multiset(
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text).hexdigest(),
        )
        for doc_id, text, ids in get_reference_token_ids(mixed_dir, BYTE_BPE_FILE)
    )


def test_stored_token_ids_match_reference_tokenizer(spark, mixed_dir):
    expected, offset = [], 0
    for doc_id, _, ids in get_reference_token_ids(mixed_dir, WORD_BPE_FILE):
        expected.append(
            (doc_id, offset, len(ids) // 4 + 1, zlib.crc32(ids + b"\2\0\0\0"))
        )
        offset += expected[-1][2]
    assert to_multiset(queries.token_store_round_trip(spark, mixed_dir)) == to_multiset(
        expected
    )


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    # The insults and the email address are synthetic test data.
    examples = [(n, prose(n) + " nitwit dolt" * (n % 4 == 0)) for n in range(100, 200)]
    labels = [(n, 1, int(n % 4 == 0)) for n, _ in examples]
    data_dir = write_corpus(
        tmp_path, documents=examples, labels=labels, benchmark=[(1, prose(9))]
    )
    pii_text = f"{prose(4)} kim.lee@mail.example"
    rows = [
        (1, f"{prose(1)} nitwit dolt"),
        (2, prose(2)),
        (2, prose(2)),
        (3, f"{prose(2)} more"),
        (None, prose(2)),
        (4, pii_text, "en", "mail", 0),
        (5, f"{prose(5)} {prose(9, 10)}"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    docs_df, ids_by_stage = create_corpus_df(spark, "documents", rows), {}
    columns = docs_df.columns
    for name, transform in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = stage(transform(spark, docs_df, data_dir))
        ids_by_stage[name] = sorted(
            row.doc_id or 0
            for row in collect_records(docs_df)
            if (row.doc_id or 0) < 10
        )
    assert [*ids_by_stage.values()] == [
        [0, 2, 2, 3, 4, 5],
        [2, 4, 5],
        [2, 4],
        [2, 4],
        [2, 4],
    ]
    assert_preserves_other_columns(docs_df)

    rows_by_id = {row.doc_id: row for row in collect_records(docs_df)}
    assert [rows_by_id[n].text for n in sorted(rows_by_id) if n != 4] == [
        prose(2),
        *EDGE_CASE_TEXTS,
    ]
    assert "kim.lee" not in rows_by_id[4].text and rows_by_id[4].n_chars == len(
        pii_text
    )
    assert all(row.round_trips for row in rows_by_id.values())
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    assert rows_by_id[4].token_ids == tokenizer.encode(rows_by_id[4].text).ids


@pytest.mark.parametrize(
    "query",
    [
        queries.url_verdicts,
        queries.benchmark_leaks,
        queries.bpe_round_trip,
        queries.pii_surrogates,
        queries.quality_verdicts,
        queries.page_texts,
        queries.toxicity_scores,
        queries.token_store_round_trip,
        queries.language_model_scores,
        queries.near_duplicate_groups,
        corpus_pipeline.run,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
