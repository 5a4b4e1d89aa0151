"""Test benchmark contamination detection against a brute-force sliding-window search."""

import random
import re

import numpy as np

from tests.helpers import to_multiset, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    create_corpus_df,
    prose,
)
from tripflow.llm import winnowing
from tripflow.llm.winnowing import drop_leaks, find_leaks, winnow


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def search(
    text: str | None, items: list[tuple], window: int
) -> tuple[set[int], list[str]]:
    words = split_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split_words(item)
        size = min(window, len(item))
        ngrams = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} - {()}
        for start in range(len(words)):
            if tuple(words[start : start + size]) in ngrams:
                matched_positions.update(range(start, start + size))
                matched_ids.add(str(item_id))
    return matched_positions, sorted(matched_ids)


def test_matches_brute_force_with_saturated_prefilter(spark, limit_tasks, monkeypatch):
    limit_tasks(200)
    monkeypatch.setattr(winnowing, "_MAX_SCREEN_BITS", 64)
    rng = random.Random(1)
    sentences = [
        " ".join(rng.choices(["a", "B,", "é"], k=rng.randint(5, 40))) for _ in range(70)
    ]
    texts = sentences[:60] + EDGE_CASE_TEXTS
    items = [
        *enumerate(
            [*sentences[60:], "words", "x" * 70_000, "again " * 9, prose(-1, 8)], 5
        )
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_corpus_df(spark, "benchmark", items), window=7
    )
    for row, text in zip(sorted(collect_records(leaks_df)), texts, strict=True):
        positions, item_ids = search(text, items, 7)
        assert {
            i for span in row.spans for i in range(span["start"], span["stop"])
        } == positions
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(split_words(text)),
            len(positions),
            item_ids,
        )


def test_fingerprint_density_is_about_one_third():
    hashes = np.random.default_rng(0).integers(2**64, size=30_000, dtype=np.uint64)
    positions, _ = winnow(hashes, np.arange(len(hashes) - 9), 10)
    assert 0.32 < len(set(positions)) / len(hashes) < 0.35


def test_null_and_duplicate_ids(spark):
    leaked_text = f"{prose(1)} {prose(2, 10)}"
    docs_df = create_corpus_df(
        spark,
        "documents",
        [(1, leaked_text), (1, leaked_text), (1, prose(1)), (None, leaked_text)],
    )
    benchmark_df = create_corpus_df(
        spark, "benchmark", [(7, prose(2)), (7, prose(2)), (None, prose(2))]
    )
    leaks_df = find_leaks(docs_df, benchmark_df).selectExpr(
        "doc_id", "n_hit", "size(item_ids)"
    )
    assert to_multiset(leaks_df) == to_multiset(
        [(1, 10, 1), (1, 10, 1), (1, 0, 0), (None, 10, 1)]
    )
    clean_df = drop_leaks(docs_df, benchmark_df)
    assert to_multiset(clean_df.select("text")) == to_multiset([(prose(1),)])
    assert_preserves_other_columns(clean_df)


def test_empty_benchmark_has_no_matches(spark):
    leaks_df = find_leaks(
        documents(spark, [prose(1)]), create_corpus_df(spark, "benchmark", [])
    )
    assert collect_records(leaks_df) == [(0, 60, [], 0, [])]
