"""Test similarity sketches and check near-duplicate groups against an all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_corpus_df, prose
from tripflow.llm.arrays import sizes_to_offsets
from tripflow.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tripflow.llm.sketches import sketch


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "x", "y z"])
    return " ".join(words)


def brute_force_duplicate_groups(
    texts: list[str | None], size: int, threshold_pct: int
) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}
        - {()}
        for words in tokenized
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and (100 + threshold_pct) * len(a & b) >= threshold_pct * (len(a) + len(b))
    ]
    components = brute_force.find_connected_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), min_id, doc_id == min_id)
        for doc_id, min_id, _ in components
    ]


@pytest.mark.parametrize("size", [1, 4, 40, 2_000])
def test_sketch_fills_all_bins_and_estimates_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(
        2**64, size=(100, 4 * size), dtype=np.uint64
    )
    offsets = sizes_to_offsets(np.full(100, 3 * size))
    sketches_a = sketch(elements[:, :-size].ravel(), offsets, 128)
    sketches_b = sketch(elements[:, size:].ravel(), offsets, 128)
    assert sketches_a.max() < np.iinfo(np.uint64).max
    jaccard_estimates = (sketches_a == sketches_b).mean(axis=1)
    assert jaccard_estimates.mean() == pytest.approx(0.5, abs=0.015)
    assert jaccard_estimates.std() < 1.2 * np.sqrt(0.25 / 128)


def test_groups_match_brute_force(spark, limit_tasks):
    limit_tasks(150)
    rng = random.Random(1)
    near_threshold = [
        apply_random_edits(prose(1, 100), rng.randint(1, 3), rng) for _ in range(150)
    ]
    transitive_chain = [
        " ".join(prose(2, 400).split()[start : start + 100])
        for start in range(0, 300, 10)
    ]
    with_shared_prefix = [
        f"{prose(3, 80)} {prose(100 + n, 8 + n % 8)}" for n in range(60)
    ]
    long_near_duplicate = apply_random_edits(EDGE_CASE_TEXTS[-1], 100, rng)
    texts = [
        *near_threshold,
        *transitive_chain,
        *with_shared_prefix,
        *[prose(4)] * 200,
        long_near_duplicate,
    ]
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    assert to_multiset(find_near_duplicates(documents(spark, texts))) == to_multiset(
        brute_force_duplicate_groups(texts, 5, 80)
    )


def test_threshold_is_inclusive_and_allows_null_or_duplicate_ids(spark):
    words = [f"w{n}" for n in range(20)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:17], words[4:])
    )
    rows = [
        (None, full_text),
        (5, full_text),
        (5, full_text),
        (7, at_threshold),
        (7, below_threshold),
        (None, "alone"),
    ]
    result_df = find_near_duplicates(
        create_corpus_df(spark, "documents", rows), SimilarityConfig(1, 85)
    )
    assert to_multiset(result_df.drop("n_shingles")) == to_multiset(
        [
            (None, 5, False),
            *[(5, 5, True)] * 2,
            (7, 5, False),
            (7, 7, True),
            (None, None, True),
        ]
    )
