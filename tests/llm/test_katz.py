"""Test the partitioned Katz backoff model against an in-memory textbook implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, create_corpus_df
from tripflow.llm.blocks import pack, unpack
from tripflow.llm.katz import train_katz
from tripflow.llm.katz_scoring import score_texts

END, UNKNOWN = b" end", b" unknown"


class ReferenceKatzModel:
    def __init__(self, texts: list[str | None], order: int) -> None:
        self.order = order
        self.after = defaultdict(Counter)
        for text in texts:
            for context, word in self.events(text):
                for start in range(order):
                    self.after[context[start:]][word] += 1
        self.ratio, self.weight = cache(self.ratio), cache(self.weight)

    def events(self, text: str | None) -> list[tuple]:
        words = [END] * (self.order - 1) + (text or "").encode().lower().split() + [END]
        starts = range(len(words) - self.order + 1)
        return [
            (tuple(words[i : i + self.order - 1]), words[i + self.order - 1])
            for i in starts
        ]

    def ratio(self, context_len: int, r: int) -> float:
        n = Counter(
            c
            for h, counts in self.after.items()
            if len(h) == context_len
            for c in counts.values()
        )
        if r > 5 or not n[1] or 6 * n[6] == n[1]:
            return 1
        discount = ((r + 1) * n[r + 1] / n[r] / r - 6 * n[6] / n[1]) / (
            1 - 6 * n[6] / n[1]
        )
        return discount if 0 < discount < 1 else 1

    def weight(self, context: tuple) -> tuple[dict, float]:
        counts = self.after[context]
        discounted = {
            word: c * self.ratio(len(context), c) for word, c in counts.items()
        }
        total = counts.total() + (discounted == dict(counts))
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        probs = {word: c / total for word, c in discounted.items()}
        return probs, (1 - sum(probs.values())) / (1 - lower_order_mass)

    def probability(self, context: tuple, word: bytes) -> float:
        probs, backoff_weight = (
            self.weight(context) if context in self.after else ({}, 1)
        )
        return probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def generate_skewed_texts(seed: int, n: int) -> list[str]:
    """Generate texts where one word is a third of all tokens and one bigram is in every text."""
    rng = random.Random(seed)
    return [
        " ".join(f"W{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(40)))
        + " of the"
        for _ in range(n)
    ]


def test_reference_probabilities_sum_to_one_in_every_context():
    reference = ReferenceKatzModel(generate_skewed_texts(1, 40), 3)
    for context in [h for h in reference.after if len(h) == 2] + [(UNKNOWN, b"w1")]:
        total = sum(
            reference.probability(context, word)
            for word in [*reference.after[()], UNKNOWN]
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "n_coded"), [(1, 0), (2, 10_000), (3, 20)])
def test_scores_match_reference_model(spark, order, n_coded):
    train_texts = generate_skewed_texts(1, 200) + EDGE_CASE_TEXTS[:6]
    texts = generate_skewed_texts(2, 200) + train_texts[:20] + EDGE_CASE_TEXTS
    model = train_katz(
        documents(spark, train_texts), order, task_bytes=25_000, n_coded=n_coded
    )
    assert model.tables[0].level.shards_per_wave > 1
    rows = sorted(
        collect_records(score_texts(documents(spark, texts), model, task_bytes=15_000))
    )
    reference = ReferenceKatzModel(train_texts, order)
    assert [row.score for row in rows] == pytest.approx(
        [*map(reference.score, texts)], rel=1e-7
    )


def test_aggregates_duplicate_ids_and_empty_model_has_no_vocabulary(spark):
    docs = create_corpus_df(
        spark, "documents", [(1, "a b"), (1, "a b"), (None, None), (None, "c")]
    )
    scored_df = score_texts(docs, train_katz(documents(spark, []), order=1))
    assert set(collect_records(scored_df)) == {(1, 6, 0, 0, 0), (None, 3, 0, 0, 0)}


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(2**24 - 2, 2**24)))
)
def test_pack_unpack_round_trip(columns):
    block = pack(np.array(column, np.int64) for column in columns)
    assert [column.tolist() for column in unpack(block)] == columns
