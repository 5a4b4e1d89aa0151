"""Test hash lookup, grouping and aggregation against simple reference implementations."""

from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tripflow.llm.arrays import GOLDEN_RATIO
from tripflow.llm.blocks import sum_by_key
from tripflow.llm.hash_index import HashIndex, group_hashes

# Adversarial input: after remixing, these differ only in their low bits and collide on one slot.
COLLIDING_HASHES = st.integers(0, 20).map(
    lambda n: n * pow(int(GOLDEN_RATIO), -1, 2**64) % 2**64
)
HASH_ARRAYS = st.lists(COLLIDING_HASHES | st.integers(0, 2**64 - 1)).map(
    lambda hashes: np.array(hashes, np.uint64).view(np.int64)
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


@deterministic_settings
@given(HASH_ARRAYS, HASH_ARRAYS)
def test_lookup_returns_first_position_or_minus_one(indexed_hashes, other_hashes):
    first_positions = {
        value: position for position, value in reversed([*enumerate(indexed_hashes)])
    }
    lookups = np.concatenate([other_hashes, indexed_hashes, [0, -1]])
    assert HashIndex(indexed_hashes)(lookups).tolist() == [
        first_positions.get(value, -1) for value in lookups
    ]


@deterministic_settings
@given(HASH_ARRAYS)
def test_equal_hashes_form_exactly_one_group(hashes):
    order, is_group_start = group_hashes(hashes)
    groups = np.split(order, np.flatnonzero(is_group_start))[1:]
    expected = [np.flatnonzero(hashes == value) for value in set(hashes)]
    assert sorted(map(list, groups)) == sorted(map(list, expected))


def test_sum_by_key_aggregates_across_chunks():
    entries = np.random.default_rng(0).integers(-100, 100, (3, 100_000))
    expected = Counter()
    for key_a, key_b, count in entries.T.tolist():
        expected[key_a, key_b] += count
    totals = sum_by_key(np.array_split(entries, 7, axis=1), 2)
    assert sorted(totals.T.tolist()) == sorted(
        [*key, count] for key, count in expected.items()
    )
