"""Test that key counting keeps task size bounded regardless of key cardinality or skew."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.helpers import at, to_multiset, create_df, collect_records
from tripflow.operators.duplicates import lone_keys, repeated_keys
from tripflow.schemas import RECEIVED_RIDES


def ride(user_id: int, duration_s: int = 60, period: str | None = "202303") -> tuple:
    """Build a synthetic ride row."""
    return period, user_id, at(0), 1, 2, duration_s


@pytest.mark.parametrize("n_keys", [1_000, 4_000])
@pytest.mark.parametrize(
    ("find_keys", "n_copies"), [(lone_keys, 1), (repeated_keys, 2)]
)
def test_partition_size_stays_bounded_as_key_count_grows(
    spark, limit_tasks, find_keys, n_copies, n_keys
):
    limit_tasks(200)
    rides_df = create_df(
        spark, RECEIVED_RIDES, [ride(user_id) for user_id in range(n_keys)] * n_copies
    )
    keys = collect_records(find_keys(rides_df).withColumn("task", spark_partition_id()))
    assert sorted(key.user_id for key in keys) == list(range(n_keys))
    # Allow some headroom: hash partitioning distributes keys only approximately evenly.
    assert max(Counter(key.task for key in keys).values()) * n_copies <= 300


def test_skewed_keys_are_fully_counted_for_identical_and_distinct_rides(
    spark, limit_tasks
):
    limit_tasks(50)
    exact_duplicates = [ride(1)] * 200
    variants = [ride(2, duration_s) for duration_s in range(200)]
    mixed = [ride(3, 5, None)] * 100 + [
        ride(3, duration_s) for duration_s in range(100)
    ]
    unskewed = [ride(4), ride(4, period=None), ride(4, period=None), ride(5)]
    rides_df = create_df(
        spark, RECEIVED_RIDES, exact_duplicates + variants + mixed + unskewed
    )
    assert to_multiset(repeated_keys(rides_df)) == to_multiset(
        [
            (1, at(0), 200, 1, 60, 60),
            (2, at(0), 200, 200, 0, 199),
            (3, at(0), 200, 101, 0, 99),
            (4, at(0), 3, 2, 60, 60),
        ]
    )
    assert to_multiset(lone_keys(rides_df)) == to_multiset([(5, at(0))])
