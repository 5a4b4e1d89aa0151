"""Test order-dependent insert validation against brute-force reference implementations."""

import random

import pytest

from tests import brute_force
from tests.helpers import (
    to_multiset,
    create_df,
    insert,
    load,
    collect_records,
    to_trip_multiset,
)
from tripflow.operators.admission import validate_in_order
from tripflow.operators.contention import find_rejected_batches, find_rejected_trips
from tripflow.queries import guard, live_table, migration
from tripflow.schemas import STORED_TRIPS, TRIP_INSERTS


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def tables(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, load(data_dir, TRIP_INSERTS), load(data_dir, STORED_TRIPS)


def test_admit_in_order(spark, tables):
    data_dir, inserts, stored = tables
    outcomes = brute_force.compute_insert_outcomes(inserts, stored)
    expected = to_multiset(
        (row.arrival, row.user_id, outcomes[row.arrival]) for row in inserts
    )
    assert to_multiset(guard.admit_in_order(spark, data_dir)) == expected


def test_guarded_append(spark, tables):
    data_dir, inserts, stored = tables
    accepted_batches = brute_force.find_accepted_batches(inserts, stored)
    appended = [
        (*row[3:], row.batch_id) for row in inserts if row.batch_id in accepted_batches
    ]
    expected = to_multiset(appended + [(*row, None) for row in stored])
    assert to_multiset(guard.guarded_append(spark, data_dir)) == expected


def test_largest_admissible_set_and_backfill(spark, tables):
    data_dir, inserts, stored = tables
    accepted = brute_force.accepted(inserts, stored, brute_force.earliest_end)
    assert len(accepted) >= len(brute_force.accepted(inserts, stored))
    expected = to_multiset(
        (row.arrival, row.user_id, row.start_ts, row.end_ts) for row in accepted
    )
    assert to_multiset(guard.max_admissible_inserts(spark, data_dir)) == expected
    assert to_trip_multiset(
        live_table.table_append(spark, data_dir)
    ) == to_trip_multiset(stored + accepted)


def test_migrate_then_guard(spark, tables):
    data_dir, inserts, _ = tables
    migrated = collect_records(migration.migrate(spark, data_dir))
    appended = [
        (*row[3:], row.arrival) for row in brute_force.accepted(inserts, migrated)
    ]
    expected = to_multiset(appended + [(*row, None) for row in migrated])
    assert to_multiset(migration.migrate_then_guard(spark, data_dir)) == expected


def test_conflicting_batch_groups(spark, tables):
    data_dir, inserts, _ = tables
    valid_inserts = list(filter(brute_force.is_valid, inserts))
    history = brute_force.TripHistory(valid_inserts)
    edges = {
        (a.batch_id, b.batch_id) for a in valid_inserts for b in history.overlapping(a)
    }
    expected = brute_force.find_connected_components(
        {row.batch_id for row in inserts}, edges
    )
    assert to_multiset(guard.conflicting_batch_groups(spark, data_dir)) == to_multiset(
        expected
    )


def test_rejected_insert_does_not_block_later_inserts(spark):
    a, b, c = (0, 60), (30, 120), (90, 180)
    rows = [insert(n, *span, user=1) for n, span in enumerate([a, b, c])]
    rows += [insert(n, *span, user=2) for n, span in enumerate([b, a, c], start=3)]
    validated_df = validate_in_order(
        create_df(spark, TRIP_INSERTS, rows), create_df(spark, STORED_TRIPS, [])
    )
    assert {
        row.arrival
        for row in collect_records(validated_df)
        if row.outcome == "accepted"
    } == {0, 2, 3}


def generate_skewed_inserts() -> list:
    """Generate inserts for four riders: an overlap chain, retries, dense overlaps, no conflicts."""
    rng = random.Random(3)
    spans = [(2 * n, 2 * n + 3, 1) for n in range(110)] + [(0, 10, 2)] * 100
    starts = [rng.randrange(300) for _ in range(200)]
    spans += [(start, start + rng.choice([0, 3, 8, 20, 150]), 3) for start in starts]
    return [insert(n, *span) for n, span in enumerate([*spans, (0, 5, 4), (5, 9, 4)])]


@pytest.mark.parametrize("by_end", [False, True])
def test_rider_conflicts_exceeding_task_limit(spark, limit_tasks, by_end):
    limit_tasks(40)
    rows = generate_skewed_inserts()
    rejected_df = find_rejected_trips(
        create_df(spark, TRIP_INSERTS, rows), "arrival", earliest_end_first=by_end
    )
    sort_key = brute_force.earliest_end if by_end else lambda row: row.arrival
    expected = set(rows) - set(brute_force.accepted(rows, [], sort_key))
    assert to_multiset(rejected_df) == to_multiset([row.arrival] for row in expected)


def test_batch_conflicts_exceeding_task_limit(spark, limit_tasks):
    limit_tasks(40)
    # The first batch exceeds the task size limit. Each later batch conflicts with the next, on a
    # different rider each time, and some also conflict with the first.
    spans = [(10 * n, 10 * n + 5, 0, 0) for n in range(60)] + [
        (0, 600, 0, 9),
        (3, 4, 0, 20),
    ]
    spans += [
        (0, 5, batch + offset, batch) for batch in range(1, 45) for offset in (0, 1)
    ]
    rows = [insert(n, *span) for n, span in enumerate(spans)]
    expected = {row.batch_id for row in rows} - brute_force.find_accepted_batches(
        rows, []
    )
    rejected_df = find_rejected_batches(
        create_df(spark, TRIP_INSERTS, rows), "batch_id"
    )
    assert to_multiset(rejected_df) == to_multiset([batch] for batch in expected)


def test_independent_batch_conflicts_are_resolved_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Each group of three batches forms a conflict chain through two riders unique to that group.
    rider_offsets = {0: [0], 1: [0, 1], 2: [1]}
    spans = [
        (0, 5, batch // 3 * 2 + r, batch)
        for batch in range(60)
        for r in rider_offsets[batch % 3]
    ]
    inserts_df = create_df(
        spark, TRIP_INSERTS, [insert(n, *span) for n, span in enumerate(spans)]
    )
    rejected_df = find_rejected_batches(inserts_df, "batch_id")
    rejected_rows = collect_records(
        rejected_df.selectExpr("*", "spark_partition_id() AS task")
    )
    assert sorted(row.batch_id for row in rejected_rows) == list(range(1, 60, 3))
    assert len({row.task for row in rejected_rows}) > 1
