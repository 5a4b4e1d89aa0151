"""Tests for overlap detection across all interval relations between two trips."""

from tests.helpers import (
    at,
    to_multiset,
    create_df,
    insert,
    load,
    collect_records,
    trip,
)
from tripflow.operators import overlaps, pairs
from tripflow.operators.changes import find_overlapping_updates
from tripflow.operators.lookups import lookup_trips_at_instant, lookup_trips_by_key
from tripflow.schemas import STORED_TRIPS, TRIP_INSERTS, TRIP_LOOKUPS, TRIP_UPDATES

MICROSECOND_IN_MINUTES = 1 / 60e6

# Relation of each (start, end) interval to a stored trip from minute 60 to minute 120.
EXPECTED_RELATIONS = {
    (0, 60 - MICROSECOND_IN_MINUTES): None,
    (0, 60): "touches",
    (30, 90): "crosses",
    (30, 120): "covers",
    (0, 180): "covers",
    (60, 90): "inside",
    (60, 120): "equal",
    (60, 180): "covers",
    (75, 105): "inside",
    (90, 90): "inside",
    (90, 120): "inside",
    (90, 180): "crosses",
    (120, 120): "touches",
    (120, 180): "touches",
    (120 + MICROSECOND_IN_MINUTES, 180): None,
}


def test_trips_overlap_unless_strictly_before_or_after(spark):
    rows = [
        insert(arrival, *interval)
        for arrival, interval in enumerate(EXPECTED_RELATIONS)
    ]
    inserts_df = create_df(
        spark, TRIP_INSERTS, [*rows, insert(len(rows), 60, 120, user=2)]
    )
    stored_df = create_df(spark, STORED_TRIPS, [trip(60, 120)])
    expected = list(enumerate([*EXPECTED_RELATIONS.values(), None]))

    pairs_df = pairs.find_overlap_pairs(inserts_df, stored_df).select(
        "arrival", "relation"
    )
    assert to_multiset(pairs_df) == to_multiset(pair for pair in expected if pair[1])
    flags_df = overlaps.flag_overlaps(inserts_df, stored_df).select(
        "arrival", "hits_stored"
    )
    assert to_multiset(flags_df) == to_multiset(
        (arrival, bool(relation)) for arrival, relation in expected
    )
    counts_df = overlaps.count_overlaps(inserts_df, stored_df, n="end_ts").select(
        "arrival", "n"
    )
    assert to_multiset(counts_df) == to_multiset(flags_df)


def test_long_trip_matches_each_overlapping_trip_exactly_once(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_BLOCKS_PER_BATCH", 3)
    history = [trip(10 * n, 10 * n + 5) for n in range(500)]
    stored_df = create_df(spark, STORED_TRIPS, history)
    inserts_df = create_df(spark, TRIP_INSERTS, [insert(1, 72, 10**7)])
    pairs_df = pairs.find_overlap_pairs(inserts_df, stored_df)
    assert sorted(row.stored_start for row in collect_records(pairs_df)) == [
        t.start_ts for t in history[7:]
    ]


def test_block_skewed_by_retried_insert_uses_broadcast_join(
    spark, limit_tasks, configure, capsys
):
    limit_tasks(50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    stored_df = create_df(
        spark, STORED_TRIPS, [trip(10, 20), trip(30, 40), trip(10, 20, user=2)]
    )
    retries = [insert(n, 5, 35) for n in range(200)]
    inserts_df = create_df(spark, TRIP_INSERTS, [*retries, insert(200, 5, 35, user=2)])
    pairs_df = pairs.find_overlap_pairs(inserts_df, stored_df).select(
        "arrival", "stored_start"
    )
    pairs_df.explain()
    plan_lines = capsys.readouterr().out.splitlines()
    assert any(
        all(token in line for token in ("Broadcast", "block", "Inner"))
        for line in plan_lines
    )
    expected = [(n, at(minute)) for n in range(200) for minute in (10, 30)]
    assert to_multiset(pairs_df) == to_multiset([*expected, (200, at(10))])


def test_pruning_stored_trips_preserves_results(spark, awkward_dir, limit_tasks):
    history = load(awkward_dir, STORED_TRIPS)
    stored_df = create_df(spark, STORED_TRIPS, history)
    boundary_inserts = [
        insert(n, 0, 0, t.user_id, start_ts=instant, end_ts=instant)
        for n, t in enumerate(history[:6])
        for instant in [t.start_ts if n % 2 else t.end_ts]
    ]
    inserts_df = create_df(spark, TRIP_INSERTS, boundary_inserts)
    lookups_df = inserts_df.selectExpr(
        "arrival AS lookup_id", "user_id", "start_ts AS at_ts"
    )

    def run_queries():
        return [
            to_multiset(overlaps.flag_overlaps(inserts_df, stored_df)),
            to_multiset(overlaps.count_overlaps(inserts_df, stored_df, n="end_ts")),
            to_multiset(pairs.find_overlap_pairs(inserts_df, stored_df)),
            to_multiset(lookup_trips_at_instant(lookups_df, stored_df)),
        ]

    unpruned_results = run_queries()
    limit_tasks(200)
    assert overlaps.prune_stored_trips(stored_df, inserts_df).count() < len(history) / 2
    assert run_queries() == unpruned_results


def test_uncovered_spans_ignore_zero_duration_stored_trips(spark):
    stored_trips = [
        trip(10, 40),
        trip(20, 30),
        trip(40, 50),
        trip(60, 60),
        trip(70, 200),
        trip(5, 5, 2),
    ]
    insert_rows = [
        insert(1, 0, 100),
        insert(2, 15, 45),
        insert(3, 300, 310),
        insert(4, 0, 9, user=2),
    ]
    spans_df = pairs.find_uncovered_spans(
        create_df(spark, TRIP_INSERTS, insert_rows),
        create_df(spark, STORED_TRIPS, stored_trips),
    )
    assert to_multiset(spans_df) == to_multiset(
        [(1, 1, 1, at(0), at(10)), (1, 2, 1, at(50), at(70)), (4, 1, 2, at(0), at(9))]
    )


def test_lookups_and_updates_handle_skewed_keys(spark, limit_tasks):
    limit_tasks(20)
    history = [trip(10 * n, 10 * n + 5) for n in range(30)]
    stored_df = create_df(spark, STORED_TRIPS, history)
    lookup_rows = [(n, 1, at(0) if n < 90 else None) for n in range(140)]
    assert to_multiset(
        lookup_trips_by_key(create_df(spark, TRIP_LOOKUPS, lookup_rows), stored_df)
    ) == to_multiset(
        (n, *matched_trip)
        for n, _, start in lookup_rows
        for matched_trip in (history[:1] if start else history)
    )
    updates_df = create_df(
        spark, TRIP_UPDATES, [(n, 1, at(0), False, 2, at(n)) for n in range(100)]
    )
    counts_df = find_overlapping_updates(updates_df, stored_df).select(
        "update_id", "n_after"
    )
    assert to_multiset(counts_df) == to_multiset((n, n // 10) for n in range(10, 100))
