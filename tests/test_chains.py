"""Test the deduplication and overlap merging rules against hand-computed cases."""

from tests.helpers import (
    at,
    to_multiset,
    create_df,
    raw,
    collect_records,
    trip,
    to_trip_multiset,
)
from tripflow.operators import chains
from tripflow.operators.cleaning import clean
from tripflow.operators.duplicates import dedupe
from tripflow.operators.pairs import find_self_overlaps
from tripflow.queries import inputs, migration
from tripflow.schemas import RAW_TRIPS, STORED_TRIPS
from tripflow.staging import stage


def build_trip_histories(spark, trips):
    return chains.trip_histories(create_df(spark, STORED_TRIPS, trips))


def test_dedupe_keeps_second_shortest_ride_per_key(spark):
    minutes_by_user = {1: [5], 2: [5, 9], 3: [100, 9, 20], 4: [5, 5, 9]}
    rows = [raw(0, end, user) for user, ends in minutes_by_user.items() for end in ends]
    rows.append(raw(user=1, duration="n/a"))
    deduped_df = dedupe(clean(create_df(spark, RAW_TRIPS, rows)))
    assert {
        row.user_id: row.duration_s // 60 for row in collect_records(deduped_df)
    } == {
        1: 5,
        2: 9,
        3: 20,
        4: 5,
    }


def test_dedupe_breaks_duration_ties_by_other_columns(spark):
    rows = [raw(period_code=code) for code in (None, "b", "a")]
    rows += [raw(user=2, origin_station=station) for station in ("10", "9", "100")]
    deduped_df = dedupe(clean(create_df(spark, RAW_TRIPS, rows)))
    assert to_multiset(
        deduped_df.select("period_code", "origin_station")
    ) == to_multiset([("b", 1), ("202303", 10)])


def test_merge_chains_uses_previous_end_not_max_end(spark):
    adjacent = [
        trip(0, 30, 1, period_code=None),
        trip(30, 60, 1, origin_station=8, dest_station=9),
    ]
    disjoint = [trip(0, 29.99, 2), trip(30, 60, 2)]
    nested = [trip(0, 120, 3), trip(10, 20, 3), trip(60, 70, 3)]
    merged_df = chains.merge_chains(
        build_trip_histories(spark, adjacent + disjoint + nested)
    )
    assert to_trip_multiset(merged_df) == to_multiset(
        [
            trip(0, 60, 1, period_code=None, dest_station=9),
            *disjoint,
            trip(0, 20, 3),
            trip(60, 70, 3),
        ]
    )


def test_union_overlaps_preserves_time_lost_by_chain_merge(spark):
    trips = [trip(0, 120, dest_station=7), trip(10, 20), trip(60, 70)]
    assert to_trip_multiset(
        chains.union_overlaps(build_trip_histories(spark, trips))
    ) == to_multiset(trips[:1])
    assert to_multiset(
        chains.find_shortened_chains(build_trip_histories(spark, trips))
    ) == to_multiset([(1, at(0), at(20), at(120), 2, 6000, True)])


def test_chain_spanning_many_slices_merges_into_one_trip(spark, limit_tasks):
    limit_tasks(10)
    merged_df = chains.merge_chains(
        build_trip_histories(spark, [trip(m, m + 1) for m in range(100)])
    )
    assert to_multiset(
        merged_df.select("start_ts", "end_ts", "n_trips")
    ) == to_multiset([(at(0), at(100), 100)])


def test_migrated_trips_do_not_overlap_and_merge_is_idempotent(spark, awkward_dir):
    migrated_df = stage(migration.migrate(spark, awkward_dir))
    assert find_self_overlaps(migrated_df).isEmpty()
    assert to_trip_multiset(
        chains.merge_chains(chains.trip_histories(migrated_df))
    ) == to_multiset(migrated_df)


def test_migration_is_independent_of_row_order_time_zone_and_ansi_mode(
    spark, awkward_dir, configure
):
    expected = to_multiset(migration.migrate(spark, awkward_dir))
    configure("spark.sql.session.timeZone", "Pacific/Chatham")
    configure("spark.sql.ansi.enabled", "false")
    shuffled_df = (
        inputs.read_raw_rows(spark, awkward_dir)
        .repartition(5)
        .sortWithinPartitions("duration")
    )
    assert to_multiset(chains.migrate_rides(clean(shuffled_df))) == expected
