"""Tests for batch job output, quarantine handling and idempotency."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.helpers import (
    at,
    to_multiset,
    create_df,
    insert,
    load,
    raw,
    trip,
    to_trip_multiset,
)
from tripflow.errors import BadRowsError, InsertsRejectedError, TableExistsError
from tripflow.operators.versions import trips_as_of
from tripflow.plans import inserts, maintenance, migration
from tripflow.plans.monthly_files import publish_monthly_files
from tripflow.queries import live_table
from tripflow.schemas import (
    QUARANTINE,
    RAW_TRIPS,
    REFUSED_BATCHES,
    REFUSED_INSERTS,
    REFUSED_TRIPS,
    REFUSED_UPDATES,
    STAGED_RIDES,
    STORED_TRIPS,
    TRIP_INSERTS,
    TRIP_UPDATES,
    TRIPS,
    Table,
)
from tripflow.sources.deliveries import read_exports

# The corrupted values are synthetic test data.
INVALID_ROW = raw(user_id="guest")
EXPORT_ROWS = [raw(0, 30), raw(20, 60), INVALID_ROW, raw(duration="n/a")]


@pytest.fixture
def live(spark, store):
    """Return a store seeded with a single trip from minute 0 to minute 60."""
    migration.adopt_trips(
        create_df(spark, STORED_TRIPS, [trip(0, 60)]), store, check=False
    )
    return store


def test_migration_quarantines_invalid_rows_and_is_idempotent(spark, store, shared):
    migration.migrate(create_df(spark, RAW_TRIPS, EXPORT_ROWS), store)
    migration.migrate(create_df(spark, RAW_TRIPS, EXPORT_ROWS), store)
    with pytest.raises(TableExistsError):
        migration.migrate(
            create_df(spark, RAW_TRIPS, [raw(user=2)]), store, job="another"
        )

    assert to_trip_multiset(store.read(TRIPS)) == to_multiset([trip(0, 60)])
    assert to_multiset(store.read(QUARANTINE)) == to_multiset(
        [(*INVALID_ROW, "bad_id")]
    )
    assert list(shared.iterdir()) == []


def test_strict_migration_fails_on_invalid_rows_but_allows_dropped_rows(spark, store):
    with pytest.raises(BadRowsError) as exc_info:
        migration.migrate(create_df(spark, RAW_TRIPS, EXPORT_ROWS), store, strict=True)
    assert (exc_info.value.count, exc_info.value.examples[0].user_id) == (1, "guest")
    assert not list(Path(store.path).rglob("*.parquet"))

    migration.migrate(
        create_df(spark, RAW_TRIPS, set(EXPORT_ROWS) - {INVALID_ROW}),
        store,
        strict=True,
    )
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset([trip(0, 60)])


@pytest.mark.parametrize(
    "trips", [[trip(0, 1), trip(0, 2)], [trip(1, 0)], [trip(0, 1, dest_station=None)]]
)
def test_adopt_trips_rejects_constraint_violations(spark, store, trips):
    with pytest.raises(BadRowsError):
        migration.adopt_trips(create_df(spark, STORED_TRIPS, trips), store)
    assert not store.has_table(TRIPS)


def test_restart_skips_completed_migration_and_does_not_duplicate_inserts(spark, store):
    export_df = create_df(spark, RAW_TRIPS, EXPORT_ROWS)
    inserts_df = create_df(
        spark, TRIP_INSERTS, [insert(1, 60, 70), insert(2, 61, 70), insert(3, 61, 70)]
    )
    failing_predicate = "raise_error('stopped for the test') IS NULL"
    with pytest.raises(Exception, match="stopped for the test"):
        migration.migrate_then_guard(
            export_df, inserts_df.filter(failing_predicate), store, job="monday"
        )
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset([trip(0, 60)])

    for _ in range(2):
        migration.migrate_then_guard(
            export_df.filter(failing_predicate), inserts_df, store, job="monday"
        )
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        [trip(0, 60), trip(61, 70)]
    )
    assert to_multiset(
        store.read(REFUSED_INSERTS).select("arrival", "reason")
    ) == to_multiset([(1, "overlaps_stored"), (3, "overlaps_accepted")])


@pytest.mark.parametrize(
    ("offender", "reason"),
    [
        (insert(2, 9, 8, user=2), "end_before_start"),
        (insert(2, 90, 100), "overlaps_earlier"),
        (insert(2, 60, 70), "overlaps_stored"),
    ],
)
def test_insert_all_is_atomic(spark, live, offender, reason):
    valid_row = insert(1, 100, 110)
    with pytest.raises(
        InsertsRejectedError, match=f"1 rows offend.*arrival 2: {reason}"
    ):
        inserts.insert_all(
            create_df(spark, TRIP_INSERTS, [valid_row, offender]), live, job="monday"
        )
    assert to_multiset(live.read(REFUSED_INSERTS)) == to_multiset([(*offender, reason)])
    inserts.insert_all(create_df(spark, TRIP_INSERTS, [valid_row]), live, job="monday")
    assert to_trip_multiset(live.read(TRIPS)) == to_multiset(
        [trip(0, 60), trip(100, 110)]
    )


@pytest.mark.parametrize(
    "job",
    [
        inserts.insert_all,
        inserts.insert_by_key,
        inserts.insert_in_order,
        inserts.insert_batches,
        inserts.backfill,
        inserts.merge_inserts,
        maintenance.apply_updates,
        migration.clean_export,
    ],
)
def test_recurring_jobs_require_job_name_so_new_rows_are_not_skipped(spark, store, job):
    with pytest.raises(TypeError, match="job"):
        job(create_df(spark, TRIP_INSERTS, []), store)


def test_clean_export_writes_valid_rows_once(spark, store, shared):
    migration.clean_export(
        create_df(spark, RAW_TRIPS, EXPORT_ROWS), store, job="monday"
    )
    assert (store.read(STAGED_RIDES).count(), store.read(QUARANTINE).count()) == (2, 1)
    assert not shared.exists()
    assert not list(Path(store.path, "_pending").iterdir())


def test_append_export_rejects_overlaps_and_is_idempotent(spark, live):
    export_rows = [raw(50, 70), raw(100, 110), raw(105, 120), INVALID_ROW]
    for invalid_export in (export_rows, export_rows[:-1]):
        with pytest.raises(BadRowsError):
            migration.append_export(
                create_df(spark, RAW_TRIPS, invalid_export), live, strict=True
            )
    assert len(live.parts()) == 1

    for rows in (export_rows, export_rows[::-1], [raw(200, 210)]):
        migration.append_export(create_df(spark, RAW_TRIPS, rows), live)
    assert to_trip_multiset(live.read(TRIPS)) == to_multiset(
        [trip(0, 60), trip(100, 120), trip(200, 210)]
    )
    assert to_multiset(live.read(REFUSED_TRIPS)) == to_multiset(
        [(*trip(50, 70), "overlaps_stored")]
    )
    assert to_multiset(live.read(QUARANTINE)) == to_multiset([(*INVALID_ROW, "bad_id")])


def test_insert_by_key_allows_overlaps_and_reports_constraint_violations(spark, live):
    rows = [insert(1, 0, 5), insert(2, 1, 5), insert(3, 1, 9), insert(4, 9, 8)]
    rows.append(insert(5, 7, 8, user_id=None))
    inserts.insert_by_key(create_df(spark, TRIP_INSERTS, rows), live, job="monday")
    assert to_trip_multiset(live.read(TRIPS)) == to_multiset([trip(0, 60), trip(1, 5)])
    assert to_multiset(
        live.read(REFUSED_INSERTS).select("arrival", "reason")
    ) == to_multiset(
        [
            (1, "duplicate_key"),
            (3, "duplicate_key"),
            (4, "end_before_start"),
            (5, "null_user_id"),
        ]
    )


def test_batches_are_rejected_atomically_and_replay_adds_no_trips(spark, live):
    batches = {
        1: [(100, 110), (130, 120)],
        2: [(100, 110), (110, 120)],
        3: [(100, 110), (50, 70)],
        4: [(100, 110), (200, 210)],
        5: [(210, 220), (300, 310)],
        6: [(300, 310)],
    }
    insert_args = [
        (*interval, 1, batch_id)
        for batch_id, intervals in batches.items()
        for interval in intervals
    ]
    inserts_df = create_df(
        spark, TRIP_INSERTS, [insert(n, *args) for n, args in enumerate(insert_args)]
    )
    inserts.insert_batches(inserts_df, live, job="monday")
    assert to_multiset(
        live.read(REFUSED_BATCHES).select("batch_id", "reason")
    ) == to_multiset(
        [
            (1, "invalid"),
            (2, "overlaps_itself"),
            (3, "overlaps_stored"),
            (5, "overlaps_accepted"),
        ]
    )
    inserts.insert_batches(inserts_df, live, job="again")
    assert to_trip_multiset(live.read(TRIPS)) == to_multiset(
        [trip(0, 60), trip(100, 110), trip(200, 210), trip(300, 310)]
    )


def test_merge_inserts_is_idempotent(spark, live):
    inserts_df = create_df(spark, TRIP_INSERTS, [insert(1, -10, 200)])
    for _ in range(2):
        inserts.merge_inserts(inserts_df, live, job="monday")
    assert to_trip_multiset(live.read(TRIPS)) == to_multiset([trip(-10, 60)])


def test_updates_skip_overlap_check_and_repair_merges_resulting_overlaps(spark, store):
    migration.adopt_trips(
        create_df(spark, STORED_TRIPS, [trip(m, m + 5) for m in (0, 10, 20)]), store
    )
    reason_by_update = {
        (1, 1, at(0), False, 7, at(12)): None,
        (2, 1, at(0), False, None, at(9)): "null_dest_station",
        (3, 1, at(0), False, 7, None): "null_end_ts",
        (4, 1, at(0), False, 7, at(-1)): "end_before_start",
        (5, 1, at(20), True, None, None): None,
        (6, 1, at(20), False, 7, at(30)): "already_removed",
        (7, 1, at(99), True, None, None): "unknown_key",
        (8, None, at(0), True, None, None): "null_key",
    }
    for _ in range(2):
        maintenance.apply_updates(
            create_df(spark, TRIP_UPDATES, reason_by_update), store, job="monday"
        )
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        [trip(0, 12, dest_station=7), trip(10, 15)]
    )
    expected_rejected = [
        (*update, reason) for update, reason in reason_by_update.items() if reason
    ]
    assert to_multiset(store.read(REFUSED_UPDATES)) == to_multiset(expected_rejected)

    maintenance.repair_overlaps(store, job="repair")
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset([trip(0, 15)])


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_guarded_updates_match_brute_force(spark, request, limit_tasks, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "awkward_dir":
        limit_tasks(40)
    updates = load(data_dir, TRIP_UPDATES)
    stored_trips = load(data_dir, STORED_TRIPS)
    expected = brute_force.apply_guarded_updates(updates, stored_trips)
    assert any(n_blocked for *_, n_blocked in expected)
    assert to_multiset(live_table.guarded_updates(spark, data_dir)) == to_multiset(
        expected
    )


def test_guarded_update_cannot_reintroduce_overlap_until_other_trip_is_cancelled(
    spark, store
):
    migration.adopt_trips(
        create_df(spark, STORED_TRIPS, [trip(0, 15), trip(10, 20)]), store
    )
    end_by_update_id = {1: 18, 2: 9, 3: 10, 5: 12}
    updates = [
        (update_id, 1, at(0), False, 2, at(end))
        for update_id, end in end_by_update_id.items()
    ]
    updates.append((4, 1, at(10), True, None, None))
    maintenance.apply_updates(
        create_df(spark, TRIP_UPDATES, updates), store, job="a", guarded=True
    )
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset([trip(0, 12)])
    assert to_multiset(
        store.read(REFUSED_UPDATES).select("update_id", "reason")
    ) == to_multiset([(3, "blocked")])


def test_trips_as_of_reconstructs_snapshot_at_update_id(spark, awkward_dir, store):
    updates = sorted(load(awkward_dir, TRIP_UPDATES))
    stored_trips = load(awkward_dir, STORED_TRIPS)
    versions_df = live_table.trip_versions(spark, awkward_dir)
    assert to_trip_multiset(
        trips_as_of(versions_df, updates[0].update_id - 1)
    ) == to_multiset(stored_trips)

    applied_updates = updates[: len(updates) // 2]
    migration.adopt_trips(
        create_df(spark, STORED_TRIPS, stored_trips), store, check=False
    )
    maintenance.apply_updates(
        create_df(spark, TRIP_UPDATES, applied_updates), store, job="earlier"
    )
    assert to_trip_multiset(
        trips_as_of(versions_df, applied_updates[-1].update_id)
    ) == to_trip_multiset(store.read(TRIPS))


@pytest.mark.parametrize(
    "query", [live_table.sort_by_start, live_table.sort_by_duration]
)
def test_sorted_output_is_ordered_across_files(
    spark, sample_dir, tmp_path, configure, query
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_rows = query(spark, sample_dir, str(tmp_path)).count()
    files = sorted(tmp_path.rglob("*.parquet"))
    row_numbers = [
        n for file in files for n in pq.ParquetFile(file).read()["place"].to_pylist()
    ]
    assert len(files) > 1 and row_numbers == list(range(1, n_rows + 1))


def test_monthly_files_round_trip_through_read_exports(spark, tmp_path, limit_tasks):
    limit_tasks(2)
    start_minutes = [0, 130, 200, 300, 10_000]
    trips_df = create_df(
        spark, STORED_TRIPS, [trip(start, start + 10) for start in start_minutes]
    )
    names_table = Table("names", {"station_id": "bigint", "station_name": "string"})
    names_df = create_df(spark, names_table, [(1, 'A;"B"\nC')])
    output_dir = str(tmp_path / "months")
    publish_monthly_files(trips_df, names_df, output_dir)
    with pytest.raises(TableExistsError):
        publish_monthly_files(trips_df, names_df, output_dir)

    expected_fields = {"origin_name": 'A;"B" C', "dest_name": None, "created_on": None}
    assert to_multiset(read_exports(spark, output_dir)) == to_multiset(
        (
            int(f"{at(m):%Y%m}"),
            *raw(m, m + 10, start_ts=f"{at(m):%d/%m/%Y %T}", **expected_fields),
        )
        for m in start_minutes
    )
