"""Check that streaming matches batch results across micro-batch splits, restarts and replays.

The corrupt rows and lines are synthetic test data.
"""

import os
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.helpers import (
    to_multiset,
    create_df,
    insert,
    line,
    load,
    raw,
    sql,
    to_arrow,
    trip,
    to_trip_multiset,
)
from tripflow.plans.migration import adopt_trips
from tripflow.queries.migration_sql import MIGRATE_TRIPS
from tripflow.queries.shared_sql import MIGRATION_CTES, RIDE_COLUMNS_SQL
from tripflow.schemas import (
    BAD_LINES,
    INSERT_HOURS,
    QUARANTINE,
    RAW_TRIPS,
    REFUSED_INSERTS,
    STAGED_RIDES,
    STATION_HOURS,
    STORED_TRIPS,
    TRIP_INSERTS,
    TRIPS,
    WINNERS,
)
from tripflow.sources.deliveries import stream_lines
from tripflow.sources.store import Commit
from tripflow.sources.tables import read_parquet_stream
from tripflow.streaming import increments
from tripflow.streaming.exports import dedupe_rides, load_exports, migrate_continuously
from tripflow.streaming.inserts import (
    count_station_hours,
    guard_inserts,
    monitor_inserts,
)


@pytest.fixture
def feed(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def send(spark, store, feed):
    """Write any given rows to the source directory and run a streaming job until it is idle."""

    def run(job, table, rows=()):
        if rows:
            pq.write_table(
                to_arrow(table, rows), feed / f"{len(list(feed.iterdir()))}.parquet"
            )
        job(
            read_parquet_stream(spark, str(feed), table), store, until_idle=True
        ).awaitTermination()

    return run


@pytest.fixture
def send_in_thirds(send, store):
    """Send rows in three micro-batches, replaying the second."""

    def run(job, table, rows):
        batch_size = len(rows) // 3
        send(job, table, rows[:batch_size])
        send(job, table, rows[batch_size : 2 * batch_size])
        remove_last_checkpoint_commit(store)
        send(job, table, rows[2 * batch_size :])

    return run


def remove_last_checkpoint_commit(store) -> None:
    """Simulate a crash between the store commit and the checkpoint commit."""
    (commits_dir,) = Path(store.path).glob("_streams/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for path in commits_dir.glob(f"*{last_batch_id}*"):
        path.unlink()


def backdate_file(path: Path) -> None:
    backdated_mtime = path.stat().st_mtime - timedelta(days=365).total_seconds()
    os.utime(path, (backdated_mtime, backdated_mtime))


def truncate_to_hour(timestamp):
    return timestamp.replace(minute=0, second=0, microsecond=0)


def test_guard_matches_sequential_processing_in_arrival_order(
    spark, store, awkward_dir, send_in_thirds
):
    inserts = load(awkward_dir, TRIP_INSERTS)
    stored = load(awkward_dir, STORED_TRIPS)
    adopt_trips(create_df(spark, STORED_TRIPS, stored), store)
    send_in_thirds(guard_inserts, TRIP_INSERTS, inserts)

    assert to_trip_multiset(store.read(TRIPS)) == to_trip_multiset(
        stored + brute_force.accepted(inserts, stored)
    )
    outcomes = brute_force.compute_insert_outcomes(inserts, stored).items()
    expected_rejections = to_multiset(
        outcome for outcome in outcomes if outcome[1] != "accepted"
    )
    assert (
        to_multiset(store.read(REFUSED_INSERTS).select("arrival", "reason"))
        == expected_rejections
    )


def test_failed_micro_batch_is_rolled_back_and_reprocessed(store, send, monkeypatch):
    original_append = Commit.append

    def fail_after_writing(commit, table, df):
        original_append(commit, table, df)
        raise OSError("failure made up for the test")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Commit, "append", fail_after_writing)
        send(guard_inserts, TRIP_INSERTS, [insert(1, 0, 10), insert(2, 5, 15)])
    assert not store.has_table(TRIPS)

    send(guard_inserts, TRIP_INSERTS)
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset([trip(0, 10)])
    assert store.read(REFUSED_INSERTS).count() == 1


def test_streaming_deduplication_matches_batch_result(
    store, awkward_dir, send_in_thirds
):
    rows = load(awkward_dir, RAW_TRIPS)
    send_in_thirds(dedupe_rides, RAW_TRIPS, rows[::3] + rows[1::3] + rows[2::3])
    expected = sql(
        awkward_dir,
        f"WITH {MIGRATION_CTES} SELECT {RIDE_COLUMNS_SQL}, n_rows FROM deduped",
    )
    assert to_multiset(store.read(WINNERS).drop("shorter")) == to_multiset(expected)


def test_continuous_migration_matches_batch_result(store, awkward_dir, send_in_thirds):
    send_in_thirds(migrate_continuously, RAW_TRIPS, load(awkward_dir, RAW_TRIPS))
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        sql(awkward_dir, MIGRATE_TRIPS)
    )


def test_late_rows_merge_shorten_and_split_published_trips(store, send, monkeypatch):
    monkeypatch.setattr(increments, "INCREMENTS_PER_PART", 2)

    def send_and_read(*rows):
        send(migrate_continuously, RAW_TRIPS, rows)
        return to_trip_multiset(store.read(TRIPS))

    other_user_trip = trip(0, 5, user=2)
    assert send_and_read(
        raw(10, 20), raw(60, 70), raw(0, 5, user=2), raw(user_id="guest")
    ) == to_multiset([trip(10, 20), trip(60, 70), other_user_trip])
    assert send_and_read(raw(0, 10), raw(15, 90)) == to_multiset(
        [trip(0, 70), other_user_trip]
    )
    remove_last_checkpoint_commit(store)
    assert send_and_read(raw(30, 40)) == to_multiset(
        [trip(0, 40), trip(60, 70), other_user_trip]
    )
    assert send_and_read(raw(30, 65)) == to_multiset([trip(0, 70), other_user_trip])
    assert send_and_read(raw(30, 35)) == to_multiset(
        [trip(0, 40), trip(60, 70), other_user_trip]
    )
    assert store.read(QUARANTINE).count() == 1
    assert len({Path(path).parent for path in store.read(TRIPS).inputFiles()}) == 3


def test_export_lines_are_validated_independently_and_loaded_once(spark, store, feed):
    def write_and_load(file_id, *lines):
        (feed / f"trips-{file_id}.csv").write_text(
            "\n".join([line(raw(user=9)), *lines])
        )
        load_exports(
            stream_lines(spark, str(feed)), store, until_idle=True
        ).awaitTermination()

    write_and_load(
        1,
        line(raw()),
        "too;short",
        line(raw(duration="n/a")),
        line(raw(user_id="guest")),
    )
    remove_last_checkpoint_commit(store)
    write_and_load(2, line(raw()), line(raw()))

    assert to_multiset(store.read(STAGED_RIDES).select("file_id", "user_id")) == {
        (1, 1): 1,
        (2, 1): 2,
    }
    assert to_multiset(
        store.read(BAD_LINES).select("file_id", "line_no", "reason")
    ) == to_multiset([(1, 3, "malformed_line"), (1, 5, "bad_id")])


def test_monitor_counts_inserts_by_received_hour(
    spark, store, awkward_dir, send_in_thirds
):
    inserts = load(awkward_dir, TRIP_INSERTS)
    stored = load(awkward_dir, STORED_TRIPS)
    adopt_trips(create_df(spark, STORED_TRIPS, stored), store)
    send_in_thirds(monitor_inserts, TRIP_INSERTS, inserts)

    history = brute_force.TripHistory(stored)
    expected = []
    for hour in {truncate_to_hour(row.received_at) for row in inserts}:
        rows = [row for row in inserts if truncate_to_hour(row.received_at) == hour]
        valid_rows = list(filter(brute_force.is_valid, rows))
        n_late = sum(
            row.received_at - row.end_ts > timedelta(hours=24) for row in valid_rows
        )
        n_conflicts = sum(map(history.blocks, valid_rows))
        expected.append(
            (hour, len(rows), len(rows) - len(valid_rows), n_late, n_conflicts)
        )
    assert to_multiset(store.read(INSERT_HOURS)) == to_multiset(expected)


def test_station_hours_deduplicate_retried_trips(store, awkward_dir, send_in_thirds):
    inserts = load(awkward_dir, TRIP_INSERTS)
    send_in_thirds(count_station_hours, TRIP_INSERTS, inserts)

    distinct_trips = {
        row[4:]: row for row in inserts if brute_force.is_valid(row)
    }.values()
    pickups = Counter(
        (row.origin_station, truncate_to_hour(row.start_ts)) for row in distinct_trips
    )
    returns = Counter(
        (row.dest_station, truncate_to_hour(row.end_ts)) for row in distinct_trips
    )
    expected = to_multiset(
        (*key, pickups[key], returns[key]) for key in pickups | returns
    )
    assert to_multiset(store.read(STATION_HOURS)) == expected


def test_insert_file_with_year_old_mtime_is_processed(store, feed, send):
    send(guard_inserts, TRIP_INSERTS, [insert(1, 0, 10)])
    pq.write_table(to_arrow(TRIP_INSERTS, [insert(2, 20, 30)]), feed / "old.parquet")
    backdate_file(feed / "old.parquet")
    send(guard_inserts, TRIP_INSERTS)
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        [trip(0, 10), trip(20, 30)]
    )


def test_export_with_year_old_mtime_is_loaded(spark, store, feed):
    for file_id in (1, 2):
        (feed / f"trips-{file_id}.csv").write_text(f"HEADER\n{line(raw())}")
        if file_id == 2:
            backdate_file(feed / "trips-2.csv")
        load_exports(
            stream_lines(spark, str(feed)), store, until_idle=True
        ).awaitTermination()
    assert to_multiset(store.read(STAGED_RIDES).select("file_id")) == to_multiset(
        [(1,), (2,)]
    )


def test_guard_fails_on_out_of_order_inserts_unless_allowed(store, send):
    send(guard_inserts, TRIP_INSERTS, [insert(2, 0, 10)])
    with pytest.raises(StreamingQueryException, match="arrival 1 came after 2"):
        send(guard_inserts, TRIP_INSERTS, [insert(1, 5, 15)])
    send(partial(guard_inserts, allow_stragglers=True), TRIP_INSERTS)
    assert to_multiset(store.read(REFUSED_INSERTS).select("arrival")) == to_multiset(
        [(1,)]
    )


def test_continuous_migration_over_many_months(
    store, sample_dir, send_in_thirds, limit_tasks
):
    limit_tasks(500)
    rows = load(sample_dir, RAW_TRIPS)
    send_in_thirds(migrate_continuously, RAW_TRIPS, rows[::3] + rows[1::3] + rows[2::3])
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        sql(sample_dir, MIGRATE_TRIPS)
    )
