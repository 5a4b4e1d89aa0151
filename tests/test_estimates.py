"""Tests that approximate aggregations and samples stay within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.helpers import to_multiset, create_df, load, raw, collect_records, sql
from tripflow.operators.chains import migrate_rides
from tripflow.operators.cleaning import clean
from tripflow.operators.sampling import sample_riders
from tripflow.queries import profiling, usage
from tripflow.queries.cleaning_sql import CLEAN_TRIPS
from tripflow.queries.migration_sql import MIGRATE_TRIPS
from tripflow.queries.shared_sql import parse_id_sql
from tripflow.reports import estimates
from tripflow.schemas import RAW_TRIPS, STORED_TRIPS


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_active_riders_within_tolerance(spark, data_dir):
    riders_by_date = defaultdict(list)
    for trip in load(data_dir, STORED_TRIPS):
        riders_by_date[trip.start_ts.date()].append(trip.user_id)
    daily_rows = collect_records(usage.approx_active_riders(spark, data_dir))
    assert to_multiset(row[:2] for row in daily_rows) == to_multiset(
        (day, len(user_ids)) for day, user_ids in riders_by_date.items()
    )
    for row in daily_rows:
        window_users = {
            user
            for days_ago in range(28)
            for user in riders_by_date[row.trip_date - timedelta(days_ago)]
        }
        assert row.day_users == pytest.approx(
            len(set(riders_by_date[row.trip_date])), rel=0.05, abs=1
        )
        assert row.window_users == pytest.approx(len(window_users), rel=0.05, abs=1)


def test_approx_active_riders_at_high_cardinality(spark):
    trips_df = spark.range(300_000).selectExpr(
        "id % 200000 AS user_id",
        "make_timestamp_ntz(2024, 1, 1 + int(id DIV 100000), 0, 0, 0) AS start_ts",
    )
    daily_rows = sorted(collect_records(estimates.estimate_active_riders(trips_df)))
    assert [row.window_users for row in daily_rows] == pytest.approx(
        [1e5, 2e5, 2e5], rel=0.05
    )


def test_approx_duration_quantiles_within_rank_error(spark, data_dir):
    durations_by_station = defaultdict(list)
    for ride in collect_records(sql(data_dir, CLEAN_TRIPS)):
        durations_by_station[ride.origin_station].append(ride.duration_s)
    station_rows = collect_records(profiling.approx_duration_quantiles(spark, data_dir))
    assert to_multiset(row[:2] for row in station_rows) == to_multiset(
        (s, len(durations)) for s, durations in durations_by_station.items()
    )
    for station, n, *quantiles in station_rows:
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = math.ceil((q + 0.005) * n)
            assert (
                estimate
                in sorted(durations_by_station[station])[min_rank - 1 : max_rank]
            )


def assert_finds_heavy_keys(heavy_hitters: list, rides: list) -> None:
    fields = ("user_id", "origin_station", "dest_station")
    counts = Counter((f, getattr(ride, f)) for ride in rides for f in fields)
    n = len(rides)
    assert {key for key, count in counts.items() if count >= 0.01 * n} <= {
        r[:2] for r in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.n_total == n
        assert counts[row[:2]] >= 0.008 * n
        assert abs(row.est_rows - counts[row[:2]]) <= math.ceil(0.002 * n)


def test_approx_heavy_keys_within_error_bounds(spark, data_dir):
    heavy_hitters = collect_records(profiling.approx_heavy_keys(spark, data_dir))
    assert_finds_heavy_keys(heavy_hitters, collect_records(sql(data_dir, CLEAN_TRIPS)))


def test_finds_heavy_keys_when_cardinality_exceeds_sketch_capacity(spark, monkeypatch):
    monkeypatch.setattr(estimates, "_SKETCHES_PER_MERGE", 3)
    rides_df = spark.range(100_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 127 = 0 THEN -2 ELSE id END AS user_id",
        "id % 100 AS origin_station",
        "id AS dest_station",
    )
    assert_finds_heavy_keys(
        collect_records(estimates.find_heavy_hitters(rides_df)),
        collect_records(rides_df),
    )


def test_sample_contains_full_histories_for_ten_percent_of_riders(spark, larger_dir):
    sample_df = profiling.sample_user_histories(spark, larger_dir)
    rows = collect_records(
        sql(larger_dir, f"SELECT {parse_id_sql('user_id')} AS number, * FROM raw_trips")
    )
    sampled_users = {row.sampled_user for row in collect_records(sample_df)}
    n_riders = len({row.number for row in rows} - {None})

    assert abs(len(sampled_users) - n_riders / 10) <= 1.2 * math.sqrt(n_riders) + 1
    assert to_multiset(sample_df) == to_multiset(
        row for row in rows if row.number in sampled_users
    )
    migrated = collect_records(sql(larger_dir, MIGRATE_TRIPS))
    assert to_multiset(migrate_rides(clean(sample_df))) == to_multiset(
        t for t in migrated if t.user_id in sampled_users
    )


def test_sample_excludes_unparseable_user_ids(spark):
    raw_df = create_df(
        spark,
        RAW_TRIPS,
        [raw(user_id=raw_id) for raw_id in (" +07", "7", "x", "", None)],
    )
    assert [
        row.sampled_user for row in collect_records(sample_riders(raw_df, share=1))
    ] == [7, 7]
