"""Tests for held-out model accuracy against simple baselines, and for target leakage."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest

from tests.helpers import (
    to_multiset,
    create_df,
    load,
    raw,
    collect_records,
    trip,
    write_tables,
)
from tripflow.models.anomalies import rank_suspects, score_trips
from tripflow.models.station_types import cluster_stations
from tripflow.queries import inputs, learning
from tripflow.schemas import STORED_TRIPS

NEW_YEAR = datetime(2024, 1, 1)
FORECAST_START = datetime(2024, 6, 3)
MINUTES_PER_DAY = 24 * 60


def split(data_dir, cutoff):
    trips = load(data_dir, STORED_TRIPS)
    return [t for t in trips if t.start_ts < cutoff], [
        t for t in trips if t.start_ts >= cutoff
    ]


def seconds(t) -> int:
    return (t.end_ts - t.start_ts) // timedelta(seconds=1)


def test_duration_model_beats_route_median_baseline(spark, larger_dir):
    train, holdout = split(larger_dir, NEW_YEAR)
    durations_by_route = defaultdict(list)
    fallback = [median(map(seconds, train))]
    for t in train:
        durations_by_route[t[3:5]].append(seconds(t))

    def mean_absolute_log_error(pairs):
        return mean(
            abs(math.log1p(predicted) - math.log1p(actual))
            for actual, predicted in pairs
        )

    rows = collect_records(learning.predict_trip_duration(spark, larger_dir))
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (t.user_id, t.start_ts, seconds(t)) for t in holdout
    )
    baseline = [
        (seconds(t), median(durations_by_route.get(t[3:5], fallback))) for t in holdout
    ]
    assert mean_absolute_log_error(row[2:] for row in rows) < mean_absolute_log_error(
        baseline
    )


def test_destination_model_beats_most_frequent_baseline(spark, larger_dir):
    def get_backoff_keys(t):
        return [(t.user_id, t.origin_station), t.origin_station, "anywhere"]

    train, holdout = split(larger_dir, NEW_YEAR)
    dest_counts = defaultdict(Counter)
    for t in train:
        for key in get_backoff_keys(t):
            dest_counts[key][t.dest_station] += 1

    def predict_baseline(t):
        counts = next(
            dest_counts[key] for key in get_backoff_keys(t) if key in dest_counts
        )
        return min(counts, key=lambda station: (-counts[station], station))

    rows = collect_records(learning.predict_destination(spark, larger_dir))
    assert to_multiset(r[:3] for r in rows) == to_multiset(
        (t.user_id, t.start_ts, t.dest_station) for t in holdout
    )
    assert {row.predicted_dest for row in rows} <= set(dest_counts["anywhere"])
    n_correct = sum(row.predicted_dest == row.actual_dest for row in rows)
    assert n_correct > sum(predict_baseline(t) == t.dest_station for t in holdout)


def test_demand_forecast_beats_four_week_mean_baseline(spark, larger_dir):
    train, holdout = split(larger_dir, FORECAST_START)
    pickups = Counter((t.origin_station, t.start_ts.date()) for t in holdout)
    recent_trips = [t for t in train if t.start_ts >= FORECAST_START - timedelta(28)]
    weekday_counts = Counter(
        (t.origin_station, t.start_ts.weekday()) for t in recent_trips
    )
    days = [FORECAST_START.date() + timedelta(n) for n in range(28)]
    station_days = [
        (station, day) for station in {t.origin_station for t in train} for day in days
    ]

    rows = collect_records(learning.forecast_station_demand(spark, larger_dir))
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (*key, pickups[key]) for key in station_days
    )
    assert min(row.forecast_pickups for row in rows) >= 0
    baseline_sse = sum(
        (weekday_counts[s, day.weekday()] / 4 - pickups[s, day]) ** 2
        for s, day in station_days
    )
    assert (
        sum((row.forecast_pickups - row.actual_pickups) ** 2 for row in rows)
        < baseline_sse
    )


@pytest.mark.parametrize(
    ("query", "moment", "changes"),
    [
        (learning.predict_trip_duration, NEW_YEAR, {"end_ts": datetime(2030, 1, 1)}),
        (
            learning.predict_destination,
            NEW_YEAR,
            {"dest_station": -1, "end_ts": datetime.max},
        ),
        (learning.forecast_station_demand, FORECAST_START, {"origin_station": -1}),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, sample_dir, tmp_path, query, moment, changes
):
    train, holdout = split(sample_dir, moment)
    altered_dir = write_tables(
        tmp_path, stored_trips=[t._replace(**changes) for t in holdout] + train
    )
    before, after = (
        collect_records(query(spark, data_dir))
        for data_dir in (sample_dir, altered_dir)
    )
    assert {row[:2]: row[3] for row in before} == {row[:2]: row[3] for row in after}


def test_predictions_use_defaults_without_training_data(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stored_trips=[trip(400 * MINUTES_PER_DAY, 400 * MINUTES_PER_DAY + 5)]
    )
    assert learning.predict_trip_duration(spark, data_dir).first().predicted_s == 0
    assert learning.predict_destination(spark, data_dir).first().predicted_dest is None


def test_salvage_imputes_only_missing_values_from_rider_history(spark, tmp_path):
    history = [
        trip(day * MINUTES_PER_DAY, day * MINUTES_PER_DAY + 20, dest_station=7)
        for day in range(-30, 0)
    ]
    # The missing and corrupted values are synthetic test data.
    incomplete_rows = [
        raw(1, 6, dest_station=None),
        raw(2, dest_station="7", duration="n/a"),
    ]
    incomplete_rows.append(raw(3, dest_station=None, duration=None))
    invalid_fields = [
        {"user_id": None},
        {"start_ts": "1/1/1899"},
        {"dest_station": "x"},
    ]
    excluded_rows = [
        raw(),
        raw(duration="H MIN SEG"),
        *(raw(duration=None, **f) for f in invalid_fields),
    ]
    data_dir = write_tables(
        tmp_path, stored_trips=history, raw_trips=incomplete_rows + excluded_rows
    )
    imputed_rows = collect_records(learning.salvage_dropped_rows(spark, data_dir))
    assert to_multiset(
        (row.start_ts.minute, *row[4:]) for row in imputed_rows
    ) == to_multiset(
        [(1, 7, 300, True, False), (2, 7, 1200, False, True), (3, 7, 1200, True, True)]
    )


def test_station_clusters_are_valid_k_means_solution(spark, larger_dir):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for t in load(larger_dir, STORED_TRIPS):
        hourly_counts[t.origin_station][t.start_ts.hour] += 1
    trips_df = inputs.stored_trips(spark, larger_dir)
    rows = sorted(collect_records(cluster_stations(trips_df)))
    assert [row[:2] for row in rows] == sorted(
        (s, counts.sum()) for s, counts in hourly_counts.items()
    )

    profiles = np.array([hourly_counts[row.station_id] / row.n_trips for row in rows])
    cluster_ids, first_indices, labels = np.unique(
        [row.cluster_id for row in rows], True, True
    )
    assert list(cluster_ids) == [rows[i].station_id for i in first_indices]
    centroids = np.array(
        [profiles[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    sq_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(
        np.sqrt(assigned_sq_distances)
    )
    assert sq_distances.min(axis=1).sum() >= 0.99 * assigned_sq_distances.sum()
    assert (
        assigned_sq_distances.sum()
        <= 0.95 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_station_clusters_are_independent_of_partitioning(spark, sample_dir, configure):
    trips_df = inputs.stored_trips(spark, sample_dir)
    single_partition_result = to_multiset(cluster_stations(trips_df))
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert (
        to_multiset(cluster_stations(trips_df.repartition(5)))
        == single_partition_result
    )


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    starts_by_station = {1: [0], 2: [1, 2], 3: [600]}
    trips = [
        trip(m, m, origin_station=station)
        for station, starts in starts_by_station.items()
        for m in starts
    ]
    assert to_multiset(
        cluster_stations(create_df(spark, STORED_TRIPS, trips))
    ) == to_multiset([(1, 1, 1, 0.0), (2, 2, 1, 0.0), (3, 1, 3, 0.0)])


@pytest.fixture
def commute():
    """Return a factory for a rider's typical daily trip, with optional overrides."""
    rng = random.Random(5)

    def make_trip(user, day, hour=None, minutes=None, dest=None):
        start = (
            day * MINUTES_PER_DAY
            + 60 * (7 + 3 * (user % 4) if hour is None else hour)
            + rng.randrange(60)
        )
        end = start + (minutes or (10 + user) * rng.uniform(0.85, 1.15))
        return trip(
            start, end, user, origin_station=user, dest_station=dest or user + 1
        )

    return make_trip


def test_injected_anomalies_score_highest_with_expected_reason(spark, commute):
    anomalies = {
        commute(1, 90, hour=3): "hour",
        commute(2, 90, dest=40): "route",
        commute(3, 90, minutes=600): "length",
    }
    normal_trips = [commute(user, day) for user in range(12) for day in range(40)] + [
        commute(13, 0)
    ]
    scored_rows = collect_records(
        score_trips(create_df(spark, STORED_TRIPS, [*normal_trips, *anomalies]))
    )
    assert len(scored_rows) == len(normal_trips) + len(anomalies)
    top_rows = sorted(scored_rows, key=lambda row: row.score)[-len(anomalies) :]
    assert {row[:2]: row.main_reason for row in top_rows} == {
        t[1:3]: reason for t, reason in anomalies.items()
    }


def test_shared_account_and_faulty_dock_rank_highest(spark, commute):
    normal_trips = [commute(user, day) for user in range(12) for day in range(40)]
    shared_account_trips = [commute(5, 50 + n, hour=3, dest=60 + n) for n in range(4)]
    normal_dock_trips = [
        commute(user, 60 + n, dest=99) for user in range(6, 12) for n in range(4)
    ]
    delayed_dock_trips = [
        commute(user, 70, minutes=900, dest=99) for user in range(6, 12)
    ]
    scored_df = score_trips(
        create_df(
            spark,
            STORED_TRIPS,
            normal_trips
            + shared_account_trips
            + normal_dock_trips
            + delayed_dock_trips,
        )
    )
    suspects = sorted(
        collect_records(rank_suspects(scored_df)), key=lambda row: row.excess
    )
    assert {row.kind: row.suspect_id for row in suspects} == {"rider": 5, "dock": 99}


def test_anomaly_scores_are_independent_of_task_size(spark, awkward_dir, limit_tasks):
    def compute_scores():
        return {
            r[:2]: r.score
            for r in collect_records(learning.score_unusual_trips(spark, awkward_dir))
        }

    unsplit_scores = compute_scores()
    assert len(unsplit_scores) == len(load(awkward_dir, STORED_TRIPS))
    assert all(0 <= score < math.inf for score in unsplit_scores.values())
    limit_tasks(15)
    assert compute_scores() == pytest.approx(unsplit_scores)
