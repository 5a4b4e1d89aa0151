"""Tests for partition pruning on small incremental loads into month-partitioned tables."""

import pytest

from tests.helpers import to_multiset, create_df, trip, to_trip_multiset
from tripflow.plans.migration import adopt_trips
from tripflow.schemas import STORED_TRIPS, TRIPS, Table
from tripflow.sources.history import read_overlap_candidates

MINUTES_PER_DAY = 24 * 60
CHANGES = Table("changes", {**STORED_TRIPS.types, "removed": "boolean"})
# One trip in each of 24 months, and one that crosses the end of March 2023.
MONTHLY_TRIPS = [
    trip(-30.4 * MINUTES_PER_DAY * n, -30.4 * MINUTES_PER_DAY * n + 10)
    for n in range(24)
]
CROSS_MONTH_TRIP = trip(0, 10 * MINUTES_PER_DAY, user=2)


@pytest.fixture
def live(spark, store, limit_tasks):
    limit_tasks(10)
    adopt_trips(
        create_df(spark, STORED_TRIPS, [*MONTHLY_TRIPS, CROSS_MONTH_TRIP]),
        store,
        check=False,
    )
    return store


def count_files_read(df) -> int:
    scans = df._jdf.queryExecution().sparkPlan().collectLeaves()
    selected_partitions = (
        scans.apply(i).selectedPartitions() for i in range(scans.size())
    )
    return sum(listing.totalNumberOfFiles() for listing in selected_partitions)


def test_increment_with_late_arriving_row_prunes_partitions(spark, live):
    candidates_df = read_overlap_candidates(
        live, create_df(spark, STORED_TRIPS, [MONTHLY_TRIPS[0], MONTHLY_TRIPS[-1]])
    )
    assert to_trip_multiset(candidates_df) == to_multiset(
        [MONTHLY_TRIPS[0], MONTHLY_TRIPS[-1], CROSS_MONTH_TRIP]
    )
    assert (count_files_read(candidates_df), count_files_read(live.read(TRIPS))) == (
        3,
        25,
    )


def test_multi_year_trip_selects_only_same_rider_history(spark, live):
    incoming_df = create_df(
        spark,
        STORED_TRIPS,
        [MONTHLY_TRIPS[3], trip(-9999 * MINUTES_PER_DAY, 0, user=2)],
    )
    assert to_trip_multiset(read_overlap_candidates(live, incoming_df)) == to_multiset(
        [MONTHLY_TRIPS[3], CROSS_MONTH_TRIP]
    )


@pytest.mark.parametrize(
    "change", [(*trip(0, 5, user=2), False), (*CROSS_MONTH_TRIP[:5], None, True)]
)
def test_shortened_or_deleted_cross_month_trip_is_excluded_from_next_month(
    spark, live, change
):
    april_df = create_df(
        spark, STORED_TRIPS, [trip(8 * MINUTES_PER_DAY, 9 * MINUTES_PER_DAY, user=2)]
    )
    assert CROSS_MONTH_TRIP in to_trip_multiset(read_overlap_candidates(live, april_df))
    with live.commit("correction") as commit:
        unchanged_rows = [(*row, False) for row in MONTHLY_TRIPS[:5]]
        commit.upsert(TRIPS, create_df(spark, CHANGES, [change, *unchanged_rows]))
    assert CROSS_MONTH_TRIP not in to_trip_multiset(
        read_overlap_candidates(live, april_df)
    )
    assert CROSS_MONTH_TRIP in to_trip_multiset(
        read_overlap_candidates(live, april_df, as_of=1)
    )
