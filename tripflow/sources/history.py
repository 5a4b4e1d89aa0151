"""Partition-pruned reads of the stored trips that may overlap a given set of trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.schemas import TRIPS
from tripflow.sizing import is_small
from tripflow.sources.store import Store

# A bike that was never docked produces a trip that spans every month.
_IS_LONG_TRIP = "end_ts > start_ts + INTERVAL 62 DAYS"
_MAX_LISTED_RIDERS = 1_000


def read_overlap_candidates(
    store: Store, trips: DataFrame, as_of: int | None = None
) -> DataFrame:
    """Return a duplicate-free superset of the stored trips that overlap any of the valid `trips`.

    Only the months that the trips span are read. The few riders with a very long trip are read
    separately, using predicate pushdown, so that they do not force a scan of every rider's history.
    """
    stored_trips = store.read(TRIPS, as_of=as_of)
    if is_small(stored_trips):
        return stored_trips
    long_trip_riders = (
        trips.filter(_IS_LONG_TRIP)
        .select("user_id")
        .distinct()
        .take(_MAX_LISTED_RIDERS + 1)
    )
    if not 0 < len(long_trip_riders) <= _MAX_LISTED_RIDERS:
        return store.read(TRIPS, during=trips, as_of=as_of)

    def read_for_riders(predicate: str) -> DataFrame:
        return store.read(
            TRIPS, lambda df: df.filter(predicate), trips.filter(predicate), as_of
        )

    has_long_trip = (
        f"user_id IN ({', '.join(str(rider.user_id) for rider in long_trip_riders)})"
    )
    return read_for_riders(f"NOT {has_long_trip}").union(read_for_riders(has_long_trip))
