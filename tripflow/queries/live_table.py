"""Queries that create, read, audit, update, repair and sort the live table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.filesystem import HadoopPath
from tripflow.operators import lookups
from tripflow.operators.chains import trip_histories
from tripflow.operators.changes import find_overlapping_updates
from tripflow.operators.duplicates import filter_unique_rides
from tripflow.operators.groups import preceding_count
from tripflow.operators.pairs import find_self_overlaps
from tripflow.plans import monthly_files
from tripflow.plans.inserts import backfill
from tripflow.plans.maintenance import (
    apply_updates,
    publish_sorted,
    publish_versions,
    repair_overlaps,
)
from tripflow.plans.migration import adopt_trips
from tripflow.queries import inputs
from tripflow.reports.stations import resolve_station_names
from tripflow.schemas import (
    REFUSED_UPDATES,
    RIDES_BY_DURATION,
    TRIP_COLUMNS,
    TRIP_KEY,
    TRIP_LOOKUPS,
    TRIP_UPDATES,
    TRIP_VERSIONS,
    TRIPS,
    TRIPS_BY_START,
)
from tripflow.sources.tables import read_table


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every stored trip with the declared schema."""
    return inputs.stored_trips(spark, data_dir)


def table_create(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the stored trips against the table constraints and publish them as a new table."""
    store = inputs.open_store(spark, store_dir)
    adopt_trips(inputs.stored_trips(spark, data_dir), store)
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS)


def table_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backfill the live table with as many incoming trips as possible without creating overlaps."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    backfill(
        inputs.inserts(spark, data_dir),
        store,
        job=inputs.job_name("backfill", data_dir),
    )
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS, "arrival")


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all trips of a rider, or the single trip with a given start time."""
    lookup_requests = read_table(spark, data_dir, TRIP_LOOKUPS)
    return lookups.lookup_trips_by_key(
        lookup_requests, inputs.stored_trips(spark, data_dir)
    )


def trip_at_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each rider was riding at the requested time, and their latest trip by then."""
    lookup_requests = read_table(spark, data_dir, TRIP_LOOKUPS)
    return lookups.lookup_trips_at_instant(
        lookup_requests, inputs.stored_trips(spark, data_dir)
    )


def audit_stored_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping trips in the live table that bypassed the overlap guard."""
    return find_self_overlaps(inputs.stored_trips(spark, data_dir))


def merge_overlapping_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish a repaired live table with each chain of overlapping trips merged into one trip."""
    store = inputs.open_store(spark, store_dir)
    job = inputs.job_name("repair", data_dir)
    repair_overlaps(store, inputs.stored_trips(spark, data_dir), job=job)
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS, "n_trips")


def apply_trip_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply corrections and cancellations to the live table, bypassing the overlap guard."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    updates = read_table(spark, data_dir, TRIP_UPDATES)
    apply_updates(updates, store, job=inputs.job_name("update", data_dir))
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS, "last_update_id")


def guarded_updates(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply corrections and cancellations, rejecting any that would create an overlap."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    updates = read_table(spark, data_dir, TRIP_UPDATES)
    apply_updates(
        updates, store, job=inputs.job_name("guarded-update", data_dir), guarded=True
    )
    blocked_counts = (
        store.read(REFUSED_UPDATES)
        .filter("reason = 'blocked'")
        .groupBy(*TRIP_KEY)
        .count()
    )
    trips = store.read(TRIPS).join(blocked_counts, list(TRIP_KEY), "left")
    return trips.selectExpr(
        *TRIP_COLUMNS, "last_update_id", "coalesce(count, 0) AS n_blocked"
    )


def trip_versions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish each trip's version history from corrections and cancellations, for auditing."""
    store = inputs.open_store(spark, store_dir)
    updates = read_table(spark, data_dir, TRIP_UPDATES)
    job = inputs.job_name("versions", data_dir)
    publish_versions(updates, inputs.stored_trips(spark, data_dir), store, job=job)
    return store.read(TRIP_VERSIONS)


def publish_monthly_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the live table as monthly files in the export format, with station names."""
    output_dir = f"{inputs.open_store(spark, store_dir).path}/{inputs.job_name('months', data_dir)}"
    if not HadoopPath(spark, output_dir).exists():
        station_names = resolve_station_names(inputs.read_raw_rows(spark, data_dir))
        monthly_files.publish_monthly_files(
            inputs.stored_trips(spark, data_dir), station_names, output_dir
        )
    return monthly_files.read_monthly_files(spark, output_dir)


def check_update_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the corrections that would make a trip overlap more of its rider's trips."""
    updates = read_table(spark, data_dir, TRIP_UPDATES)
    return find_overlapping_updates(updates, inputs.stored_trips(spark, data_dir))


def sort_by_start(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the live table sorted by start time, with global and per-rider row numbers."""
    histories = trip_histories(inputs.stored_trips(spark, data_dir)).ordered_by(
        "start_ts"
    )
    numbered = histories.scan(n_earlier=preceding_count()).rows
    trips = numbered.selectExpr("n_earlier + 1 AS user_place", *TRIP_COLUMNS)
    store = inputs.open_store(spark, store_dir)
    job = inputs.job_name("sort-by-start", data_dir)
    publish_sorted(trips, ["start_ts", "user_id"], store, TRIPS_BY_START, job=job)
    return store.read(TRIPS_BY_START)


def sort_by_duration(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the export's rides whose key is unique, sorted by duration, with row numbers."""
    rides = filter_unique_rides(inputs.rides(spark, data_dir))
    store = inputs.open_store(spark, store_dir)
    job = inputs.job_name("sort-by-duration", data_dir)
    publish_sorted(rides, ["duration_s", *TRIP_KEY], store, RIDES_BY_DURATION, job=job)
    return store.read(RIDES_BY_DURATION)
