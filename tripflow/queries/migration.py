"""Queries that migrate the bulk export and analyze how the merge rule affects trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import chains
from tripflow.operators.changes import reconcile
from tripflow.operators.duplicates import dedupe
from tripflow.operators.groups import Groups
from tripflow.plans import migration
from tripflow.queries import inputs
from tripflow.reports import exports
from tripflow.schemas import TRIP_COLUMNS, TRIPS


def migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the migration and return the resulting trips without publishing them."""
    return chains.migrate_rides(inputs.rides(spark, data_dir))


def migrate_trips(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Migrate and publish the export, quarantining faulty rows or, if `strict`, failing on them."""
    store = inputs.open_store(spark, store_dir)
    migration.migrate(
        inputs.read_raw_rows_for_parsing(spark, data_dir), store, strict=strict
    )
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS)


def migrate_then_guard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Migrate the export into a new trip table, then apply inserts through the overlap guard."""
    store = inputs.open_store(spark, store_dir)
    raw = inputs.read_raw_rows_for_parsing(spark, data_dir)
    job = inputs.job_name("insert-in-order", data_dir)
    migration.migrate_then_guard(raw, inputs.inserts(spark, data_dir), store, job=job)
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS, "arrival")


def migrate_into_live_table(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Migrate the export separately and append it to the live table through the overlap guard."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    migration.append_export(
        inputs.read_raw_rows_for_parsing(spark, data_dir), store, strict=strict
    )
    return store.read(TRIPS).selectExpr(
        *TRIP_COLUMNS, "export_job IS NOT NULL AS appended"
    )


def derive_end_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each deduplicated ride's duration with its end timestamp."""
    return chains.with_end(dedupe(inputs.rides(spark, data_dir)))


def label_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each deduplicated ride with the overlap chain it is merged into."""
    labelled = chains.label_chains(_load_ride_histories(spark, data_dir))
    return labelled.drop("period_code", "origin_station", "dest_station")


def collapse_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each migrated trip with the number of rides merged into it."""
    return chains.merge_chains(_load_ride_histories(spark, data_dir)).selectExpr(
        *TRIP_COLUMNS, "n_trips"
    )


def union_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping rides into their interval union, so no ride time is lost."""
    return chains.union_overlaps(_load_ride_histories(spark, data_dir))


def shortened_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find migrated trips truncated by a nested ride, with the ride time lost."""
    return chains.find_shortened_chains(_load_ride_histories(spark, data_dir))


def user_peak_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with concurrent rides, which merging would hide."""
    return chains.compute_peak_overlap(_load_ride_histories(spark, data_dir)).filter(
        "peak_trips > 1"
    )


def migration_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining and removed at each stage of the migration."""
    return exports.compute_migration_funnel(
        inputs.read_raw_rows_for_parsing(spark, data_dir)
    )


def usage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much duplicates and overlaps inflate monthly trip counts and ride time."""
    return exports.compute_usage_totals(inputs.rides(spark, data_dir))


def reconcile_with_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the trips that differ between a fresh migration and the live table."""
    return reconcile(migrate(spark, data_dir), inputs.stored_trips(spark, data_dir))


def _load_ride_histories(spark: SparkSession, data_dir: str) -> Groups:
    return chains.build_ride_histories(inputs.rides(spark, data_dir))
