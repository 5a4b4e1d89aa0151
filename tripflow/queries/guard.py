"""Validate incoming trips against the live table: dry-run checks and insert strategies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import InsertsRejectedError
from tripflow.operators import admission, overlaps, pairs
from tripflow.plans import inserts
from tripflow.queries import inputs
from tripflow.schemas import REFUSED_INSERTS, TRIP_COLUMNS, TRIPS


def interval_overlap_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each incoming trip to the stored trips it overlaps, and classify each overlap."""
    return pairs.find_overlap_pairs(*_load_inserts_and_stored(spark, data_dir)).drop(
        "start_ts", "end_ts"
    )


def anti_join_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the incoming trips that overlap no stored trip."""
    non_overlapping_df = overlaps.drop_overlapping_trips(
        *_load_inserts_and_stored(spark, data_dir)
    )
    return non_overlapping_df.selectExpr("arrival", *TRIP_COLUMNS)


def overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored trips that each incoming trip overlaps."""
    inserts_df, stored_df = _load_inserts_and_stored(spark, data_dir)
    intervals_df = inserts_df.select("arrival", "user_id", "start_ts", "end_ts")
    return overlaps.count_overlaps(intervals_df, stored_df, n_overlaps="end_ts").drop(
        "start_ts", "end_ts"
    )


def blocking_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserts blocked by each stored trip, e.g. by a bike left undocked for weeks."""
    inserts_df, stored_df = _load_inserts_and_stored(spark, data_dir)
    intervals_df = stored_df.select("user_id", "start_ts", "end_ts")
    return overlaps.count_overlaps(intervals_df, inserts_df, n_blocked="end_ts").filter(
        "n_blocked > 0"
    )


def uncovered_insert_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the recoverable intervals of rejected trips: those that no stored trip covers."""
    return pairs.find_uncovered_spans(*_load_inserts_and_stored(spark, data_dir))


def check_insert_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each batch independently against the live table and report its violations."""
    inserts_df = inputs.inserts(spark, data_dir)
    return admission.check_batches(inserts_df, inputs.stored_trips(spark, data_dir))


def conflicting_batch_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the batches that conflict, so that separate groups can be committed independently."""
    return admission.group_conflicting_batches(inputs.inserts(spark, data_dir))


def max_admissible_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a maximum-size set of incoming trips that passes the overlap check, for a backfill."""
    return admission.select_max_admissible_inserts(
        *_load_inserts_and_stored(spark, data_dir)
    )


def keyed_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append valid inserts with new keys to the live table, without checking for overlaps."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    job = inputs.job_name("insert-by-key", data_dir)
    inserts.insert_by_key(inputs.inserts(spark, data_dir), store, job=job)
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS, "arrival")


def guarded_append(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append each batch to the live table atomically, checking for overlaps."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    job = inputs.job_name("insert-batches", data_dir)
    inserts.insert_batches(inputs.inserts(spark, data_dir), store, job=job)
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS, "batch_id")


def admit_in_order(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append inserts to the live table in order, checking for overlaps, and return each outcome."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    job = inputs.job_name("insert-in-order", data_dir)
    inserts.insert_in_order(inputs.inserts(spark, data_dir), store, job=job)
    accepted_df = store.read(TRIPS).filter("arrival IS NOT NULL")
    rejected_df = store.read(REFUSED_INSERTS).select("arrival", "user_id", "reason")
    return accepted_df.selectExpr("arrival", "user_id", "'accepted' AS outcome").union(
        rejected_df
    )


def insert_or_raise(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert all rows atomically and, if that raises, retry once without the violating rows."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    inserts_df = inputs.inserts(spark, data_dir)
    attempts = []
    for attempt in (1, 2):
        outcome = 0, 0, None, False
        try:
            inserts.insert_all(
                inserts_df, store, job=inputs.job_name(f"insert-{attempt}", data_dir)
            )
        except InsertsRejectedError as error:
            outcome = error.n_invalid, error.n_overlapping, error.first_arrival, True
        attempts.append(
            (attempt, inserts_df.count(), *outcome, store.read(TRIPS).count())
        )
        if not outcome[-1]:
            break
        inserts_df = inserts_df.join(
            store.read(REFUSED_INSERTS), "arrival", "left_anti"
        )
    return spark.createDataFrame(
        attempts,
        "attempt int, n_offered bigint, n_invalid bigint, n_overlapping bigint, "
        "first_offender bigint, raised boolean, n_table bigint",
    )


def merge_late_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge inserts into the live table using the migration rules instead of rejecting overlaps."""
    store = inputs.open_live_store(spark, data_dir, store_dir)
    job = inputs.job_name("insert-merge", data_dir)
    inserts.merge_inserts(inputs.inserts(spark, data_dir), store, job=job)
    return store.read(TRIPS).selectExpr(*TRIP_COLUMNS)


def _load_inserts_and_stored(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.valid_inserts(spark, data_dir), inputs.stored_trips(spark, data_dir)
