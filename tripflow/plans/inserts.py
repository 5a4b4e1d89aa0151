"""Insert incoming trips into the trip table. Use a unique `job` name for each set of inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.errors import InsertsRejectedError
from tripflow.operators.admission import (
    IS_ACCEPTED,
    validate_batches_in_order,
    validate_by_key,
    validate_in_order,
    find_violating_inserts,
)
from tripflow.operators.chains import remigrate_trips
from tripflow.operators.changes import compute_trip_upserts
from tripflow.operators.constraints import IS_INVALID, IS_VALID, require_constraints
from tripflow.operators.joins import make_semi_join_filter, lookup_join
from tripflow.schemas import REFUSED_BATCHES, REFUSED_INSERTS, TRIP_COLUMNS, TRIPS
from tripflow.sources.history import read_overlap_candidates
from tripflow.sources.store import Commit, Store, derive_job_name
from tripflow.staging import stage


def insert_all(inserts: DataFrame, store: Store, *, job: str) -> None:
    """Append all `inserts` atomically, or raise `InsertsRejectedError` and append none.

    A row is a violation if it is invalid, or overlaps a stored trip or a valid row with a lower
    `arrival`. Violations are written to `refused_inserts`; the other rows would pass without them.
    """
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        violations_df = stage(
            find_violating_inserts(inserts, _read_nearby_trips(store, inserts))
        )
        n_violations, n_invalid, first_arrival, reason = violations_df.selectExpr(
            "count(*)",
            f"count_if({IS_INVALID})",
            "min(arrival)",
            "min_by(reason, arrival)",
        ).first()
        if n_violations:
            report_job = derive_job_name(f"{job}-refused", violations_df)
            if not store.has_run(report_job):
                with store.commit(report_job) as report_commit:
                    report_commit.append(REFUSED_INSERTS, violations_df)
            raise InsertsRejectedError(
                n_invalid, n_violations - n_invalid, first_arrival, reason
            )
        commit.append(TRIPS, inserts)


def insert_by_key(inserts: DataFrame, store: Store, *, job: str) -> None:
    """Append the valid inserts whose key does not exist yet, without checking for overlaps."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        publish_validated_inserts(
            validate_by_key(inserts, _read_nearby_trips(store, inserts)), commit
        )


def insert_in_order(inserts: DataFrame, store: Store, *, job: str) -> None:
    """Append, in arrival order, each valid insert that overlaps no stored or accepted trip."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        publish_validated_inserts(
            validate_in_order(inserts, _read_nearby_trips(store, inserts)), commit
        )


def insert_batches(inserts: DataFrame, store: Store, *, job: str) -> None:
    """Append batches atomically in id order. Any invalid or overlapping row rejects its batch."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        batches_df = validate_batches_in_order(
            inserts, _read_nearby_trips(store, inserts)
        )
        rejected_df = commit.append(REFUSED_BATCHES, _refused(batches_df))
        commit.append(
            TRIPS, lookup_join(inserts, rejected_df, ["batch_id"], "left_anti")
        )


def backfill(inserts: DataFrame, store: Store, *, job: str) -> None:
    """Append as many non-overlapping inserts as possible, regardless of arrival order."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        validated_df = validate_in_order(
            inserts, _read_nearby_trips(store, inserts), earliest_end_first=True
        )
        publish_validated_inserts(validated_df, commit)


def merge_inserts(inserts: DataFrame, store: Store, *, job: str) -> None:
    """Merge the valid inserts into their riders' existing trips using the migration rules.

    Overlaps do not cause rejections, and other riders' trips are unaffected. Only changed trips
    are upserted.
    """
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        valid_df = inserts.filter(IS_VALID).selectExpr(*TRIP_COLUMNS)
        existing_df = store.read(TRIPS, only=make_semi_join_filter(valid_df, "user_id"))
        merged_df = remigrate_trips(
            existing_df.selectExpr(*TRIP_COLUMNS).union(valid_df)
        )
        changes_df = commit.upsert(TRIPS, compute_trip_upserts(existing_df, merged_df))
        require_constraints(changes_df.filter("NOT removed"))
        invalid_df = inserts.filter(IS_INVALID).selectExpr("*", "'invalid' AS reason")
        commit.append(REFUSED_INSERTS, invalid_df)


def publish_validated_inserts(validated_df: DataFrame, commit: Commit) -> None:
    """Append accepted inserts to `trips` and rejected ones, with a reason, to `refused_inserts`."""
    validated_df = stage(validated_df)
    commit.append(TRIPS, validated_df.filter(IS_ACCEPTED))
    commit.append(REFUSED_INSERTS, _refused(validated_df))


def _read_nearby_trips(store: Store, inserts: DataFrame) -> DataFrame:
    return read_overlap_candidates(store, inserts.filter(IS_VALID))


def _refused(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(f"NOT {IS_ACCEPTED}").withColumnRenamed(
        "outcome", "reason"
    )
