"""Update and repair the trip table, and publish its version history and sorted copies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tripflow.operators.chains import merge_chains, trip_histories
from tripflow.operators.changes import (
    find_blocked_updates,
    refused_updates,
    compute_updated_trips,
)
from tripflow.operators.ordering import sort_with_row_number
from tripflow.operators.versions import trip_versions
from tripflow.schemas import REFUSED_UPDATES, TRIP_VERSIONS, TRIPS, Table
from tripflow.sources.store import Store
from tripflow.staging import stage


def apply_updates(
    updates: DataFrame, store: Store, *, job: str, guarded: bool = False
) -> None:
    """Apply corrections and cancellations by key, in id order.

    Updates that match no trip or would violate a constraint are written to `refused_updates`. If
    `guarded`, updates that would introduce a new overlap are also written there, as `blocked`.
    """
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        stored_df, blocked_df = store.read(TRIPS), updates.limit(0)
        if guarded:
            blocked_ids_df = stage(find_blocked_updates(updates, stored_df))
            blocked_df = updates.join(blocked_ids_df, "update_id", "left_semi")
            updates = updates.join(blocked_ids_df, "update_id", "left_anti")
        updated_df = stage(compute_updated_trips(updates, stored_df))
        changes_df = updated_df.selectExpr("*", "cancelled_by IS NOT NULL AS removed")
        commit.upsert(TRIPS, changes_df.filter("removed OR last_update_id IS NOT NULL"))
        rejected_df = refused_updates(updates, updated_df)
        commit.append(
            REFUSED_UPDATES, rejected_df.union(blocked_df.selectExpr("*", "'blocked'"))
        )


def publish_versions(
    updates: DataFrame, trips: DataFrame, store: Store, *, job: str
) -> None:
    """Overwrite `trip_versions` with the version history from applying `updates` to `trips`."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        commit.replace(TRIP_VERSIONS, trip_versions(updates, trips))


def repair_overlaps(store: Store, trips: DataFrame | None = None, *, job: str) -> None:
    """Merge overlapping `trips` (default: the stored trips) and overwrite the trip table."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        source_df = store.read(TRIPS) if trips is None else trips
        commit.replace(TRIPS, merge_chains(trip_histories(source_df)))


def publish_sorted(
    df: DataFrame, sort_columns: Sequence[str], store: Store, table: Table, *, job: str
) -> None:
    """Overwrite `table` with `df` sorted across files, with the global row number in `place`."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        commit.replace(table, sort_with_row_number(df, *sort_columns))
