"""Trip version history (SCD Type 2) built from corrections and cancellations."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.operators.changes import IS_CORRECTION
from tripflow.operators.groups import (
    Groups,
    preceding_count,
    preceding_max,
    next_value,
    previous_value,
)
from tripflow.schemas import TRIP_COLUMNS, TRIP_KEY


def trip_versions(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return every version of each stored trip, with the update IDs that opened and closed it.

    A correction that changes a value opens a new version; a cancellation closes the last one.
    """
    mutable_fields = "struct(dest_station, end_ts) AS changing"
    originals = stored.selectExpr(
        *TRIP_KEY,
        mutable_fields,
        "false AS cancelled",
        "struct(period_code, origin_station) AS fixed",
    )
    valid_updates = updates.filter(f"cancelled OR {IS_CORRECTION}")
    events = originals.unionByName(
        valid_updates.selectExpr(*TRIP_KEY, mutable_fields, "cancelled", "update_id"),
        allowMissingColumns=True,
    )
    is_effective = (
        "original IS NOT NULL AND NOT is_gone AND (cancelled OR changing <> before)"
    )
    # The stored trip has a null `update_id`, so it sorts first.
    history = (
        Groups.of(events, *TRIP_KEY)
        .ordered_by("update_id")
        .scan(
            original=preceding_max("fixed"),
            is_gone=preceding_max("cancelled"),
            before=previous_value("changing"),
        )
        .filter(f"update_id IS NULL OR {is_effective}")
        .scan(
            n_earlier=preceding_count(),
            closing=next_value("struct(update_id, cancelled)"),
        )
    )
    return history.rows.filter("NOT cancelled").selectExpr(
        "coalesce(fixed, original).period_code AS period_code",
        *TRIP_KEY,
        "coalesce(fixed, original).origin_station AS origin_station",
        "changing.*",
        "n_earlier + 1 AS version_no",
        "update_id AS opened_by",
        "closing.update_id AS closed_by",
        "closing.cancelled IS TRUE AS cancelled",
    )


def trips_as_of(versions: DataFrame, update_id: int) -> DataFrame:
    """Return a snapshot of the trip table after all updates up to and including `update_id`."""
    is_active = f"(opened_by > {update_id:d} OR closed_by <= {update_id:d}) IS NOT TRUE"
    return versions.filter(is_active).select(*TRIP_COLUMNS)
