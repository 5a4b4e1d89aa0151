"""Compute the changes that corrections or a new migration make to a trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.clock import ONE_MICROSECOND
from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import Groups, preceding_min
from tripflow.operators.joins import lookup_join
from tripflow.operators.overlaps import count_overlaps, prune_stored_trips
from tripflow.operators.ranges import compute_range_minimums
from tripflow.schemas import TRIP_COLUMNS, TRIP_KEY
from tripflow.staging import stage, stage_if_large

_VALUE_COLUMNS = [column for column in TRIP_COLUMNS if column not in TRIP_KEY]
_HAS_KEY = "user_id IS NOT NULL AND start_ts IS NOT NULL"
IS_CORRECTION = "NOT cancelled AND dest_station IS NOT NULL AND end_ts >= start_ts"
_MAX_UPDATE_ID = 2**63 - 1


def compute_updated_trips(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored trips matched by `updates`, with all updates applied.

    `cancelled_by` is the ID of the update that cancels a trip, and `last_update_id` is the ID of
    the last valid correction; either is null if there is none. Updates are aggregated to one row
    per key before the join.
    """
    correction_id_expr = f"if({IS_CORRECTION}, update_id, NULL)"
    updates_per_key = (
        updates.filter(_HAS_KEY)
        .groupBy(*TRIP_KEY)
        .agg(
            *named_exprs(
                cancelled_by="min(if(cancelled, update_id, NULL))",
                last_update_id=f"max({correction_id_expr})",
                new_dest=f"max_by(dest_station, {correction_id_expr})",
                new_end=f"max_by(end_ts, {correction_id_expr})",
            )
        )
    )
    matched_trips = stored.drop("last_update_id").join(updates_per_key, list(TRIP_KEY))
    return matched_trips.selectExpr(
        "* EXCEPT (dest_station, end_ts, new_dest, new_end)",
        "coalesce(new_dest, dest_station) AS dest_station",
        "coalesce(new_end, end_ts) AS end_ts",
    )


def refused_updates(updates: DataFrame, updated_trips: DataFrame) -> DataFrame:
    """Return the rejected updates with their `reason`.

    `updated_trips` is the output of `compute_updated_trips`.
    """
    targets = updated_trips.selectExpr(*TRIP_KEY, "cancelled_by", "true AS is_known")
    reason_expr = """CASE
        WHEN is_known IS NULL THEN 'unknown_key'
        WHEN update_id > cancelled_by THEN 'already_removed'
        WHEN cancelled THEN NULL
        WHEN dest_station IS NULL THEN 'null_dest_station'
        WHEN end_ts IS NULL THEN 'null_end_ts'
        WHEN end_ts < start_ts THEN 'end_before_start' END"""
    keyed_updates = lookup_join(updates.filter(_HAS_KEY), targets, TRIP_KEY, "left")
    null_key_updates = updates.filter(f"NOT ({_HAS_KEY})").selectExpr(
        "*", "'null_key' AS reason"
    )
    validated = keyed_updates.selectExpr(*updates.columns, f"{reason_expr} AS reason")
    return validated.filter("reason IS NOT NULL").union(null_key_updates)


def find_overlapping_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return corrections that, applied in isolation, would increase their trip's overlap count."""
    corrections = updates.filter(IS_CORRECTION).selectExpr(
        "update_id", *TRIP_KEY, "end_ts AS new_end"
    )
    matched = lookup_join(
        corrections, stored.selectExpr(*TRIP_KEY, "end_ts AS old_end"), TRIP_KEY
    )
    overlap_counts = count_overlaps(
        stage_if_large(matched), stored, n_old="old_end", n_new="new_end"
    )
    # Both counts include the corrected trip itself.
    return overlap_counts.filter("n_new > n_old").selectExpr(
        "update_id",
        *TRIP_KEY,
        "old_end",
        "new_end",
        "n_old - 1 AS n_before",
        "n_new - 1 AS n_after",
    )


def find_blocked_updates(updates: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `update_id` of each correction that would create an overlap if applied in order.

    Start times are immutable and cancellations always apply, so the trips still active at each
    update are known in advance. An end time can always decrease, but can never increase past an
    active trip's start. A correction is therefore blocked if and only if such a start lies between
    its new end and the trip's minimum stored or previously proposed end, so every correction can
    be evaluated independently of the other outcomes.
    """
    cancellations = updates.filter("cancelled").groupBy(*TRIP_KEY)
    trips = stored.select(*TRIP_KEY, "end_ts").join(
        cancellations.agg(*named_exprs(gone="min(update_id)")), list(TRIP_KEY), "left"
    )
    trips = stage(
        trips.selectExpr(
            *TRIP_KEY, "end_ts", f"coalesce(gone, {_MAX_UPDATE_ID}) AS gone"
        )
    )
    corrections = updates.filter(IS_CORRECTION).selectExpr(
        *TRIP_KEY, "update_id", "end_ts AS new_end"
    )
    active_corrections = stage_if_large(
        lookup_join(corrections, trips, TRIP_KEY).filter("update_id < gone")
    )
    ordered_corrections = Groups.of(active_corrections, *TRIP_KEY).ordered_by(
        "update_id"
    )
    extensions = stage(
        ordered_corrections.scan(lowest=preceding_min("new_end"))
        .rows.selectExpr(
            "user_id",
            "update_id AS id",
            "0L AS value",
            f"least(end_ts, lowest) + {ONE_MICROSECOND} AS start_ts",
            "new_end AS end_ts",
        )
        .filter("start_ts <= end_ts")
    )
    trip_starts = prune_stored_trips(trips, extensions).selectExpr(
        "user_id", "xxhash64(start_ts) AS id", "~gone AS value", "start_ts AS instant"
    )
    latest_cancellations = compute_range_minimums(extensions, trip_starts).filter(
        "is_span"
    )
    return latest_cancellations.filter("~least > id").selectExpr("id AS update_id")


def compute_trip_upserts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the upserts that turn `old` into `new`: new and changed trips, and `removed` keys."""
    return _diff_trips(old, new).selectExpr(
        *TRIP_KEY, "new.*", "new IS NULL AS removed"
    )


def reconcile(exported: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare a migrated export with the stored trips, reporting mismatched keys and columns."""
    changed_column_exprs = ", ".join(
        f"if(old.{column} <=> new.{column}, NULL, '{column}')"
        for column in _VALUE_COLUMNS
    )
    return _diff_trips(stored, exported).selectExpr(
        *TRIP_KEY,
        "CASE WHEN old IS NULL THEN 'only_export' WHEN new IS NULL THEN 'only_stored'"
        " ELSE 'differs' END AS finding",
        f"if(old IS NULL OR new IS NULL, NULL, concat_ws(',', {changed_column_exprs})) AS changed",
        "new.end_ts AS export_end",
        "old.end_ts AS stored_end",
    )


def _diff_trips(old: DataFrame, new: DataFrame) -> DataFrame:
    value_struct = f"struct({', '.join(_VALUE_COLUMNS)})"
    return (
        old.selectExpr(*TRIP_KEY, f"{value_struct} AS old")
        .join(
            new.selectExpr(*TRIP_KEY, f"{value_struct} AS new"), list(TRIP_KEY), "full"
        )
        .filter("old IS DISTINCT FROM new")
    )
