"""Detect overlaps between trips and a rider's stored history.

Two trips overlap if they have the same rider and each starts no later than the other ends, so
endpoints are inclusive. A join on the rider would compare every pair of that rider's trips. These
operators instead union both sides into one timeline and run a single sweep-line pass, so they cost
one sort regardless of trip length or number of overlaps. All input trips must be valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tripflow.functions.clock import ONE_MICROSECOND
from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import (
    Groups,
    Scan,
    preceding_max,
    preceding_sum,
    next_value,
)
from tripflow.sizing import can_broadcast, estimate_max_source_bytes, is_small
from tripflow.staging import stage_if_large

# Predicate on the columns added by `with_neighbours`; null is treated as false.
OVERLAPS_NEIGHBOUR = "(start_ts <= reach OR next_start <= end_ts)"

# Pruning pays off when the stored history is at least this many times the size of the input trips.
_PRUNE_SIZE_RATIO = 20


def prune_stored_trips(stored: DataFrame, trips: DataFrame) -> DataFrame:
    """Filter out stored trips that cannot overlap `trips`, when that avoids shuffling most of them.

    This keeps a small batch or incremental load from sorting the whole table. The overall time
    range is pushed down to the scan, and the per-rider time ranges are broadcast.
    """
    is_much_larger = estimate_max_source_bytes(
        stored
    ) >= _PRUNE_SIZE_RATIO * estimate_max_source_bytes(trips)
    if is_small(stored) or not (is_much_larger and can_broadcast(trips)):
        return stored
    min_start, max_end = trips.selectExpr(
        "string(min(start_ts))", "string(max(end_ts))"
    ).first()
    if min_start is None:
        return stored.limit(0)
    stored_in_range = stored.filter(
        f"end_ts >= TIMESTAMP_NTZ '{min_start}' AND start_ts <= TIMESTAMP_NTZ '{max_end}'"
    )
    rider_ranges = trips.groupBy(*named_exprs(rider="user_id")).agg(
        *named_exprs(since="min(start_ts)", until="max(end_ts)")
    )
    overlaps_rider_range = expr(
        "user_id = rider AND end_ts >= since AND start_ts <= until"
    )
    return stored_in_range.join(
        broadcast(rider_ranges), overlaps_rider_range, "left_semi"
    )


def scan_as_of(probes: DataFrame, marks: DataFrame, **scans: Scan) -> DataFrame:
    """For each probe row, compute `scans` over the rider's `marks` rows at or before its `instant`.

    Both inputs must have the columns `user_id` and `instant`, and no other columns in common.
    """
    timeline = probes.selectExpr("*", "true AS _is_probe").unionByName(
        marks.selectExpr("*", "false AS _is_probe"), allowMissingColumns=True
    )
    scanned = (
        Groups.of(timeline, "user_id").ordered_by("instant", "_is_probe").scan(**scans)
    )
    return scanned.rows.filter("_is_probe").selectExpr(*probes.columns, *scans)


def flag_overlaps(trips: DataFrame, stored: DataFrame, **kinds: str) -> DataFrame:
    """Add a `hits_stored` flag indicating whether each trip overlaps a stored trip.

    Keyword arguments replace the default flag. Each maps a flag name to a SQL condition that
    selects the stored trips to check against.
    """
    kinds = kinds or {"hits_stored": "true"}
    end_exprs = (
        f"if({condition}, end_ts, NULL) AS _end_{flag}"
        for flag, condition in kinds.items()
    )
    scanned = scan_as_of(
        trips.selectExpr("*", "end_ts AS instant"),
        prune_stored_trips(stored, trips).selectExpr(
            "user_id", "start_ts AS instant", *end_exprs
        ),
        **{f"_reach_{flag}": preceding_max(f"_end_{flag}") for flag in kinds},
    )
    flag_exprs = (f"(_reach_{flag} >= start_ts) IS TRUE AS {flag}" for flag in kinds)
    return scanned.selectExpr(*trips.columns, *flag_exprs)


def drop_overlapping_trips(trips: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the trips that do not overlap any stored trip."""
    return flag_overlaps(trips, stored).filter("NOT hits_stored").drop("hits_stored")


def count_overlaps(
    trips: DataFrame, stored: DataFrame, **end_columns: str
) -> DataFrame:
    """Count the stored trips that overlap each row of `trips`, which must be distinct.

    Each keyword maps an output column to the column to use as the trip's end, for example
    `n_overlaps="end_ts"`. The count is the number of stored trips started by that end, minus the
    number that ended before the trip's start.
    """
    probe_times = ", ".join([f"start_ts - {ONE_MICROSECOND}", *end_columns.values()])
    spans = trips.selectExpr(
        "user_id", "start_ts", f"greatest({probe_times}) AS end_ts"
    )
    stored = prune_stored_trips(stored, spans)
    scanned = scan_as_of(
        trips.selectExpr(
            "*", f"posexplode(array({probe_times})) AS (_question, instant)"
        ),
        stored.selectExpr(
            "user_id", "posexplode(array(start_ts, end_ts)) AS (_is_end, instant)"
        ),
        _begun=preceding_sum("1 - _is_end"),
        _over=preceding_sum("_is_end"),
    )
    count_exprs = {
        name: f"sum(CASE _question WHEN 0 THEN -_over WHEN {probe_index} THEN _begun END)"
        for probe_index, name in enumerate(end_columns, start=1)
    }
    return scanned.groupBy(*trips.columns).agg(*named_exprs(**count_exprs))


def with_neighbours(groups: Groups, *tie_breakers: str) -> Groups:
    """Add `reach`, the maximum end time of the group's preceding trips, and `next_start`."""
    return groups.ordered_by("start_ts", *tie_breakers).scan(
        reach=preceding_max("end_ts"), next_start=next_value("start_ts")
    )


def find_overlapping_trips(trips: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the (usually few) `trips` that overlap one another, with `reach` and `next_start`."""
    rider_groups = Groups.of(stage_if_large(trips), "user_id")
    return stage_if_large(
        with_neighbours(rider_groups, *tie_breakers).rows.filter(OVERLAPS_NEIGHBOUR)
    )
