"""Validate incoming trips before they are inserted into the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripflow.functions.expressions import named_exprs
from tripflow.operators.components import label_components
from tripflow.operators.constraints import IS_INVALID, IS_VALID, first_violation
from tripflow.operators.contention import (
    build_conflict_edges,
    find_rejected_batches,
    find_rejected_trips,
)
from tripflow.operators.groups import Groups
from tripflow.operators.joins import lookup_join
from tripflow.operators.overlaps import (
    OVERLAPS_NEIGHBOUR,
    find_overlapping_trips,
    flag_overlaps,
    with_neighbours,
    drop_overlapping_trips,
)
from tripflow.operators.ranges import compute_range_minimums
from tripflow.schemas import TRIP_KEY
from tripflow.staging import stage

IS_ACCEPTED = "outcome = 'accepted'"


def validate_by_key(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Add an `outcome` column based on the table constraints only, without the overlap check.

    The outcome is the first violated constraint, `duplicate_key` or `accepted`.
    """
    combined = inserts.filter(IS_VALID).unionByName(
        stored.select(*TRIP_KEY), allowMissingColumns=True
    )
    key_groups = Groups.of(combined, *TRIP_KEY).with_totals(
        is_stored="max(arrival IS NULL)", first_arrival="min(arrival)"
    )
    valid = key_groups.rows.filter("arrival IS NOT NULL").selectExpr(
        *inserts.columns,
        "if(is_stored OR arrival > first_arrival, 'duplicate_key', 'accepted') AS outcome",
    )
    return valid.union(
        inserts.filter(IS_INVALID).withColumn("outcome", first_violation())
    )


def validate_in_order(
    inserts: DataFrame, stored: DataFrame, *, earliest_end_first: bool = False
) -> DataFrame:
    """Add the `outcome` of applying the inserts sequentially, ordered by `arrival` or end time.

    The outcome is the first applicable of `invalid`, `overlaps_stored`, `overlaps_accepted` and
    `accepted`. Rejected inserts do not block later ones. Stored trips with an `arrival` count as
    accepted inserts, so validating a feed incrementally gives the same outcomes as a single run.
    """
    was_inserted = "arrival IS NOT NULL" if "arrival" in stored.columns else "false"
    flag_conditions = {
        "hits_stored": f"NOT {was_inserted}",
        "hits_accepted": was_inserted,
    }
    flagged = stage(flag_overlaps(inserts.filter(IS_VALID), stored, **flag_conditions))
    candidates = flagged.filter("NOT hits_stored AND NOT hits_accepted")
    rejected = find_rejected_trips(
        candidates, "arrival", earliest_end_first=earliest_end_first
    )
    valid = flagged.join(
        rejected.withColumn("lost", lit(True)), "arrival", "left"
    ).selectExpr(
        *inserts.columns,
        "CASE WHEN hits_stored THEN 'overlaps_stored'"
        " WHEN hits_accepted OR lost THEN 'overlaps_accepted' ELSE 'accepted' END AS outcome",
    )
    return valid.union(
        inserts.filter(IS_INVALID).selectExpr("*", "'invalid' AS outcome")
    )


def find_violating_inserts(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows that would fail an atomic insert of all `inserts`, with their `reason`.

    The reason is the first violated constraint, `overlaps_stored`, or `overlaps_earlier` if the row
    overlaps a valid row with a lower `arrival`, even one that is itself reported for an overlap.
    """
    valid = inserts.filter(IS_VALID)
    intervals = valid.selectExpr(
        "user_id", "start_ts", "end_ts", "arrival AS id", "arrival AS value"
    )
    conflicts = stage(find_overlapping_trips(intervals))
    # If two trips overlap, one of them contains the other's start time.
    overlaps_earlier = compute_range_minimums(
        conflicts, conflicts.selectExpr("*", "start_ts AS instant")
    ).filter("least < id")
    later_arrivals = overlaps_earlier.selectExpr(
        "id AS arrival", "true AS is_later"
    ).distinct()
    overlapping = (
        flag_overlaps(valid, stored)
        .join(later_arrivals, "arrival", "left")
        .filter("hits_stored OR is_later")
        .selectExpr(
            *inserts.columns, "if(hits_stored, 'overlaps_stored', 'overlaps_earlier')"
        )
    )
    return (
        inserts.filter(IS_INVALID)
        .withColumn("reason", first_violation())
        .union(overlapping)
    )


def select_max_admissible_inserts(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Select a largest admissible set of inserts using greedy earliest-end interval scheduling."""
    valid = inserts.filter(IS_VALID).select("arrival", "user_id", "start_ts", "end_ts")
    candidates = stage(drop_overlapping_trips(valid, stored))
    rejected = find_rejected_trips(candidates, "arrival", earliest_end_first=True)
    return candidates.join(rejected, "arrival", "left_anti")


def check_batches(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Validate each batch in isolation, returning its violation counts and a `passes` flag."""
    valid = inserts.filter(IS_VALID).select("batch_id", "user_id", "start_ts", "end_ts")
    stored_overlaps = flag_overlaps(valid, stored).filter("hits_stored")
    batch_overlaps = with_neighbours(Groups.of(valid, "batch_id", "user_id")).filter(
        OVERLAPS_NEIGHBOUR
    )
    check_results = (
        inserts.selectExpr("batch_id", f"if({IS_VALID}, 'valid', 'invalid') AS finding")
        .union(stored_overlaps.selectExpr("batch_id", "'hit_stored'"))
        .union(batch_overlaps.rows.selectExpr("batch_id", "'hit_batch'"))
    )
    counts = check_results.groupBy("batch_id").agg(
        *named_exprs(
            n_rows="count_if(finding IN ('valid', 'invalid'))",
            n_invalid="count_if(finding = 'invalid')",
            n_hit_stored="count_if(finding = 'hit_stored')",
            n_hit_batch="count_if(finding = 'hit_batch')",
        )
    )
    return counts.selectExpr(
        "*", "n_invalid + n_hit_stored + n_hit_batch = 0 AS passes"
    )


def validate_batches_in_order(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each batch's `n_rows` and `outcome` when batches are applied atomically in id order."""
    checked = stage(check_batches(inserts, stored))
    passing = lookup_join(inserts, checked.filter("passes"), ["batch_id"], "left_semi")
    rejected = find_rejected_batches(passing, "batch_id").withColumn("lost", lit(True))
    outcome = """CASE
        WHEN n_invalid > 0 THEN 'invalid'
        WHEN n_hit_batch > 0 THEN 'overlaps_itself'
        WHEN n_hit_stored > 0 THEN 'overlaps_stored'
        WHEN lost THEN 'overlaps_accepted'
        ELSE 'accepted' END"""
    flagged = checked.join(rejected, "batch_id", "left")
    return flagged.selectExpr("batch_id", "n_rows", f"{outcome} AS outcome")


def group_conflicting_batches(inserts: DataFrame) -> DataFrame:
    """Group overlapping batches into connected components that can be validated independently."""
    nodes = inserts.selectExpr("batch_id AS node").distinct()
    edges = build_conflict_edges(inserts.filter(IS_VALID), "batch_id")
    return label_components(nodes, edges).toDF("batch_id", "group_id", "n_batches")
