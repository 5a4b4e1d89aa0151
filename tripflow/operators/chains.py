"""Merge each rider's overlapping trips.

The migration rule compares a trip with the *previous trip's* end, not with the running maximum
end. Adjacent trips merge, and a trip nested in a longer one shortens or splits its chain:
10:00-12:00, 10:10-10:20 and 11:00-11:10 become 10:00-10:20 and 11:00-11:10. Use `union_overlaps`
to merge trips without losing ride time.

The operators take *histories*: trips grouped by rider, with unique start times per rider.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from tripflow.functions.clock import add_seconds, seconds_between
from tripflow.functions.expressions import named_exprs
from tripflow.operators.duplicates import dedupe_riders
from tripflow.operators.groups import (
    Groups,
    preceding_count,
    preceding_max,
    preceding_sum,
    next_value,
    previous_value,
)
from tripflow.operators.runs import RunRule, collapse_runs
from tripflow.schemas import TRIP_COLUMNS
from tripflow.staging import stage_if_large

CHAIN_RULE = RunRule(
    continues="start_ts <= previous_end_ts",
    first=("period_code", "start_ts", "origin_station"),
    last=("dest_station", "end_ts"),
)


def with_end(rides: DataFrame) -> DataFrame:
    """Convert rides to trips by replacing `duration_s` with the computed `end_ts`."""
    return rides.withColumn("end_ts", add_seconds("start_ts", "duration_s")).drop(
        "duration_s"
    )


def trip_histories(trips: DataFrame) -> Groups:
    """Group a trip table by rider."""
    return Groups.of(trips, "user_id")


def build_ride_histories(rides: DataFrame, *partition_cols: str) -> Groups:
    """Deduplicate rides and convert them to trips, grouped by `partition_cols` and rider."""
    rider_groups = Groups.of(stage_if_large(rides), *partition_cols, "user_id")
    return dedupe_riders(rider_groups).transform(with_end)


def merge_chains(histories: Groups) -> DataFrame:
    """Collapse each chain into one trip, from first pickup to last return, and add `n_trips`."""
    return collapse_runs(histories.ordered_by("start_ts"), CHAIN_RULE)


def migrate_rides(rides: DataFrame, *partition_cols: str) -> DataFrame:
    """Deduplicate rides and merge chains. Both steps share one shuffle and one sort."""
    return merge_chains(build_ride_histories(rides, *partition_cols)).selectExpr(
        *partition_cols, *TRIP_COLUMNS
    )


def remigrate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate and merge like `migrate_rides`, for rows with `end_ts` instead of a duration."""
    rider_groups = Groups.of(stage_if_large(trips), "user_id")
    return merge_chains(dedupe_riders(rider_groups, "end_ts")).selectExpr(*TRIP_COLUMNS)


def label_chains(histories: Groups) -> DataFrame:
    """Add each trip's per-rider `chain_no`, position in the chain (`place`) and `chain_start`."""
    labelled = (
        histories.ordered_by("start_ts")
        .scan(previous_end_ts=previous_value("end_ts"), position=preceding_count())
        .with_columns(opens=f"({CHAIN_RULE.continues}) IS NOT TRUE")
        .scan(
            n_opened=preceding_sum("int(opens)"),
            opened_at=preceding_max("if(opens, start_ts, NULL)"),
            opened_position=preceding_max("if(opens, position, NULL)"),
        )
    )
    return labelled.rows.selectExpr(
        *TRIP_COLUMNS,
        "n_opened + int(opens) AS chain_no",
        "if(opens, 1, position - opened_position + 1) AS place",
        "if(opens, start_ts, opened_at) AS chain_start",
    )


def find_shortened_chains(histories: Groups) -> DataFrame:
    """Return chains that end before one of their own trips does, with the seconds lost."""
    trips = (
        histories.ordered_by("start_ts")
        .scan(next_start=next_value("start_ts"))
        .with_columns(furthest_end="end_ts")
    )
    rule = replace(
        CHAIN_RULE,
        first=["start_ts"],
        last=["end_ts", "next_start"],
        greatest=["furthest_end"],
    )
    shortened = collapse_runs(trips, rule).filter("furthest_end > end_ts")
    return shortened.select(
        "user_id",
        "start_ts",
        "end_ts",
        "furthest_end",
        "n_trips",
        seconds_between("end_ts", "furthest_end").alias("lost_s"),
        *named_exprs(was_split="(next_start <= furthest_end) IS TRUE"),
    )


def union_overlaps(histories: Groups) -> DataFrame:
    """Merge overlapping trips into their interval union, which ends at their maximum `end_ts`."""
    trips = (
        histories.ordered_by("start_ts")
        .scan(reach=preceding_max("end_ts"))
        .with_columns(furthest="struct(end_ts, start_ts, dest_station)")
    )
    rule = RunRule(
        "start_ts <= reach", first=[*CHAIN_RULE.first, "reach"], greatest=["furthest"]
    )
    return collapse_runs(trips, rule).selectExpr(
        "period_code",
        "user_id",
        "start_ts",
        "origin_station",
        "furthest.dest_station",
        "furthest.end_ts",
        "n_trips",
    )


def link_journeys(histories: Groups, max_stop_minutes: int = 15) -> DataFrame:
    """Sessionize trips into journeys.

    A trip continues a journey if it leaves from the previous trip's destination no later than
    `max_stop_minutes` after that trip ends.
    """
    rule = RunRule(
        continues="origin_station = previous_dest_station"
        f" AND start_ts <= previous_end_ts + INTERVAL {max_stop_minutes:d} MINUTES",
        first=["start_ts", "origin_station"],
        last=["dest_station", "end_ts"],
    )
    return collapse_runs(histories.ordered_by("start_ts"), rule)


def compute_peak_overlap(histories: Groups) -> DataFrame:
    """Return each rider's peak number of concurrent trips and when it was first reached."""
    events = histories.transform(
        lambda trips: trips.selectExpr(
            "user_id", "posexplode(array(start_ts, end_ts)) AS (is_return, instant)"
        )
    )
    running_counts = events.ordered_by("instant", "is_return").scan(
        out=preceding_sum("1 - 2 * is_return")
    )
    pickups = running_counts.rows.filter("is_return = 0")
    concurrency_levels = pickups.groupBy("user_id", "out").agg(
        *named_exprs(n="count(*)", since="min(instant)")
    )
    return concurrency_levels.groupBy("user_id").agg(
        *named_exprs(
            n_trips="sum(n)", peak_trips="max(out) + 1", peak_at="max_by(since, out)"
        )
    )
