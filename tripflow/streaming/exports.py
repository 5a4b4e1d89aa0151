"""Load, deduplicate and migrate export rows as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.operators.chains import migrate_rides, with_end
from tripflow.operators.changes import compute_trip_upserts
from tripflow.operators.duplicates import keep_two_shortest, dedupe_incrementally
from tripflow.operators.joins import make_semi_join_filter
from tripflow.operators.overlaps import flag_overlaps
from tripflow.plans.deliveries import (
    bad_lines,
    select_delivered_rides,
    validate_delivered_lines,
)
from tripflow.plans.migration import quarantine_faulty
from tripflow.schemas import (
    BAD_LINES,
    RECEIVED_RIDES,
    STAGED_RIDES,
    TRIP_KEY,
    TRIPS,
    WINNERS,
)
from tripflow.sources.history import read_overlap_candidates
from tripflow.sources.store import Commit, Store
from tripflow.staging import stage
from tripflow.streaming.increments import publish_increments


def load_exports(
    lines_df: DataFrame, store: Store, *, until_idle: bool = False
) -> StreamingQuery:
    """Append valid lines from landing files to `staged_rides` and invalid ones to `bad_lines`.

    `lines_df` comes from `stream_lines`. Validation is per line: a bad line does not reject its file.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        validated_df = validate_delivered_lines(batch_df)
        commit.append(STAGED_RIDES, select_delivered_rides(validated_df))
        commit.append(BAD_LINES, bad_lines(validated_df))

    return publish_increments(
        lines_df, store, "load-exports", process_batch, until_idle=until_idle
    )


def dedupe_rides(
    raw: DataFrame, store: Store, *, until_idle: bool = False
) -> StreamingQuery:
    """Deduplicate rides by trip key into `winners`, upserting only the keys in each micro-batch."""

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        rides_df = quarantine_faulty(batch_df, commit)
        existing_df = store.read(
            WINNERS, only=make_semi_join_filter(rides_df, *TRIP_KEY), during=rides_df
        )
        commit.upsert(WINNERS, dedupe_incrementally(existing_df, rides_df))

    return publish_increments(
        raw,
        store,
        "dedupe-rides",
        process_batch,
        until_idle=until_idle,
        reads=[WINNERS],
    )


def migrate_continuously(
    raw: DataFrame, store: Store, *, until_idle: bool = False
) -> StreamingQuery:
    """Incrementally update `trips` to match a batch migration of all rows received so far.

    A late row can merge, shorten or split published trips, so rides that may still be selected by
    deduplication are retained in `received_rides`. A new row affects only the trips it overlaps.
    Those are recomputed from the rides that start within them, and only the changes are upserted.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        rides_df = commit.append(
            RECEIVED_RIDES, keep_two_shortest(quarantine_faulty(batch_df, commit))
        )
        if not store.has_table(RECEIVED_RIDES):
            commit.create(TRIPS, migrate_rides(rides_df))
            return
        intervals_df = with_end(rides_df)
        affected_trips_df = stage(
            _filter_overlapping_trips(
                read_overlap_candidates(store, intervals_df), intervals_df
            )
        )
        candidates_df = store.read(
            RECEIVED_RIDES, during=_explode_trip_months(affected_trips_df)
        )
        source_rides_df = _filter_overlapping_trips(
            candidates_df.selectExpr("*", "start_ts AS end_ts"), affected_trips_df
        ).drop("end_ts")
        commit.upsert(
            TRIPS,
            compute_trip_upserts(
                affected_trips_df, migrate_rides(source_rides_df.union(rides_df))
            ),
        )

    return publish_increments(
        raw,
        store,
        "migrate-rides",
        process_batch,
        until_idle=until_idle,
        reads=[RECEIVED_RIDES, TRIPS],
    )


def _filter_overlapping_trips(trips_df: DataFrame, other_df: DataFrame) -> DataFrame:
    return flag_overlaps(trips_df, other_df).filter("hits_stored").drop("hits_stored")


def _explode_trip_months(trips_df: DataFrame) -> DataFrame:
    """Return one row per trip and month it spans, with the first day of the month as `start_ts`."""
    month_starts_sql = (
        "sequence(trunc(date(start_ts), 'MONTH'), date(end_ts), INTERVAL 1 MONTH)"
    )
    return trips_df.selectExpr(f"explode({month_starts_sql}) AS start_ts")
