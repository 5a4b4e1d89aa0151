"""Validate, monitor and aggregate the stream of trip inserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripflow.errors import ArrivalOrderError
from tripflow.functions.clock import hour_start
from tripflow.functions.expressions import named_exprs
from tripflow.operators.admission import validate_in_order
from tripflow.operators.constraints import IS_INVALID, IS_VALID
from tripflow.operators.joins import make_semi_join_filter
from tripflow.operators.overlaps import flag_overlaps
from tripflow.plans.inserts import publish_validated_inserts
from tripflow.reports.stations import aggregate_station_traffic
from tripflow.schemas import (
    COUNTED_TRIPS,
    INSERT_HOURS,
    LAST_ARRIVAL,
    STATION_HOURS,
    TRIPS,
    Table,
)
from tripflow.sources.history import read_overlap_candidates
from tripflow.sources.store import Commit, Store
from tripflow.staging import stage
from tripflow.streaming.increments import publish_increments


def guard_inserts(
    inserts: DataFrame,
    store: Store,
    *,
    until_idle: bool = False,
    allow_stragglers: bool = False,
) -> StreamingQuery:
    """Append each incoming trip to `trips` unless it is invalid or overlaps the rider's history.

    The table itself is the state, since a stored trip of any age can conflict with an insert.
    Rejected rows go to `refused_inserts`. An `arrival` lower than one already processed would make
    the results depend on micro-batch boundaries, so it fails the query with `ArrivalOrderError`.
    With `allow_stragglers`, out-of-order rows are validated after the earlier batches instead.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        if not allow_stragglers:
            _validate_arrival_order(batch_df, store)
        history_df = read_overlap_candidates(store, batch_df.filter(IS_VALID))
        publish_validated_inserts(validate_in_order(batch_df, history_df), commit)
        arrivals_df = store.read(LAST_ARRIVAL).union(batch_df.select("arrival"))
        commit.replace(
            LAST_ARRIVAL, arrivals_df.agg(*named_exprs(arrival="max(arrival)"))
        )

    return publish_increments(
        inserts,
        store,
        "guard-inserts",
        process_batch,
        until_idle=until_idle,
        reads=[TRIPS],
    )


def monitor_inserts(
    inserts: DataFrame,
    store: Store,
    *,
    late_after_hours: int = 24,
    until_idle: bool = False,
) -> StreamingQuery:
    """Maintain counts of invalid, late and conflicting inserts in `insert_hours`, by hour received.

    Conflicts are checked against a snapshot of the trips table as of the start of the query.
    """
    snapshot_commit = max((part.number for part in store.parts()), default=0)
    is_late = f"received_at > end_ts + INTERVAL {late_after_hours:d} HOURS"

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        received_df = batch_df.withColumn("hour_start", hour_start("received_at"))
        history_df = read_overlap_candidates(
            store, batch_df.filter(IS_VALID), as_of=snapshot_commit
        )
        valid_df = flag_overlaps(received_df.filter(IS_VALID), history_df).selectExpr(
            "hour_start", "1", "0", f"int({is_late})", "int(hits_stored)"
        )
        invalid_df = received_df.filter(IS_INVALID).selectExpr(
            "hour_start", "1", "1", "0", "0"
        )
        existing_df = store.read(
            INSERT_HOURS,
            make_semi_join_filter(received_df, "hour_start"),
            during=received_df,
        )
        commit.upsert(
            INSERT_HOURS,
            _sum_counts_by_key(
                existing_df.union(valid_df).union(invalid_df), INSERT_HOURS
            ),
        )

    return publish_increments(
        inserts,
        store,
        "monitor-inserts",
        process_batch,
        until_idle=until_idle,
        reads=[INSERT_HOURS],
    )


def count_station_hours(
    inserts: DataFrame, store: Store, *, until_idle: bool = False
) -> StreamingQuery:
    """Maintain hourly pick-up and return counts in `station_hours`, deduplicating retried trips.

    Deduplication state is kept in `counted_trips`; each micro-batch reads only the months it covers.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        trips_df = batch_df.filter(IS_VALID).select(*COUNTED_TRIPS.columns).distinct()
        counted_df = store.read(
            COUNTED_TRIPS, make_semi_join_filter(trips_df, "user_id"), during=trips_df
        )
        new_trips_df = commit.append(
            COUNTED_TRIPS, trips_df.join(counted_df, trips_df.columns, "left_anti")
        )
        counts_df = aggregate_station_traffic(
            new_trips_df, hour_start("instant").alias("hour_start")
        )
        if store.has_table(STATION_HOURS):
            counts_df = stage(counts_df)
            key_filter = make_semi_join_filter(counts_df, *STATION_HOURS.key)
            existing_df = store.read(STATION_HOURS, key_filter, during=counts_df)
            counts_df = _sum_counts_by_key(existing_df.union(counts_df), STATION_HOURS)
        commit.upsert(STATION_HOURS, counts_df)

    state_tables = [COUNTED_TRIPS, STATION_HOURS]
    return publish_increments(
        inserts,
        store,
        "station-hours",
        process_batch,
        until_idle=until_idle,
        reads=state_tables,
    )


def _validate_arrival_order(batch_df: DataFrame, store: Store) -> None:
    last_row = (
        store.has_table(LAST_ARRIVAL) and store.read(LAST_ARRIVAL).dropna().first()
    )
    if last_row and (
        out_of_order_row := batch_df.filter(f"arrival < {last_row.arrival}")
        .select("arrival")
        .first()
    ):
        raise ArrivalOrderError(
            f"arrival {out_of_order_row.arrival} came after {last_row.arrival} was judged"
        )


def _sum_counts_by_key(counts_df: DataFrame, table: Table) -> DataFrame:
    sum_exprs = {
        column: f"sum({column})" for column in table.columns if column not in table.key
    }
    return counts_df.groupBy(*table.key).agg(*named_exprs(**sum_exprs))
