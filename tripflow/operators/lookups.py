"""Single-rider and batch lookups against stored trips."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import preceding_max
from tripflow.operators.joins import lookup_join
from tripflow.operators.overlaps import prune_stored_trips, scan_as_of
from tripflow.schemas import TRIP_COLUMNS, TRIP_KEY
from tripflow.sizing import rows_per_task
from tripflow.staging import stage


def get_rider_trips(
    stored: DataFrame, user_id: int, start: datetime | None = None
) -> DataFrame:
    """Return a rider's trips, or only the one starting at `start`, using predicate pushdown."""
    trips = stored.filter(f"user_id = {user_id:d}")
    return (
        trips.filter(f"start_ts = TIMESTAMP_NTZ '{start.isoformat()}'")
        if start
        else trips
    )


def lookup_trips_by_key(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """For each lookup, return the rider's trip starting at `at_ts`, or all their trips if null.

    Full-history lookups are a many-to-many join, so both sides are salted per rider, with enough
    buckets that each pair of buckets produces about one task's worth of output rows.
    """
    columns = ["lookup_id", *TRIP_COLUMNS]
    point_lookups = lookups.selectExpr(
        "lookup_id", "user_id", "at_ts AS start_ts"
    ).dropna()
    history_lookups = lookups.filter("at_ts IS NULL").select("lookup_id", "user_id")
    n_bucket_pairs = f"ceil(n_trips / {rows_per_task(lookups.sparkSession)} * n_asks)"
    bucket_counts = stage(
        stored.groupBy("user_id")
        .agg(*named_exprs(n_trips="count(*)"))
        .join(
            history_lookups.groupBy("user_id").agg(*named_exprs(n_asks="count(*)")),
            "user_id",
        )
        .selectExpr(
            "user_id",
            f"least({n_bucket_pairs}, ceil(sqrt({n_bucket_pairs} / n_asks * n_trips))) AS n_trip_shares",
            f"ceil({n_bucket_pairs} / n_trip_shares) AS n_ask_shares",
        )
    )

    def salt_and_replicate(
        df: DataFrame, side: str, hash_column: str, other_side: str
    ) -> DataFrame:
        return lookup_join(df, bucket_counts, ["user_id"]).selectExpr(
            *df.columns,
            f"pmod(xxhash64({hash_column}), n_{side}_shares) AS {side}_share",
            f"explode(sequence(0, n_{other_side}_shares - 1)) AS {other_side}_share",
        )

    histories = salt_and_replicate(history_lookups, "ask", "lookup_id", "trip").join(
        salt_and_replicate(stored, "trip", "start_ts", "ask"),
        ["user_id", "ask_share", "trip_share"],
    )
    return (
        lookup_join(point_lookups, stored, TRIP_KEY)
        .select(*columns)
        .union(histories.select(*columns))
    )


def lookup_trips_at_instant(lookups: DataFrame, stored: DataFrame) -> DataFrame:
    """Return whether the rider was `riding` at `at_ts`, and their latest trip started by then."""
    valid_lookups = lookups.dropna(subset=["user_id", "at_ts"])
    lookback_ranges = valid_lookups.selectExpr(
        "user_id",
        "least(TIMESTAMP_NTZ '0001-01-01', at_ts) AS start_ts",
        "at_ts AS end_ts",
    )
    scanned = scan_as_of(
        valid_lookups.selectExpr("lookup_id", "user_id", "at_ts AS instant"),
        prune_stored_trips(stored, lookback_ranges).selectExpr(
            "user_id",
            "start_ts AS instant",
            "struct(start_ts, end_ts, dest_station) AS trip",
        ),
        latest=preceding_max("trip"),
        reach=preceding_max("trip.end_ts"),
    )
    return scanned.selectExpr(
        "lookup_id",
        "user_id",
        "(reach >= instant) IS TRUE AS riding",
        "latest.start_ts AS last_start",
        "latest.end_ts AS last_end",
        "latest.dest_station AS last_dest",
    )
