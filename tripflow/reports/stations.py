"""Station directory and station traffic reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from tripflow.functions.expressions import named_exprs
from tripflow.functions.parsing import parse_id
from tripflow.operators.components import label_components
from tripflow.operators.groups import Groups
from tripflow.staging import stage


def resolve_station_names(raw: DataFrame) -> DataFrame:
    """Return the most frequent name for each station ID in the export, with agreement counts."""
    return (
        _count_name_mentions(raw)
        .groupBy("station_id")
        .agg(
            *named_exprs(
                station_name="min_by(name, struct(-n, name)) FILTER (WHERE name IS NOT NULL)",
                n_mentions="sum(n)",
                n_names="count(name)",
                n_agreeing="max(if(name IS NULL, 0, n))",
            )
        )
    )


def find_alias_groups(raw: DataFrame, min_share_denominator: int = 10) -> DataFrame:
    """Group the station IDs that share a name, directly or transitively.

    A name counts for a station only if it accounts for at least 1 / `min_share_denominator` of
    that station's named mentions.
    """
    mentions = stage(_count_name_mentions(raw)).filter("name IS NOT NULL")
    with_totals = Groups.of(mentions, "station_id").with_totals(n_named="sum(n)").rows
    by_name = Groups.of(
        with_totals.filter(f"n * {min_share_denominator} >= n_named"), "name"
    )
    edges = by_name.with_totals(b="min(station_id)").rows.selectExpr(
        "station_id AS a", "b"
    )
    stations = mentions.selectExpr("station_id AS node").distinct()
    return label_components(stations, edges).toDF(
        "station_id", "group_id", "n_stations"
    )


def aggregate_station_traffic(trips: DataFrame, period: Column) -> DataFrame:
    """Count pickups and returns per station and `period`, an expression over column `instant`."""
    events = trips.selectExpr(
        "stack(2, origin_station, start_ts, true, dest_station, end_ts, false)"
        " AS (station_id, instant, is_pickup)"
    )
    return events.groupBy("station_id", period).agg(
        *named_exprs(
            n_pickups="count_if(is_pickup)", n_returns="count_if(NOT is_pickup)"
        )
    )


def compute_daily_balance(trips: DataFrame) -> DataFrame:
    """Return daily pickups and returns per station, with the daily and cumulative net inflow."""
    daily_traffic = aggregate_station_traffic(trips, expr("date(instant) AS trip_date"))
    net = "n_returns - n_pickups"
    return daily_traffic.selectExpr(
        "*",
        f"{net} AS net",
        f"sum({net}) OVER (PARTITION BY station_id ORDER BY trip_date) AS running_net",
    )


def _count_name_mentions(raw: DataFrame) -> DataFrame:
    """Count occurrences (`n`) per parseable station ID and name, treating blank names as null."""
    endpoints = [
        struct(
            parse_id(f"{prefix}_station").alias("station_id"),
            *named_exprs(name=f"nullif(trim({prefix}_name), '')"),
        )
        for prefix in ("origin", "dest")
    ]
    mentions = raw.select(inline(array(*endpoints))).filter("station_id IS NOT NULL")
    return mentions.groupBy("station_id", "name").agg(*named_exprs(n="count(*)"))
