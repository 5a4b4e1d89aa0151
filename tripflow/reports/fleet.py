"""Hourly fleet utilization."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.clock import hour_start
from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import Groups, preceding_sum

_ONE_HOUR_INTERVAL = "INTERVAL 1 HOUR"
_SECONDS_PER_HOUR = 3600


def compute_bikes_in_use(trips: DataFrame) -> DataFrame:
    """Return active trips, ride time and peak concurrency for each clock hour with a bike in use.

    A trip covers the half-open interval [start, end). Only pickup and return events are sorted,
    each within its hour; a running total over the hours then adds the bikes already in use. A trip
    lasting many weeks therefore costs no more than any other.
    """
    hourly_deltas = _aggregate_hourly_deltas(_build_usage_deltas(trips))
    year_window = "OVER (PARTITION BY year ORDER BY hour_start)"
    with_carryover = hourly_deltas.selectExpr(
        "*",
        f"sum(net) {year_window} - net AS out_before",
        f"lead(hour_start) {year_window} - {_ONE_HOUR_INTERVAL} AS quiet_until",
    )
    # Forward-fill the bikes still in use at the end of an hour across later hours with no events.
    last_hour = "if(out_before + net > 0, quiet_until, hour_start)"
    filled = with_carryover.selectExpr(
        "*",
        f"posexplode(sequence(hour_start, {last_hour}, {_ONE_HOUR_INTERVAL})) AS (hours_later, hour)",
    )
    return filled.selectExpr(
        "hour AS hour_start",
        "out_before + if(hours_later > 0, net, more_trips) AS n_trips",
        f"out_before * {_SECONDS_PER_HOUR} + if(hours_later > 0, net * {_SECONDS_PER_HOUR}, more_s) AS ride_s",
        "out_before + if(hours_later > 0, net, more_bikes) AS peak_bikes",
    ).filter("n_trips > 0")


def _build_usage_deltas(trips: DataFrame) -> DataFrame:
    """Emit a `change` of +1 per pickup and -1 per return.

    Trips are split at year boundaries so that each year can be processed independently.
    """
    trip_years = trips.filter("start_ts < end_ts").selectExpr(
        "start_ts", "end_ts", "explode(sequence(year(start_ts), year(end_ts))) AS year"
    )
    pickup_ts = (
        "if(year = year(start_ts), start_ts, make_timestamp_ntz(year, 1, 1, 0, 0, 0))"
    )
    return_ts = (
        "if(year = year(end_ts), end_ts, make_timestamp_ntz(year + 1, 1, 1, 0, 0, 0))"
    )
    deltas = trip_years.selectExpr(
        "year", f"stack(2, {pickup_ts}, 1, {return_ts}, -1) AS (instant, change)"
    )
    return deltas.withColumn("hour_start", hour_start("instant"))


def _aggregate_hourly_deltas(deltas: DataFrame) -> DataFrame:
    """Compute each hour's change in the metrics, relative to the bikes already in use before it."""
    by_hour = Groups.of(deltas, "year", "hour_start").ordered_by("instant", "change")
    running_totals = by_hour.scan(before=preceding_sum("change")).rows
    seconds_left = (
        f"CAST(hour_start + {_ONE_HOUR_INTERVAL} - instant AS DECIMAL(10, 6))"
    )
    # Returns sort before pickups with the same timestamp, so the peak occurs either right after
    # a pickup or at the start of the hour.
    opening_delta = "-count_if(change < 0 AND instant = hour_start)"
    return running_totals.groupBy("year", "hour_start").agg(
        *named_exprs(
            net="sum(change)",
            more_trips=f"count_if(change > 0) + {opening_delta}",
            more_s=f"bigint(floor(sum(if(change > 0, {seconds_left}, -{seconds_left}))))",
            more_bikes=f"greatest(max(if(change > 0, before + 1, NULL)), {opening_delta})",
        )
    )
