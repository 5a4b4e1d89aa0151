"""Forecast each station's daily pick-ups."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.staging import stage

# A station's share of a weekday's trips is stable, so it uses a long half-life. The network level
# is seasonal, so it is estimated from recent weeks and scaled by last year's seasonal change.
_SHARE_HALF_LIFE_WEEKS = 13
_LEVEL_WEEKS = 4
_YEAR_WEEKS = 52
# The seasonal factor is smoothed by this many trips, and clipped in case the network had only just
# launched a year ago.
_SEASONAL_SMOOTHING_TRIPS = 100
_MAX_SEASONAL_FACTOR = 1.3
# Weights are scaled to integers so that their sums do not depend on row order.
_WEIGHT_SCALE = 1_000_000


def count_daily_pickups(trips: DataFrame) -> DataFrame:
    """Return `n_pickups` per station and day, omitting days with no pick-ups."""
    by_station_day = trips.groupBy(
        *named_exprs(station_id="origin_station", trip_date="date(start_ts)")
    )
    return by_station_day.agg(*named_exprs(n_pickups="count(*)"))


def forecast_pickups(trips: DataFrame, first_day: date, n_days: int = 28) -> DataFrame:
    """Return `forecast_pickups` per station and day from `first_day`, using only earlier trips."""
    start_date = f"DATE '{first_day.isoformat()}'"
    history = trips.filter(
        f"start_ts < TIMESTAMP_NTZ '{first_day.isoformat()}'"
    ).selectExpr(
        "origin_station AS station_id",
        "weekday(start_ts) AS weekday",
        f"(datediff({start_date}, date(start_ts)) - 1) DIV 7 AS weeks_ago",
    )
    decay_weight = (
        f"bigint({_WEIGHT_SCALE} * pow(0.5, weeks_ago / {_SHARE_HALF_LIFE_WEEKS}))"
    )
    weekday_weights = ", ".join(
        f"sum(if(weekday = {day}, {decay_weight}, 0))" for day in range(7)
    )
    station_stats = stage(
        history.groupBy("station_id").agg(
            *named_exprs(
                weekdays=f"array({weekday_weights})",
                weight=f"sum({decay_weight})",
                n_recent=_count_level_weeks_sql(0),
                n_recent_last_year=_count_level_weeks_sql(_YEAR_WEEKS),
                n_next_last_year=_count_level_weeks_sql(_YEAR_WEEKS - _LEVEL_WEEKS),
            )
        )
    )
    scale_factor = _pickups_per_weight(station_stats)
    station_days = station_stats.selectExpr(
        "*", f"explode(sequence({start_date}, {start_date} + {n_days - 1})) AS day"
    )
    return station_days.selectExpr(
        "station_id",
        "day AS trip_date",
        f"weekdays[weekday(day)] * double({scale_factor}) AS forecast_pickups",
    )


def _count_level_weeks_sql(weeks_ago: int) -> str:
    return f"count_if(weeks_ago BETWEEN {weeks_ago} AND {weeks_ago + _LEVEL_WEEKS - 1})"


def _pickups_per_weight(station_stats: DataFrame) -> float:
    """Return the factor that scales the total weight to the network's expected weekly pick-ups."""
    sum_cols = ("weight", "n_recent", "n_recent_last_year", "n_next_last_year")
    total_weight, recent, recent_last_year, next_last_year = (
        station_stats.groupBy().sum(*sum_cols).first()
    )
    if not total_weight:
        return 0.0
    seasonal_factor = (next_last_year + _SEASONAL_SMOOTHING_TRIPS) / (
        recent_last_year + _SEASONAL_SMOOTHING_TRIPS
    )
    seasonal_factor = min(
        max(seasonal_factor, 1 / _MAX_SEASONAL_FACTOR), _MAX_SEASONAL_FACTOR
    )
    return seasonal_factor * recent / _LEVEL_WEEKS / total_weight
