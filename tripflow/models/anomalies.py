"""Compute trip anomaly scores relative to each rider's history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import Groups
from tripflow.operators.joins import lookup_join
from tripflow.reports.routes import ROUTE_KEY, compute_route_medians, with_duration
from tripflow.schemas import TRIP_KEY
from tripflow.staging import stage

_HOURS_PER_BAND = 3
# Weight of the global prior, in trips. It dominates until a rider has more trips than this.
_PRIOR_TRIPS = 5
# Prior spread of log duration around the route median, and the cap on one trip's contribution.
_PRIOR_SPREAD = 0.35
_MAX_DEVIATION = 1.0
# Degrees of freedom of the heavy-tailed Student's t-distribution used to score durations.
_DURATION_DEGREES_OF_FREEDOM = 4

_SMOOTHED_TRIP_COUNT = f"(n_own - 1 + {_PRIOR_TRIPS})"


def score_trips(trips: DataFrame) -> DataFrame:
    """Compute the surprisal, in bits, of each trip's time of day, route and duration.

    `score` is their sum and `main_reason` names the largest component. The baseline is the rider's
    leave-one-out history smoothed with a global prior, so a trip cannot mask its own anomaly and a
    first trip can be scored. Time and route scores count only the surprisal above the rider's own
    mean, so riders with varied travel patterns are not penalized.
    """
    pace = f"(total - usual) / {_SMOOTHED_TRIP_COUNT}"
    spread = f"(total_size - abs(usual) + {_PRIOR_TRIPS * _PRIOR_SPREAD}) / {_SMOOTHED_TRIP_COUNT}"
    rider_groups = (
        Groups.of(_add_global_baselines(trips), "user_id")
        .with_columns(
            usual=f"least(greatest(deviation, {-_MAX_DEVIATION}), {_MAX_DEVIATION})"
        )
        .with_totals_by(["band"], n_in_band="count(*)")
        .with_totals_by(ROUTE_KEY, n_on_route="count(*)")
        .with_totals(n_own="count(*)", total="sum(usual)", total_size="sum(abs(usual))")
        .with_columns(
            hour_bits=_surprisal_sql("n_in_band", "band_share"),
            route_bits=_surprisal_sql("n_on_route", "route_share"),
            n_spreads=f"(deviation - {pace}) / ({spread})",
        )
        .with_totals(mean_hour_bits="avg(hour_bits)", mean_route_bits="avg(route_bits)")
    )
    duration_surprisal = f"{(_DURATION_DEGREES_OF_FREEDOM + 1) / 2} * log2(1 + pow(n_spreads, 2) / {_DURATION_DEGREES_OF_FREEDOM})"
    scored = rider_groups.rows.selectExpr(
        *TRIP_KEY,
        *ROUTE_KEY,
        "duration_s",
        "greatest(hour_bits - mean_hour_bits, 0) AS hour_score",
        "greatest(route_bits - mean_route_bits, 0) AS route_score",
        f"{duration_surprisal} AS length_score",
    )
    return scored.selectExpr(
        "*",
        "hour_score + route_score + length_score AS score",
        "CASE greatest(hour_score, route_score, length_score) WHEN length_score THEN 'length'"
        " WHEN route_score THEN 'route' ELSE 'hour' END AS main_reason",
    )


def rank_suspects(
    scored: DataFrame, hour_threshold: float = 2, score_threshold: float = 8
) -> DataFrame:
    """Return riders and docks with more anomalies than expected, with the standardized `excess`.

    A trip with both an anomalous hour and route is attributed to its rider, whose account may be
    compromised. A trip with an anomalous duration is attributed to its destination dock, which
    should have ended it. Thresholds are in bits; `score_threshold` applies to route and duration.
    """
    counts = stage(
        scored.selectExpr(
            f"stack(2, 'rider', user_id, hour_score > {hour_threshold} AND route_score > {score_threshold},"
            f" 'dock', dest_station, length_score > {score_threshold}) AS (kind, suspect_id, is_odd)"
        )
        .groupBy("kind", "suspect_id")
        .agg(*named_exprs(n_trips="count(*)", n_odd="count_if(is_odd)"))
    )
    rates = counts.groupBy("kind").agg(*named_exprs(rate="sum(n_odd) / sum(n_trips)"))
    with_expected = lookup_join(counts, rates, ["kind"]).selectExpr(
        *counts.columns, "rate * n_trips AS n_expected"
    )
    return with_expected.filter("n_odd > n_expected").selectExpr(
        "*", "(n_odd - n_expected) / sqrt(n_expected + 1) AS excess"
    )


def _add_global_baselines(trips: DataFrame) -> DataFrame:
    """Add each trip's global time-band and route shares, and its log-duration `deviation`."""
    banded = with_duration(trips).selectExpr(
        *TRIP_KEY,
        *ROUTE_KEY,
        "duration_s",
        f"hour(start_ts) DIV {_HOURS_PER_BAND} AS band",
    )
    routes = stage(compute_route_medians(trips))
    total_trips, global_log_s = routes.selectExpr(
        "coalesce(sum(n_trips), 1)",
        "coalesce(sum(n_trips * ln(1 + median_s)) / sum(n_trips), 0)",
    ).first()
    bands = banded.groupBy("band").agg(
        *named_exprs(band_share=f"count(*) / {total_trips}")
    )
    # The median of a single-trip route is that trip's own duration, so it gets zero weight.
    expected_log_s = f"((n_trips - 1) * ln(1 + median_s) + {global_log_s}) / n_trips"
    return lookup_join(
        lookup_join(banded, routes, ROUTE_KEY), bands, ["band"]
    ).selectExpr(
        *banded.columns,
        "band_share",
        f"n_trips / {total_trips} AS route_share",
        f"ln(1 + duration_s) - {expected_log_s} AS deviation",
    )


def _surprisal_sql(count_col: str, global_share_col: str) -> str:
    return f"-log2(({count_col} - 1 + {_PRIOR_TRIPS} * {global_share_col}) / {_SMOOTHED_TRIP_COUNT})"
