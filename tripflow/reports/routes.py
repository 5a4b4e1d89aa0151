"""Traffic and trip duration reports by route (an ordered pair of stations)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.clock import seconds_between
from tripflow.functions.expressions import named_exprs
from tripflow.operators.joins import lookup_join
from tripflow.schemas import TRIP_KEY

ROUTE_KEY = ("origin_station", "dest_station")


def with_duration(trips: DataFrame) -> DataFrame:
    """Add `duration_s`, the trip duration in whole seconds."""
    return trips.withColumn("duration_s", seconds_between("start_ts", "end_ts"))


def compute_route_medians(trips: DataFrame) -> DataFrame:
    """Return each route's trip count (`n_trips`) and exact lower median duration (`median_s`).

    The window runs over a per-second histogram, so its size does not grow with a route's traffic.
    """
    histogram = with_duration(trips).groupBy(*ROUTE_KEY, "duration_s").count()
    route_window = f"PARTITION BY {', '.join(ROUTE_KEY)} ORDER BY duration_s"
    cumulative = histogram.selectExpr(
        "*",
        f"sum(count) OVER ({route_window} ROWS UNBOUNDED PRECEDING) AS n_so_far",
        f"sum(count) OVER ({route_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
        " AS n_trips",
    )
    medians = cumulative.filter(
        "(n_trips + 1) DIV 2 BETWEEN n_so_far - count + 1 AND n_so_far"
    )
    return medians.selectExpr(*ROUTE_KEY, "n_trips", "duration_s AS median_s")


def build_route_matrix(trips: DataFrame) -> DataFrame:
    """Return each route's trips, riders, median duration, and share and rank within its origin."""
    rider_counts = trips.groupBy(*ROUTE_KEY).agg(
        *named_exprs(n_users="count(DISTINCT user_id)")
    )
    return (
        compute_route_medians(trips)
        .join(rider_counts, list(ROUTE_KEY))
        .selectExpr(
            *ROUTE_KEY,
            "n_trips",
            "n_users",
            "median_s",
            "n_trips / sum(n_trips) OVER (PARTITION BY origin_station) AS origin_share",
            "bigint(row_number() OVER (PARTITION BY origin_station"
            " ORDER BY n_trips DESC, dest_station)) AS origin_rank",
        )
    )


def find_duration_outliers(
    trips: DataFrame, median_factor: int = 5, threshold_s: int = 3600
) -> DataFrame:
    """Find trips exceeding both `threshold_s` seconds and `median_factor` times the route median."""
    long_trips = with_duration(trips).filter(f"duration_s > {threshold_s}")
    with_medians = lookup_join(long_trips, compute_route_medians(trips), ROUTE_KEY)
    return with_medians.filter(f"duration_s > {median_factor} * median_s").selectExpr(
        *TRIP_KEY,
        *ROUTE_KEY,
        "duration_s",
        "n_trips AS route_trips",
        "median_s AS route_median_s",
    )
