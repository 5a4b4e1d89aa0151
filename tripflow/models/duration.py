"""Predict a ride's duration from its route and rider."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.operators.joins import lookup_join
from tripflow.reports.routes import ROUTE_KEY, compute_route_medians, with_duration
from tripflow.staging import stage

# Smoothing weights, in trips. Each route is shrunk towards its reverse direction and slightly
# towards the network mean, which only matters for routes with few trips.
_MAX_REVERSE_TRIPS = 10
_NETWORK_PRIOR_TRIPS = 0.3
# Weight of the average-pace prior, in trips. It dominates until a rider has more trips than this.
_PACE_PRIOR_TRIPS = 5
# Clip log-duration residuals here; larger ones usually reflect a stop or detour rather than pace.
_MAX_PACE_DEVIATION = 0.5


@dataclass(frozen=True)
class DurationModel:
    """Model log duration as the route median plus a per-rider pace offset.

    Both terms are robust to outliers such as unreturned bikes.
    """

    network_log_s: float
    routes: DataFrame
    riders: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        # Decimal sums do not depend on row order, which keeps training deterministic.
        bidirectional_medians = compute_route_medians(trips).selectExpr(
            "CAST(ln(1 + median_s) AS DECIMAL(8, 6)) AS log_s",
            "stack(2, origin_station, dest_station, n_trips,"
            f" dest_station, origin_station, least(n_trips, {_MAX_REVERSE_TRIPS}))"
            " AS (origin_station, dest_station, weight)",
        )
        agg_exprs = named_exprs(total="sum(weight * log_s)", weight="sum(weight)")
        route_totals = stage(bidirectional_medians.groupBy(*ROUTE_KEY).agg(*agg_exprs))
        network_log_s = (
            route_totals.selectExpr("double(sum(total)) / sum(weight)").first()[0]
            or 0.0
        )
        routes = route_totals.selectExpr(
            *ROUTE_KEY,
            f"(double(total) + {_NETWORK_PRIOR_TRIPS * network_log_s}) / (weight + {_NETWORK_PRIOR_TRIPS}) AS log_s",
        )

        residual = "ln(1 + duration_s) - log_s"
        clipped = f"least(greatest({residual}, {-_MAX_PACE_DEVIATION}), {_MAX_PACE_DEVIATION})"
        pace = f"double(sum(CAST({clipped} AS DECIMAL(8, 6)))) / (count(*) + {_PACE_PRIOR_TRIPS})"
        with_route = lookup_join(with_duration(trips), routes, ROUTE_KEY)
        return cls(
            network_log_s,
            routes,
            with_route.groupBy("user_id").agg(*named_exprs(pace=pace)),
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `predicted_s` from `user_id` and the route key, which may be unseen in training."""
        with_route = lookup_join(rides, self.routes, ROUTE_KEY, "left")
        with_pace = lookup_join(with_route, self.riders, ["user_id"], "left")
        log_s = f"coalesce(log_s, {self.network_log_s}) + coalesce(pace, 0)"
        return with_pace.selectExpr(
            *rides.columns, f"greatest(expm1({log_s}), 0D) AS predicted_s"
        )
