"""Predict a ride's destination from its rider and origin."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from tripflow.functions.expressions import named_exprs
from tripflow.operators.joins import lookup_join
from tripflow.reports.routes import ROUTE_KEY
from tripflow.staging import stage


@dataclass(frozen=True)
class DestinationModel:
    """Predict the rider's most frequent destination from a given origin.

    Falls back to the origin's most frequent destination across all riders, then to the busiest
    station. Riders tend to make return trips, so each trip also counts at half weight for the
    reverse direction. Ties are broken in favour of the busier route.
    """

    habits: DataFrame
    origins: DataFrame
    busiest: int | None

    @classmethod
    def fit(cls, trips: DataFrame) -> DestinationModel:
        route_counts = stage(
            trips.groupBy(*ROUTE_KEY).agg(*named_exprs(n_route="count(*)"))
        )
        dest_counts = route_counts.groupBy("dest_station").agg(
            *named_exprs(n="sum(n_route)")
        )
        votes = trips.selectExpr(
            "user_id",
            "stack(2, origin_station, dest_station, 2,"
            " dest_station, origin_station, int(origin_station <> dest_station))"
            " AS (origin_station, dest_station, votes)",
        )
        valid_votes = lookup_join(votes, dest_counts, ["dest_station"], "left_semi")
        top_dest_expr = (
            "min_by(dest_station, struct(-votes, -coalesce(n_route, 0), dest_station))"
        )
        rider_top_dests = (
            lookup_join(valid_votes, route_counts, ROUTE_KEY, "left")
            .groupBy("user_id", *ROUTE_KEY, "n_route")
            .agg(*named_exprs(votes="sum(votes)"))
            .groupBy("user_id", "origin_station")
            .agg(*named_exprs(habit=top_dest_expr))
        )
        origin_top_dests = route_counts.groupBy("origin_station").agg(
            *named_exprs(usual="min_by(dest_station, struct(-n_route, dest_station))")
        )
        busiest = dest_counts.orderBy(desc("n"), "dest_station").first()
        return cls(
            rider_top_dests, origin_top_dests, busiest.dest_station if busiest else None
        )

    def predict(self, rides: DataFrame) -> DataFrame:
        """Add `predicted_dest` from `user_id` and `origin_station`, which may be unseen in training."""
        with_origin_dest = lookup_join(rides, self.origins, ["origin_station"], "left")
        with_rider_dest = lookup_join(
            with_origin_dest, self.habits, ["user_id", "origin_station"], "left"
        )
        predicted = coalesce("habit", "usual", lit(self.busiest))
        return with_rider_dest.select(*rides.columns, predicted.alias("predicted_dest"))
