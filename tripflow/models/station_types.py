"""Cluster stations by their hourly pick-up profiles."""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, Row

from tripflow.functions.expressions import named_exprs
from tripflow.staging import stage

_HOURS = range(24)
_RESTART_IDS = range(8)
_MIN_IMPROVEMENT = 0.001

Centroids = list[list[float]]


def cluster_stations(trips: DataFrame, k: int = 4) -> DataFrame:
    """Run k-means on each station's 24 hourly shares of pick-ups.

    Returns each station's `cluster_id` (the smallest station id in its cluster) and its `distance`
    from the cluster mean. Multiple restarts share each pass over the profiles, and the lowest-cost
    one is selected. Only centroids and per-cluster aggregates are collected to the driver.
    """
    profiles = stage(_build_hourly_profiles(trips))
    restarts = _init_centroids(profiles, k)
    if not restarts:
        return profiles.selectExpr(
            "station_id", "n_trips", "0L AS cluster_id", "0D AS distance"
        )
    _, centroids, clusters = min(_settle(profiles, restarts))
    cluster_ids = ", ".join(f"{cluster.least}L" for cluster in clusters)
    squared_distances = _squared_distances_sql(
        _centroids_sql([cluster.mean for cluster in clusters])
    )
    return _assign_clusters(profiles, {0: centroids}).selectExpr(
        "station_id",
        "n_trips",
        f"array({cluster_ids})[cluster] AS cluster_id",
        f"sqrt({squared_distances}[cluster]) AS distance",
    )


def _init_centroids(profiles: DataFrame, k: int) -> dict[int, Centroids]:
    """Sample centroids weighted by squared distance to the nearest existing one (k-means++).

    Weighted sampling uses hash-derived exponential keys, so it does not depend on row order.
    """
    restarts: dict[int, Centroids] = {restart_id: [] for restart_id in _RESTART_IDS}
    for step in range(k):
        uniform = (
            f"(pmod(xxhash64(station_id, attempt, {step}), {2**52}) + 1) / {2**52}"
        )
        sample_expr = (
            f"min_by(profile, struct(-ln({uniform}) / coalesce(cost, 1), station_id))"
        )
        candidates = _assign_clusters(profiles, restarts).filter(
            "cost IS DISTINCT FROM 0"
        )
        for restart_id, profile in (
            candidates.groupBy("attempt")
            .agg(*named_exprs(centre=sample_expr))
            .collect()
        ):
            restarts[restart_id].append(profile)
    return {
        restart_id: centroids for restart_id, centroids in restarts.items() if centroids
    }


def _settle(
    profiles: DataFrame, restarts: dict[int, Centroids]
) -> list[tuple[float, Centroids, list[Row]]]:
    """Run Lloyd's algorithm until the cost converges or an update would leave a cluster empty.

    Returns each restart's cost, the centroids used to assign its stations, and its clusters.
    """
    # Decimal sums do not depend on row order, which keeps the clustering deterministic.
    hourly_means = ", ".join(
        f"double(avg(CAST(profile[{hour}] AS DECIMAL(18, 17))))" for hour in _HOURS
    )
    total_cost = "double(sum(CAST(cost AS DECIMAL(18, 17))))"
    agg_exprs = named_exprs(
        mean=f"array({hourly_means})", least="min(station_id)", cost=total_cost
    )
    best = dict.fromkeys(restarts, (math.inf, [], []))
    while restarts:
        clusters_by_restart = defaultdict(list)
        assigned = _assign_clusters(profiles, restarts).groupBy("attempt", "cluster")
        for cluster in sorted(assigned.agg(*agg_exprs).collect()):
            clusters_by_restart[cluster.attempt].append(cluster)
        unconverged = {}
        for restart_id, clusters in clusters_by_restart.items():
            cost = sum(cluster.cost for cluster in clusters)
            centroids = restarts[restart_id]
            if (
                len(clusters) == len(centroids)
                and cost < (1 - _MIN_IMPROVEMENT) * best[restart_id][0]
            ):
                best[restart_id] = cost, centroids, clusters
                unconverged[restart_id] = [cluster.mean for cluster in clusters]
        restarts = unconverged
    return list(best.values())


def _build_hourly_profiles(trips: DataFrame) -> DataFrame:
    hourly_counts = trips.groupBy(
        *named_exprs(station_id="origin_station", hour="hour(start_ts)")
    ).count()
    counts_map = "map_from_entries(collect_list(struct(hour, count)))"
    stations = hourly_counts.groupBy("station_id").agg(
        *named_exprs(n_trips="sum(count)", counts=counts_map)
    )
    shares = f"transform(sequence(0, {_HOURS[-1]}), hour -> coalesce(counts[hour], 0) / n_trips)"
    return stations.selectExpr("station_id", "n_trips", f"{shares} AS profile")


def _assign_clusters(profiles: DataFrame, restarts: dict[int, Centroids]) -> DataFrame:
    """Return one row per profile and restart (`attempt`), with the nearest `cluster` and its `cost`."""
    map_entries = ", ".join(
        f"{restart_id}, {_centroids_sql(centroids)}"
        for restart_id, centroids in restarts.items()
    )
    exploded = profiles.selectExpr(
        "*", f"explode(map({map_entries})) AS (attempt, centres)"
    )
    return exploded.selectExpr(
        "*", f"{_squared_distances_sql('centres')} AS costs"
    ).selectExpr(
        *profiles.columns,
        "attempt",
        "array_min(costs) AS cost",
        "int(array_position(costs, array_min(costs))) - 1 AS cluster",
    )


def _centroids_sql(centroids: Centroids) -> str:
    return f"from_json('{centroids}', 'array<array<double>>')"


def _squared_distances_sql(centroids_expr: str) -> str:
    squared_diffs = "zip_with(profile, centre, (x, y) -> (x - y) * (x - y))"
    return f"transform({centroids_expr}, centre -> aggregate({squared_diffs}, 0D, (sum, x) -> sum + x))"
