"""Rank stations by the flow of bikes between them.

Trips are first aggregated to one edge per station pair. If the graph fits in one task, as a city's
does, the iterations run in that task; larger graphs run the same iterations as distributed joins.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.kernels.graphs import compute_expected_visits
from tripflow.operators.groups import Groups
from tripflow.sizing import fits_one_task
from tripflow.staging import stage, stage_if_large

_STEPS_PER_JOB = 10


def compute_station_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute each station's PageRank `score`, with edges weighted by trip count.

    With probability `damping` a random walk follows one of its station's outgoing trips; otherwise
    it teleports to a random station. Each teleport restarts the walk, so the scores are the
    normalized expected visits between teleports.
    """
    by_route = trips.groupBy(*named_exprs(a="origin_station", b="dest_station"))
    routes = stage_if_large(by_route.agg(*named_exprs(weight="count(*)")))
    stations = (
        routes.selectExpr(
            "stack(2, a, weight, 0L, b, 0L, weight) AS (node, n_out, n_in)"
        )
        .groupBy("node")
        .agg(*named_exprs(n_out="sum(n_out)", n_in="sum(n_in)"))
    )
    with_out_degree = Groups.of(routes, "a").with_totals(n_out="sum(weight)").rows
    edges = with_out_degree.selectExpr(
        "a", "b", f"double({damping}) * weight / n_out AS chance"
    )
    n_steps = math.ceil(math.log(tolerance) / math.log(damping))
    if fits_one_task(routes):
        visits = edges.groupBy().applyInArrow(
            lambda table: compute_expected_visits(table, n_steps),
            "node bigint, visits double",
        )
    else:
        visits = _compute_expected_visits(stage(stations), stage(edges), n_steps)
    scores = Groups.of(visits).with_totals(total="sum(visits)").rows
    return stations.join(scores, "node").selectExpr(
        "node AS station_id", "n_out", "n_in", "visits / total AS score"
    )


def _compute_expected_visits(
    stations: DataFrame, edges: DataFrame, n_steps: int
) -> DataFrame:
    """Compute expected `visits` per node over `n_steps` of a random walk from every station."""
    visits = initial_visits = stations.selectExpr("node", "1D AS visits")
    for step in range(n_steps, 0, -1):
        contributions = edges.join(visits.toDF("a", "visits"), "a").selectExpr(
            "b", "visits * chance"
        )
        visits = (
            initial_visits.union(contributions)
            .groupBy("node")
            .agg(*named_exprs(visits="sum(visits)"))
        )
        if step % _STEPS_PER_JOB == 1:
            visits = stage(visits)
    return visits
