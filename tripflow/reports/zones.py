"""Cluster stations into zones that most trips stay within, using Louvain community detection.

Each station moves to the neighboring zone with the highest modularity gain. Once no move helps,
the zones are collapsed into the nodes of a smaller graph and the process repeats (Blondel et al.,
"Fast unfolding of communities in large networks", 2008). A final pass refines individual stations.
The nodes allowed to move in each round are sampled by hash, which keeps neighbors from swapping
back and forth and makes the result deterministic. Joins are used regardless of graph size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.operators.components import replace_with_roots
from tripflow.staging import stage, stage_with_cleanup

_MAX_ROUNDS = 16
# Percentage of nodes allowed to move in one round.
_NODE_MOVE_PERCENT = 60


def assign_service_zones(trips: DataFrame) -> DataFrame:
    """Assign each station a `zone_id`, the lowest station ID in its zone.

    `n_trips` counts the station's trips to and from other stations.
    """
    return stage_with_cleanup(trips.sparkSession, lambda: _detect_communities(trips))


def _detect_communities(trips: DataFrame) -> DataFrame:
    both_directions = (
        "stack(2, origin_station, dest_station, dest_station, origin_station) AS (a, b)"
    )
    station_pairs = trips.filter("origin_station <> dest_station").selectExpr(
        both_directions
    )
    routes = edges = stage(
        station_pairs.groupBy("a", "b").agg(*named_exprs(weight="count(*)"))
    )
    total_weight = routes.selectExpr("coalesce(sum(weight), 1)").first()[0]
    stations = _init_singleton_zones(routes)
    while True:
        nodes = _run_local_moves(_init_singleton_zones(edges), edges, total_weight)
        if nodes.selectExpr("count(DISTINCT root) = count(*)").first()[0]:
            break
        node_roots = nodes.select("node", "root")
        stations = replace_with_roots(stations, node_roots)
        by_zone_pair = replace_with_roots(
            replace_with_roots(edges, node_roots, "a"), node_roots, "b"
        ).groupBy("a", "b")
        edges = stage(by_zone_pair.agg(*named_exprs(weight="sum(weight)")))
    stations = _run_local_moves(stations, routes, total_weight)
    zone_ids = stations.groupBy("root").agg(*named_exprs(zone_id="min(node)"))
    with_zone_ids = stations.join(zone_ids, "root")
    return with_zone_ids.selectExpr(
        "node AS station_id", "degree AS n_trips", "zone_id"
    )


def _init_singleton_zones(edges: DataFrame) -> DataFrame:
    """Return each `node` with its weighted `degree`, assigned to its own zone (`root`)."""
    nodes = edges.groupBy(*named_exprs(node="a")).agg(
        *named_exprs(degree="sum(weight)")
    )
    return nodes.selectExpr("*", "node AS root")


def _run_local_moves(
    nodes: DataFrame, edges: DataFrame, total_weight: int
) -> DataFrame:
    """Move nodes between zones until no move improves modularity, for at most `_MAX_ROUNDS`."""
    nodes = stage(nodes)
    for round_no in range(_MAX_ROUNDS):
        proposed_moves = stage(_with_best_zone(nodes, edges, total_weight))
        if proposed_moves.filter("best <> root").isEmpty():
            break
        may_move = f"pmod(xxhash64(node, {round_no}), 100) < {_NODE_MOVE_PERCENT}"
        nodes = proposed_moves.selectExpr(
            "node", "degree", f"if({may_move}, best, root) AS root"
        )
    return nodes


def _with_best_zone(nodes: DataFrame, edges: DataFrame, total_weight: int) -> DataFrame:
    """Add `best`, the highest-gain zone among each node's current, initial and neighboring zones."""
    neighbors = edges.filter("a <> b").join(
        nodes.selectExpr("node AS b", "root AS zone"), "b"
    )
    own_zones = nodes.selectExpr(
        "node", "explode(array(root, node)) AS zone", "0L AS weight"
    )
    by_node_zone = own_zones.union(neighbors.select("a", "zone", "weight")).groupBy(
        "node", "zone"
    )
    volumes = nodes.groupBy(*named_exprs(zone="root")).agg(
        *named_exprs(volume="sum(degree)")
    )
    volume_without_node = "coalesce(volume, 0) - if(zone = root, degree, 0)"
    gain = f"weight - degree / {total_weight} * ({volume_without_node})"
    return (
        by_node_zone.agg(*named_exprs(weight="sum(weight)"))
        .join(volumes, "zone", "left")
        .join(nodes, "node")
        .groupBy(*nodes.columns)
        .agg(*named_exprs(best=f"max_by(zone, struct({gain}, zone = root, -zone))"))
    )
