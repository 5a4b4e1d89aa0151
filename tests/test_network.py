"""Tests for single-task and join-based graph algorithms against reference implementations."""

import random
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest

from tests import brute_force
from tests.helpers import to_multiset, create_df, load, collect_records, trip
from tripflow.operators.components import label_components
from tripflow.queries import stations
from tripflow.reports.network import compute_station_pagerank
from tripflow.reports.zones import assign_service_zones
from tripflow.schemas import STORED_TRIPS, Table


def make_trips_for_routes(routes) -> list:
    return [
        trip(n, n, origin_station=a, dest_station=b) for n, (a, b) in enumerate(routes)
    ]


def build_route_count_matrix(trips) -> tuple[list[int], np.ndarray]:
    nodes = sorted({t.origin_station for t in trips} | {t.dest_station for t in trips})
    counts = np.zeros((len(nodes), len(nodes)))
    for t in trips:
        counts[nodes.index(t.origin_station), nodes.index(t.dest_station)] += 1
    return nodes, counts


def assert_is_stationary(result_df, trips, damping: float, tolerance: float) -> None:
    nodes, counts = build_route_count_matrix(trips)
    n = len(nodes)
    out_degree = counts.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, counts / np.maximum(out_degree, 1), 1 / n
    )
    expected_scores = np.linalg.solve(
        np.eye(n) - damping * transition_matrix.T, np.full(n, (1 - damping) / n)
    )
    rows = sorted(collect_records(result_df))
    assert [row[:3] for row in rows] == list(
        zip(nodes, counts.sum(axis=1), counts.sum(axis=0))
    )
    assert [row.score for row in rows] == pytest.approx(expected_scores, abs=tolerance)


def compute_modularity_gains(trips) -> tuple[list[int], np.ndarray]:
    """Return the station IDs and each pair's modularity contribution when in the same zone."""
    nodes, counts = build_route_count_matrix(
        [t for t in trips if t.origin_station != t.dest_station]
    )
    weights = (counts + counts.T) / (2 * counts.sum())
    return nodes, weights - np.outer(weights.sum(axis=0), weights.sum(axis=0))


def compute_greedy_modularity(gains: np.ndarray) -> float:
    while np.triu(gains, 1).max() > 0:
        target, source = np.unravel_index(np.triu(gains, 1).argmax(), gains.shape)
        gains = gains.copy()
        gains[target] += gains[source]
        gains[:, target] += gains[:, source]
        gains = np.delete(np.delete(gains, source, axis=0), source, axis=1)
    return np.trace(gains)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_pagerank_matches_stationary_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = stations.station_flow_rank(spark, data_dir)
    assert_is_stationary(result_df, load(data_dir, STORED_TRIPS), 0.85, 1e-10)


def test_pagerank_when_graph_exceeds_task_limit(spark, limit_tasks):
    limit_tasks(3)
    trips = make_trips_for_routes(
        [(1, 2), (1, 2), (2, 1), (2, 3), (3, 3), (3, 4), (5, 1)]
    )
    result_df = compute_station_pagerank(
        create_df(spark, STORED_TRIPS, trips), tolerance=1e-2
    )
    assert_is_stationary(result_df, trips, 0.85, 1e-6)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_zone_modularity_is_comparable_to_greedy_agglomeration(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips = [
        t for t in load(data_dir, STORED_TRIPS) if t.origin_station != t.dest_station
    ]
    nodes, gains = compute_modularity_gains(trips)
    rows = sorted(collect_records(stations.station_zones(spark, data_dir)))
    zones = np.array([row.zone_id for row in rows])
    counts = build_route_count_matrix(trips)[1]

    assert [row[:2] for row in rows] == list(
        zip(nodes, (counts + counts.T).sum(axis=0))
    )
    assert all(zone == np.array(nodes)[zones == zone].min() for zone in zones)
    assert (
        gains[zones[:, None] == zones].sum() >= compute_greedy_modularity(gains) - 0.03
    )


@pytest.mark.parametrize("rows_per_task", [25, 500_000])
def test_zones_are_independent_of_task_size(spark, limit_tasks, rows_per_task):
    limit_tasks(rows_per_task)
    cliques = [range(first_id, first_id + 5) for first_id in (10, 20, 30)]
    routes = [route for clique in cliques for route in permutations(clique, 2)]
    trips = make_trips_for_routes(routes + list(combinations((10, 20, 30), 2)))
    zones_df = assign_service_zones(create_df(spark, STORED_TRIPS, trips)).select(
        "station_id", "zone_id"
    )
    assert to_multiset(zones_df) == to_multiset(
        (node, clique[0]) for clique in cliques for node in clique
    )


def test_full_network_zones_match_across_task_sizes_and_meet_modularity_baseline(
    spark, larger_dir, limit_tasks
):
    def compute_zones(rows_per_task: int) -> list[int]:
        limit_tasks(rows_per_task)
        return [
            row.zone_id
            for row in sorted(
                collect_records(stations.station_zones(spark, larger_dir))
            )
        ]

    zones = compute_zones(500_000)
    assert compute_zones(400) == compute_zones(2_000) == zones
    _, gains = compute_modularity_gains(load(larger_dir, STORED_TRIPS))
    assert (
        gains[np.equal.outer(zones, zones)].sum()
        >= compute_greedy_modularity(gains) - 0.03
    )


def test_connected_components_on_path_and_star_graphs(spark, limit_tasks):
    limit_tasks(60)
    nodes = random.Random(2).sample(range(1000), 400)
    edges = [*pairwise(nodes[:250]), *((nodes[250], leaf) for leaf in nodes[250:390])]
    components_df = label_components(
        create_df(spark, Table("nodes", {"node": "bigint"}), zip(nodes)),
        create_df(spark, Table("links", {"a": "bigint", "b": "bigint"}), edges),
    )
    assert to_multiset(components_df) == to_multiset(
        brute_force.find_connected_components(nodes, edges)
    )
