"""In-memory graph algorithms, run once Spark has reduced a graph to fit in a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def component_roots(links: pa.Table) -> pa.Table:
    """Map each `node` of the edges (`a`, `b`) to `root`, its connected component's minimum node."""
    nodes, src, dst = _index_nodes(links)
    roots = np.arange(len(nodes))
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(
            roots,
            np.maximum(roots[src], roots[dst]),
            np.minimum(roots[src], roots[dst]),
        )
        roots = _compress_paths(roots)
    return pa.table({"node": nodes, "root": nodes[roots]})


def compute_expected_visits(links: pa.Table, n_steps: int) -> pa.Table:
    """Compute the expected `visits` per `node`, with one random walk starting from each node.

    `chance` is the transition probability from `a` to `b`.
    """
    nodes, src, dst = _index_nodes(links)
    probabilities = links["chance"].to_numpy()
    visits = np.ones(len(nodes))
    for _ in range(n_steps):
        visits = 1 + np.bincount(
            dst, weights=visits[src] * probabilities, minlength=len(nodes)
        )
    return pa.table({"node": nodes, "visits": visits})


def _index_nodes(links: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes and each edge's source and destination indices into them."""
    endpoints = np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    return nodes, indices[: links.num_rows], indices[links.num_rows :]


def _compress_paths(parents: np.ndarray) -> np.ndarray:
    while not np.array_equal(parents, parents[parents]):
        parents = parents[parents]
    return parents
