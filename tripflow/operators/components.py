"""Compute connected components for graphs of any size and diameter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least

from tripflow.functions.expressions import named_exprs
from tripflow.kernels.graphs import component_roots
from tripflow.operators.groups import Groups
from tripflow.operators.joins import lookup_join
from tripflow.sizing import fits_one_task
from tripflow.staging import stage, stage_if_large


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with its component's minimum (`group_id`) and size (`n_nodes`)."""
    initial_roots = nodes.selectExpr("node", "node AS root")
    node_roots = stage_if_large(replace_with_roots(initial_roots, find_roots(edges)))
    components = Groups.of(node_roots, "root").with_totals(
        group_id="min(node)", n_nodes="count(*)"
    )
    return components.rows.select("node", "group_id", "n_nodes")


def find_roots(edges: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the representative node of its component.

    `edges` has the columns `a` and `b`. Until the edges fit in one task, the graph is contracted
    by merging every node into a pseudo-randomly chosen neighbour, which shrinks even a long path
    by a constant factor per iteration
    (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    """
    edges = stage_if_large(edges.filter("a <> b"))
    root_mappings = []
    while not fits_one_task(edges):
        root_mappings.append(stage(_choose_roots(edges, seed=len(root_mappings))))
        edges = stage(
            relabel_links(edges, root_mappings[-1]).filter("a <> b").distinct()
        )

    roots = edges.groupBy().applyInArrow(component_roots, "node bigint, root bigint")
    for root_mapping in reversed(root_mappings):
        roots = stage(replace_with_roots(root_mapping, roots))
    return roots


def replace_with_roots(
    df: DataFrame, root_mapping: DataFrame, column: str = "root"
) -> DataFrame:
    """Replace each value of `column` that matches a `node` in `root_mapping` with its `root`."""
    joined = lookup_join(
        df, root_mapping.toDF(column, "_merged_into"), [column], "left"
    )
    remapped = joined.withColumn(column, coalesce("_merged_into", column))
    return remapped.selectExpr(*df.columns)


def relabel_links(edges: DataFrame, root_mapping: DataFrame) -> DataFrame:
    """Apply `root_mapping` to both endpoints of every edge and order them so that `a <= b`."""
    relabelled = replace_with_roots(
        replace_with_roots(edges, root_mapping, "a"), root_mapping, "b"
    )
    return relabelled.withColumns({"a": least("a", "b"), "b": greatest("a", "b")})


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, choice)")
    hash_expr = f"xxhash64(choice, {seed})"
    return candidates.groupBy("node").agg(
        *named_exprs(root=f"min_by(choice, {hash_expr})")
    )
