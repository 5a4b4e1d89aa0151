"""Filter URLs by rules and by learnt path templates, in built-in expressions only.

The paths of each host form a tree, which is generalised from the root down. Numbers and codes
become placeholders; the rare children of a node with many become `*`; and siblings whose labelled
URLs are bad about equally often are merged, with their subtrees. A template, such as
`shop.example/{de+2}/item/{n}.html`, is rejected if its smoothed share of bad labels is high, and so
are its unlabelled URLs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, get, struct

from tripflow.functions.expressions import named_exprs
from tripflow.llm.rows import join_results
from tripflow.llm.sql import bind_variables, string_literal
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage, stage_with_cleanup

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = string_literal(r"://([^/?#]*)([^?#]*)")
_HEX_ID_PATTERN = string_literal(
    r"(?i)\A(?=[^a-f]*+[a-f])(?=\D*+\d)[\da-f-]{12,}+(?=\.|\z)"
)


@dataclass(frozen=True)
class UrlRule:
    """Fits the URLs of `host` and its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    # Deeper segments are folded into one `**`.
    max_depth: int = 6
    # A segment of fewer URLs is rare, and so many rare siblings become `*`.
    min_urls: int = 5
    min_rare_siblings: int = 10
    # Siblings with so many labels merge if their bad rates fall into one of `n_bands` and lie
    # within `max_z` standard errors of that band's pooled rate.
    min_labels: int = 3
    n_bands: int = 4
    max_z: float = 2.0
    # The overall bad rate counts as this many labels of every template.
    smoothing: float = 2.0
    min_purity: float = 0.8


def apply_rules(urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add `host`, `path`, the longest `rule` that fits and its `verdict`, both null if none does.

    The host follows the first `://`, with A-Z lower-cased. Without `://`, or for a null `url`,
    host and path are empty. Of fitting rules of one length the first listed wins.
    """
    host, path = (
        f"coalesce(regexp_extract(url, {_HOST_AND_PATH_PATTERN}, {i}), '')"
        for i in (1, 2)
    )
    lowered = (
        f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    cases = "".join(
        f"WHEN endswith(concat('.', host), {string_literal(f'.{rule.host}')}) "
        f"AND startswith(path, {string_literal(rule.path)}) "
        f"THEN array({string_literal(rule.host + rule.path)}, {string_literal(rule.verdict)}) "
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    fitting = expr(f"CASE {cases}END" if cases else "CAST(NULL AS array<string>)")
    parsed = urls.withColumns({"host": expr(lowered), "path": expr(path)})
    return parsed.withColumns({"rule": fitting[0], "verdict": fitting[1]})


def filter_urls(
    urls: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: str = f"verdict = '{BLOCK}'",
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `purity` and `verdict`: the rule's, else the tree's.

    `is_bad` labels the rows, in SQL over the columns after `apply_rules`; null means unlabelled.
    By default the rules are the labels. A template without labels is allowed.

    Null, empty and malformed URLs share the template `/`, and long ones are read whole. Repeated
    rows count each time. Every row is kept with its other columns, unless they bear the name of an
    added one. No rows give no rows.
    """
    ruled = apply_rules(urls, rules)
    shape = expr(f"struct(host, {_path_segments_sql(settings.max_depth)} AS segments)")
    labelled = ruled.select(
        shape.alias("shape"), expr(is_bad).cast("boolean").alias("bad")
    )
    templates = stage_with_cleanup(
        urls.sparkSession, lambda: _learn_templates(labelled, settings)
    )
    by_template = f"IF(purity >= {settings.min_purity}, '{BLOCK}', '{ALLOW}')"
    judged = join_results(ruled, shape, templates)
    return judged.withColumn("verdict", expr(f"coalesce(verdict, {by_template})"))


def _path_segments_sql(max_depth: int) -> str:
    placeholders = f"regexp_replace(regexp_replace(part, {_HEX_ID_PATTERN}, '{{code}}'), '[0-9]+', '{{n}}')"
    return bind_variables(
        f"IF(size(parts) > {max_depth}, array_append(near, '**'), near)",
        parts="array_remove(split(path, '/'), '')",
        near=f"transform(slice(parts, 1, {max_depth}), part -> {placeholders})",
    )


def _learn_templates(labelled: DataFrame, settings: TreeSettings) -> DataFrame:
    """Each distinct `shape` with its `template`, and the `purity` of that if it has labels."""
    shapes = stage(
        labelled.groupBy("shape")
        .agg(
            *named_exprs(
                n_urls="count(*)", n_labels="count(bad)", n_bad="count_if(bad)"
            )
        )
        .withColumn("template", col("shape.host"))
    )
    depth, bad_rate = shapes.selectExpr(
        "coalesce(max(size(shape.segments)), 0)",
        "coalesce((sum(n_bad) + 1) / (sum(n_labels) + 2), 0.5D)",
    ).first()
    for level in range(depth):
        stepped = shapes.withColumn("segment", get("shape.segments", level))
        branches = _generalise_segments(stepped.filter("segment IS NOT NULL"), settings)
        shapes = stage(
            join_results(stepped, struct("template", "segment"), branches)
            .withColumn("template", concat_ws("/", "template", "branch"))
            .drop("segment", "branch")
        )
    weight = settings.smoothing
    purity = f"(sum(n_bad) + {weight * bad_rate}D) / (sum(n_labels) + {weight}D)"
    purities = (
        shapes.filter("n_labels > 0")
        .groupBy("template")
        .agg(*named_exprs(purity=purity))
    )
    spelled = "IF(size(shape.segments) = 0, concat(template, '/'), template)"
    judged = lookup_join(shapes, purities, ["template"], "left")
    return judged.selectExpr("shape", f"{spelled} AS template", "purity")


def _generalise_segments(shapes: DataFrame, settings: TreeSettings) -> DataFrame:
    """The `branch` that each `segment` below a `template` belongs to."""
    totals = named_exprs(
        n_urls="sum(n_urls)", n_labels="sum(n_labels)", n_bad="sum(n_bad)"
    )
    band = (
        f"least({settings.n_bands - 1}, floor({settings.n_bands} * n_bad / n_labels))"
    )
    children = stage(
        shapes.groupBy("template", "segment")
        .agg(*totals)
        .selectExpr(
            "*",
            f"CASE WHEN n_urls < {settings.min_urls} THEN 'rare' "
            f"WHEN n_labels < {max(1, settings.min_labels)} THEN 'unknown' "
            f"ELSE string({band}) END AS pool",
        )
    )
    pools = children.groupBy("template", "pool").agg(
        *named_exprs(
            n_siblings="count(*)", rate="try_divide(sum(n_bad), sum(n_labels))"
        )
    )
    error = "sqrt(n_labels * rate * (1 - rate))"
    similar = f"abs(n_bad - rate * n_labels) <= {settings.max_z} * {error}"
    placed = lookup_join(children, pools, ["template", "pool"]).selectExpr(
        "template",
        "segment",
        "pool",
        f"CASE pool WHEN 'rare' THEN n_siblings >= {settings.min_rare_siblings} "
        f"WHEN 'unknown' THEN false ELSE {similar} END AS merges",
    )
    merged = "concat('{', min(segment), '+', count(*) - 1, '}')"
    names = (
        placed.filter("merges")
        .groupBy("template", "pool", "merges")
        .agg(
            *named_exprs(
                name=f"CASE WHEN pool = 'rare' THEN '*' WHEN count(*) > 1 THEN {merged} END"
            )
        )
    )
    return lookup_join(
        placed, names, ["template", "pool", "merges"], "left"
    ).selectExpr(
        "struct(template, segment) AS child", "coalesce(name, segment) AS branch"
    )
