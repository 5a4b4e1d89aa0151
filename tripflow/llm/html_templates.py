"""Extract the main text of web pages by inferring each host's template.

A token identifies an element or text block by its DOM path, and its occurrence vector holds its
count on each page of the host. Tokens generated by the same part of a template share a vector,
while content tokens almost never do. The template therefore consists of the large and frequent
equivalence classes of vectors that are valid: consistently ordered across pages and properly
nested (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).

Everything outside the template is page-specific content. The main text is the content under the
template element that holds most of the host's prose (text outside links and boilerplate).
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, xxhash64

from tripflow.functions.expressions import named_exprs
from tripflow.llm.html_pages import Node, parse_page
from tripflow.llm.rows import (
    join_results,
    limit_arrow_batch_size,
    repartition_small_input,
    unique_column_name,
)
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage, stage_with_cleanup

_HOST_SQL = "coalesce(lower(regexp_extract(url, '://([^/?#]*)', 1)), '')"
_HTML_SQL = "make_valid_utf8(coalesce(html, ''))"
_OCCURRENCE_ARROW_TYPE = pa.struct(
    {"token": pa.int64(), "is_text": pa.bool_()}
    | dict.fromkeys(("n", "start", "last", "stop", "prose"), pa.int32())
)
_OCCURRENCES_DDL = (
    "array<struct<token: bigint, is_text: boolean, "
    "n: int, start: int, last: int, stop: int, prose: int>>"
)
# The main content container must hold more than this fraction of the non-template prose.
_MAIN_CONTENT_RATIO = 2 / 3


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum size and support for an equivalence class to be part of a template.

    `min_share` is a fraction of the host's pages. It also caps the template size at
    1 / `min_share` pages' worth of tokens.
    """

    min_tokens: int = 2
    min_pages: int = 5
    min_share: float = 0.05


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the main content of `html` into `text`, one block per line, with entities decoded.

    Blocks from the host's template are removed, as is anything marked up as boilerplate, such as
    navigation, ads, comments and forms. Pages with no matching template fall back to their own
    prose counts.

    Null or empty `html` produces an empty string, and long or malformed pages are parsed in full.
    Pages with no host in `url` are grouped as one host. Pages are deduplicated for template
    inference only. All rows and other columns are preserved; an existing `text` column is
    overwritten. Empty input returns an empty DataFrame.
    """
    template_col = unique_column_name(pages, "_template")
    templates = stage_with_cleanup(
        pages.sparkSession,
        lambda: infer_templates(pages, thresholds)
        .groupBy("host")
        .agg(
            expr("collect_list(struct(token, prose, page_prose))").alias(template_col)
        ),
    )
    with_template = join_results(
        repartition_small_input(pages), expr(_HOST_SQL), templates
    )
    extract_udf = arrow_udf(_extract_main_texts, "string")
    return with_template.withColumn(
        "text", extract_udf(expr(_HTML_SQL), template_col)
    ).drop(template_col)


def infer_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Infer each host's template, returning one row per `host` and `token`.

    `vector` identifies the token's equivalence class and `parent` the enclosing class, if any.
    `prose` is the token's mean prose length, and `page_prose` is the mean prose length of the
    pages that contain it.
    """
    limit_arrow_batch_size(pages.sparkSession)
    tokenize_udf = arrow_udf(_extract_token_occurrences, _OCCURRENCES_DDL)
    parsed = repartition_small_input(
        pages.selectExpr(f"{_HOST_SQL} AS host", f"{_HTML_SQL} AS html")
    ).select(
        "host", xxhash64("html").alias("page"), tokenize_udf("html").alias("tokens")
    )
    deduplicated = stage(parsed.dropDuplicates(["host", "page"]), compression="zstd")
    occurrences = deduplicated.selectExpr(
        "host",
        "page",
        "tokens[0].prose AS page_prose",
        "inline(slice(tokens, 2, size(tokens)))",
    )
    class_tokens = stage(
        _find_equivalence_classes(
            occurrences, deduplicated.groupBy("host").count(), thresholds
        )
    )
    class_occurrences = lookup_join(
        occurrences, class_tokens.select("host", "token", "vector"), ["host", "token"]
    )
    return lookup_join(
        class_tokens, _filter_valid_classes(class_occurrences), ["host", "vector"]
    )


def _find_equivalence_classes(
    occurrences: DataFrame, page_counts: DataFrame, thresholds: TemplateThresholds
) -> DataFrame:
    """Return the tokens of large, frequent classes. Vectors are keyed by support and hash."""
    tokens = (
        occurrences.groupBy("host", "token", "is_text")
        .agg(
            *named_exprs(
                vector="struct(count(*) AS support, bit_xor(xxhash64(page, n)) AS hash)",
                prose="avg(prose)",
                page_prose="avg(page_prose)",
            )
        )
        .filter(f"vector.support >= {thresholds.min_pages}")
    )
    frequent_tokens = stage(
        lookup_join(stage(tokens), page_counts, ["host"])
        .filter(f"vector.support >= {thresholds.min_share} * count")
        .drop("count")
    )
    # Exclude text-only classes: they are passages shared between articles, not template text.
    classes = frequent_tokens.groupBy("host", "vector").agg(
        *named_exprs(
            large=f"count(*) >= {thresholds.min_tokens} AND NOT bool_and(is_text)"
        )
    )
    return lookup_join(
        frequent_tokens, classes.filter("large"), ["host", "vector"], "left_semi"
    )


def _filter_valid_classes(occurrences: DataFrame) -> DataFrame:
    """Return the classes that are ordered and nested on all their pages, with their `parent`."""
    spans = (
        occurrences.repartition("host", "page")
        .groupBy("host", "page", "vector")
        .agg(
            *named_exprs(
                start="min(start)",
                stop="max(stop)",
                first_order="xxhash64(sort_array(collect_list(struct(start, token))).token)",
                last_order="xxhash64(sort_array(collect_list(struct(last, token))).token)",
            )
        )
    )
    spans_by_page = spans.groupBy("host", "page").agg(
        *named_exprs(
            spans="collect_list(struct(vector, start, stop, first_order, last_order))"
        )
    )
    # When two classes overlap without nesting, the one with lower support is invalid.
    partial_overlap_sql = (
        "exists(spans, other -> other.vector > vector AND other.start < stop "
        "AND start < other.stop AND (other.start < start) = (other.stop < stop))"
    )
    enclosing_sql = "filter(spans, other -> other.start < start AND stop < other.stop)"
    parent_sql = f"array_max(transform({enclosing_sql}, other -> struct(other.start, other.vector))).vector"
    return (
        spans_by_page.selectExpr("host", "spans", "inline(spans)")
        .groupBy("host", "vector")
        .agg(
            *named_exprs(
                ordered="min(first_order) = max(first_order) AND every(first_order = last_order)",
                nested=f"NOT bool_or({partial_overlap_sql})",
                parent=f"max({parent_sql})",
            )
        )
        .filter("ordered AND nested")
        .select("host", "vector", "parent")
    )


def _extract_token_occurrences(sources: pa.Array) -> pa.Array:
    """Return occurrence statistics for each page's distinct tokens, with the root token first."""

    def summarize_page(source: str) -> pa.Array:
        nodes_by_token = defaultdict(list)
        for node in parse_page(source):
            nodes_by_token[node.token, not node.tag].append(node)
        occurrences = [
            (
                *key,
                len(nodes),
                nodes[0].start,
                nodes[-1].start,
                nodes[-1].stop,
                _sum_prose(nodes),
            )
            for key, nodes in nodes_by_token.items()
        ]
        return pa.array([occurrences], pa.list_(_OCCURRENCE_ARROW_TYPE))

    return pa.concat_arrays([summarize_page(source.as_py()) for source in sources])


def _sum_prose(nodes: list[Node]) -> int:
    return sum(node.prose for node in nodes)


def _extract_main_texts(sources: pa.Array, templates: pa.Array) -> pa.Array:
    def iter_texts() -> Iterator[str]:
        for source, entries in zip(sources, templates):
            template = {
                e["token"]: (e["prose"], e["page_prose"]) for e in entries.as_py() or []
            }
            yield _extract_page_text(parse_page(source.as_py()), template)

    return pa.array(iter_texts(), pa.string())


def _extract_page_text(
    nodes: list[Node], template: dict[int, tuple[float, float]]
) -> str:
    template_prose: Counter[int] = Counter()
    for node in nodes:
        if node.text and node.token in template:
            template_prose[node.token] += node.prose
    for token, parent_token in reversed(
        {n.token: n.parent.token for n in nodes[1:]}.items()
    ):
        template_prose[parent_token] += template_prose[token]
    root = nodes[0]
    if template and template_prose[root.token] == root.prose:
        # The host's pages all share one article, so it was inferred as template. Retry without it.
        return _extract_page_text(nodes, {})

    containers = [
        node
        for node in nodes
        if node.is_frame and node.prose > template_prose[node.token]
    ]
    container_prose: Counter[int] = Counter()
    for container in containers:
        container_prose[container.token] += container.prose

    def is_main_content(container: Node, prose: float, page_prose: float) -> bool:
        return prose - template_prose[container.token] > _MAIN_CONTENT_RATIO * (
            page_prose - template_prose[root.token]
        )

    candidates = [
        c
        for c in containers
        if c.token in template and is_main_content(c, *template[c.token])
    ]
    candidates = (
        candidates
        or [
            c
            for c in containers
            if is_main_content(c, container_prose[c.token], root.prose)
        ]
        or [root]
    )
    main_node = candidates[-1]
    while main_node.in_article and main_node.parent.in_article:
        main_node = main_node.parent
    subtree_tokens = {main_node.token}
    for node in nodes[1:]:
        if node.parent.token in subtree_tokens:
            subtree_tokens.add(node.token)
    blocks = (node for node in nodes if node.text and not node.furniture)
    return "\n".join(
        b.text for b in blocks if b.token in subtree_tokens and b.token not in template
    )
