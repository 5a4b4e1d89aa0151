"""Near-duplicate detection using MinHash sketches, LSH banding and exact Jaccard verification.

1. Documents with identical shingle sets collapse into one node, so many exact duplicates cost no
   more than a pair.
2. Nodes whose sketches match in a band share an LSH bucket. Each is compared only with the bucket's
   leader (its most central node), so the number of comparisons is linear in the bucket size.
3. A bucket is resolved once all its non-leader nodes are in one connected component. Nodes in
   unresolved buckets go through an exact prefix-filtered similarity join on their rarest shingles
   to find edges between components.

Every edge is verified on the full shingle sets. Buckets are never capped or expanded to all pairs.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    desc,
    monotonically_increasing_id,
    row_number,
)

from tripflow.functions.expressions import named_exprs
from tripflow.llm.arrays import to_list_array, sizes_to_offsets, iter_text_blocks
from tripflow.llm.rows import (
    ROW_KEY_TYPE,
    join_results,
    select_keyed_texts,
    row_key,
    unique_column_name,
)
from tripflow.llm.sketches import compute_band_keys, compute_shingle_sets, sketch
from tripflow.operators.components import find_roots, replace_with_roots
from tripflow.operators.joins import lookup_join
from tripflow.sizing import can_broadcast
from tripflow.staging import stage, stage_with_cleanup

_PAIRS_PER_CHUNK = 100
_SKETCH_SCHEMA = (
    f"row_key {ROW_KEY_TYPE}, n_shingles bigint, digest binary, buckets array<bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words, Jaccard similarity threshold in percent, and LSH parameters."""

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 5
    # False negative rate: the probability that two sets exactly at the threshold share no bucket.
    # It drops quickly at higher similarities.
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must lie in 1 to 100"
            )

    @property
    def n_bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log1p(-band_match_prob))
            if band_match_prob < 1
            else 1
        )

    def reached(self, overlap: str, size_a: str, size_b: str) -> str:
        """Return a SQL predicate for whether sets sharing `overlap` elements meet the threshold."""
        return f"{100 + self.percent}L * {overlap} >= {self.percent}L * ({size_a} + {size_b})"


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. `component_id` is the smallest
    `doc_id` in the row's connected component, and `kept` is true for the document with that ID.

    Texts that are null or have no words match nothing, and long texts are not truncated. Each row
    is clustered by its own text, even if its ID is null or duplicated. Null IDs sort last, so they
    are `kept` only in components where every ID is null. Other columns are ignored. Empty input
    produces empty output.
    """
    return stage_with_cleanup(
        docs.sparkSession,
        lambda: _assign_representatives(docs, similarity).selectExpr(
            "row_key.doc_id",
            "n_shingles",
            "keeper.doc_id AS component_id",
            "row_key.doc_id <=> keeper.doc_id AS kept",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest `doc_id`, with all its columns.

    Ties are broken by the smaller text hash. If both are equal, an arbitrary row is kept.
    """
    duplicate_keys = stage_with_cleanup(
        docs.sparkSession,
        lambda: _assign_representatives(docs, similarity)
        .groupBy("row_key", *named_exprs(stays="row_key = keeper"))
        .count()
        .filter("count > 1 OR NOT stays"),
    )
    unique_docs = join_results(
        docs, row_key(), duplicate_keys.select("row_key"), "left_anti"
    )
    tied_keys = duplicate_keys.filter("stays").select("row_key")
    if tied_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(docs, "_key")
    tied_docs = join_results(docs, row_key(), tied_keys, "left_semi").withColumn(
        key_col, row_key()
    )
    return unique_docs.union(tied_docs.dropDuplicates([key_col]).drop(key_col))


def _assign_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `row_key`, `n_shingles` and component representative's key (`keeper`)."""
    texts = select_keyed_texts(docs)
    sketches = stage(
        texts.mapInArrow(partial(_sketch_texts, similarity=similarity), _SKETCH_SCHEMA)
    )
    min_key_sql = "min_by(row_key, struct(isnull(row_key.doc_id), row_key))"
    # Materialize the node IDs before use so that task retries cannot change them.
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*named_exprs(row_key=min_key_sql, buckets="first(buckets)"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = stage(_find_shared_buckets(nodes))
    candidate_nodes = nodes.join(members.select("node").distinct(), "node").select(
        "row_key", "node"
    )
    shingle_sets = stage(
        lookup_join(texts, stage(candidate_nodes), ["row_key"])
        .groupBy("node")
        .agg(*named_exprs(text="first(text)"))
        .mapInArrow(
            partial(_shingle_texts, size=similarity.shingle_words),
            "node bigint, shingles array<bigint>",
        )
    )

    non_leaders = members.filter("node <> leader")
    edges = stage(
        _verify_candidate_pairs(
            non_leaders.select("leader", "node").distinct(), shingle_sets, similarity
        )
    )
    components = _assign_components(shingle_sets, edges)
    unresolved = lookup_join(
        shingle_sets, stage(_find_unresolved_nodes(non_leaders, components)), ["node"]
    )
    cross_edges = stage(
        _verify_candidate_pairs(
            _find_cross_group_candidates(unresolved, similarity),
            shingle_sets,
            similarity,
        )
    )
    if not cross_edges.isEmpty():
        components = _assign_components(shingle_sets, edges.union(cross_edges))

    node_roots = stage(
        replace_with_roots(
            nodes.selectExpr("digest", "row_key", "node AS root"), components
        )
    )
    representatives = node_roots.groupBy("root").agg(*named_exprs(keeper=min_key_sql))
    by_digest = lookup_join(node_roots, representatives, ["root"]).select(
        "digest", "keeper"
    )
    return lookup_join(
        sketches.drop("buckets"), by_digest, ["digest"], "left"
    ).selectExpr("row_key", "n_shingles", "coalesce(keeper, row_key) AS keeper")


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `node` and `leader` for every member of a bucket with multiple nodes.

    The leader is the node with the most collisions across all its buckets, which makes it the
    closest to the original document that the others derive from.
    """
    node_buckets = nodes.selectExpr("node", "explode(buckets) AS bucket")
    shared_buckets = stage(node_buckets.groupBy("bucket").count().filter("count > 1"))
    collision_count = F.sum("count").over(Window.partitionBy("node"))
    members = stage(
        lookup_join(node_buckets, shared_buckets, ["bucket"]).withColumn(
            "n_mates", collision_count
        )
    )
    leaders = members.groupBy("bucket").agg(
        *named_exprs(leader="max(struct(n_mates, node)).node")
    )
    return lookup_join(members.select("bucket", "node"), leaders, ["bucket"])


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the node pairs (`a`, `b`) whose full shingle sets meet the similarity threshold.

    Only sets that appear in a pair are shuffled. The join is salted, so the set of `a` is
    replicated once per chunk of its pairs.
    """
    pairs = stage(pairs.toDF("a", "b"))
    chunk_counts = stage(
        pairs.groupBy("a").agg(
            *named_exprs(n_shares=f"ceil(count(*) / {_PAIRS_PER_CHUNK})")
        )
    )
    salted_a = lookup_join(
        shingle_sets.toDF("a", "of_a"), chunk_counts, ["a"]
    ).selectExpr("a", "of_a", "explode(sequence(0, n_shares - 1)) AS share")
    pairs_with_b = shingle_sets.toDF("b", "of_b").join(
        broadcast(pairs) if can_broadcast(pairs) else pairs, "b"
    )
    salted_b = lookup_join(pairs_with_b, chunk_counts, ["a"]).selectExpr(
        "*", "pmod(xxhash64(b), n_shares) AS share"
    )
    is_similar = similarity.reached(
        "size(array_intersect(of_a, of_b))", "size(of_a)", "size(of_b)"
    )
    return salted_b.join(salted_a, ["a", "share"]).filter(is_similar).select("a", "b")


def _assign_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    return stage(
        replace_with_roots(nodes.selectExpr("node", "node AS root"), find_roots(edges))
    )


def _find_unresolved_nodes(non_leaders: DataFrame, components: DataFrame) -> DataFrame:
    """Return `node` and `root` for non-leaders that share a bucket with one in another component."""
    members = non_leaders.join(components, "node")
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(*named_exprs(mixed="min(root) < max(root)"))
        .filter("mixed")
    )
    return (
        lookup_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _find_cross_group_candidates(
    shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a superset of the edges between different components, using prefix filtering.

    Each set is ordered rarest shingle first. The overlap of two sets is bounded by the number of
    shingles left in either from their first common one (`remain`), so that shingle must be in both
    prefixes (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008).
    Boilerplate shared by many documents sorts last and generates no candidates. Probes are joined
    to per-component aggregates first, so they never expand to the nodes of their own component.
    """
    postings = stage(shingle_sets).selectExpr(
        "node", "root", "size(shingles) AS size", "explode(shingles) AS shingle"
    )
    shared_shingles = stage(postings.groupBy("shingle").count().filter("count > 1"))
    most_frequent_first = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    probes = stage(
        lookup_join(postings, shared_shingles, ["shingle"])
        .withColumn("remain", row_number().over(most_frequent_first))
        .filter(similarity.reached("remain", "size", "remain"))
        .select("shingle", "root", "size", "node", "remain")
    )
    index_keys = ["shingle", "other_root", "other_size"]
    index = probes.filter(similarity.reached("remain", "size", "size")).toDF(
        *index_keys, "other", "other_remain"
    )
    overlap_bounds = index.groupBy(*index_keys).agg(
        *named_exprs(most="max(other_remain)")
    )
    return (
        probes.join(overlap_bounds, "shingle")
        .filter("root <> other_root")
        .filter("size > other_size OR size = other_size AND root > other_root")
        .filter(similarity.reached("least(remain, most)", "size", "other_size"))
        .join(index, index_keys)
        .filter(similarity.reached("other_remain", "size", "other_size"))
        .select("node", "other")
        .distinct()
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    n_bands = similarity.n_bands
    for block in iter_text_blocks(batches):
        shingles, offsets = compute_shingle_sets(
            block["text"], similarity.shingle_words
        )
        sizes = np.diff(offsets)
        band_keys = compute_band_keys(
            sketch(shingles, offsets, n_bands * similarity.band_rows), n_bands
        )
        digests = [
            hashlib.blake2b(shingles[start:stop], digest_size=16).digest()
            for start, stop in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "row_key": block["row_key"],
                "n_shingles": sizes,
                "digest": digests,
                "buckets": to_list_array(
                    band_keys[sizes > 0].ravel(),
                    sizes_to_offsets(n_bands * (sizes > 0)),
                ),
            }
        )


def _shingle_texts(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        shingles, offsets = compute_shingle_sets(block["text"], size)
        yield pa.record_batch(
            {
                "node": block["node"],
                "shingles": to_list_array(shingles.view(np.int64), offsets),
            }
        )
