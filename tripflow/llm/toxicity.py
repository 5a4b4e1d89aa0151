"""Multi-label toxicity classification with a chain of linear classifiers.

Categories are predicted in sequence, and each model uses the probabilities from earlier models as
features (Read et al., "Classifier chains for multi-label classification", 2011). Training uses
out-of-fold probabilities, so later models learn how reliable earlier ones are on unseen text.

The features are word and word-stem counts plus three style features. Words can only increase a
score, so padding a toxic text with benign words does not mask it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tripflow.functions.expressions import named_exprs
from tripflow.llm.arrays import (
    to_list_array,
    compute_block_slices,
    flatten_texts,
    flatten_lists,
    sizes_to_offsets,
    offsets_to_segment_ids,
    iter_text_blocks,
)
from tripflow.llm.logistic import FeatureMatrix, LinearModel, fit_logistic
from tripflow.llm.rows import (
    LARGE_ROW_WRITE_OPTIONS,
    limit_arrow_batch_size,
    unique_column_name,
)
from tripflow.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage, staging_scope

MAX_EXAMPLES = 40_000
MAX_TERMS = 1_000
N_FOLDS = 4

_FEATURES_SCHEMA = (
    "terms array<bigint>, counts array<int>, style array<double>, "
    "targets array<double>, fold bigint"
)
# Stem boundaries are unknown, so word prefixes of each of these lengths are candidate stems.
_STEM_LENGTHS = range(4, 9)
_TERM_BITS = 40
_TERM_MASK = (1 << _TERM_BITS) - 1
_N_STYLE_FEATURES = 3
# Style features are ratios. Scale them to the same magnitude as the term counts.
_STYLE_SCALE = 10
# Smooth the style ratios with this much extra plain text, so short texts do not get extreme values.
_PLAIN_WORDS, _PLAIN_BYTES = 30, 200
_SYMBOLS = b"!#$%&*<>@^|~"
_SYMBOL, _CAPITAL = 1, 2
_BYTE_STYLE_TABLE = bytes(
    _SYMBOL * (byte in _SYMBOLS) + _CAPITAL * bytes([byte]).isupper()
    for byte in range(256)
)
# A candidate term must be at least this many times as frequent inside its category as outside it.
_MIN_LIFT = 3


@dataclass(frozen=True)
class ClassifierChain:
    """One model per category, with `terms` as the vocabulary of hashed words and stems."""

    categories: tuple[str, ...]
    terms: pa.Int64Array
    models: tuple[LinearModel, ...]

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of each category for each text."""
        examples = _build_examples(_extract_features(texts, self.terms), self.terms)
        for model in self.models:
            examples = examples.with_dense(model.probabilities(examples))
        return examples.dense[:, _N_STYLE_FEATURES:]


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    max_terms: int = MAX_TERMS,
    n_folds: int = N_FOLDS,
) -> ClassifierChain:
    """Train a chain on the texts of `docs` for the 0/1 `categories` columns of `labels`, in order.

    Training uses at most `max_examples` labelled documents, sampled by `doc_id` hash. Spark
    extracts the features and selects the `max_terms` most informative terms per category; only
    those are collected to the driver for fitting. Duplicate texts are assigned to the same fold.

    Rows with a null id are ignored, and a null label excludes the row from that category only.
    Duplicate ids are deduplicated by taking the maximum labels and the minimum text. A category
    with no positive examples, including on empty input, gets probabilities near zero.
    """
    limit_arrow_batch_size(docs.sparkSession)
    targets = array(*(F.max(col(name).cast("double")) for name in categories)).alias(
        "targets"
    )
    with staging_scope():
        targets_df = labels.groupBy("doc_id").agg(targets)
        matched_df = targets_df.join(docs.select("doc_id").distinct(), "doc_id")
        sampled_df = stage(_sample_by_hash(stage(matched_df), max_examples))
        texts_df = lookup_join(docs.select("doc_id", "text"), sampled_df, ["doc_id"])
        deduplicated_df = texts_df.groupBy("doc_id", "targets").agg(
            *named_exprs(text="min(make_valid_utf8(text))")
        )
        train_df = deduplicated_df.selectExpr(
            "text", "targets", f"pmod(xxhash64(text), {n_folds}) AS fold"
        )
        train_df = stage(train_df, **LARGE_ROW_WRITE_OPTIONS)
        terms = _select_top_terms(train_df, len(categories), max_terms)
        table = train_df.mapInArrow(
            partial(_featurize_batches, only=terms), _FEATURES_SCHEMA
        ).toArrow()
    features = pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )
    flat_targets = features["targets"].flatten().to_numpy(zero_copy_only=False)
    models = fit_chain(
        _build_examples(features, terms),
        flat_targets.reshape(-1, len(categories)),
        features["fold"].to_numpy(),
    )
    return ClassifierChain(tuple(categories), terms, tuple(models))


def fit_chain(
    examples: FeatureMatrix, targets: np.ndarray, folds: np.ndarray
) -> list[LinearModel]:
    """Fit one model per column of `targets`, where NaN marks a missing label."""
    models = []
    for target in targets.T:
        models.append(fit_logistic(examples, target))
        if len(models) < targets.shape[1]:
            examples = examples.with_dense(predict_out_of_fold(examples, target, folds))
    return models


def predict_out_of_fold(
    examples: FeatureMatrix, target: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        model = fit_logistic(examples, np.where(is_held_out, np.nan, target))
        probabilities[is_held_out] = model.probabilities(examples)[is_held_out]
    return probabilities


def score_categories(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add a `p_<category>` column per category of `chain`, scoring the full `text` with no shuffle.

    Null texts are scored like empty ones, using the model intercepts. All rows are preserved,
    including duplicates, as are all columns except those overwritten by an output column. Empty
    input produces empty output.
    """

    @arrow_udf("array<double>")
    def predict_probabilities(texts: pa.Array) -> pa.Array:
        predictions = np.concatenate(
            [chain.predict(texts[block]) for block in compute_block_slices(texts)]
        )
        return to_list_array(
            predictions.ravel(), np.arange(len(predictions) + 1) * predictions.shape[1]
        )

    limit_arrow_batch_size(docs.sparkSession)
    temp_column = unique_column_name(docs, "_probabilities")
    score_columns = {
        f"p_{name}": col(temp_column)[i] for i, name in enumerate(chain.categories)
    }
    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it again.
    scores = predict_probabilities.asNondeterministic()(make_valid_utf8("text"))
    return (
        docs.withColumn(temp_column, scores)
        .withColumns(score_columns)
        .drop(temp_column)
    )


def drop_flagged(
    docs: DataFrame, chain: ClassifierChain, category: str, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose `category` probability is below `threshold`."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    scored_df = score_categories(nested_df, chain)
    return scored_df.filter(col(f"p_{category}") < threshold).select("row.*")


def _sample_by_hash(df: DataFrame, n_rows: int) -> DataFrame:
    """Sample the `n_rows` rows with the lowest `doc_id` hashes.

    A pre-filter ensures that at most about twice that many rows reach a single task.
    """
    normalized_hash = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    candidates_df = df.filter(normalized_hash * df.count() <= 2 * n_rows + 100)
    return candidates_df.orderBy(normalized_hash, "doc_id").limit(n_rows)


def _extract_features(
    texts: pa.Array, only: pa.Int64Array | None = None
) -> pa.RecordBatch:
    """Extract each text's distinct hashed `terms`, their `counts` and its `style` features.

    If `only` is given, terms are restricted to that vocabulary.
    """
    words = Words.split(pc.utf8_lower(texts), PUNCTUATION_SPLIT_TABLE)
    text_index_bits = offsets_to_segment_ids(words.offsets) << _TERM_BITS

    def pack_keys(hashes: np.ndarray) -> np.ndarray:
        return text_index_bits | (hashes >> 64 - _TERM_BITS).view(np.int64)

    def filter_to_vocabulary(keys: np.ndarray) -> np.ndarray:
        if only is None:
            return keys
        return keys[pc.is_in(keys & _TERM_MASK, only).to_numpy(zero_copy_only=False)]

    # The lowest bit distinguishes stems (1) from whole words (0).
    word_keys = pack_keys(words.hashes()) & ~1
    lengths = words.ends - words.starts
    stem_keys = [
        filter_to_vocabulary(pack_keys(words.hashes(n))[lengths > n] | 1)
        for n in _STEM_LENGTHS
    ]
    keys, counts = np.unique(
        np.concatenate([filter_to_vocabulary(word_keys), *stem_keys]),
        return_counts=True,
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _TERM_BITS)

    data, byte_offsets = flatten_texts(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_STYLE_TABLE), np.uint8)
    byte_ratios = [
        _count_flags_per_text(byte_classes == byte_class, byte_offsets)
        / (np.diff(byte_offsets) + _PLAIN_BYTES)
        for byte_class in (_SYMBOL, _CAPITAL)
    ]
    n_repeats = _count_flags_per_text(
        np.diff(np.sort(word_keys), prepend=-1) == 0, words.offsets
    )
    repeat_ratios = n_repeats / (words.counts + _PLAIN_WORDS)
    style = _STYLE_SCALE * np.column_stack([*byte_ratios, repeat_ratios])
    return pa.record_batch(
        {
            "terms": to_list_array(keys & _TERM_MASK, offsets),
            "counts": to_list_array(counts.astype(np.int32), offsets),
            "style": to_list_array(
                style.ravel(), np.arange(len(texts) + 1) * _N_STYLE_FEATURES
            ),
        }
    )


def _count_flags_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], only: pa.Int64Array | None = None
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        features = _extract_features(block["text"], only).append_column(
            "targets", block["targets"]
        )
        yield features.append_column("fold", block["fold"])


def _select_top_terms(
    train_df: DataFrame, n_categories: int, max_terms: int
) -> pa.Int64Array:
    """Select the terms that contribute most to each category's divergence from other documents."""
    count_exprs = [
        expr(f"count_if(targets[{i}] {comparison} 0) AS {prefix}_{i}")
        for i in range(n_categories)
        for prefix, comparison in (("inside", ">"), ("outside", "="))
    ]
    totals = train_df.agg(*count_exprs).first()
    features_df = train_df.mapInArrow(_featurize_batches, _FEATURES_SCHEMA)
    grouped_by_term = features_df.select(
        explode("terms").alias("term"), "targets"
    ).groupBy("term")
    lift_exprs = [
        f"inside_{i} / (outside_{i} + 0.5D) "
        f"* {(totals[f'outside_{i}'] + 1) / (totals[f'inside_{i}'] + 1)}D"
        for i in range(n_categories)
    ]
    gain_exprs = [
        f"IF(inside_{i} > 1 AND {lift} >= {_MIN_LIFT}, inside_{i} * ln({lift}), NULL)"
        for i, lift in enumerate(lift_exprs)
    ]
    scored_df = grouped_by_term.agg(*count_exprs).selectExpr(
        "term", f"posexplode(array({', '.join(gain_exprs)})) AS (category, gain)"
    )
    candidates_df = stage(scored_df.dropna())
    top_term_dfs = [
        candidates_df.filter(f"category = {i}")
        .orderBy(desc("gain"), "term")
        .limit(max_terms)
        for i in range(n_categories)
    ]
    top_terms = reduce(DataFrame.union, top_term_dfs).toArrow()
    return pc.unique(
        top_terms.sort_by([("gain", "descending"), ("term", "ascending")])["term"]
    )


def _build_examples(features: pa.RecordBatch, terms: pa.Int64Array) -> FeatureMatrix:
    term_hashes, offsets = flatten_lists(features["terms"])
    return FeatureMatrix(
        rows=offsets_to_segment_ids(offsets),
        columns=pc.index_in(term_hashes, terms).to_numpy(),
        values=np.minimum(flatten_lists(features["counts"])[0], 2.0),
        n_columns=len(terms),
        dense=flatten_lists(features["style"])[0].reshape(-1, _N_STYLE_FEATURES),
    )
