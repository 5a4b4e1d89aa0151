"""Classifier chains. The insults and threats are made up for the tests."""

import random

import numpy as np

from tests.helpers import to_multiset, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    create_corpus_df,
    prose,
)
from tripflow.llm.logistic import FeatureMatrix
from tripflow.llm.toxicity import (
    drop_flagged,
    fit_chain,
    predict_out_of_fold,
    score_categories,
    train_chain,
)

CATEGORIES = ["insult", "threat", "toxic"]


def example(doc_id: int) -> tuple:
    rng = random.Random(doc_id)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.1
    words = prose(doc_id, rng.randint(5, 200)).split()
    words += rng.sample(["nitwit", "Dolt,", "BUFFOON", "oaf"], 2 * is_insult)
    words += rng.sample(["clobber", "wallop", "thrash"], 2 * is_threat)
    rng.shuffle(words)
    return (
        doc_id,
        " ".join(words),
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


def test_held_out_accuracy_and_edge_case_rows(spark):
    rows = [example(n) for n in range(600)]
    labels = [(n, *flags) for n, _, *flags in rows[:400]]
    labels += [labels[0], (None, 1, 1, 1), (1, None, None, None), (9999, 1, 1, 1)]
    docs_df = documents(spark, [row[1] for row in rows])
    schema = "doc_id bigint, insult int, threat int, toxic int"
    chain = train_chain(
        docs_df, spark.createDataFrame(labels, schema), CATEGORIES, max_examples=350
    )

    held_out = sorted(collect_records(score_categories(docs_df, chain)))[400:]
    is_correct = [
        tuple(p > 0.5 for p in scored[-3:]) == rows[scored.doc_id][2:]
        for scored in held_out
    ]
    assert np.mean(is_correct) >= 0.98

    padded_text = f"{prose(1, 30_000)} nitwits buffoon"
    edge_case_df = create_corpus_df(
        spark,
        "documents",
        [(None, text) for text in [*EDGE_CASE_TEXTS[:-1], padded_text] * 2],
    )
    filtered_df = drop_flagged(
        edge_case_df.selectExpr("*", "1 AS p_toxic"), chain, "toxic"
    )
    assert_preserves_other_columns(filtered_df)
    assert to_multiset(filtered_df.select("text", "p_toxic")) == to_multiset(
        (text, 1) for text in EDGE_CASE_TEXTS[:-1] * 2
    )


def test_unseen_word_forms_are_classified_by_short_or_long_stem(spark):
    # The benign words share a prefix with the insults, and every suffix is unique.
    stems = ["dolt", "dollar", "blockhe", "blockad"]
    texts = [f"{prose(n)} {stems[n % 4]}{chr(0x4E00 + n)}" for n in range(400)]
    labels_df = create_corpus_df(
        spark, "labels", [(n, 1, 1 - n % 2) for n in range(400)]
    )
    chain = train_chain(documents(spark, texts), labels_df, ["toxic"])
    unseen_df = documents(spark, [f"{prose(500)} {stem}ish" for stem in stems])
    assert to_multiset(
        drop_flagged(unseen_df, chain, "toxic").select("doc_id")
    ) == to_multiset([(1,), (3,)])


def test_out_of_fold_predictions_have_no_label_leakage():
    # Each row has a unique term, so a model could memorize its label.
    indices = np.arange(200)
    features = FeatureMatrix(indices, indices, np.ones(200), 200, np.zeros((200, 0)))
    target = indices % 2.0
    probabilities = predict_out_of_fold(features, target, indices // 50)
    assert np.allclose(probabilities[target == 1], probabilities[target == 0])


def test_later_model_uses_earlier_category_as_feature():
    # The second category is labelled only for the half of the rows that covers the first ten of
    # the twenty predictive terms.
    row_indices = np.arange(0, 800, 2)
    features = FeatureMatrix(
        row_indices, row_indices // 40, np.ones(400), 20, np.zeros((800, 0))
    )
    first_target = 1 - np.arange(800) % 2.0
    targets = np.column_stack(
        [first_target, np.where(np.arange(800) < 400, first_target, np.nan)]
    )
    first_model, second_model = fit_chain(features, targets, np.arange(800) // 2 % 4)
    predicted = second_model.probabilities(
        features.with_dense(first_model.probabilities(features))
    )
    assert np.array_equal(predicted > 0.5, first_target)


def test_flags_nothing_without_labels(spark):
    docs_df = documents(spark, [None, "nitwit"])
    chain = train_chain(docs_df, create_corpus_df(spark, "labels", []), ["toxic"])
    assert drop_flagged(docs_df, chain, "toxic").count() == 2
