"""Test the quality rule cascade. The low-quality example texts are synthetic."""

from tests.helpers import to_multiset, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_preserves_other_columns,
    documents,
    create_corpus_df,
    prose,
)
from tripflow.llm.quality import (
    DEFAULT_RULES,
    QualityRule,
    CascadeStep,
    apply_cascade,
    evaluate_quality,
    order_rules,
    plan_cascade,
)
from tripflow.llm.tables import read_text_table

LOW_QUALITY_TEXTS = {
    "too_short": prose(1, 19),
    "repeated_passages": f"{prose(1, 30)} {prose(1, 10)}",
    "symbols": prose(1).replace(" ", " | ", 20),
    "repeated_lines": prose(1) + "\nsame" * 5,
    "shouting": prose(1).upper(),
    "word_length": prose(1).replace(" ", "x" * 20 + " "),
    "digits": " ".join(map(str, range(1000, 1030))),
    "broken_encoding": prose(1).replace("a", "\ufffd"),
}


def in_order(*rules: QualityRule) -> list[CascadeStep]:
    return [CascadeStep(rule, 0, 0) for rule in rules]


def test_each_rule_rejects_its_low_quality_example(spark):
    result_df = apply_cascade(
        documents(spark, [*LOW_QUALITY_TEXTS.values(), prose(1)]),
        in_order(*DEFAULT_RULES),
    )
    assert [row.rejected_by for row in collect_records(result_df)] == [
        *LOW_QUALITY_TEXTS,
        None,
    ]


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, "") for name in ("dear", "cheap", "its twin", "other")]
    outcome_counts = {
        (1, 1, 1, 0): 40,
        (1, 0, 0, 1): 10,
        (1, 0, 0, 0): 5,
        (0, 0, 0, 0): 45,
    }
    steps = order_rules(rules, [1000, 10, 11, 20], outcome_counts)
    assert [(step.rule.name, step.rejection_rate) for step in steps] == [
        ("cheap", 0.4),
        ("other", 10 / 60),
        ("dear", 0.1),
        ("its twin", 0),
    ]


def test_plan_cascade_measures_cost_and_rejection_rate(spark):
    slow_rule = QualityRule("slow", "array_max(sequence(0, 500000 + doc_id)) % 2 = 0")
    steps = plan_cascade(
        documents(spark, [""] * 100), [slow_rule, QualityRule("fast", "doc_id % 2 = 0")]
    )
    assert [(step.rule.name, step.rejection_rate) for step in steps] == [
        ("fast", 0.5),
        ("slow", 0),
    ]


def test_cascade_short_circuits_on_rejected_rows(spark):
    raising_rule = QualityRule("trap", "isnotnull(assert_true(doc_id > 0))")
    result_df = apply_cascade(
        documents(spark, ["", ""]),
        in_order(QualityRule("first", "doc_id = 0"), raising_rule),
    )
    assert [row.kept for row in collect_records(result_df)] == [False, True]


def test_results_agree_with_labels_regardless_of_sample_size(spark, larger_dir):
    docs, labels = (
        read_text_table(spark, larger_dir, name) for name in ("documents", "labels")
    )
    counts, counts_with_sample = (
        to_multiset(
            evaluate_quality(docs.join(labels, "doc_id"), sample_rows=n).select(
                "quality", "kept"
            )
        )
        for n in (0, 100)
    )
    assert counts == counts_with_sample
    assert (
        counts[1, True] > 30 * counts[1, False]
        and counts[0, False] > 10 * counts[0, True]
    )


def test_handles_edge_case_rows(spark):
    docs = create_corpus_df(
        spark, "documents", [(None, text) for text in EDGE_CASE_TEXTS * 2]
    )
    conflicting_df = docs.selectExpr("*", "'x' AS n_words", "'x' AS kept")
    result_df = evaluate_quality(conflicting_df, measures=["n_words"])
    assert_preserves_other_columns(result_df)
    n_words = [0, 0, 0, 1, 2, 8, 1, 300, 30_000] * 2
    assert to_multiset(result_df.select("n_words", "kept")) == to_multiset(
        (n, n == 30_000) for n in n_words
    )
