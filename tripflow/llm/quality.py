"""Quality rules as a short-circuit cascade, in built-in expressions only.

A document is kept unless a rule rejects it, so the order of the rules changes the work but not the
verdict. Each rule is timed and tried on a sample. The cascade then takes, again and again, the
rule that rejects most of the remaining sample for its cost (Babu et al., "Adaptive ordering of
pipelined stream filters", 2004).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull

from tripflow.functions.expressions import named_exprs
from tripflow.llm.rows import unique_column_name
from tripflow.llm.sql import bind_variables, string_literal
from tripflow.staging import stage, staging_scope

REPEAT_WINDOW = 8
SAMPLE_ROWS = 500

_TEXT_SQL = "coalesce(text, '')"
_WORD_PATTERN_SQL = string_literal(r"[^\x20\x09-\x0D]+")
_WORDS_SQL = f"regexp_extract_all({_TEXT_SQL}, {_WORD_PATTERN_SQL}, 0)"
_LINES_SQL = (
    f"filter(split({_TEXT_SQL}, '\\n'), line -> line RLIKE {_WORD_PATTERN_SQL})"
)


def _count(pattern: str) -> str:
    return f"regexp_count({_TEXT_SQL}, {string_literal(pattern)})"


def _count_repeated_words_sql(size: int) -> str:
    """The number of `words` that lie in a window of `size` words which occurs more than once."""
    starts = f"sequence(1, size(words) - {size - 1})"
    window = f"slice(words, start, {size})"
    # Most texts end here: if no two windows have one hash, no two are equal.
    hashes = f"transform({starts}, start -> xxhash64({window}))"
    covered = bind_variables(
        "aggregate(gains, 0, (total, gain) -> total + gain)",
        windows=f"sort_array(transform({starts}, start -> "
        f"concat(array_join({window}, ' '), '\\n', lpad(start, 10, '0'))))",
        passages="transform(windows, entry -> substring_index(entry, '\\n', 1))",
        repeats="filter(windows, (entry, i) -> "
        "passages[i] = get(passages, i - 1) OR passages[i] = get(passages, i + 1))",
        places="sort_array(transform(repeats, entry -> int(substring_index(entry, '\\n', -1))))",
        gains=f"transform(places, (place, i) -> least({size}, place - get(places, i - 1)))",
    )
    return (
        f"CASE WHEN size(words) <= {size} THEN 0 "
        f"WHEN size(array_distinct({hashes})) = size(words) - {size - 1} THEN 0 ELSE {covered} END"
    )


_WORD_MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(concat_ws('', words))",
    "n_repeat_words": _count_repeated_words_sql(REPEAT_WINDOW),
}
_TEXT_MEASURES = {
    "n_symbols": _count("[#*$%&|<>]"),
    "n_lines": f"size({_LINES_SQL})",
    "n_dup_lines": bind_variables(
        "size(lines) - size(array_distinct(lines))", lines=_LINES_SQL
    ),
    "n_shouted_words": _count(r"\p{Lu}{2,}"),
    "n_digits": _count("[0-9]"),
    "n_broken_chars": _count(r"[\x00-\x08\x0E-\x1F\x{FFFD}]"),
}


@dataclass(frozen=True)
class QualityRule:
    """Rejects the rows for which the SQL condition holds. `{n_words}` stands for that measure."""

    name: str
    rejects: str

    def condition(self, measured: Sequence[str] = ()) -> str:
        """The condition over `text`, and over the columns of the measures already `measured`."""
        measures = _TEXT_MEASURES | {
            name: bind_variables(sql, words=_WORDS_SQL)
            for name, sql in _WORD_MEASURES.items()
        }
        condition = self.rejects
        for name, sql in measures.items():
            value = name if name in measured else f"bigint({sql})"
            condition = condition.replace(f"{{{name}}}", value)
        return f"coalesce({condition}, false)"


BASE_RULES = (
    QualityRule("too_short", "{n_words} < 20"),
    QualityRule("repeated_passages", "100 * {n_repeat_words} > 30 * {n_words}"),
)
DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("symbols", "10 * {n_symbols} > {n_words}"),
    QualityRule("repeated_lines", "2 * {n_dup_lines} > {n_lines}"),
    QualityRule("shouting", "2 * {n_shouted_words} > {n_words}"),
    QualityRule(
        "word_length", "try_divide({word_chars}, {n_words}) NOT BETWEEN 2 AND 15"
    ),
    QualityRule("digits", "3 * {n_digits} > {word_chars}"),
    QualityRule("broken_encoding", "100 * {n_broken_chars} > {word_chars}"),
)


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its mean time on a row, and the share that it rejects of the rows that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def add_measures(docs: DataFrame, *names: str) -> DataFrame:
    """Add the named measures of `text` as columns, replacing any of the same name."""
    if not names:
        return docs
    measures = _WORD_MEASURES | _TEXT_MEASURES
    fields = ", ".join(f"'{name}', bigint({measures[name]})" for name in names)
    bundle = unique_column_name(docs, "_measures")
    # A generator is evaluated once for each row, however the optimizer moves what uses its result.
    found = explode(
        expr(f"transform(array({_WORDS_SQL}), words -> named_struct({fields}))")
    )
    columns = {name: col(f"{bundle}.{name}") for name in names}
    return docs.withColumn(bundle, found).withColumns(columns).drop(bundle)


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[CascadeStep]:
    """Order `rules` by rejections per cost on about `sample_rows` rows. Ties keep their order.

    The `measures` are taken to be computed anyway, so that rules use them at no cost.
    """
    # An array's elements are evaluated in order, which gives each rule's time on each row.
    clock = "bigint(java_method('java.lang.System', 'nanoTime'))"
    trials = "".join(f", bigint({rule.condition(measures)}), {clock}" for rule in rules)
    times = ", ".join(
        f"sum(trace[{2 * i + 2}] - trace[{2 * i}])" for i in range(len(rules))
    )
    sample = docs.sample(min(1.0, sample_rows / max(1, docs.count())), seed=0)
    with staging_scope():
        outcomes = (
            stage(add_measures(sample, *measures))
            .selectExpr(f"explode(array(array({clock}{trials}))) AS trace")
            .groupBy(*named_exprs(rejected="filter(trace, (entry, i) -> i % 2 = 1)"))
            .agg(*named_exprs(n_rows="count(*)", nanoseconds=f"array({times})"))
            .collect()
        )
    n_rows = max(1, sum(outcome.n_rows for outcome in outcomes))
    costs = [
        sum(o.nanoseconds[i] for o in outcomes) / n_rows for i in range(len(rules))
    ]
    return order_rules(rules, costs, {tuple(o.rejected): o.n_rows for o in outcomes})


def order_rules(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: dict[tuple[int, ...], int],
) -> list[CascadeStep]:
    """`outcomes` counts the sampled rows by which of the rules reject them."""
    steps, waiting = [], list(range(len(rules)))
    while waiting:
        n_reaching = max(1, sum(outcomes.values()))
        rates = {
            i: sum(n for by, n in outcomes.items() if by[i]) / n_reaching
            for i in waiting
        }
        best = max(waiting, key=lambda i: (rates[i] / max(costs[i], 1), -costs[i]))
        steps.append(CascadeStep(rules[best], costs[best], rates[best]))
        waiting.remove(best)
        outcomes = {by: n for by, n in outcomes.items() if not by[best]}
    return steps


def apply_cascade(
    docs: DataFrame, steps: Sequence[CascadeStep], measures: Sequence[str] = ()
) -> DataFrame:
    """Add the `measures`, `rejected_by` and `kept`. No rule is evaluated after one has rejected."""
    cases = [
        f"WHEN {s.rule.condition(measures)} THEN {string_literal(s.rule.name)}"
        for s in steps
    ]
    first = f"CASE {' '.join(cases)} END" if cases else "string(NULL)"
    judged = add_measures(docs, *measures).withColumn(
        "rejected_by", expr(f"explode(array({first}))")
    )
    return judged.withColumn("kept", isnull("rejected_by"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    measures: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Plan a cascade on a sample and apply it to all of `docs`, without a shuffle.

    `kept` never depends on the sample; `rejected_by`, the first rule to object, follows the
    measured order. A null text counts as empty, and a rule that gives null does not reject. Long
    texts are measured whole. Every row is kept, repeated or not, with its other columns, unless
    they bear the name of an added one. No rows give no rows.
    """
    return apply_cascade(
        docs, plan_cascade(docs, rules, measures, sample_rows), measures
    )
