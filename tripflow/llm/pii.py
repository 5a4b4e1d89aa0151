"""Replace personal data by made-up values of the same kind, in built-in expressions only.

Mentions are found by pattern and reduced to entities, so that `4111 1111 ...` and `4111-1111-...`
are one card. Each entity draws a surrogate from a keyed hash: given names from the names of their
gender and script, everything else letter by letter from the same alphabets. Surrogates are then
checked against each other and against all real entities, and drawn again where they collide. Over
the whole corpus, equal entities thus stay equal and different ones stay different.
"""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from tripflow.functions.expressions import named_exprs
from tripflow.llm import pii_lexicon as lexicon
from tripflow.llm.rows import (
    join_results,
    select_keyed_texts,
    row_key,
    unique_column_name,
)
from tripflow.llm.sql import bind_variables, string_literal
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage, stage_with_cleanup

# A format has only so many values. After this many failed draws a surrogate grows by a character.
_ATTEMPTS_PER_LENGTH = 3
# An address stops being valid when it grows, so it is given many more.
_ATTEMPTS_PER_ADDRESS = 24
_UNICAST_OCTETS = 223


def _build_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


_START = r"(?<![\p{L}\d])"
_STOP = r"(?![\p{L}\d])"
_GIVEN_NAME_PATTERN = _build_alternation(" ".join(lexicon.GIVEN_NAMES.values()))
_NAME_PATTERN = r"\p{Lu}\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_TITLE_PATTERN = _build_alternation(lexicon.TITLES)
# Each branch begins with a cheap test, since long look-behinds are slow.
_CONTEXT_PATTERNS = (
    rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}}){_GIVEN_NAME_PATTERN}(?= {_NAME_PATTERN}{_STOP})",
    rf"(?=\p{{Lu}})(?<=\p{{Lu}}\p{{Ll}}{{1,3}}\. |\p{{Ll}} )"
    rf"(?:(?<={_START}{_TITLE_PATTERN}\.? )|(?<={_START}{_GIVEN_NAME_PATTERN} )){_NAME_PATTERN}",
    rf"""(?<=[=:"']|[=:] )(?<=(?i:{_build_alternation(lexicon.SECRET_LABELS)})["']? ?[=:] ?["']?)"""
    r"""(?=[^\s"']{0,255}?\d)[^\s"']{5,255}[\p{L}\d]""",
)
_PII_PATTERNS = lexicon.PII_PATTERNS
_NUMBER_PATTERN = "|".join(
    form for kind, form in _PII_PATTERNS.items() if kind not in ("email", "access_key")
)
_FORMAT_PATTERNS = (
    _PII_PATTERNS["email"],
    _PII_PATTERNS["access_key"],
    rf"(?=[\d+(])(?:{_NUMBER_PATTERN})",
)
MENTION_PATTERN = (
    rf"{_START}(?=\S)(?:{'|'.join(_FORMAT_PATTERNS + _CONTEXT_PATTERNS)}){_STOP}"
)


def replace_pii(
    docs: DataFrame,
    key: str | None,
    count_as: str = "n_replaced",
    kinds_as: str = "pii_kinds",
) -> DataFrame:
    """Replace the personal data in `text`, and add the number and the sorted kinds of mentions.

    It finds e-mail addresses, phone, card and social security numbers, IPv4 addresses, access
    keys, labelled secrets, and names that begin with a known given name or follow a title, with
    their other occurrences in the same text. The same `key` and corpus give the same surrogates.
    Whoever has the key, or can read the job's plans, can test guesses against them. Without a key,
    a digest of all entities serves as one, which is secret only if there are many of them.

    Texts without personal data, null and empty ones included, stay exactly as they are, and long
    ones are searched whole. Every row is kept and treated by its own text, also if its id is null
    or repeated. Other columns are kept, unless they bear the name of an added one. No rows give no
    rows.
    """
    bundle = unique_column_name(docs, "_pii")
    edits = stage_with_cleanup(
        docs.sparkSession, lambda: _collect_replacements(docs, key)
    ).toDF("row_key", bundle)
    gaps = f"split(text, {_mention_pattern_sql(f'{bundle}.names')})"
    spliced = (
        f"zip_with({gaps}, {bundle}.surrogates, (gap, new) -> concat_ws('', gap, new))"
    )
    columns = {
        "text": f"IF({bundle} IS NULL, text, array_join({spliced}, ''))",
        count_as: f"bigint(coalesce(array_size({bundle}.surrogates), 0))",
        kinds_as: f"coalesce({bundle}.kinds, array())",
    }
    edited = join_results(docs, row_key(), edits)
    return edited.withColumns({name: expr(sql) for name, sql in columns.items()}).drop(
        bundle
    )


def find_mentions(docs: DataFrame) -> DataFrame:
    """Each `mention` with its row's `row_key`, its `place` among them, its `kind` and `entity`.

    `names` lists, as a pattern, the names of the row that are replaced wherever they occur in it.
    """
    found = bind_variables(
        "named_struct('names', names, 'mentions', "
        f"IF(names = '', evident, regexp_extract_all(text, {_mention_pattern_sql('names')}, 0)))",
        evident=f"regexp_extract_all(text, {string_literal(MENTION_PATTERN)}, 0)",
        names=f"array_join(array_distinct(filter(evident, m -> {_full_match_sql('m', _NAME_PATTERN)})), '|')",
    )
    shapes = {
        **_PII_PATTERNS,
        "given_name": _GIVEN_NAME_PATTERN,
        "family_name": _NAME_PATTERN,
    }
    kinds = " ".join(
        f"WHEN {_full_match_sql('mention', shapes[kind])} THEN '{kind}'"
        for kind in shapes
    )
    return (
        select_keyed_texts(docs)
        .selectExpr("row_key", f"inline(array({found}))")
        .selectExpr("row_key", "names", "posexplode(mentions) AS (place, mention)")
        .withColumns({"kind": expr(f"CASE {kinds} ELSE 'secret' END")})
        .withColumns({"names": expr("IF(place = 0, names, NULL)")})
        .selectExpr(
            "*",
            f"IF(kind IN {lexicon.NUMBER_KINDS}, regexp_replace(mention, '[^0-9+]', ''), "
            "lower(mention)) AS entity",
        )
    )


def assign_surrogates(entities: DataFrame, key: str | None) -> DataFrame:
    """A `surrogate` for each distinct `kind` and `entity`, shared with no other of its kind.

    Given names trade places within their list. No other surrogate equals any entity of its kind.
    """
    entities = stage(entities.select("kind", "entity").distinct())
    digest = (f"bit_xor(xxhash64({half}, kind, entity))" for half in (1, 2))
    key = key or str(tuple(entities.selectExpr(*digest).first()))
    successors = ", ".join(
        f"{string_literal(a)}, {string_literal(b)}"
        for a, b in _build_name_permutation(key).items()
    )
    given = entities.filter("kind = 'given_name'")
    settled = [given.selectExpr("*", f"map({successors})[entity] AS surrogate")]
    waiting = entities.filter("kind <> 'given_name'")
    taken = entities.toDF("kind", "surrogate")
    for attempt in count():
        drawn = stage(
            waiting.withColumn(
                "surrogate", expr(_surrogate_candidate_sql(key, attempt))
            )
        )
        free = drawn.join(taken, taken.columns, "left_anti")
        granted = stage(
            free.groupBy(*taken.columns).agg(*named_exprs(entity="min(entity)"))
        )
        settled.append(granted)
        taken = taken.union(granted.select(*taken.columns))
        waiting = drawn.join(granted, entities.columns, "left_anti").drop("surrogate")
        if granted.count() == drawn.count():
            return reduce(DataFrame.unionByName, settled)


def _collect_replacements(docs: DataFrame, key: str | None) -> DataFrame:
    """For each row with mentions, their surrogates in order."""
    mentions = stage(find_mentions(docs).distinct())
    surrogates = assign_surrogates(mentions, key)
    rendered = lookup_join(mentions, surrogates, ["kind", "entity"]).withColumn(
        "surrogate", expr(_match_mention_format_sql())
    )
    return rendered.groupBy("row_key").agg(
        struct(
            *named_exprs(
                names="max(names)",
                surrogates="sort_array(collect_list(struct(place, surrogate))).surrogate",
                kinds="sort_array(collect_set(kind))",
            )
        ).alias("edits")
    )


def _full_match_sql(value: str, pattern: str) -> str:
    whole = rf"\A(?:{pattern})\z"
    return f"{value} RLIKE {string_literal(whole)}"


def _mention_pattern_sql(names: str) -> str:
    also = f"concat({string_literal(f'|{_START}(?:')}, {names}, {string_literal(f'){_STOP}')})"
    return f"concat({string_literal(MENTION_PATTERN)}, IF({names} = '', '', {also}))"


def _build_name_permutation(key: str) -> dict[str, str]:
    """Each given name's successor in a keyed order of its list: one to one, and never itself."""
    successors = {}
    for names in lexicon.GIVEN_NAMES.values():
        cycle = sorted(
            names.lower().split(), key=lambda name: _derive_subkey(key, name)
        )
        successors |= dict(zip(cycle, [*cycle[1:], cycle[0]]))
    return successors


def _derive_subkey(key: str, purpose: str) -> str:
    return hmac.new(key.encode(), purpose.encode(), hashlib.sha256).hexdigest()


def _surrogate_candidate_sql(key: str, attempt: int) -> str:
    """A candidate for the surrogate of `entity`, with the same alphabets in the same places."""

    def kept(patterns: dict[str, str], template: str) -> str:
        cases = " ".join(
            f"WHEN '{kind}' THEN regexp_extract(entity, {string_literal(template.format(pattern))}, 0)"
            for kind, pattern in patterns.items()
        )
        return f"CASE kind {cases} ELSE '' END"

    hexadecimal = rf"(?=.*\d)[{lexicon.DIGITS}{lexicon.HEX_LETTERS}]+"
    alphabet = (
        f"CASE WHEN is_hex AND contains('{lexicon.HEX_LETTERS}', old) THEN '{lexicon.HEX_LETTERS}' "
        + " ".join(
            f"WHEN contains('{each}', old) THEN '{each}'" for each in lexicon.ALPHABETS
        )
        + " ELSE old END"
    )
    letter = bind_variables(
        "substring(letters, 1 + pmod(xxhash64(seed, i), length(letters)), 1)",
        letters=alphabet,
    )
    growth = attempt // _ATTEMPTS_PER_LENGTH
    known = string_literal(f"[{''.join(lexicon.ALPHABETS)}]")
    filler = f"repeat(coalesce(regexp_substr(body, {known}), 'a'), {growth})"
    n_octets = _UNICAST_OCTETS * 10 ** (attempt // _ATTEMPTS_PER_ADDRESS)
    octets = f"transform(sequence(0, 3), i -> 1 + pmod(xxhash64(seed, i), {n_octets}))"
    outer, inner = (
        _derive_subkey(key, f"{side} {attempt}") for side in ("outer", "inner")
    )
    return bind_variables(
        f"CASE kind WHEN 'ip_address' THEN array_join({octets}, '.') "
        f"WHEN 'card' THEN {_with_luhn_check_digit('drawn')} ELSE drawn END",
        seed=f"sha2(concat('{outer}', sha2(concat_ws(' ', '{inner}', kind, entity), 256)), 256)",
        head=kept(lexicon.PRESERVED_PREFIXES, r"\A(?:{})"),
        tail=kept(lexicon.PRESERVED_SUFFIXES, r"(?:{})\z"),
        body="substring(entity, length(head) + 1, length(entity) - length(head) - length(tail))",
        is_hex=_full_match_sql("body", hexadecimal),
        drawn=f"concat(head, array_join(transform(split(concat(body, {filler}), ''), "
        f"(old, i) -> {letter}), ''), tail)",
    )


def _with_luhn_check_digit(number: str) -> str:
    """`number` with the last digit that Luhn's test asks for."""
    payload = f"left({number}, length({number}) - 1)"
    doubled = "int(digit) * 2 % 10 + int(digit) div 5"
    term = f"IF(i % 2 = 0, {doubled}, int(digit))"
    terms = f"transform(split(reverse({payload}), ''), (digit, i) -> {term})"
    return f"concat({payload}, pmod(-aggregate({terms}, 0L, (total, term) -> total + term), 10))"


def _match_mention_format_sql() -> str:
    """`surrogate` with the layout of `mention`, if it is a number, or else with its capitals."""
    digits_before = "length(regexp_replace(left(mention, i), '[^0-9+]', ''))"
    laid_out = (
        "concat(array_join(transform(split(mention, ''), (sign, i) -> "
        f"IF(sign RLIKE '[0-9+]', substring(surrogate, {digits_before} + 1, 1), sign)), ''), "
        "substring(surrogate, length(entity) + 1))"
    )
    old = "substring(mention, i + 1, 1)"
    cased = (
        "array_join(transform(split(surrogate, ''), (sign, i) -> "
        f"IF({old} <> lower({old}), upper(sign), sign)), '')"
    )
    return f"IF(kind IN {lexicon.NUMBER_KINDS}, {laid_out}, {cased})"
