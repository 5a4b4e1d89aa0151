"""Naive DuckDB SQL reference implementations for the exact parts of the `queries` results."""

_LOWER_SQL_TEMPLATE = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TEXT_SQL = "coalesce(text, '')"
_NON_WHITESPACE_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALPHANUMERIC_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"


def _lowercase_words_sql(pattern: str) -> str:
    return f"regexp_extract_all({_LOWER_SQL_TEMPLATE.format(_TEXT_SQL)}, {pattern})"


FITTING_URL_RULES = f"""
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
urls AS (
    SELECT page_id,
           {_LOWER_SQL_TEMPLATE.format("coalesce(regexp_extract(url, '://([^/?#]*)', 1), '')")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT DISTINCT ON (page_id) page_id, host, path, rule_host || rule_path AS rule, verdict
FROM urls LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
ORDER BY length(rule) DESC"""

BENCHMARK_LEAKS = f"""
WITH texts AS (SELECT doc_id, {_lowercase_words_sql(_ALPHANUMERIC_PATTERN)} AS words FROM documents),
items AS (
    SELECT item_id, {_lowercase_words_sql(_ALPHANUMERIC_PATTERN)} AS words, least(len(words), 10) AS size
    FROM benchmark),
windows AS (
    SELECT item_id, size, words[i:i + size - 1] AS passage
    FROM items, unnest(range(1, len(words) - size + 2)) AS starts(i) WHERE size > 0),
stretches AS (
    SELECT doc_id, i, words[i:i + size - 1] AS passage
    FROM texts, (SELECT DISTINCT size FROM windows),
         unnest(range(1, len(words) - size + 2)) AS starts(i)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id::TEXT)) AS ids
    FROM stretches JOIN windows USING (passage), unnest(range(i, i + size)) AS places(place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit,
       coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
       ids IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)"""

QUALITY_MEASURES = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT_SQL}, {_NON_WHITESPACE_PATTERN}) AS words,
           len(regexp_extract_all({_TEXT_SQL}, '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN split({_TEXT_SQL}, chr(10)) IF regexp_matches(l, {_NON_WHITESPACE_PATTERN})] AS lines
    FROM documents),
repeats AS (
    SELECT doc_id, i FROM texts, unnest(range(1, len(words) - 6)) AS starts(i)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[i:i + 7]) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM repeats, unnest(range(i, i + 8)) AS places(place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
       n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_lowercase_words_sql(_NON_WHITESPACE_PATTERN)} AS words FROM documents),
shingles AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, words[i:i + 2] AS shingle
          FROM texts, unnest(range(1, greatest(2, len(words) - 1))) AS starts(i)
          WHERE len(words) > 0)),
links AS (
    SELECT a.doc_id AS a, b.doc_id AS b FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id, doc_id = component_id AS kept
FROM reached GROUP BY doc_id"""

UNIGRAM_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::TEXT) % 5 = 1 AS held_out,
           unnest(list_append({_lowercase_words_sql(_NON_WHITESPACE_PATTERN)}, ' ')) AS token
    FROM documents),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS train_tokens, count(*) AS n_types FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, train_tokens,
       sum(log10((coalesce(c, 0) + 0.5) / (train_tokens + 0.5 * (n_types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
