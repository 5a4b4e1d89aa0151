"""Strict parsing of delimited lines.

Spark's CSV reader tolerates stray quotes, skips empty lines and reads a quoted empty field as
null. Ingestion must reject files with the first two and distinguish empty strings from null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    when,
)

SEPARATOR = ";"


def strip_carriage_return(column: str) -> Column:
    """Remove a single trailing carriage return, if present."""
    return expr(
        f"if(endswith({column}, chr(13)), substr({column}, 1, length({column}) - 1), {column})"
    )


def split_fields(column: str, separator: str = SEPARATOR) -> Column:
    """Split a line into fields, keeping their quotes. Return null if the quoting is malformed."""
    sep_pattern = re.escape(separator)
    # A field is either fully quoted with inner quotes doubled, or has no separators or quotes.
    # Possessive quantifiers prevent backtracking, so matching stays linear on very long fields.
    field_pattern = f'(?:"[^"]*+(?:""[^"]*+)*+"|[^{sep_pattern}"]*+)'
    line = col(column)
    terminated_line = concat(line, lit(separator))
    return when(~line.contains('"'), split(line, sep_pattern)).when(
        terminated_line.rlike(rf"\A(?:{field_pattern}{sep_pattern})++\z"),
        regexp_extract_all(terminated_line, lit(f"({field_pattern}){sep_pattern}")),
    )


def get_field_value(fields: str, index: int) -> Column:
    """Extract and unquote one field from `split_fields`. An unquoted empty field is null."""
    field = f"get({fields}, {index})"
    return expr(
        f"""CASE WHEN startswith({field}, '"')"""
        f""" THEN replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
        f" WHEN {field} <> '' THEN {field} END"
    )


def format_field(column: str) -> Column:
    """Format text as a delimited field, replacing line breaks with spaces and quoting if needed."""
    text = regexp_replace(column, r"[\r\n]", " ")
    quoted = concat(lit('"'), regexp_replace(text, '"', '""'), lit('"'))
    needs_quotes = (text == "") | text.contains(SEPARATOR) | text.contains('"')
    return when(needs_quotes, quoted).otherwise(text)
