"""Parse IDs, day-first timestamps and durations from export text. Invalid input yields null.

Each parser has a fast path for the standard format, which is much cheaper than the general case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Duration units in the export and their abbreviations, in replacement order.
DURATION_UNITS = {"SEG": "s", "MIN": "m", "H": "h"}

# Accepted formats. In these Java regexes, \d and \s match ASCII characters only.
_ID_PATTERN = r"\A\s*[+-]?\d+\s*\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_STANDARD_START_PATTERN = rf"\A\d\d/\d\d/{_YEAR_PATTERN} \d\d:\d\d\z"
_LENIENT_START_PATTERN = rf"\A\s*(?:\d\d?/\d\d?/{_YEAR_PATTERN}|{_YEAR_PATTERN}-\d\d-\d\d)(?: \d\d?:\d\d(?::\d\d)?)?\s*\z"
_DURATION_SHAPE_PATTERN = r"\A\d*h \d*m \d*s\z"
_PARSEABLE_DURATION_PATTERN = r"\A\d{1,6}h \d{1,6}m \d{1,6}s\z"
_STANDARD_DURATION_PATTERN = r"\A\d{1,6}H \d{1,6}MIN \d{1,6}SEG\z"


def parse_id(column: str) -> Column:
    """Parse a user or station ID: an optionally signed integer that fits in 32 bits."""
    int_sql = f"try_cast({column} AS INT)"
    return F.expr(
        f"CASE WHEN string({int_sql}) = {column} OR {column} RLIKE r'{_ID_PATTERN}'"
        f" THEN bigint({int_sql}) END"
    )


def parse_start(column: str) -> Column:
    """Parse a valid `d/M/yyyy` or `yyyy-MM-dd` date with optional `H:mm[:ss]` as TIMESTAMP_NTZ."""
    standard_iso_sql = (
        f"concat(substr({column}, 7, 4), '-', substr({column}, 4, 2), '-',"
        f" substr({column}, 1, 2), substr({column}, 11, 6))"
    )
    lenient_iso_sql = rf"regexp_replace({column}, r'(\d+)/(\d+)/(\d+)', '$3-$2-$1')"
    return F.expr(
        f"try_cast(CASE WHEN {column} RLIKE r'{_STANDARD_START_PATTERN}' THEN {standard_iso_sql}"
        f" WHEN {column} RLIKE r'{_LENIENT_START_PATTERN}' THEN {lenient_iso_sql} END AS TIMESTAMP_NTZ)"
    )


def parse_duration(column: str) -> Column:
    """Parse a duration like `0H 14MIN 30SEG` into seconds. Minutes and seconds may exceed 59."""
    shortened_sql = _shorten_units_sql(column)
    uppercased_sql = f"translate({column}, 'hms', 'HMS')"
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_STANDARD_DURATION_PATTERN}' THEN {_duration_seconds_sql(column)}"
        f" WHEN {shortened_sql} RLIKE r'{_PARSEABLE_DURATION_PATTERN}' THEN {_duration_seconds_sql(uppercased_sql)} END"
    )


def shorten_duration_units(column: str) -> Column:
    """Rewrite `0H 14MIN 30SEG` as `0h 14m 30s`. Case-sensitive; other text is left unchanged."""
    return F.expr(_shorten_units_sql(column))


def has_duration_shape(column: str) -> Column:
    """Check that the whole string has the hours/minutes/seconds format, with any digit count."""
    return F.expr(f"{_shorten_units_sql(column)} RLIKE r'{_DURATION_SHAPE_PATTERN}'")


def _shorten_units_sql(expr: str) -> str:
    for unit, abbreviation in DURATION_UNITS.items():
        expr = f"replace({expr}, '{unit}', '{abbreviation}')"
    return expr


def _duration_seconds_sql(expr: str) -> str:
    hours, minutes, seconds = (
        f"bigint(substring_index(substring_index({expr}, '{unit}', 1), ' ', -1))"
        for unit in "HMS"
    )
    return f"{hours} * 3600 + {minutes} * 60 + {seconds}"
