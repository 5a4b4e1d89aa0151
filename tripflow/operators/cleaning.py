"""Validate raw export rows and convert the clean ones to rides.

A row is *dropped* if it lacks a required field or its duration has an invalid format; exports are
known to contain such rows. A row that passes those filters but still cannot be converted is
*faulty*: it is quarantined, or fails the job in strict mode. All other rows are *clean*.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, explode, expr, struct, when

from tripflow.functions.delimited import (
    SEPARATOR,
    get_field_value,
    split_fields,
    strip_carriage_return,
)
from tripflow.functions.parsing import (
    has_duration_shape,
    parse_duration,
    parse_id,
    parse_start,
)
from tripflow.operators.constraints import START_TS_LOWER_BOUND
from tripflow.schemas import RAW_COLUMNS

# Maps each required raw field to its output column name and parser.
CONVERSIONS = {
    "user_id": ("user_id", parse_id),
    "start_ts": ("start_ts", parse_start),
    "origin_station": ("origin_station", parse_id),
    "dest_station": ("dest_station", parse_id),
    "duration": ("duration_s", parse_duration),
}

HAS_MISSING_FIELD = " OR ".join(f"{field} IS NULL" for field in CONVERSIONS)
HAS_SIGNED_DURATION = "contains(duration, '-')"

# Predicates on the `reason` column of a validated row or line.
IS_CLEAN = "reason IS NULL"
IS_DROPPED = "reason IN ('missing_field', 'signed_duration', 'malformed_duration')"
IS_FAULTY = "reason IN ('bad_id', 'bad_start', 'bad_duration', 'early_start')"
IS_MALFORMED = "reason = 'malformed_line'"


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Drop rows with a null required field. Empty strings count as present."""
    return raw.filter(f"NOT ({HAS_MISSING_FIELD})")


def drop_signed_durations(raw: DataFrame) -> DataFrame:
    """Keep only rows whose duration contains no minus sign."""
    return raw.filter(f"NOT {HAS_SIGNED_DURATION}")


def drop_malformed_durations(raw: DataFrame) -> DataFrame:
    """Keep only rows whose duration is formatted as hours, minutes and seconds."""
    return raw.filter(has_duration_shape("duration"))


def validate_rows(raw: DataFrame) -> DataFrame:
    """Add a `parsed` struct of converted fields and a rejection `reason` (null for clean rows)."""
    parsed = struct(
        *(parse(field).alias(name) for field, (name, parse) in CONVERSIONS.items())
    )
    return _with_column_no_inline(
        _with_column_no_inline(raw, "parsed", parsed), "reason", _rejection_reason()
    )


def split_lines(lines: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Split `line_text` into the nine raw fields and set `reason` to `malformed_line` or null."""
    trimmed = lines.withColumn("_line", strip_carriage_return("line_text"))
    with_fields = _with_column_no_inline(
        trimmed, "_fields", split_fields("_line", separator)
    )
    field_columns = {
        column: get_field_value("_fields", index)
        for index, column in enumerate(RAW_COLUMNS)
    }
    reason = expr(
        f"if(array_size(_fields) = {len(RAW_COLUMNS)}, NULL, 'malformed_line')"
    )
    return with_fields.withColumns({**field_columns, "reason": reason}).drop(
        "_line", "_fields"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Apply `split_lines`, then `validate_rows`. `malformed_line` overrides any other reason."""
    validated = validate_rows(
        split_lines(lines).withColumnRenamed("reason", "_malformed")
    )
    return validated.withColumn("reason", coalesce("_malformed", "reason")).drop(
        "_malformed"
    )


def select_clean_rides(validated: DataFrame, *extra_cols: str) -> DataFrame:
    """Filter to clean rows and select `extra_cols` followed by the ride columns."""
    return validated.filter(IS_CLEAN).selectExpr(*extra_cols, "period_code", "parsed.*")


def clean(raw: DataFrame) -> DataFrame:
    """Convert each clean raw row to a ride. Requires no shuffle and supports streaming input."""
    return select_clean_rides(validate_rows(raw))


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that `clean` rejects, with their `reason` and a `faulty` flag."""
    rejected = validate_rows(raw).filter(f"NOT {IS_CLEAN}")
    return rejected.selectExpr(*RAW_COLUMNS, "reason", f"{IS_FAULTY} AS faulty")


def _with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column via a generator so Catalyst does not inline it into filters."""
    return df.withColumn(name, explode(array(value)))


def _rejection_reason() -> Column:
    id_sum = "parsed.user_id + parsed.origin_station + parsed.dest_station"
    is_valid = f"{id_sum} + parsed.duration_s IS NOT NULL AND parsed.start_ts > {START_TS_LOWER_BOUND}"
    return (
        when(expr(is_valid), None)
        .when(expr(HAS_MISSING_FIELD), "missing_field")
        .when(expr(HAS_SIGNED_DURATION), "signed_duration")
        .when(~has_duration_shape("duration"), "malformed_duration")
        .when(expr(f"{id_sum} IS NULL"), "bad_id")
        .when(expr("parsed.start_ts IS NULL"), "bad_start")
        .when(expr("parsed.duration_s IS NULL"), "bad_duration")
        .otherwise("early_start")
    )
