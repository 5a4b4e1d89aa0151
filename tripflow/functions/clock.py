"""Arithmetic on wall-clock (time-zone-naive) timestamps.

`date_trunc` and `timestampdiff` convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Timestamp resolution: `x < t` is equivalent to `x <= t - ONE_MICROSECOND`.
ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def add_seconds(start: str, seconds: str) -> Column:
    return expr(f"{start} + CAST({seconds} AS INTERVAL SECOND)")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return expr(f"bigint({end} - {start})")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(date({column}) AS TIMESTAMP_NTZ) + CAST(hour({column}) AS INTERVAL HOUR)"
    )


def month_start(column: str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return expr(f"trunc(date({column}), 'MONTH')")
