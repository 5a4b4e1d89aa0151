"""Monthly partition keys and the month ranges used for partition pruning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs

MONTH_COLUMN = "month"
# Partition for rows that cross a month boundary, and for parts too small to split by month.
MULTI_MONTH_PARTITION = 0


def month_key_sql(timestamp_expr: str) -> str:
    """Return SQL for the timestamp's month as a `yyyyMM` integer, such as 202303."""
    return f"(100 * year({timestamp_expr}) + month({timestamp_expr}))"


def month_partition_sql(span: Sequence[str]) -> str:
    first_month = month_key_sql(span[0])
    last_month = month_key_sql(span[-1])
    return f"if({first_month} < {last_month}, {MULTI_MONTH_PARTITION}, {first_month})"


@dataclass(frozen=True)
class MonthRanges:
    """Non-overlapping, inclusive `(first, last)` ranges of month keys."""

    ranges: tuple[tuple[int, int], ...]

    @classmethod
    def of(cls, df: DataFrame, span: Sequence[str]) -> MonthRanges:
        """Collect the months that the rows cover, from the first `span` column to the last."""
        by_start_month = df.groupBy(*named_exprs(first=month_key_sql(span[0])))
        month_bounds = by_start_month.agg(
            *named_exprs(last=f"max({month_key_sql(span[-1])})")
        )
        ranges: list[tuple[int, int]] = []
        for first, last in sorted(month_bounds.collect()):
            if ranges and first <= ranges[-1][1] + 1:
                ranges[-1] = ranges[-1][0], max(ranges[-1][1], last)
            else:
                ranges.append((first, last))
        return cls(tuple(ranges))

    def meet(self, first: str, last: str | None = None) -> str:
        """Return a SQL predicate that is true if any range overlaps the months `first` to `last`."""
        predicates = [
            f"{first} <= {high} AND {last or first} >= {low}"
            for low, high in self.ranges
        ]
        return f"({' OR '.join(predicates) or 'false'})"
