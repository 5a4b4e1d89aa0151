"""Skew-aware window functions over groups of any size.

A regular window sends a whole group to one task, and a shared kiosk account or a retried insert can
account for a third of a table. `Groups` detects skewed groups by sampling and handles them
separately: their rows are range-partitioned into slices, each slice gets its own window, and a
one-row summary per slice propagates sums, maxima and lag/lead values across slice boundaries. All
other groups use a regular window and share one shuffle, however many steps follow.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from tripflow.functions.expressions import named_exprs
from tripflow.sizing import is_small, rows_per_task
from tripflow.staging import stage, stage_if_large

SLICE = "_slice"

# These limits bound every broadcast in this module. If more groups are skewed, the smaller ones
# fall back to a regular window; if more slices are needed, each slice gets larger instead.
MAX_HEAVY_GROUPS = 100_000
MAX_SLICES = 200_000

# Expected sample size for a group that fills one task: enough to estimate its size within 10%.
_SAMPLES_PER_TASK = 100


@dataclass(frozen=True)
class SkewedKeys:
    """The keys of groups too large for one task, and their estimated total row count.

    Keys are identified by their hash, which has a fixed size and is also defined for nulls. A hash
    collision is harmless: the small group is just treated as skewed.
    """

    key_hash: Column | None
    hashes: DataFrame
    n_rows: int

    def select(self, rows: DataFrame) -> DataFrame:
        return rows if self.key_hash is None else self._join(rows, "left_semi")

    def exclude(self, rows: DataFrame) -> DataFrame:
        return rows.limit(0) if self.key_hash is None else self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(broadcast(self.hashes), self.key_hash == col("_heavy"), how)


def find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> SkewedKeys | None:
    """Detect skewed keys by sampling. Small inputs cannot have any and are not scanned."""
    if is_small(rows):
        return None
    spark = rows.sparkSession
    skew_threshold = rows_per_task(spark)
    sample_fraction = min(1.0, _SAMPLES_PER_TASK / skew_threshold)
    # Cast the keys so that they hash the same on another table with narrower key types.
    typed_keys = [col(key).cast(dtype) for key, dtype in rows.select(*keys).dtypes]
    key_hash = xxhash64(*typed_keys) if keys else None
    top_groups = (
        rows.sample(sample_fraction, seed=0)
        .groupBy(key_hash if keys else lit("0"))
        .count()
        .filter(f"count > {skew_threshold * sample_fraction}")
        .orderBy(desc("count"))
        .take(MAX_HEAVY_GROUPS)
    )
    if not top_groups:
        return None
    hash_csv = ",".join(str(group[0]) for group in top_groups)
    hashes = spark.sql(
        f"SELECT explode(CAST(split('{hash_csv}', ',') AS array<bigint>)) AS _heavy"
    )
    return SkewedKeys(
        key_hash,
        hashes,
        math.ceil(sum(group[1] for group in top_groups) / sample_fraction),
    )


def _join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join a summary with one row per skewed group or slice, using null-safe equality."""
    key_aliases = {key: f"_of_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return rows.join(
        broadcast(summary.withColumnsRenamed(key_aliases)), join_condition
    ).drop(*key_aliases.values())


@dataclass(frozen=True)
class Scan:
    """A window function that can be computed per slice and then merged."""

    value: str
    over: Callable[[Column, WindowSpec], Column]
    # Computes a slice's partial aggregate from the value and sort key of its rows.
    summarise: Callable[[Column, Column], Column]
    # Merges the result within the row's own slice with the carry-over from the other slices.
    combine: Callable[[Column, Column], Column]


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def preceding_sum(value: str) -> Scan:
    """Build a scan for the sum over the group's preceding rows, or 0 if there are none."""
    return Scan(
        value,
        over=lambda column, window: coalesce(
            F.sum(column).over(_preceding_rows_window(window)), lit(0)
        ),
        summarise=lambda column, _: F.sum(column),
        combine=operator.add,
    )


def preceding_count() -> Scan:
    """Build a scan for the number of preceding rows in the group."""
    return preceding_sum("1")


def preceding_max(value: str) -> Scan:
    """Build a scan for the maximum non-null value over the group's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.max(column).over(_preceding_rows_window(window)),
        summarise=lambda column, _: F.max(column),
        combine=greatest,
    )


def preceding_min(value: str) -> Scan:
    """Build a scan for the minimum non-null value over the group's preceding rows."""
    return Scan(
        value,
        over=lambda column, window: F.min(column).over(_preceding_rows_window(window)),
        summarise=lambda column, _: F.min(column),
        combine=least,
    )


def previous_value(value: str) -> Scan:
    """Build a `lag` scan over a non-nullable value. The group's first row gets null."""
    return Scan(
        value, lambda column, window: lag(column).over(window), max_by, coalesce
    )


def next_value(value: str) -> Scan:
    """Build a `lead` scan over a non-nullable value. The group's last row gets null."""
    return Scan(
        value, lambda column, window: lead(column).over(window), min_by, coalesce
    )


@dataclass(frozen=True)
class Groups:
    """Rows grouped by `keys`, split into non-skewed (`light`) and any skewed (`heavy`) groups.

    Example: `Groups.of(trips, "user_id").ordered_by("start_ts").scan(n=preceding_count()).rows`.
    """

    keys: tuple[str, ...]
    light: DataFrame
    heavy: DataFrame | None = None
    n_heavy_rows: int = 0
    order: tuple[str, ...] = ()
    # The number of slices, or 0 once they have been repartitioned to one slice per partition.
    n_unplaced_slices: int = 0

    @classmethod
    def of(cls, rows: DataFrame, *keys: str) -> Groups:
        """Group by `keys`. With no keys, all rows form a single group.

        Large inputs are scanned more than once, so stage them first if they are costly to compute.
        """
        skewed_keys = find_skewed_keys(rows, keys)
        light = skewed_keys.exclude(rows) if skewed_keys else rows
        if keys:
            light = light.repartition(*keys)
        return (
            cls(keys, light, skewed_keys.select(rows), skewed_keys.n_rows)
            if skewed_keys
            else cls(keys, light)
        )

    @classmethod
    def of_many(cls, rows: DataFrame, *keys: str) -> Groups:
        """Group like `of`, but scale the non-skewed groups' partition count with the row count.

        An aggregation holds all of a task's groups in memory. With high-cardinality keys, the
        session's fixed shuffle partition count would let each task grow with the table.
        """
        groups = cls.of(rows, *keys)
        if is_small(rows):
            return groups
        spark = rows.sparkSession
        n_required = math.ceil(rows.count() / rows_per_task(spark))
        n_partitions = max(n_required, spark.sparkContext.defaultParallelism)
        return replace(groups, light=groups.light.repartition(n_partitions, *keys))

    @property
    def rows(self) -> DataFrame:
        if self.heavy is None:
            return self.light
        return self.light.unionByName(self.heavy.drop(SLICE))

    @property
    def slices(self) -> DataFrame:
        """The rows of the ordered, skewed groups, with one slice per partition."""
        if not self.n_unplaced_slices:
            return self.heavy
        return self.heavy.repartitionById(self.n_unplaced_slices, SLICE)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply a transformation within groups. After `ordered_by` it must keep all columns."""
        heavy = None if self.heavy is None else func(self.heavy)
        return replace(self, light=func(self.light), heavy=heavy)

    def thin_out(self, func: Callable[[DataFrame], DataFrame]) -> Groups:
        """Apply an optional pruning step to the skewed groups only, where it is worth the cost."""
        return self if self.heavy is None else replace(self, heavy=func(self.heavy))

    def filter(self, condition: str) -> Groups:
        return self.transform(lambda rows: rows.filter(condition))

    def with_columns(self, **expressions: str) -> Groups:
        columns = {name: expr(expression) for name, expression in expressions.items()}
        return self.transform(lambda rows: rows.withColumns(columns))

    def with_totals(self, **aggregates: str) -> Groups:
        """Add group-level aggregates as columns on every row."""
        group_window = Window.partitionBy(*self.keys)
        light = self.light.withColumns(
            {
                name: expr(aggregate).over(group_window)
                for name, aggregate in aggregates.items()
            }
        )
        if self.heavy is None:
            return replace(self, light=light)
        totals = self.heavy.groupBy(*self.keys).agg(*named_exprs(**aggregates))
        if self.keys:
            heavy = _join_summary(self.heavy, totals, self.keys)
        else:
            totals_row = totals.first()
            literals = {
                name: lit(totals_row[name]).cast(dtype) for name, dtype in totals.dtypes
            }
            heavy = self.heavy.withColumns(literals)
        return replace(self, light=light, heavy=heavy)

    def with_totals_by(self, parts: Sequence[str], **aggregates: str) -> Groups:
        """Add aggregates like `with_totals`, grouping by the keys plus the `parts` columns."""
        keys = (*self.keys, *parts)
        light = Groups(keys, self.light).with_totals(**aggregates).rows
        if self.heavy is None:
            return replace(self, light=light)
        heavy = Groups.of(stage(self.heavy), *keys).with_totals(**aggregates).rows
        return replace(self, light=light, heavy=heavy)

    def totals(self, **aggregates: str) -> DataFrame:
        """Aggregate to one row per group. Skewed groups are pre-aggregated before the shuffle."""
        return self.transform(
            lambda rows: rows.groupBy(*self.keys).agg(*named_exprs(**aggregates))
        ).rows

    def totals_by(self, parts: Sequence[str], **aggregates: str) -> Groups:
        """Aggregate each group to one row per distinct combination of the `parts` columns."""
        keys = (*self.keys, *parts)
        light = Groups(keys, self.light).totals(**aggregates)
        if self.heavy is None:
            return replace(self, light=light)
        heavy = Groups.of_many(stage_if_large(self.heavy), *keys).totals(**aggregates)
        return replace(self, light=light, heavy=heavy)

    def ordered_by(self, *order: str) -> Groups:
        """Set each group's ascending sort order and range-partition skewed groups into slices."""
        if self.heavy is None:
            return replace(self, order=order)
        # Target half a task per slice, since the range boundaries are estimated from a sample.
        target_slices = math.ceil(
            2 * self.n_heavy_rows / rows_per_task(self.heavy.sparkSession)
        )
        n_slices = min(target_slices, MAX_SLICES)
        # The row ID lets a boundary fall between duplicate rows. It is generated from a file scan
        # and the slice ID is materialized, so both stay deterministic across task retries.
        with_row_id = stage_if_large(self.heavy).withColumn(
            "_serial", monotonically_increasing_id()
        )
        partitioned = with_row_id.repartitionByRange(
            n_slices, *self.keys, *map(expr, order), "_serial"
        )
        sliced = stage(
            partitioned.withColumn(SLICE, spark_partition_id()).drop("_serial")
        )
        return replace(self, order=order, heavy=sliced, n_unplaced_slices=n_slices)

    def window(self, *extra_keys: str) -> WindowSpec:
        """Return the ordered window spec, partitioned by the group keys and any `extra_keys`."""
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(
            *map(expr, self.order)
        )

    def scan(self, **scans: Scan) -> Groups:
        """Add one column per scan. Ties in the sort order are broken arbitrarily."""
        values = {name: expr(scan.value) for name, scan in scans.items()}
        group_window = self.window()
        light = self.light.withColumns(
            {
                name: scan.over(values[name], group_window)
                for name, scan in scans.items()
            }
        )
        if self.heavy is None:
            return replace(self, light=light)

        slice_key = [*self.keys, SLICE]
        sort_key = struct(*map(expr, self.order))
        summaries = self.heavy.groupBy(*slice_key).agg(
            *(
                scan.summarise(values[name], sort_key).alias(name)
                for name, scan in scans.items()
            )
        )
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        carry_columns = [
            scan.over(col(name), cross_slice_window).alias(name)
            for name, scan in scans.items()
        ]
        carry_over = summaries.select(
            *slice_key, struct(*carry_columns).alias("_carried")
        )
        slice_window = self.window(SLICE)
        results = {
            name: scan.combine(
                scan.over(values[name], slice_window), col(f"_carried.{name}")
            )
            for name, scan in scans.items()
        }
        heavy = _join_summary(self.slices, carry_over, slice_key).withColumns(results)
        return replace(
            self, light=light, heavy=heavy.drop("_carried"), n_unplaced_slices=0
        )
