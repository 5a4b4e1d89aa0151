"""Resolve overlap conflicts in order: a unit is rejected if it overlaps an earlier accepted one.

A *claim* is a valid trip, and a *unit* is what is accepted or rejected atomically: one insert, one
batch or one file. A rejected unit blocks nothing, so each decision depends on earlier ones and no
single window or join can compute them all. The problem is reduced instead:

1. Claims that overlap no other claim, usually the majority, affect nothing and are filtered out.
2. The rest are partitioned into independent groups: by rider for single inserts, and by connected
   component of the conflict graph for batches. Each group is resolved in one task once it fits.
3. Until then, two alternating passes remove units whose outcome is certain. One processes all
   time slices in parallel and defers only the decisions that depend on another slice. The other
   resolves the earliest units, which guarantees progress even on an unbroken dependency chain.

Every step is exact, and none materializes all overlapping pairs.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, first, last, lit

from tripflow.functions.expressions import named_exprs
from tripflow.kernels.turns import find_rejected_units, resolve_claims_in_order
from tripflow.operators.components import find_roots, replace_with_roots
from tripflow.operators.groups import (
    SLICE,
    Groups,
    preceding_count,
    preceding_max,
    preceding_min,
    find_skewed_keys,
)
from tripflow.operators.joins import lookup_join
from tripflow.operators.overlaps import find_overlapping_trips, flag_overlaps
from tripflow.sizing import is_small, rows_per_task
from tripflow.staging import stage, stage_if_large

_CLAIM_COLUMNS = ("unit", "user_id", "start_ts", "end_ts")
_DECISION_SCHEMA = (
    "unit bigint, user_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz,"
    " n_claims bigint, exposed boolean, clear boolean, blocked boolean"
)


def find_rejected_trips(
    trips: DataFrame, unit_col: str, *, earliest_end_first: bool = False
) -> DataFrame:
    """Return the IDs of trips rejected when inserted one at a time in `unit_col` order.

    With `earliest_end_first`, trips are ordered by `end_ts` and `unit_col` breaks ties.
    """
    order_cols = ["end_ts", "unit"] if earliest_end_first else ["unit"]
    return _ConflictResolver(order_cols, scope=["user_id"]).losers(trips, unit_col)


def find_rejected_batches(trips: DataFrame, unit_col: str) -> DataFrame:
    """Return the IDs of batches rejected when each is inserted atomically in `unit_col` order.

    Trips within a batch must not overlap each other.
    """
    return _ConflictResolver(
        ["unit"], scope=["component"], add_scope=_with_components
    ).losers(trips, unit_col)


def build_conflict_edges(trips: DataFrame, unit_col: str) -> DataFrame:
    """Build edges (`a`, `b`) that connect units whose trips overlap, directly or transitively.

    A trip that overlaps any earlier trip also overlaps the earlier trip with the latest end, so
    one edge per trip yields the same connected components as all overlapping pairs would.
    """
    rider_groups = Groups.of(
        trips.select(unit_col, *_CLAIM_COLUMNS[1:]), "user_id"
    ).ordered_by("start_ts")
    with_max_end = rider_groups.scan(
        furthest=preceding_max(f"struct(end_ts, {unit_col})")
    ).rows
    overlapping = with_max_end.filter("start_ts <= furthest.end_ts")
    return overlapping.selectExpr(
        f"{unit_col} AS a", f"furthest.{unit_col} AS b"
    ).distinct()


def _with_components(claims: DataFrame) -> DataFrame:
    roots = find_roots(build_conflict_edges(claims, "unit"))
    return replace_with_roots(
        claims.selectExpr("*", "unit AS component"), roots, "component"
    )


@dataclass(frozen=True)
class _ConflictResolver:
    order: Sequence[str]
    # Partition columns: claims that differ in these never affect each other.
    scope: Sequence[str]
    add_scope: Callable[[DataFrame], DataFrame] | None = None

    def losers(self, trips: DataFrame, unit_col: str) -> DataFrame:
        claims = trips.selectExpr(
            f"{unit_col} AS unit", *_CLAIM_COLUMNS[1:], "false AS clear"
        )
        passes = itertools.cycle([self._pass_over_time, self._pass_over_earliest])
        rejected_dfs = []
        conflicts = self._rivals(claims)
        while find_skewed_keys(conflicts, self.scope):
            decisions = stage(next(passes)(_with_unit_sizes(conflicts)))
            rejected, claims = _apply_decisions(decisions)
            rejected_dfs.append(rejected)
            conflicts = self._rivals(claims)
        rejected_dfs.append(self._settle(conflicts))
        return reduce(DataFrame.union, rejected_dfs).withColumnRenamed("unit", unit_col)

    def _rivals(self, claims: DataFrame) -> DataFrame:
        conflicts = find_overlapping_trips(claims, "unit")
        return (
            stage_if_large(self.add_scope(conflicts)) if self.add_scope else conflicts
        )

    def _settle(self, conflicts: DataFrame) -> DataFrame:
        order_cols = self.order
        bucketed = conflicts.select(
            *_CLAIM_COLUMNS, _task_bucket(conflicts, self.scope).alias("task")
        ).groupBy("task")
        return bucketed.applyInArrow(
            lambda claims: find_rejected_units(claims, order_cols), "unit bigint"
        )

    def _pass_over_time(self, conflicts: DataFrame) -> DataFrame:
        rider_groups = Groups.of(conflicts, "user_id").ordered_by("start_ts", "unit")
        unsliced = rider_groups.light.withColumn("exposed", lit(False))
        decisions = self._take_turns(unsliced, _task_bucket(conflicts, ["user_id"]))
        if rider_groups.heavy is None:
            return decisions
        slice_window = rider_groups.window(SLICE).rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        crosses_boundary = (col("start_ts") <= first("reach").over(slice_window)) | (
            col("end_ts") >= last("next_start").over(slice_window)
        )
        sliced = rider_groups.slices.withColumn(
            "exposed", crosses_boundary.eqNullSafe(True)
        )
        return decisions.union(self._take_turns(sliced, col(SLICE)))

    def _pass_over_earliest(self, conflicts: DataFrame) -> DataFrame:
        scope_groups = Groups.of(conflicts, *self.scope).ordered_by(*self.order)
        ranked = scope_groups.scan(
            position=preceding_count(), first_unit=preceding_min("unit")
        ).with_columns(
            # The first unit has no earlier conflict, so it is clear even if too large for one task.
            clear="clear OR coalesce(first_unit = unit, true)",
            exposed="false",
        )
        is_early = f"position < {rows_per_task(conflicts.sparkSession)}"
        early_decisions = self._take_turns(
            ranked.rows.filter(is_early), _task_bucket(conflicts, self.scope)
        )
        deferred = ranked.rows.filter(f"NOT {is_early}").withColumn(
            "blocked", lit(False)
        )
        return early_decisions.union(deferred.select(*early_decisions.columns))

    def _take_turns(self, claims: DataFrame, bucket: Column) -> DataFrame:
        order_cols = self.order
        bucketed = claims.select(
            *_CLAIM_COLUMNS, "n_claims", "exposed", "clear", bucket.alias("task")
        )
        return bucketed.groupBy("task").applyInArrow(
            lambda table: resolve_claims_in_order(
                table.drop_columns("task"), order_cols
            ),
            _DECISION_SCHEMA,
        )


def _with_unit_sizes(claims: DataFrame) -> DataFrame:
    return stage(Groups.of(claims, "unit").with_totals(n_claims="count(*)").rows)


def _task_bucket(claims: DataFrame, keys: Sequence[str]) -> Column:
    """Hash many small groups into each bucket, which is far cheaper than a UDF call per group."""
    spark = claims.sparkSession
    n_tasks = spark.sparkContext.defaultParallelism
    if not is_small(claims):
        n_tasks = max(n_tasks, 4 * claims.count() // rows_per_task(spark))
    return expr(f"pmod(xxhash64({', '.join(keys)}), {n_tasks})")


def _apply_decisions(decisions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the units rejected by one pass and the claims of the units still undecided."""
    unit_outcomes = decisions.groupBy("unit").agg(
        *named_exprs(won="every(clear)", lost="any(blocked)")
    )
    claims = stage(
        lookup_join(
            decisions.select(*_CLAIM_COLUMNS, "clear"), stage(unit_outcomes), ["unit"]
        )
    )
    undecided = claims.filter("NOT won AND NOT lost")
    overlapping_accepted = flag_overlaps(undecided, claims.filter("won")).filter(
        "hits_stored"
    )
    rejected = stage(
        claims.filter("lost")
        .select("unit")
        .union(overlapping_accepted.select("unit"))
        .distinct()
    )
    return rejected, lookup_join(
        undecided.drop("won", "lost"), rejected, ["unit"], "left_anti"
    )
