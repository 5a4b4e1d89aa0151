"""Collapse runs of consecutive rows into one row each (gaps and islands)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag

from tripflow.operators.groups import SLICE, Groups


@dataclass(frozen=True)
class RunRule:
    """Defines when a row continues a run and how the run's columns are aggregated.

    `continues` is a SQL condition on the current row's `first` columns and the previous row's
    `last` columns, the latter prefixed with `previous_`. `first` must include the sort columns.
    """

    continues: str
    first: Sequence[str]
    last: Sequence[str] = ()
    greatest: Sequence[str] = ()


def collapse_runs(groups: Groups, rule: RunRule) -> DataFrame:
    """Return one row per run in the ordered groups, with the keys, rule columns and `n_trips`.

    Each slice of a skewed group is collapsed independently. Only a slice's first and last runs can
    cross a slice boundary, so those are merged in a second pass using the same rule.
    """
    groups = groups.with_columns(n_trips="1L")
    runs = _collapse_sorted_runs(groups.light, groups.keys, groups.window(), rule)
    if groups.heavy is not None:
        slice_runs = _collapse_sorted_runs(
            groups.slices, groups.keys, groups.window(SLICE), rule
        )
        at_boundary = "_is_first OR _is_last"
        boundary_rule = replace(rule, continues=f"_is_first AND ({rule.continues})")
        merged_runs = _collapse_sorted_runs(
            slice_runs.filter(at_boundary), groups.keys, groups.window(), boundary_rule
        )
        runs = runs.unionByName(slice_runs.filter(f"NOT ({at_boundary})")).unionByName(
            merged_runs
        )
    return runs.drop("_is_first", "_is_last")


def _collapse_sorted_runs(
    df: DataFrame, keys: Sequence[str], window: WindowSpec, rule: RunRule
) -> DataFrame:
    """Forward-fill each run's first values and keep its last row, using a single sort."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lagged = df.withColumns(
        {
            "_count": F.sum("n_trips").over(running_window),
            **{f"previous_{column}": lag(column).over(window) for column in rule.last},
        }
    )
    continues_run = f"_count > n_trips AND ({rule.continues}) IS TRUE"
    run_start = f"struct(_count - n_trips AS _before, {', '.join(rule.first)})"
    labelled = lagged.withColumns(
        {
            "_opening": expr(
                f"last(if({continues_run}, NULL, {run_start}), true)"
            ).over(running_window),
            "_goes_on": expr(f"lead({continues_run})").over(window),
        }
    )
    for column in rule.greatest:
        # Structs compare by run offset first, so the running maximum resets with each run.
        running_max = expr(f"max(struct(_opening._before, {column}))").over(
            running_window
        )
        labelled = labelled.withColumn(column, running_max[column])
    return labelled.filter("_goes_on IS NOT TRUE").selectExpr(
        *keys,
        *(f"_opening.{column}" for column in rule.first),
        *rule.last,
        *rule.greatest,
        "_count - _opening._before AS n_trips",
        "_opening._before = 0 AS _is_first",
        "_goes_on IS NULL AS _is_last",
    )
