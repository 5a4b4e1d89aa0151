"""Range minimum queries between a rider's spans and points, without materializing the pairs.

Points that fall in any span are indexed, turning each span into an index range. As in a segment
tree, a range is covered by at most two aligned blocks of each power-of-two size, and a point
belongs to one block of each size. A span contains a point if and only if they share a block, so
one aggregation per block handles all such pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import Groups, preceding_sum
from tripflow.operators.joins import lookup_join
from tripflow.staging import stage

_OPENS, _POINT, _CLOSES = -1, 0, 1


def compute_range_minimums(spans: DataFrame, points: DataFrame) -> DataFrame:
    """Compute the minimum value of the points in each span, and of the spans containing each point.

    Both inputs have `user_id`, `id` and `value`. Spans also have inclusive `start_ts` and `end_ts`
    bounds, and points have an `instant`. IDs must be unique per rider within each input. Returns
    `user_id`, `id`, `is_span` and the minimum, `least`, for each span or point that has a match.
    """
    base_columns = ["user_id", "id", "value"]
    endpoints_expr = (
        f"stack(2, {_OPENS}, start_ts, {_CLOSES}, end_ts) AS (event, instant)"
    )
    events = spans.selectExpr(*base_columns, endpoints_expr).union(
        points.selectExpr(*base_columns, f"{_POINT}", "instant")
    )
    indexed_events = (
        Groups.of(events, "user_id")
        .ordered_by("instant", "event", "id")
        .scan(n_open=preceding_sum("-event"))
        .filter(f"event <> {_POINT} OR n_open > 0")
        .scan(number=preceding_sum(f"int(event = {_POINT})"))
    )
    ranges = stage(
        indexed_events.rows.groupBy(
            *base_columns, *named_exprs(is_span=f"event <> {_POINT}")
        )
        .agg(
            *named_exprs(low="min(number)", stop=f"max(number + int(event = {_POINT}))")
        )
        .filter("low < stop")
    )
    max_length = ranges.selectExpr("coalesce(max(stop - low), 1)").first()[0]
    first_block = "-shiftright(-low, level)"
    last_block = "shiftright(stop, level) - 1"
    blocks_expr = f"""CASE
        WHEN NOT is_span THEN array(shiftright(low, level))
        WHEN {first_block} <= {last_block} THEN array({first_block}, {last_block}) END"""
    levels = ranges.selectExpr(
        "*", f"explode(sequence(0, {max_length.bit_length() - 1})) AS level"
    )
    blocks = stage(
        levels.selectExpr(
            *base_columns, "is_span", "level", f"explode({blocks_expr}) AS block"
        )
    )
    block_key = ["user_id", "level", "block"]
    opposite_side_groups = blocks.groupBy(
        *block_key, *named_exprs(is_span="NOT is_span")
    )
    matches = lookup_join(
        blocks,
        opposite_side_groups.agg(*named_exprs(least="min(value)")),
        [*block_key, "is_span"],
    )
    return matches.groupBy("user_id", "id", "is_span").agg(
        *named_exprs(least="min(least)")
    )
