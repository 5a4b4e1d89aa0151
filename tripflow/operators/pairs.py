"""Find pairs of overlapping trips, at the cost of a sort plus the size of the output.

When two trips overlap, one starts during the other. Once a rider's trips are indexed by start time,
the trips that start during a given trip form an index range, which an equi-join can fetch. Very few
candidate pairs are discarded, regardless of trip count or length. All input trips must be valid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripflow.functions.clock import seconds_between
from tripflow.functions.expressions import named_exprs
from tripflow.operators.groups import Groups, preceding_max, preceding_sum, next_value
from tripflow.operators.joins import skew_join
from tripflow.operators.overlaps import find_overlapping_trips, prune_stored_trips
from tripflow.operators.runs import RunRule, collapse_runs
from tripflow.sizing import is_small
from tripflow.staging import stage, stage_if_large

# The range join matches on blocks of consecutive trips. Long block ranges are split into batches.
_TRIPS_PER_BLOCK = 16
_BLOCKS_PER_BATCH = 16_384


def find_overlap_pairs(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per overlapping (insert, stored trip) pair, with `shared_s` and `relation`."""
    stored = prune_stored_trips(stored, inserts)
    interval_columns = ["user_id", "start_ts", "end_ts"]
    all_trips = inserts.selectExpr(
        *interval_columns, "arrival", "1 AS side", "0 AS partner_side"
    ).union(
        stored.selectExpr(
            *interval_columns, "0L AS arrival", "0 AS side", "1 AS partner_side"
        )
    )
    pairs = _range_join_trips(all_trips).selectExpr(
        "if(first_side = 1, first_arrival, second_arrival) AS arrival",
        "user_id",
        "if(first_side = 1, first_start_ts, second_start_ts) AS start_ts",
        "if(first_side = 1, first_end_ts, second_end_ts) AS end_ts",
        "if(first_side = 0, first_start_ts, second_start_ts) AS stored_start",
        "if(first_side = 0, first_end_ts, second_end_ts) AS stored_end",
    )
    relation_expr = """CASE
        WHEN start_ts = stored_start AND end_ts = stored_end THEN 'equal'
        WHEN end_ts = stored_start OR start_ts = stored_end THEN 'touches'
        WHEN start_ts >= stored_start AND end_ts <= stored_end THEN 'inside'
        WHEN start_ts <= stored_start AND end_ts >= stored_end THEN 'covers'
        ELSE 'crosses' END"""
    overlap_seconds = seconds_between(
        "greatest(start_ts, stored_start)", "least(end_ts, stored_end)"
    )
    return pairs.withColumns(
        {"shared_s": overlap_seconds, "relation": expr(relation_expr)}
    )


def find_self_overlaps(stored: DataFrame) -> DataFrame:
    """Return each overlapping pair within a trip table once, with the earlier start first."""
    trips = stored.selectExpr(
        "user_id", "start_ts", "end_ts", "0 AS side", "0 AS partner_side"
    )
    return _range_join_trips(trips).select(
        "user_id",
        *named_exprs(
            first_start="first_start_ts",
            first_end="first_end_ts",
            second_start="second_start_ts",
            second_end="second_end_ts",
        ),
        seconds_between("second_start_ts", "least(first_end_ts, second_end_ts)").alias(
            "shared_s"
        ),
        *named_exprs(nested="second_end_ts <= first_end_ts"),
    )


def find_uncovered_spans(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """For inserts that overlap a stored trip, return the spans not covered by any stored trip."""
    pairs = find_overlap_pairs(
        inserts, _merge_trip_intervals(prune_stored_trips(stored, inserts))
    ).selectExpr(
        "arrival",
        "user_id",
        "start_ts",
        "end_ts",
        "stored_start",
        "nullif(stored_end, stored_start) AS covers_to",
    )
    # An uncovered span ends either at the start of a stored trip of non-zero length or, after the
    # last stored trip, at the end of the insert.
    spans_expr = """filter(
        array(
            struct(greatest(start_ts, covered_to) AS span_start,
                   if(covers_to IS NOT NULL, stored_start, NULL) AS span_end),
            struct(greatest(start_ts, covered_to, covers_to) AS span_start,
                   if(next_start IS NULL, end_ts, NULL) AS span_end)),
        span -> span.span_start < span.span_end)"""
    with_spans = (
        Groups.of(stage_if_large(pairs), "arrival")
        .ordered_by("stored_start")
        .scan(
            covered_to=preceding_max("covers_to"), next_start=next_value("stored_start")
        )
        .with_columns(spans=spans_expr)
        .scan(n_earlier=preceding_sum("array_size(spans)"))
    )
    return with_spans.rows.selectExpr(
        "*", "posexplode(spans) AS (position, span)"
    ).selectExpr("arrival", "n_earlier + position + 1 AS span_no", "user_id", "span.*")


def _merge_trip_intervals(stored: DataFrame) -> DataFrame:
    """Merge each rider's overlapping trips into disjoint intervals to avoid redundant pairs."""
    rider_groups = Groups.of(stored.select("user_id", "start_ts", "end_ts"), "user_id")
    trips = rider_groups.ordered_by("start_ts").scan(reach=preceding_max("end_ts"))
    rule = RunRule(
        "start_ts <= reach", first=["start_ts", "reach"], greatest=["end_ts"]
    )
    return stage(collapse_runs(trips, rule).select("user_id", "start_ts", "end_ts"))


def _range_join_trips(trips: DataFrame) -> DataFrame:
    """Join each trip (`first_*`) to the `partner_side` trips that start during it (`second_*`).

    The trips must be distinct and `side` must be 0 or 1. Each side is indexed separately by start
    time, and a trip's matching range, `low` to `high`, comes from the counts at its start and end.
    """
    value_columns = [column for column in trips.columns if column != "user_id"]
    events = find_overlapping_trips(trips).selectExpr(
        *trips.columns, "posexplode(array(start_ts, end_ts)) AS (is_end, instant)"
    )
    running_counts = (
        Groups.of(events, "user_id")
        .ordered_by("instant", "is_end", *value_columns)
        .scan(
            begun_0=preceding_sum("int(is_end = 0 AND side = 0)"),
            begun_1=preceding_sum("int(is_end = 0 AND side = 1)"),
            n_over=preceding_sum("is_end"),
        )
        .rows
    )
    second_trips = running_counts.filter(
        "is_end = 0 AND begun_0 + begun_1 > n_over"
    ).selectExpr(
        "user_id",
        "side AS partner_side",
        "if(side = 0, begun_0, begun_1) AS number",
        f"if(side = 0, begun_0, begun_1) DIV {_TRIPS_PER_BLOCK} AS block",
        *_prefix_columns("second", value_columns),
    )
    partner_count = "if(partner_side = 0, begun_0, begun_1)"
    first_trips = (
        running_counts.groupBy(*trips.columns)
        .agg(
            *named_exprs(
                low=f"min({partner_count}) + int(side = partner_side)",
                high=f"max({partner_count}) - 1",
            )
        )
        .filter("low <= high")
        .selectExpr(
            "user_id",
            "partner_side",
            "low",
            "high",
            *_prefix_columns("first", value_columns),
        )
    )
    # The join key can be skewed, because all retries of an insert map to the same block.
    probe_blocks = stage_if_large(_explode_blocks(first_trips))
    candidates = skew_join(
        probe_blocks, second_trips, ["user_id", "partner_side", "block"]
    )
    return candidates.filter("number BETWEEN low AND high")


def _prefix_columns(prefix: str, columns: list[str]) -> list[str]:
    return [f"{column} AS {prefix}_{column}" for column in columns]


def _explode_blocks(ranges: DataFrame) -> DataFrame:
    """Explode each range to one row per `block` it overlaps, spreading long ranges across tasks."""
    first_block = f"low DIV {_TRIPS_PER_BLOCK}"
    last_block = f"high DIV {_TRIPS_PER_BLOCK}"
    batches = ranges.selectExpr(
        "*",
        f"explode(sequence({first_block}, {last_block}, {_BLOCKS_PER_BATCH})) AS batch",
    )
    if not is_small(ranges):
        batches = batches.selectExpr("*", "hash(*) AS share").repartition("share")
    batch_end = f"least(batch + {_BLOCKS_PER_BATCH - 1}, {last_block})"
    return batches.selectExpr("*", f"explode(sequence(batch, {batch_end})) AS block")
