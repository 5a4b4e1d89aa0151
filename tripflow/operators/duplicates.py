"""Deduplicate rides by key, keeping the second-shortest ride, or the only one for a unique key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead, lit

from tripflow.operators.groups import Groups, preceding_count, previous_value
from tripflow.schemas import RIDE_COLUMNS, TRIP_COLUMNS, TRIP_KEY
from tripflow.staging import stage_if_large

# Break duration ties on the remaining columns so the result never depends on row order.
_TIE_BREAKERS = ("period_code IS NULL", "period_code", "origin_station", "dest_station")


def keep_two_shortest(
    df: DataFrame, key: Sequence[str] = TRIP_KEY, order_col: str = "duration_s"
) -> DataFrame:
    """Keep the two shortest rows per key; no other can survive, even after more rows arrive.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most two rows
    per key, even for a skewed key.
    """
    ranked = df.withColumn(
        "_place", F.row_number().over(_shortest_first_window(key, order_col))
    )
    return ranked.filter("_place <= 2").drop("_place")


def dedupe(rides: DataFrame) -> DataFrame:
    """Return one ride per rider and start time."""
    return _select_survivors(keep_two_shortest(rides), TRIP_KEY, "duration_s")


def dedupe_riders(rider_groups: Groups, order_col: str = "duration_s") -> Groups:
    """Deduplicate rows grouped by rider. For trips, which have no duration, order by `end_ts`."""
    key = [*rider_groups.keys, "start_ts"]
    candidates = rider_groups.thin_out(lambda df: keep_two_shortest(df, key, order_col))
    return candidates.transform(lambda df: _select_survivors(df, key, order_col))


def dedupe_incrementally(survivors: DataFrame, rides: DataFrame) -> DataFrame:
    """Merge new `rides` into `survivors`, with the same result as deduplicating all rides at once.

    The only state needed per key is the surviving ride, `n_rows` and the one `shorter` ride.
    """
    value_cols = ["period_code", "origin_station", "dest_station", "duration_s"]
    ride_struct = f"struct({', '.join(value_cols)})"
    previous_candidates = (
        survivors.selectExpr(
            *TRIP_KEY, f"stack(2, {ride_struct}, n_rows, shorter, 0L) AS (ride, weight)"
        )
        .filter("ride IS NOT NULL")
        .selectExpr(*TRIP_KEY, "ride.*", "weight")
    )
    combined = rides.selectExpr(*TRIP_KEY, *value_cols, "1L AS weight").union(
        previous_candidates
    )
    with_counts = Groups.of(stage_if_large(combined), *TRIP_KEY).with_totals(
        n_rows="sum(weight)"
    )
    key_window = _shortest_first_window(TRIP_KEY, "duration_s")
    window_columns = {
        "shorter": lag(expr(ride_struct)).over(key_window),
        "is_followed": lead(lit(True)).over(key_window),
    }
    candidates = with_counts.transform(
        lambda df: keep_two_shortest(df).withColumns(window_columns)
    ).rows
    return candidates.filter("is_followed IS NULL").selectExpr(
        *RIDE_COLUMNS, "n_rows", "shorter"
    )


def select_second_shortest(rides: DataFrame) -> DataFrame:
    """Return the second-shortest ride for each duplicate key."""
    row_number = F.row_number().over(_shortest_first_window(TRIP_KEY, "duration_s"))
    return rides.withColumn("_place", row_number).filter("_place = 2").drop("_place")


def filter_unique_rides(rides: DataFrame) -> DataFrame:
    """Return the rides whose key occurs exactly once."""
    return _with_key_count(rides).rows.filter("n_rows = 1").selectExpr(*RIDE_COLUMNS)


def filter_duplicate_rides(rides: DataFrame) -> DataFrame:
    """Return the rides whose key occurs more than once."""
    return _with_key_count(rides).rows.filter("n_rows > 1").selectExpr(*RIDE_COLUMNS)


def rank_duplicate_rides(rides: DataFrame) -> DataFrame:
    """Return duplicate rides with their rank per key (`place`), `n_rows` and a `kept` flag."""
    duplicates = _with_key_count(rides).filter("n_rows > 1")
    ranked = duplicates.ordered_by("duration_s", *_TIE_BREAKERS).scan(
        shorter=preceding_count()
    )
    return ranked.rows.selectExpr(
        *RIDE_COLUMNS, "shorter + 1 AS place", "n_rows", "shorter = 1 AS kept"
    )


def lone_keys(rides: DataFrame) -> DataFrame:
    """Return the keys that occur exactly once."""
    return (
        _group_by_key(rides.select(*TRIP_KEY))
        .totals(n="count(*)")
        .filter("n = 1")
        .drop("n")
    )


def repeated_keys(rides: DataFrame) -> DataFrame:
    """Return duplicate keys with their row count, distinct row count and duration range."""
    value_cols = [column for column in RIDE_COLUMNS if column not in TRIP_KEY]
    variants = _group_by_key(rides.select(*RIDE_COLUMNS)).totals_by(
        value_cols, n_copies="count(*)"
    )
    return variants.totals(
        n_rows="sum(n_copies)",
        n_variants="count(*)",
        min_duration_s="min(duration_s)",
        max_duration_s="max(duration_s)",
    ).filter("n_rows > 1")


def near_duplicates(histories: Groups, within_s: int = 120) -> DataFrame:
    """Return trips that repeat the rider's previous route within `within_s` seconds of its start.

    Clock skew between two docks can record one ride under two keys, which key-based deduplication
    cannot detect.
    """
    trips = histories.ordered_by("start_ts").scan(
        previous=previous_value(
            "struct(start_ts, origin_station, dest_station, end_ts)"
        )
    )
    suspected_duplicates = trips.rows.filter(
        "origin_station = previous.origin_station AND dest_station = previous.dest_station"
        f" AND start_ts <= previous.start_ts + INTERVAL {within_s:d} SECONDS"
    )
    return suspected_duplicates.selectExpr(
        *TRIP_COLUMNS,
        "previous.start_ts AS previous_start",
        "previous.end_ts AS previous_end",
    )


def _shortest_first_window(key: Sequence[str], order_col: str) -> WindowSpec:
    return Window.partitionBy(*key).orderBy(order_col, *map(expr, _TIE_BREAKERS))


def _select_survivors(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    key_window = _shortest_first_window(key, order_col)
    ranked = df.withColumns(
        {
            "_place": F.row_number().over(key_window),
            "_next": lead(order_col).over(key_window),
        }
    )
    return ranked.filter("_place = 2 OR (_place = 1 AND _next IS NULL)").drop(
        "_place", "_next"
    )


def _group_by_key(rides: DataFrame) -> Groups:
    return Groups.of_many(stage_if_large(rides), *TRIP_KEY)


def _with_key_count(rides: DataFrame) -> Groups:
    return Groups.of(stage_if_large(rides), *TRIP_KEY).with_totals(n_rows="count(*)")
