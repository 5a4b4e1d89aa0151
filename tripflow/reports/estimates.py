"""Approximate aggregations using sketches that are built per partition and then merged."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.expressions import named_exprs

# 2^14 HyperLogLog registers give a standard error under 1%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is about 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# Keeps the count error for frequent values below 0.1% of the total row count.
_FREQUENT_VALUES_TRACKED = 3_000
_SKETCHES_PER_MERGE = 256


def estimate_active_riders(trips: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate daily and trailing-window distinct riders for each day that has trips."""
    daily_sketches = trips.groupBy(*named_exprs(day="date(start_ts)")).agg(
        *named_exprs(
            n_trips="count(*)", riders=f"hll_sketch_agg(user_id, {_HLL_PRECISION})"
        )
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS age"
    )
    return (
        exploded.groupBy(*named_exprs(trip_date="date_add(day, age)"))
        .agg(
            *named_exprs(
                n_trips="max(if(age = 0, n_trips, NULL))",
                day_users="max(if(age = 0, hll_sketch_estimate(riders), NULL))",
                window_users="hll_sketch_estimate(hll_union_agg(riders))",
            )
        )
        .filter("n_trips IS NOT NULL")
    )


def estimate_duration_quantiles(rides: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of ride duration per origin station."""
    quantiles_expr = (
        f"percentile_approx(duration_s, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY})"
    )
    station_stats = rides.groupBy("origin_station").agg(
        *named_exprs(n_rows="count(*)", q=quantiles_expr)
    )
    return station_stats.selectExpr(
        "origin_station", "n_rows", "q[0] AS p50_s", "q[1] AS p90_s", "q[2] AS p99_s"
    )


def find_heavy_hitters(rides: DataFrame) -> DataFrame:
    """Return the riders and stations with at least 1% of the rides, with estimated counts.

    All values at or above 1% are returned, and none below 0.8%.
    """
    min_share = 0.009
    fields = ("user_id", "origin_station", "dest_station")
    max_items = _FREQUENT_VALUES_TRACKED
    sketch_exprs = {
        field: f"approx_top_k_accumulate({field}, {max_items})" for field in fields
    }
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items}), {max_items})"
    )
    # Aggregate in two stages so that no single task has to merge every partition's sketch.
    return (
        rides.selectExpr(
            *fields, f"spark_partition_id() DIV {_SKETCHES_PER_MERGE} AS share"
        )
        .groupBy("share")
        .agg(*named_exprs(n_rows="count(*)", **sketch_exprs))
        .unpivot("n_rows", fields, "field", "sketch")
        .groupBy("field")
        .agg(*named_exprs(n_total="sum(n_rows)", frequent=top_k_expr))
        .selectExpr("field", "inline(frequent) AS (key_value, est_rows)", "n_total")
        .filter(f"est_rows >= {min_share} * n_total")
    )
