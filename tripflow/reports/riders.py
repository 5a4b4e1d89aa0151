"""Rider activity and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.clock import month_start
from tripflow.functions.expressions import named_exprs
from tripflow.operators.constraints import START_TS_LOWER_BOUND


def summarize_riders(rides: DataFrame) -> DataFrame:
    """Return each rider's ride count, distinct start time count, and first and last start time."""
    return rides.groupBy("user_id").agg(
        *named_exprs(
            n_rows="count(*)",
            n_starts="count(DISTINCT start_ts)",
            first_start="min(start_ts)",
            last_start="max(start_ts)",
        )
    )


def compute_cohort_retention(trips: DataFrame) -> DataFrame:
    """Compute the share of each monthly cohort that is active N months after its first trip.

    Trips starting at or before the 1900 lower bound are clock errors and are excluded.
    """
    valid_trips = trips.filter(f"start_ts > {START_TS_LOWER_BOUND}")
    # In both windows below, a partition holds at most one row per calendar month.
    active_months = valid_trips.select(
        "user_id", month_start("start_ts").alias("month")
    ).distinct()
    cohorts = active_months.selectExpr(
        "month", "min(month) OVER (PARTITION BY user_id) AS cohort_month"
    )
    counts = cohorts.groupBy(
        "cohort_month",
        *named_exprs(months_since="int(months_between(month, cohort_month))"),
    ).agg(*named_exprs(n_active="count(*)"))
    with_cohort_size = counts.selectExpr(
        "*", "max(n_active) OVER (PARTITION BY cohort_month) AS n_cohort"
    )
    return with_cohort_size.selectExpr("*", "n_active / n_cohort AS retention")
