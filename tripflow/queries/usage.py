"""Usage queries: journeys, routes, fleet utilization and rider activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import chains
from tripflow.queries import inputs
from tripflow.reports import estimates, fleet, riders, routes


def link_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize a rider's trips into journeys, linking same-station transfers within 15 minutes."""
    return chains.link_journeys(
        chains.trip_histories(inputs.stored_trips(spark, data_dir))
    )


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix with rider count, median duration and rank per route."""
    return routes.build_route_matrix(inputs.stored_trips(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips far longer than their route's median duration, such as unreturned bikes."""
    return routes.find_duration_outliers(inputs.stored_trips(spark, data_dir))


def bikes_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly fleet utilization: active trips, ride time and peak concurrent bikes."""
    return fleet.compute_bikes_in_use(inputs.stored_trips(spark, data_dir))


def rider_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each cohort of new riders."""
    return riders.compute_cohort_retention(inputs.stored_trips(spark, data_dir))


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders per day and over a trailing 28-day window."""
    return estimates.estimate_active_riders(inputs.stored_trips(spark, data_dir))
