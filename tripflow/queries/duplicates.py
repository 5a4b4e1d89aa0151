"""Find duplicate keys in the export and deduplicate its rides."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators import duplicates
from tripflow.operators.chains import build_ride_histories
from tripflow.queries import inputs
from tripflow.staging import stage


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate rides by rider and start time, keeping the second-shortest of any duplicates."""
    return duplicates.dedupe(inputs.rides(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate keys with their row count, distinct ride count and duration range."""
    return duplicates.repeated_keys(inputs.rides(spark, data_dir))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rides of each duplicate key by duration, flagging the one that is kept."""
    return duplicates.rank_duplicate_rides(inputs.rides(spark, data_dir))


def near_duplicate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate rides whose start times are at most two minutes apart."""
    return duplicates.near_duplicates(
        build_ride_histories(inputs.rides(spark, data_dir))
    )


def singleton_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys that occur once."""
    return duplicates.lone_keys(inputs.rides(spark, data_dir))


def semi_join_singletons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the rides whose key occurs once."""
    return duplicates.filter_unique_rides(inputs.rides(spark, data_dir))


def join_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep all rides that have a duplicate key."""
    return duplicates.filter_duplicate_rides(inputs.rides(spark, data_dir))


def second_shortest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the second-shortest ride for each duplicate key."""
    return duplicates.select_second_shortest(inputs.rides(spark, data_dir))


def union_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rides that have a unique key with the ride kept for each duplicate key."""
    rides = stage(inputs.rides(spark, data_dir))
    return duplicates.filter_unique_rides(rides).unionByName(
        duplicates.select_second_shortest(rides)
    )
