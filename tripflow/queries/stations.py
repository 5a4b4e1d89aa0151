"""Station queries: names, bike balance and network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.chains import migrate_rides
from tripflow.queries import inputs
from tripflow.reports import network, stations, zones


def station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a station lookup table from the raw names that the migration discards."""
    return stations.resolve_station_names(inputs.read_raw_rows(spark, data_dir))


def station_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group station IDs that refer to the same location, based on shared names."""
    return stations.find_alias_groups(inputs.read_raw_rows(spark, data_dir))


def station_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daily pickups, returns and running balance from the raw export."""
    return stations.compute_daily_balance(migrate_rides(inputs.rides(spark, data_dir)))


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by PageRank to show where bikes end up in the long run."""
    return network.compute_station_pagerank(inputs.stored_trips(spark, data_dir))


def station_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stations to service zones so that most trips stay within one zone."""
    return zones.assign_service_zones(inputs.stored_trips(spark, data_dir))
