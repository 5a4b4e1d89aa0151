"""Model queries. Predictions are backtests: trained before a cutoff date and tested from it on."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.anomalies import rank_suspects, score_trips
from tripflow.models.demand import count_daily_pickups, forecast_pickups
from tripflow.models.destination import DestinationModel
from tripflow.models.duration import DurationModel
from tripflow.models.salvage import impute_dropped_rows
from tripflow.models.station_types import cluster_stations
from tripflow.queries import inputs
from tripflow.reports.routes import with_duration
from tripflow.schemas import TRIP_KEY

FIRST_PREDICTED_DAY = date(2024, 1, 1)
FIRST_FORECAST_DAY = date(2024, 6, 3)


def predict_trip_duration(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return the predicted and actual duration of each trip in the test period."""
    train_df, test_df = _train_test_split(spark, data_dir, first_day)
    predictions = DurationModel.fit(train_df).predict(with_duration(test_df))
    return predictions.selectExpr(*TRIP_KEY, "duration_s AS actual_s", "predicted_s")


def predict_destination(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Return the predicted and actual destination of each trip in the test period."""
    train_df, test_df = _train_test_split(spark, data_dir, first_day)
    predictions = DestinationModel.fit(train_df).predict(test_df)
    return predictions.selectExpr(
        *TRIP_KEY, "dest_station AS actual_dest", "predicted_dest"
    )


def forecast_station_demand(
    spark: SparkSession, data_dir: str, *, first_day: date = FIRST_FORECAST_DAY
) -> DataFrame:
    """Return four weeks of forecast and actual daily pickups for each station."""
    train_df, test_df = _train_test_split(spark, data_dir, first_day)
    join_keys = ["station_id", "trip_date"]
    joined = forecast_pickups(train_df, first_day).join(
        count_daily_pickups(test_df), join_keys, "left"
    )
    return joined.selectExpr(
        *join_keys, "coalesce(n_pickups, 0) AS actual_pickups", "forecast_pickups"
    )


def salvage_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover export rows dropped for their duration or destination by imputing those values."""
    raw = inputs.read_raw_rows_for_parsing(spark, data_dir)
    return impute_dropped_rows(raw, inputs.stored_trips(spark, data_dir))


def cluster_station_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the stations into four types by their hourly departure profile."""
    return cluster_stations(inputs.stored_trips(spark, data_dir))


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip by how anomalous its hour, route and duration are for its rider."""
    return score_trips(inputs.stored_trips(spark, data_dir))


def suspect_riders_and_docks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts and docks with a concentration of anomalous trips, for investigation."""
    return rank_suspects(score_unusual_trips(spark, data_dir))


def _train_test_split(
    spark: SparkSession, data_dir: str, first_day: date
) -> tuple[DataFrame, DataFrame]:
    trips = inputs.stored_trips(spark, data_dir)
    cutoff = f"TIMESTAMP_NTZ '{first_day.isoformat()}'"
    return trips.filter(f"start_ts < {cutoff}"), trips.filter(f"start_ts >= {cutoff}")
