"""Convert raw export rows to typed rides, end to end or one step at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.functions.parsing import (
    parse_duration,
    parse_id,
    parse_start,
    shorten_duration_units,
)
from tripflow.operators import cleaning
from tripflow.plans.migration import clean_export
from tripflow.queries import inputs
from tripflow.schemas import RIDE_COLUMNS, STAGED_RIDES


def clean_trips(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Convert the export's clean rows to rides, and quarantine the faulty ones."""
    store = inputs.open_store(spark, store_dir)
    job = inputs.job_name("clean", data_dir)
    clean_export(inputs.read_raw_rows_for_parsing(spark, data_dir), store, job=job)
    return store.read(STAGED_RIDES).selectExpr(*RIDE_COLUMNS)


def rejected_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows rejected by cleaning, with the reason and whether they fail a strict run."""
    return cleaning.find_rejected_rows(
        inputs.read_raw_rows_for_parsing(spark, data_dir)
    )


def drop_missing_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows that have a rider, a start time, both stations and a duration."""
    return cleaning.drop_incomplete(inputs.read_raw_rows(spark, data_dir))


def drop_signed_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows that have a duration without a minus sign."""
    return cleaning.drop_signed_durations(inputs.read_raw_rows(spark, data_dir))


def keep_wellformed_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the raw rows whose duration matches the hours, minutes and seconds format."""
    return cleaning.drop_malformed_durations(inputs.read_raw_rows(spark, data_dir))


def normalize_duration_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the duration units in each raw row to h, m and s."""
    raw = inputs.read_raw_rows(spark, data_dir)
    return raw.withColumn("duration", shorten_duration_units("duration"))


def cast_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's three raw ids and their numeric values, or null if unparseable."""
    id_columns = ("user_id", "origin_station", "dest_station")
    parsed_ids = (parse_id(column).alias(f"{column}_number") for column in id_columns)
    return inputs.read_raw_rows(spark, data_dir).select(*id_columns, *parsed_ids)


def cast_day_first_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw start time and its parsed timestamp, or null if unparseable."""
    raw = inputs.read_raw_rows(spark, data_dir)
    return raw.select("start_ts", parse_start("start_ts").alias("start_time"))


def cast_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw duration and its value in seconds, or null if unparseable."""
    raw = inputs.read_raw_rows(spark, data_dir)
    return raw.select("duration", parse_duration("duration").alias("duration_s"))


def project_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row to the six-column ride schema, with nulls for unparseable fields."""
    validated_df = cleaning.validate_rows(
        inputs.read_raw_rows_for_parsing(spark, data_dir)
    )
    return validated_df.select("period_code", "parsed.*")
