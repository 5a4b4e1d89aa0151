"""Input loaders and store helpers shared by the queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.cleaning import clean
from tripflow.operators.constraints import IS_VALID
from tripflow.plans.migration import adopt_trips
from tripflow.schemas import RAW_TRIPS, STORED_TRIPS, TRIP_INSERTS
from tripflow.sizing import repartition_for_parallelism
from tripflow.sources.store import Store
from tripflow.sources.tables import read_table
from tripflow.staging import create_scratch_folder


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RAW_TRIPS)


def read_raw_rows_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_raw_rows(spark, data_dir), "start_ts")


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean(read_raw_rows_for_parsing(spark, data_dir))


def stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STORED_TRIPS)


def inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TRIP_INSERTS)


def valid_inserts(spark: SparkSession, data_dir: str) -> DataFrame:
    return inserts(spark, data_dir).filter(IS_VALID)


def job_name(job_type: str, data_dir: str) -> str:
    """Derive a job name from the input path, so a reused store can tell reruns from new input."""
    return f"{job_type}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"


def open_store(spark: SparkSession, store_dir: str | None) -> Store:
    return Store(spark, store_dir or create_scratch_folder(spark))


def open_live_store(spark: SparkSession, data_dir: str, store_dir: str | None) -> Store:
    """Open a store and initialize its trip table from the stored trips."""
    store = open_store(spark, store_dir)
    adopt_trips(stored_trips(spark, data_dir), store, check=False)
    return store
