"""Batch and streaming Parquet readers that apply each table's declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tripflow.schemas import Table

# Spark ignores files older than `maxFileAge` (default: one week) relative to the newest file.
_UNLIMITED_FILE_AGE = "3650000d"


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory using the schema of `table`."""
    return spark.read.schema(table.ddl).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read `<data_dir>/<table name>.parquet`."""
    return read_parquet(spark, f"{data_dir}/{table.name}.parquet", table)


def read_parquet_stream(
    spark: SparkSession, source_dir: str, table: Table, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive under `source_dir`, oldest first.

    If ordering matters, related files must arrive atomically, for example by moving their
    directory into place. `max_files` limits the number of files per micro-batch.
    """
    return (
        build_file_stream_reader(spark, max_files).schema(table.ddl).parquet(source_dir)
    )


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Build a stream reader that discovers files recursively, regardless of modification time."""
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader
