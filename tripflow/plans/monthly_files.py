"""Publish trips as monthly text files in the raw export format, so the loader can read them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    day,
    floor,
    format_string,
    hour,
    lit,
    minute,
    month,
    pmod,
    second,
    xxhash64,
    year,
)

from tripflow.errors import TableExistsError
from tripflow.filesystem import HadoopPath, TempDirectory
from tripflow.functions.clock import seconds_between
from tripflow.functions.delimited import SEPARATOR, format_field
from tripflow.functions.expressions import named_exprs
from tripflow.operators.joins import lookup_join
from tripflow.schemas import RAW_COLUMNS, TRIP_KEY
from tripflow.sizing import rows_per_task
from tripflow.sources.deliveries import parse_lines, read_lines
from tripflow.sources.months import month_key_sql
from tripflow.staging import stage, staging_scope

_PART_COLUMN = "part-no"


def publish_monthly_files(
    trips: DataFrame, station_names: DataFrame, folder: str
) -> None:
    """Write one delivery `<folder>/month=<yyyyMM>` for each month in which trips start.

    `station_names` maps `station_id` to `station_name`. A month too large for one task is split
    into several files, each with a header. The folder is published atomically. Raises
    `TableExistsError` if it already exists.
    """
    spark = trips.sparkSession
    folder = folder.rstrip("/")
    exists_error = TableExistsError(f"{folder} has already been published")
    if HadoopPath(spark, folder).exists():
        raise exists_error
    temp_dir = TempDirectory(spark, f"{folder.rpartition('/')[0] or '.'}/_pending")
    draft_dir = f"{temp_dir.path}/draft"
    try:
        with staging_scope():
            _build_export_lines(trips, stage(station_names)).write.partitionBy(
                "month", _PART_COLUMN
            ).text(draft_dir)
        if not HadoopPath(spark, draft_dir).move_to(folder):
            raise exists_error
    finally:
        temp_dir.remove()


def read_monthly_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the data lines of published files as `start_month` and `line_text`."""
    lines = parse_lines(read_lines(spark, folder), lambda df: df).filter("line_no > 1")
    start_month = "format_string('%04d-%02d', file_id DIV 100, file_id % 100)"
    return lines.selectExpr(f"{start_month} AS start_month", "line_text")


def _build_export_lines(trips: DataFrame, station_names: DataFrame) -> DataFrame:
    enriched_df = trips.selectExpr("*", f"{month_key_sql('start_ts')} AS month")
    n_parts = f"ceil(count(*) / {rows_per_task(trips.sparkSession)})"
    months_df = stage(enriched_df.groupBy("month").agg(*named_exprs(n_pieces=n_parts)))
    for endpoint in ("origin", "dest"):
        lookup_df = station_names.selectExpr(
            f"station_id AS {endpoint}_station", f"station_name AS {endpoint}_name"
        )
        enriched_df = lookup_join(
            enriched_df, lookup_df, [f"{endpoint}_station"], "left"
        )
    part_no = pmod(xxhash64(*TRIP_KEY), "n_pieces").alias(_PART_COLUMN)
    data_df = lookup_join(enriched_df, months_df, ["month"]).select(
        "month",
        part_no,
        lit(True).alias("is_data"),
        _format_export_line().alias("line"),
    )
    headers_df = months_df.selectExpr(
        "month",
        "explode(sequence(0, n_pieces - 1))",
        "false",
        f"'{SEPARATOR.join(RAW_COLUMNS)}'",
    )
    partitioned_df = data_df.union(headers_df).repartition("month", _PART_COLUMN)
    return partitioned_df.sortWithinPartitions("month", _PART_COLUMN, "is_data").drop(
        "is_data"
    )


def _format_export_line() -> Column:
    seconds = seconds_between("start_ts", "end_ts")
    # Format each component separately, since `date_format` depends on the session time zone.
    start_parts = (
        extract("start_ts") for extract in (day, month, year, hour, minute, second)
    )
    duration_parts = floor(seconds / 3600), floor(seconds % 3600 / 60), seconds % 60
    fields = {
        **{
            column: format_field(column)
            for column in ("period_code", "origin_name", "dest_name")
        },
        "start_ts": format_string("%02d/%02d/%04d %02d:%02d:%02d", *start_parts),
        "duration": format_string("%dH %dMIN %dSEG", *duration_parts),
        "created_on": lit(None),
    }
    values = (fields.get(column, col(column)).cast("string") for column in RAW_COLUMNS)
    return concat_ws(SEPARATOR, *(coalesce(value, lit("")) for value in values))
