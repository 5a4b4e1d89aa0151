"""Profiling and data quality checks to run on an export before migrating it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.sampling import sample_riders
from tripflow.queries import inputs
from tripflow.reports import estimates, exports, riders
from tripflow.schemas import EXPORT_LINES
from tripflow.sizing import repartition_for_parallelism
from tripflow.sources.tables import read_table


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nine raw fields: nulls, blanks, cardinality, length and unparseable values."""
    return exports.profile_raw_fields(inputs.read_raw_rows_for_parsing(spark, data_dir))


def duration_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per duration format and show which formats cleaning drops."""
    return exports.duration_shapes(inputs.read_raw_rows(spark, data_dir))


def period_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ride's period code, which the migration never validates, to its start month."""
    return exports.find_period_mismatches(inputs.rides(spark, data_dir))


def export_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export file can be migrated, and the first line that would fail."""
    return exports.build_file_report(
        repartition_for_parallelism(
            read_table(spark, data_dir, EXPORT_LINES), "line_no"
        )
    )


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate lines from earlier files, before the overlap guard rejects them."""
    return exports.find_resent_files(read_table(spark, data_dir, EXPORT_LINES))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct riders in the export, with their ride counts and time ranges."""
    return riders.summarize_riders(inputs.rides(spark, data_dir))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of ride duration per origin station."""
    return estimates.estimate_duration_quantiles(inputs.rides(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter riders and stations in the export, such as shared accounts."""
    return estimates.find_heavy_hitters(inputs.rides(spark, data_dir))


def sample_user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows for a deterministic 10% sample of riders, for a trial migration."""
    return sample_riders(inputs.read_raw_rows(spark, data_dir), share=0.1)
