"""Report constraint violations in incoming trips before anything is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.operators.constraints import (
    END_TS_RULE,
    START_TS_RULE,
    MIGRATION_RULES,
    NOT_NULL_RULES,
    TABLE_RULES,
    find_key_collisions,
    find_violations,
)
from tripflow.queries import inputs


def check_row_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule that an incoming trip violates, and whether it blocks the insert."""
    violations_df = find_violations(inputs.inserts(spark, data_dir), MIGRATION_RULES)
    blocks_insert = violations_df["violation"].isin(*TABLE_RULES).alias("blocks_insert")
    return violations_df.select("arrival", "violation", blocks_insert)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming trips with nulls in required columns, one row per violation."""
    return find_violations(inputs.inserts(spark, data_dir), NOT_NULL_RULES)


def check_start_floor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming trips that start at or before 1900-01-01 00:00:00."""
    return find_violations(inputs.inserts(spark, data_dir), START_TS_RULE)


def check_end_after_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming trips that end before they start."""
    return find_violations(inputs.inserts(spark, data_dir), END_TS_RULE)


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys that inserting all incoming trips would cause in the live table."""
    return find_key_collisions(
        inputs.inserts(spark, data_dir), inputs.stored_trips(spark, data_dir)
    )
