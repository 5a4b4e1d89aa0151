"""Helpers to key and partition documents and join results back to source rows of any schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from tripflow.operators.joins import lookup_join
from tripflow.sizing import estimate_max_source_bytes

ROW_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
# Parquet options for megabyte-sized rows, so that readers buffer only a few rows at a time.
LARGE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 16,
    "parquet.enable.dictionary": "false",
}

# Text processing is expensive enough that this much input justifies a separate task.
_MIN_TASK_BYTES = 2**20
# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 2**22
# Sentinel that Spark reports when the size of a source is unknown.
_UNKNOWN_BYTES = 2**63 - 1
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 2**23


def row_key() -> Column:
    """Build a composite key that identifies documents even if `doc_id` is null or duplicated.

    Only rows with the same `doc_id` and `text` share a key.
    """
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `row_key` and `text` of each document."""
    return repartition_small_input(docs.select(row_key().alias("row_key"), "text"))


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input whose few file splits would leave most cores idle."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_max_source_bytes(df)
    if 2 * _MIN_TASK_BYTES <= input_bytes <= n_cores * _MIN_SPLIT_BYTES:
        return df.repartition(min(n_cores, input_bytes // _MIN_TASK_BYTES))
    return df


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the session's byte limit for Arrow batches sent to Python. Results are unaffected.

    By default a batch holds 10,000 texts, and both the JVM and each worker keep copies of it.
    """
    current_limit = spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch()
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, min(current_limit, _MAX_ARROW_BATCH_BYTES))


def estimate_num_tasks(docs: DataFrame, bytes_per_task: int) -> int:
    """Estimate the task count for about `bytes_per_task` each, raised to keep the cores busy."""
    input_bytes = estimate_max_source_bytes(docs)
    if input_bytes >= _UNKNOWN_BYTES:
        input_bytes = docs.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(
        input_bytes // bytes_per_task + 1, min(n_cores, input_bytes // _MIN_TASK_BYTES)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it does not collide with a column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_results(
    df: DataFrame, key: Column, results_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `results_df` to `df`, matching its first column, which must be unique, against `key`.

    The remaining columns of `results_df` replace columns of the same name in `df`.
    """
    join_key = unique_column_name(df, "_key")
    result_key, *result_columns = results_df.columns
    keyed_df = df.withColumn(join_key, key).drop(*result_columns)
    return lookup_join(
        keyed_df, results_df.withColumnRenamed(result_key, join_key), [join_key], how
    ).drop(join_key)
