"""Size checks that choose between an operator's simple and partitioned implementations.

They affect only the execution strategy; the result is exact either way.
"""

from __future__ import annotations

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tripflow.filesystem import ParquetSize, parquet_size

ROWS_PER_TASK_SETTING = "spark.tripflow.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
BROADCAST_BYTES_SETTING = "spark.tripflow.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Approximate size of one trip in a compressed Parquet file.
_BYTES_PER_ROW = 16
# Below this size a shuffle costs more than the parsing it would parallelize.
_MIN_REPARTITION_BYTES = 2**20

# Logical plan node names.
_FILE_SCAN_NODE = "LogicalRelation"
_SIMPLE_SCAN_NODES = {"Project", "Filter", "Union", _FILE_SCAN_NODE}
_BROADCAST_HINT_NODE = "ResolvedHint"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_max_source_bytes(df: DataFrame) -> int:
    """Estimate the size of the largest source of `df`. Unknown sizes are treated as very large."""
    return max(int(source.stats().sizeInBytes()) for source in _get_leaf_nodes(df))


def is_small(df: DataFrame) -> bool:
    """Return whether each source of `df` roughly fits in one task, without running a Spark job.

    Duplicate rows compress extremely well, so row counts are also checked for small Parquet files.
    """
    spark = df.sparkSession
    max_rows = rows_per_task(spark)
    if estimate_max_source_bytes(df) > max_rows * _BYTES_PER_ROW:
        return False
    return all(
        sum(file.n_rows for file in _get_parquet_sizes(spark, source)) <= max_rows
        for source in _get_leaf_nodes(df)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether `df` is small enough to broadcast, without running a Spark job.

    `df` must not have more rows than its sources. The estimate is the combined uncompressed size
    of all sources, plus eight bytes per field.
    """
    spark = df.sparkSession
    max_bytes = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    sources = _get_leaf_nodes(df)
    stored_sizes = [int(source.stats().sizeInBytes()) for source in sources]
    if sum(stored_sizes) > max_bytes:
        return False
    row_bytes = 8 * (1 + len(df.columns))
    uncompressed_sizes = (
        sum(
            file.n_rows * row_bytes + file.uncompressed_bytes
            for file in _get_parquet_sizes(spark, s)
        )
        for s in sources
    )
    return sum(map(max, stored_sizes, uncompressed_sizes)) <= max_bytes


def is_simple_scan(df: DataFrame) -> bool:
    """Return whether `df` scans files with no shuffle or parsing, making it cheap to recompute."""
    stack = [df._jdf.queryExecution().analyzed()]
    while stack:
        node = stack.pop()
        if (
            node.nodeName() == "Join"
            and node.right().nodeName() == _BROADCAST_HINT_NODE
        ):
            stack.append(node.left())
        elif node.nodeName() in _SIMPLE_SCAN_NODES:
            children = node.children()
            stack.extend(children.apply(i) for i in range(children.size()))
        else:
            return False
    return True


def fits_one_task(df: DataFrame) -> bool:
    """Return whether `df` fits in a single task. Triggers a count unless its sources are small."""
    return is_small(df) or df.count() <= rows_per_task(df.sparkSession)


def repartition_for_parallelism(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a scan that has too few splits to use all cores during expensive parsing."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        _MIN_REPARTITION_BYTES
        <= estimate_max_source_bytes(df)
        <= n_cores * _MIN_REPARTITION_BYTES
    ):
        return df.repartition(n_cores, partition_column)
    return df


def _get_leaf_nodes(df: DataFrame) -> list[JavaObject]:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return [leaves.apply(i) for i in range(leaves.size())]


def _get_parquet_sizes(spark: SparkSession, source: JavaObject) -> list[ParquetSize]:
    if (
        source.nodeName() != _FILE_SCAN_NODE
        or source.relation().toString() != "parquet"
    ):
        return []
    return [parquet_size(spark, uri) for uri in source.relation().inputFiles()]
