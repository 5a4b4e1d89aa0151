"""Materialize intermediate results to shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import TripflowError
from tripflow.filesystem import TempDirectory
from tripflow.session import setting
from tripflow.sizing import is_simple_scan, is_small

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_staging_scope: ContextVar[list[TempDirectory] | None] = ContextVar(
    "staging_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise TripflowError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    temp_dir = TempDirectory(spark, tempfile.gettempdir())
    temp_dir.remove_at_exit()
    sc.setCheckpointDir(temp_dir.path)
    return sc.getCheckpointDir()


@contextmanager
def staging_scope() -> Iterator[None]:
    """Delete all scratch directories created inside the block when it exits."""
    scratch_dirs: list[TempDirectory] = []
    token = _staging_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _staging_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared directory, deleted when the staging scope (or else the application) exits."""
    scratch_dir = TempDirectory(spark, shared_folder(spark))
    scratch_dirs = _staging_scope.get()
    if scratch_dirs is None:
        scratch_dir.remove_at_exit()
    else:
        scratch_dirs.append(scratch_dir)
    return scratch_dir.path


def stage(rows: DataFrame, **options: str | int) -> DataFrame:
    """Materialize `rows` to a scratch directory and read them back, truncating the lineage."""
    return write_and_reload(
        rows, create_scratch_folder(rows.sparkSession), "append", **options
    )


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `compute`, then delete any intermediate results it staged."""
    path = create_scratch_folder(spark)
    with staging_scope():
        return write_and_reload(compute(), path, "append")


def write_and_reload(
    rows: DataFrame, path: str, mode: str = "errorifexists", **options: str | int
) -> DataFrame:
    """Write `rows` as Parquet and read them back. Upstream shuffle files are deleted immediately."""
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
        rows.write.options(**options).parquet(path, mode=mode)
    return spark.read.schema(rows.schema).parquet(path)


def stage_if_large(rows: DataFrame) -> DataFrame:
    """Stage `rows` unless small or a simple scan, so sampling or counting won't recompute them."""
    return rows if is_small(rows) or is_simple_scan(rows) else stage(rows)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Unlike `stage`, this preserves partitioning and order within partitions."""
    spark = rows.sparkSession
    checkpoint_dir = shared_folder(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
