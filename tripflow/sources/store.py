"""Publish a job's Parquet outputs atomically.

A job writes all its output to a hidden directory, then renames it to the store's next commit:

    <store>/commit=00000002/job=monday/part=trips.append/month=202303/part-....parquet
    <store>/commit=00000002/job=monday/part=refused_inserts.append/part-....parquet

A failed job therefore leaves no partial writes, and a committed job is identified by name so it is
never applied twice. Concurrency control is optimistic: only one of two concurrent jobs can claim a
commit number, so writes validated against a stale snapshot are never published. Published files are
never modified or deleted. Requires atomic directory renames, as on HDFS and POSIX file systems.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tripflow.errors import ConcurrentWriteError, TableExistsError
from tripflow.filesystem import HadoopPath, TempDirectory
from tripflow.schemas import Table
from tripflow.sizing import is_small
from tripflow.sources.months import (
    MULTI_MONTH_PARTITION,
    MONTH_COLUMN,
    MonthRanges,
    month_key_sql,
    month_partition_sql,
)
from tripflow.staging import staging_scope

_APPEND, _UPSERT = "append", "upsert"
_JOB_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")

KeyFilter = Callable[[DataFrame], DataFrame]


class TablePart(NamedTuple):
    """One commit's output for one table, stored as `part=<table>.<change>[-from-<since>]`."""

    path: str
    number: int
    job: str
    table: str
    change: str
    # This part supersedes the table's earlier parts with a commit number >= `since`.
    since: int

    @classmethod
    def at(cls, path: str) -> TablePart:
        commit, job, part_dir = (
            segment.partition("=")[2] for segment in path.split("/")[-3:]
        )
        commit_number = int(commit)
        part_name, _, since = part_dir.partition("-from-")
        return cls(
            path, commit_number, job, *part_name.split("."), int(since or commit_number)
        )


class Store:
    """A directory of Parquet tables that jobs update through atomic commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._folder = HadoopPath(spark, self.path)
        self._seen: list[TablePart] = []

    def parts(self) -> list[TablePart]:
        """Return all published parts, oldest first. Commits are immutable, so listings are cached."""
        while True:
            commit_glob = (
                _format_commit_folder(self._seen[-1].number + 1)
                if self._seen
                else "commit=*"
            )
            new_paths = self._folder.glob(f"{commit_glob}/*/*.{{{_APPEND},{_UPSERT}}}*")
            if not new_paths:
                return self._seen
            self._seen = sorted({*self._seen, *map(TablePart.at, new_paths)})

    def has_run(self, job_name: str) -> bool:
        return any(part.job == job_name for part in self.parts())

    def has_table(self, table: Table) -> bool:
        return any(part.table == table.name for part in self.parts())

    def require_no_table(self, table: Table) -> None:
        if self.has_table(table):
            raise TableExistsError(f"{self.path} already holds the table {table.name}")

    @contextmanager
    def commit(self, job_name: str) -> Iterator[Commit]:
        """Publish the block's writes atomically unless it raises. Staged data is always cleaned up."""
        if not _JOB_NAME_PATTERN.fullmatch(job_name):
            raise ValueError(
                f"a job name must match {_JOB_NAME_PATTERN.pattern}, got {job_name!r}"
            )
        parts = self.parts()
        if any(part.job == job_name for part in parts):
            raise ConcurrentWriteError(
                f"{job_name} has already been published to {self.path}"
            )
        commit_number = 1 + max((part.number for part in parts), default=0)
        pending_dir = TempDirectory(self.spark, f"{self.path}/_pending")
        with ExitStack() as cleanup_stack:
            cleanup_stack.callback(pending_dir.remove)
            with staging_scope():
                yield Commit(self, f"{pending_dir.path}/job={job_name}", cleanup_stack)
            if pending_dir.glob("*") and not pending_dir.move_to(
                f"{self.path}/{_format_commit_folder(commit_number)}"
            ):
                raise ConcurrentWriteError(
                    f"another job published to {self.path} during {job_name}"
                )

    def read(
        self,
        table: Table,
        only: KeyFilter | None = None,
        during: DataFrame | None = None,
        as_of: int | None = None,
    ) -> DataFrame:
        """Read the table's latest snapshot, or the one `as_of` a commit; empty if never written.

        `only` filters rows by their key columns. It is applied before versions are merged, so
        excluded rows are never shuffled. `during` must have the table's `span` columns and enables
        partition pruning: rows that overlap none of its months may be omitted.
        """
        parts = self._current_parts(table, as_of)
        append_parts = [part for part in parts if part.change == _APPEND]
        upsert_parts = [part for part in parts if part.change == _UPSERT]
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in table.types.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        if during is not None and not is_small(versions_df := self._scan(table, parts)):
            only = _build_month_filter(
                table,
                MonthRanges.of(during, table.span),
                versions_df,
                bool(upsert_parts),
                only,
            )
        if not upsert_parts:
            return self._scan(table, append_parts, only).selectExpr(*table.columns)

        upserts_df = self._scan(table, upsert_parts, only)
        latest_df = (
            _get_latest_versions(upserts_df, table)
            if len(upsert_parts) > 1
            else upserts_df
        )
        active_df = latest_df.filter("removed IS NOT TRUE").selectExpr(*table.columns)
        if not append_parts:
            return active_df
        key_condition = " AND ".join(
            f"old.{column} = new.{column}" for column in table.key
        )
        is_superseded = expr(f"{key_condition} AND old.commit < new.commit")
        appended_df = self._scan(table, append_parts, only).alias("old")
        unchanged_df = appended_df.join(
            upserts_df.alias("new"), is_superseded, "left_anti"
        )
        return unchanged_df.selectExpr(*table.columns).union(active_df)

    def compact(self, table: Table) -> None:
        """Compact the whole table into a single part."""
        with self.commit(f"compact-{uuid.uuid4().hex}") as commit:
            commit.replace(table, self.read(table))

    def combine_last(self, table: Table, n_parts: int) -> None:
        """Compact the table's last `n_parts` parts into one, leaving earlier parts unchanged."""
        with self.commit(f"combine-{uuid.uuid4().hex}") as commit:
            parts = self._current_parts(table)[-n_parts:]
            if any(part.change == _UPSERT for part in parts):
                latest_df = _get_latest_versions(self._scan(table, parts), table)
                commit.write(table, _UPSERT, latest_df, since=parts[0].number)
            elif parts:
                commit.write(
                    table, _APPEND, self._scan(table, parts), since=parts[0].number
                )

    def _current_parts(self, table: Table, as_of: int | None = None) -> list[TablePart]:
        active_parts: list[TablePart] = []
        for part in self.parts():
            if part.table == table.name and (as_of is None or part.number <= as_of):
                while active_parts and active_parts[-1].number >= part.since:
                    active_parts.pop()
                active_parts.append(part)
        return active_parts

    def _scan(
        self, table: Table, parts: list[TablePart], only: KeyFilter | None = None
    ) -> DataFrame:
        partition_ddl = f"commit int, job string, part string, {MONTH_COLUMN} int"
        reader = self.spark.read.schema(
            f"{table.ddl}, removed boolean, {partition_ddl}"
        )
        df = reader.option("basePath", self.path).parquet(
            *(part.path for part in parts)
        )
        return only(df) if only else df


def derive_job_name(prefix: str, df: DataFrame) -> str:
    """Derive a job name from a content hash of `df`, independent of row order and file layout."""
    row_count, digest = df.selectExpr(
        "count(*)", "sum(CAST(xxhash64(*) AS DECIMAL(28)))"
    ).first()
    return f"{prefix}-{row_count}-{int(digest or 0) % 2**64:016x}"


def _build_month_filter(
    table: Table,
    months: MonthRanges,
    versions_df: DataFrame,
    has_upserts: bool,
    key_filter: KeyFilter | None,
) -> KeyFilter:
    """Build a filter for rows that overlap `months`, keeping either all versions of a key or none."""
    start_month = month_key_sql(table.span[0])
    end_month = month_key_sql(table.span[-1])
    month_predicate = months.meet(start_month, end_month)
    if has_upserts and start_month != end_month:
        # A multi-month row that overlaps `months` may have a newer version in its start month.
        multi_month_df = versions_df.filter(
            f"{MONTH_COLUMN} = {MULTI_MONTH_PARTITION} AND {month_predicate}"
        )
        months = MonthRanges(
            months.ranges + MonthRanges.of(multi_month_df, table.span[:1]).ranges
        )
        month_predicate = months.meet(start_month)
    condition = f"({MONTH_COLUMN} = {MULTI_MONTH_PARTITION} OR {months.meet(MONTH_COLUMN)}) AND {month_predicate}"
    return lambda df: (
        key_filter(df.filter(condition)) if key_filter else df.filter(condition)
    )


def _get_latest_versions(versions_df: DataFrame, table: Table) -> DataFrame:
    """Return the latest version of each key. Assumes at most one row per key in each part."""
    row_number_sql = (
        f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY commit DESC)"
    )
    return versions_df.selectExpr("*", f"{row_number_sql} AS age").filter("age = 1")


def _format_commit_folder(commit_number: int) -> str:
    return f"commit={commit_number:08d}"


class Commit:
    """The pending writes of one job, at most one per table.

    Rows are cast to the table's declared schema. Each DataFrame write returns the rows as written,
    so the job can validate or reuse them before they are published.
    """

    def __init__(self, store: Store, path: str, cleanup_stack: ExitStack) -> None:
        self._store = store
        self._path = path
        self._afterwards = cleanup_stack

    def create(self, table: Table, df: DataFrame) -> DataFrame:
        self._store.require_no_table(table)
        return self.append(table, df)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        return self.write(table, _APPEND, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        return self.write(table, _APPEND, df, since=0)

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert rows by the table's key. A row with `removed` true is a tombstone for its key."""
        if not table.key:
            raise ValueError(f"the table {table.name} has no key")
        return self.write(table, _UPSERT, df)

    def write(
        self, table: Table, change_type: str, df: DataFrame, since: int | None = None
    ) -> DataFrame:
        """Write one part. If `since` is set, it supersedes the table's parts from that commit on."""
        column_types = (
            {**table.types, "removed": "boolean"}
            if change_type == _UPSERT
            else table.types
        )
        missing_columns = {*table.optional, "removed"} - set(df.columns)
        typed_df = df.selectExpr(
            *(
                f"CAST({'NULL' if column in missing_columns else column} AS {data_type}) AS {column}"
                for column, data_type in column_types.items()
            )
        )
        path = self._part_path(table, change_type) + (
            "" if since is None else f"-from-{since}"
        )
        if not table.span or is_small(typed_df):
            typed_df.write.parquet(
                f"{path}/{MONTH_COLUMN}={MULTI_MONTH_PARTITION}" if table.span else path
            )
        else:
            with_month_df = typed_df.selectExpr(
                "*", f"{month_partition_sql(table.span)} AS {MONTH_COLUMN}"
            )
            sorted_df = with_month_df.hint(
                "rebalance", MONTH_COLUMN
            ).sortWithinPartitions(MONTH_COLUMN, *table.layout)
            sorted_df.write.partitionBy(MONTH_COLUMN).parquet(path)
        return (
            self._store.spark.read.schema(typed_df.schema)
            .parquet(path)
            .drop(MONTH_COLUMN)
        )

    def draft_folder(self) -> str:
        """Return a new temporary path for staging files for `append_files`, deleted after the job."""
        temp_dir = TempDirectory(self._store.spark, f"{self._store.path}/_pending")
        self._afterwards.callback(temp_dir.remove)
        return f"{temp_dir.path}/draft"

    def append_files(self, table: Table, staged_paths: Iterable[str]) -> None:
        """Append staged Parquet files by moving them into the table, which must have no `span`."""
        part_dir = HadoopPath(self._store.spark, self._part_path(table, _APPEND))
        part_dir.make()
        for path in staged_paths:
            HadoopPath(self._store.spark, path).move_to(
                f"{part_dir.path}/{path.rpartition('/')[2]}"
            )

    def _part_path(self, table: Table, change_type: str) -> str:
        return f"{self._path}/part={table.name}.{change_type}"
