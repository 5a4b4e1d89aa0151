"""Ingest delivered files incrementally, accepting or rejecting each file atomically.

A file with a malformed line is rejected as `malformed`. Jobs that convert rows also reject a file
with an unconvertible row, as `faulty`. Invalid lines are written to `bad_lines` and each file's
outcome to `file_outcomes`. Jobs read only files with no recorded outcome, so they can be rerun
safely on a growing landing folder. Rather than skip a delivery, they raise `DeliveryError` if its
id is missing or duplicated, or if it was already ingested by a different job type.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tripflow.errors import DeliveryError
from tripflow.functions.expressions import named_exprs
from tripflow.operators.chains import migrate_rides
from tripflow.operators.cleaning import (
    IS_FAULTY,
    IS_MALFORMED,
    select_clean_rides,
    validate_lines,
    split_lines,
)
from tripflow.operators.constraints import MIGRATION_RULES, require_constraints
from tripflow.operators.contention import find_rejected_batches
from tripflow.operators.groups import Groups, preceding_sum
from tripflow.operators.joins import lookup_join
from tripflow.operators.overlaps import flag_overlaps
from tripflow.schemas import (
    BAD_LINES,
    FILE_OUTCOMES,
    FILE_TRIPS,
    RAW_COLUMNS,
    STAGED_EXPORTS,
    TRIPS,
)
from tripflow.sources.deliveries import (
    data_lines,
    list_deliveries,
    escape_glob_paths,
    parse_lines,
    read_lines,
)
from tripflow.sources.store import Commit, Store
from tripflow.staging import stage, stage_if_large

_IS_DATA_LINE = "line_no > 1"
_IS_BAD_LINE = f"({IS_MALFORMED} OR {IS_FAULTY})"


@dataclass(frozen=True)
class _Deliveries:
    """Unprocessed deliveries: paths by id, and a DataFrame of `file_id`, `delivery`, `action`."""

    paths: dict[int, str]
    rows: DataFrame

    @property
    def sources(self) -> list[str]:
        return escape_glob_paths(self.paths.values())

    def judged_lines(self) -> DataFrame:
        return validate_delivered_lines(
            read_lines(self.rows.sparkSession, self.sources)
        )


def load_files(folder: str, store: Store) -> None:
    """Append the nine raw text fields of well-formed files to `staged_exports`.

    Rows are written once to a draft folder, and the files of valid deliveries are then moved into
    the table. Only rejected deliveries are reread, to get the line numbers of their bad lines.
    """
    spark = store.spark

    def load(deliveries: _Deliveries, commit: Commit) -> None:
        draft_dir = commit.draft_folder()
        with data_lines(spark, deliveries.sources) as lines:
            fields_df = split_lines(lines).drop("line_text")
            fields_df.write.parquet(draft_dir)
        file_stats = (
            spark.read.schema(fields_df.schema)
            .parquet(draft_dir)
            .groupBy("file_id", *named_exprs(uri="_metadata.file_path"))
            .agg(*named_exprs(n_bad="count(reason)"))
            .collect()
        )
        rejected_ids = {row.file_id for row in file_stats if row.n_bad}
        valid_paths = (
            unquote(row.uri) for row in file_stats if row.file_id not in rejected_ids
        )
        commit.append_files(STAGED_EXPORTS, valid_paths)
        result_dfs = []
        if rejected_ids:
            lines = read_lines(
                spark,
                escape_glob_paths(
                    deliveries.paths[file_id] for file_id in rejected_ids
                ),
            )
            numbered_df = parse_lines(
                lines,
                lambda df: _nullify_valid_line_text(split_lines(df)).drop(*RAW_COLUMNS),
            )
            result_dfs.append(commit.append(BAD_LINES, bad_lines(numbered_df)))
        commit.append(
            FILE_OUTCOMES,
            _summarise_outcomes("loaded", deliveries, *result_dfs).drop("n_trips"),
        )

    _process_new_files(folder, store, "load", load)


def migrate_files(folder: str, store: Store) -> None:
    """Run the full migration on each file independently and append the results to `file_trips`."""

    def migrate(deliveries: _Deliveries, commit: Commit) -> None:
        validated_df = deliveries.judged_lines()
        bad_lines_df = commit.append(BAD_LINES, bad_lines(validated_df))
        trips = commit.append(FILE_TRIPS, _migrate_per_file(validated_df, bad_lines_df))
        require_constraints(trips, MIGRATION_RULES, FILE_TRIPS.key)
        commit.append(
            FILE_OUTCOMES,
            _summarise_outcomes(
                "migrated", deliveries, bad_lines_df, _tag_with_reason("trip", trips)
            ),
        )

    _process_new_files(folder, store, "migrate", migrate)


def append_files(folder: str, store: Store) -> None:
    """Migrate each file independently and append it to `trips` in id order, checking for overlaps.

    The outcome is `overlap` if any of its trips overlaps a stored or previously appended trip,
    otherwise `appended`.
    """

    def append(deliveries: _Deliveries, commit: Commit) -> None:
        stored_df = store.read(TRIPS)
        validated_df = deliveries.judged_lines()
        bad_lines_df = commit.append(BAD_LINES, bad_lines(validated_df))
        trips = stage(
            flag_overlaps(
                stage_if_large(_migrate_per_file(validated_df, bad_lines_df)), stored_df
            )
        )
        stored_overlaps_df = trips.filter("hits_stored").select("file_id")
        overlaps_df = stored_overlaps_df.union(
            find_rejected_batches(_exclude_files(trips, stored_overlaps_df), "file_id")
        )
        result_dfs = (
            bad_lines_df,
            _tag_with_reason("trip", trips),
            _tag_with_reason("overlap", overlaps_df),
        )
        outcomes_df = _with_table_size(
            _summarise_outcomes("appended", deliveries, *result_dfs), stored_df.count()
        )
        rejected_df = commit.append(FILE_OUTCOMES, outcomes_df).filter(
            "outcome <> 'appended'"
        )
        commit.append(TRIPS, lookup_join(trips, rejected_df, ["file_id"], "left_anti"))

    _process_new_files(folder, store, "append", append)


def validate_delivered_lines(lines: DataFrame) -> DataFrame:
    """Number and validate the lines, keeping the original text only for bad lines."""
    unused_columns = [column for column in RAW_COLUMNS if column != "period_code"]
    return parse_lines(
        lines,
        lambda df: _nullify_valid_line_text(validate_lines(df)).drop(*unused_columns),
    )


def bad_lines(validated_df: DataFrame) -> DataFrame:
    """Return the malformed and faulty data lines."""
    return validated_df.filter(f"{_IS_DATA_LINE} AND {_IS_BAD_LINE}")


def select_delivered_rides(validated_df: DataFrame) -> DataFrame:
    """Return the clean data lines as typed rides, with their `file_id`."""
    return select_clean_rides(validated_df.filter(_IS_DATA_LINE), "file_id")


def _process_new_files(
    folder: str,
    store: Store,
    action: str,
    handler: Callable[[_Deliveries, Commit], None],
) -> None:
    with store.commit(f"{action}-files-{uuid.uuid4().hex}") as commit:
        if paths := _find_new_deliveries(folder, store, action):
            manifest = pa.table({"file_id": [*paths], "delivery": [*paths.values()]})
            manifest_df = store.spark.createDataFrame(manifest).withColumn(
                "action", lit(action)
            )
            handler(_Deliveries(paths, manifest_df), commit)


def _find_new_deliveries(folder: str, store: Store, action: str) -> dict[int, str]:
    """Return the paths of deliveries with no outcome. Processed ones are filtered out in Spark."""
    processed_df = store.read(FILE_OUTCOMES).select("file_id", "delivery", "action")
    candidates = (
        list_deliveries(store.spark, folder)
        .unionByName(processed_df, allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            *named_exprs(
                path="min(delivery)", other="max(delivery)", taken_by="max(action)"
            )
        )
        .filter(f"taken_by IS DISTINCT FROM '{action}' OR path <> other")
        .collect()
    )
    for file_id, path, other_path, previous_action in candidates:
        if file_id is None:
            raise DeliveryError(f"a delivery needs a number in its name: {path}")
        if path != other_path:
            raise DeliveryError(
                f"two deliveries have the id {file_id}: {path} and {other_path}"
            )
        if previous_action:
            raise DeliveryError(
                f"cannot {action} {path}: this store took it in by `{previous_action}`"
            )
    return {row.file_id: row.path for row in candidates}


def _nullify_valid_line_text(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn(
        "line_text", expr(f"if({_IS_BAD_LINE}, line_text, NULL)")
    )


def _migrate_per_file(validated_df: DataFrame, bad_lines_df: DataFrame) -> DataFrame:
    return migrate_rides(
        _exclude_files(select_delivered_rides(validated_df), bad_lines_df), "file_id"
    )


def _exclude_files(df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, excluded_df.select("file_id").distinct(), ["file_id"], "left_anti"
    )


def _tag_with_reason(reason: str, df: DataFrame) -> DataFrame:
    return df.selectExpr("file_id", f"'{reason}' AS reason")


def _summarise_outcomes(
    success_outcome: str, deliveries: _Deliveries, *result_dfs: DataFrame
) -> DataFrame:
    """Aggregate bad lines, trips and overlaps, tagged by `reason`, into one outcome per file."""
    combined_df = deliveries.rows.selectExpr("*", "'delivered' AS reason")
    for df in result_dfs:
        combined_df = combined_df.unionByName(
            df.select("file_id", "reason"), allowMissingColumns=True
        )
    outcome = f"""CASE
        WHEN any({IS_MALFORMED}) THEN 'malformed'
        WHEN any({IS_FAULTY}) THEN 'faulty'
        WHEN any(reason = 'overlap') THEN 'overlap'
        ELSE '{success_outcome}' END"""
    n_trips = f"if(any({_IS_BAD_LINE}), NULL, count_if(reason = 'trip'))"
    return combined_df.groupBy("file_id").agg(
        *named_exprs(
            outcome=outcome,
            n_trips=n_trips,
            delivery="max(delivery)",
            action="max(action)",
        )
    )


def _with_table_size(outcomes_df: DataFrame, n_stored: int) -> DataFrame:
    n_appended = "if(outcome = 'appended', n_trips, 0)"
    ordered_outcomes = Groups.of(stage_if_large(outcomes_df)).ordered_by("file_id")
    cumulative_df = ordered_outcomes.scan(n_earlier=preceding_sum(n_appended)).rows
    return cumulative_df.selectExpr(
        "*", f"{n_stored} + n_earlier + {n_appended} AS n_table"
    )
