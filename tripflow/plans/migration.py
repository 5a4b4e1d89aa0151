"""Populate the trip table from bulk exports or from already cleaned trips."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.filesystem import HadoopPath
from tripflow.operators.chains import migrate_rides
from tripflow.operators.cleaning import IS_CLEAN, IS_DROPPED, IS_FAULTY, validate_rows
from tripflow.operators.constraints import (
    MIGRATION_RULES,
    require_constraints,
    require_empty,
)
from tripflow.operators.overlaps import flag_overlaps
from tripflow.plans.inserts import insert_in_order
from tripflow.schemas import (
    QUARANTINE,
    RAW_COLUMNS,
    REFUSED_TRIPS,
    RIDE_COLUMNS,
    STAGED_RIDES,
    TRIPS,
)
from tripflow.sources.history import read_overlap_candidates
from tripflow.sources.store import Commit, Store, derive_job_name
from tripflow.staging import stage


def clean_export(
    raw: DataFrame, store: Store, *, job: str, strict: bool = False
) -> None:
    """Append clean rows to `staged_rides` as typed rides, and faulty rows to `quarantine`.

    Rows are written once, partitioned by validity, and the clean files are moved into the table.
    """
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        draft_dir = commit.draft_folder()
        validated_df = _validate_export(raw).selectExpr("*", f"{IS_CLEAN} AS clean")
        validated_df.write.partitionBy("clean").parquet(draft_dir)
        draft_df = store.spark.read.schema(validated_df.schema).parquet(draft_dir)
        _write_quarantine(draft_df.filter("NOT clean"), commit, strict)
        commit.append_files(
            STAGED_RIDES,
            HadoopPath(store.spark, draft_dir).glob("clean=true/*.parquet"),
        )


def migrate(
    raw: DataFrame, store: Store, *, strict: bool = False, job: str = "migrate"
) -> None:
    """Create `trips` from an export: clean it, deduplicate by key and merge overlapping trips.

    Faulty rows go to `quarantine`. If `strict`, they raise `BadRowsError` and nothing is written.
    Raises `TableExistsError` if another job has already published the trip table.
    """
    if store.has_run(job):
        return
    store.require_no_table(TRIPS)
    with store.commit(job) as commit:
        rides = quarantine_faulty(raw, commit, strict=strict)
        require_constraints(commit.create(TRIPS, migrate_rides(rides)), MIGRATION_RULES)


def append_export(raw: DataFrame, store: Store, *, strict: bool = False) -> None:
    """Migrate an additional export independently and append it to `trips`, checking for overlaps.

    Faulty rows go to `quarantine` and trips that overlap stored ones to `refused_trips`. If
    `strict`, either raises `BadRowsError` and nothing is written. The job name is derived from the
    export's content, so reruns are idempotent and a different export is never mistaken for a rerun.
    """
    job = derive_job_name(
        "append-strictly" if strict else "append", raw.select(*RAW_COLUMNS)
    )
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        trips = stage(migrate_rides(quarantine_faulty(raw, commit, strict=strict)))
        flagged_df = stage(flag_overlaps(trips, read_overlap_candidates(store, trips)))
        rejected_df = flagged_df.filter("hits_stored").drop("hits_stored")
        if strict:
            require_empty(rejected_df, "trips overlap stored ones")
        commit.append(
            REFUSED_TRIPS, rejected_df.selectExpr("*", "'overlaps_stored' AS reason")
        )
        accepted_df = flagged_df.filter("NOT hits_stored")
        commit.append(TRIPS, accepted_df.selectExpr("*", f"'{job}' AS export_job"))


def migrate_then_guard(
    raw: DataFrame, inserts: DataFrame, store: Store, *, job: str
) -> None:
    """Migrate the export, then apply `inserts` with overlap checks. Both steps are idempotent."""
    migrate(raw, store)
    insert_in_order(inserts, store, job=job)


def adopt_trips(
    trips: DataFrame, store: Store, *, check: bool = True, job: str = "adopt"
) -> None:
    """Create `trips` from existing trips. Pass `check=False` if they are known to be valid."""
    if store.has_run(job):
        return
    with store.commit(job) as commit:
        written_df = commit.create(TRIPS, trips)
        if check:
            require_constraints(written_df)


def quarantine_faulty(
    raw: DataFrame, commit: Commit, *, strict: bool = False
) -> DataFrame:
    """Parse the export once, quarantine its faulty rows unchanged and return its clean rides."""
    validated_df = stage(_validate_export(raw))
    _write_quarantine(validated_df.filter(IS_FAULTY), commit, strict)
    return validated_df.filter(IS_CLEAN).select(*RIDE_COLUMNS)


def _validate_export(raw: DataFrame) -> DataFrame:
    """Return the non-dropped rows as rides, with the raw fields of faulty rows in `original`."""
    retained_df = validate_rows(raw).filter(f"({IS_DROPPED}) IS NOT TRUE")
    original_expr = (
        f"if({IS_FAULTY}, struct({', '.join(RAW_COLUMNS)}), NULL) AS original"
    )
    return retained_df.selectExpr("period_code", "parsed.*", "reason", original_expr)


def _write_quarantine(faulty_df: DataFrame, commit: Commit, strict: bool) -> None:
    quarantine_df = faulty_df.selectExpr("original.*", "reason")
    if strict:
        require_empty(quarantine_df, "rows cannot be converted")
    commit.append(QUARANTINE, quarantine_df)
