"""Check that jobs commit atomically, at most once, and clean up their staging data."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from tests.helpers import to_multiset, create_df
from tripflow.errors import ConcurrentWriteError, TableExistsError, TripflowError
from tripflow.schemas import Table
from tripflow.staging import SHARED_FOLDER_SETTING, shared_folder, stage

DOCKS = Table("docks", {"id": "bigint", "name": "string"}, key=("id",))
CHANGES = Table("changes", {**DOCKS.types, "removed": "boolean"})
NOTES = Table("notes", {"name": "string"})


def list_parquet_files(directory) -> list[Path]:
    return list(Path(directory).rglob("*.parquet"))


def count_input_dirs(df) -> int:
    return len({Path(path).parent for path in df.inputFiles()})


def test_appends_upserts_and_replacements_apply_in_order(spark, store):
    def commit_and_read(job, operation, rows):
        with store.commit(job) as commit:
            getattr(commit, operation)(DOCKS, create_df(spark, CHANGES, rows))
        return sorted(to_multiset(store.read(DOCKS)).elements())

    assert store.read(DOCKS).isEmpty()
    assert commit_and_read("a", "create", [(1, "a"), (2, "a")]) == [(1, "a"), (2, "a")]
    assert commit_and_read("b", "upsert", [(1, "b"), (2, None, True), (3, "b")]) == [
        (1, "b"),
        (3, "b"),
    ]
    assert commit_and_read("c", "append", [(2, "c")]) == [(1, "b"), (2, "c"), (3, "b")]
    assert commit_and_read("d", "upsert", [(1, None, True), (3, "d")]) == [
        (2, "c"),
        (3, "d"),
    ]
    assert to_multiset(
        store.read(DOCKS, only=lambda df: df.filter("id < 3"))
    ) == to_multiset([(2, "c")])

    store.combine_last(DOCKS, 3)
    assert to_multiset(store.read(DOCKS)) == to_multiset([(2, "c"), (3, "d")])
    assert count_input_dirs(store.read(DOCKS)) == 2
    store.compact(DOCKS)
    assert to_multiset(store.read(DOCKS)) == to_multiset([(2, "c"), (3, "d")])
    assert count_input_dirs(store.read(DOCKS)) == 1
    assert commit_and_read("e", "replace", []) == []


def test_failed_job_rolls_back_and_removes_staging_files(
    spark, store, shared, tmp_path
):
    with pytest.raises(ZeroDivisionError), store.commit("load") as commit:
        commit.append(DOCKS, stage(create_df(spark, DOCKS, [(1, "a")])))
        commit.append(NOTES, create_df(spark, NOTES, [("a",)]))
        assert list_parquet_files(shared)
        assert store.read(DOCKS).isEmpty()
        raise ZeroDivisionError
    assert not store.has_run("load")
    assert list_parquet_files(tmp_path) == []


def test_only_first_of_two_concurrent_commits_succeeds(spark, store):
    with pytest.raises(ConcurrentWriteError), store.commit("slow") as slow_commit:
        slow_commit.append(DOCKS, create_df(spark, DOCKS, [(1, "slow")]))
        with store.commit("fast") as fast_commit:
            fast_commit.append(DOCKS, create_df(spark, DOCKS, [(1, "fast")]))
    assert to_multiset(store.read(DOCKS)) == to_multiset([(1, "fast")])


def test_job_without_writes_creates_no_commit(store):
    with store.commit("idle"):
        pass
    assert not list(Path(store.path).glob("commit=*"))


def test_invalid_operations_raise(spark, store):
    empty_df = create_df(spark, DOCKS, [])
    with store.commit("first") as commit:
        commit.create(DOCKS, empty_df)
    with pytest.raises(TableExistsError), store.commit("second") as commit:
        commit.create(DOCKS, empty_df)
    with pytest.raises(ValueError, match="no key"), store.commit("second") as commit:
        commit.upsert(NOTES, empty_df)
    with pytest.raises(AnalysisException, match="name"), store.commit(
        "second"
    ) as commit:
        commit.append(DOCKS, empty_df.drop("name"))
    with pytest.raises(ConcurrentWriteError), store.commit("first"):
        pass
    with pytest.raises(ValueError, match="job name"), store.commit("../elsewhere"):
        pass


def test_cluster_requires_shared_folder_setting(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(TripflowError, match=SHARED_FOLDER_SETTING):
        shared_folder(spark)
