"""Tests that skewed groups are split into slices without changing the results."""

import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark import TaskContext

from tests.helpers import to_multiset, create_df, collect_records
from tripflow.operators import groups
from tripflow.operators.groups import SLICE, Groups
from tripflow.operators.joins import lookup_join
from tripflow.operators.ordering import sort_with_row_number
from tripflow.schemas import Table
from tripflow.sizing import (
    BROADCAST_BYTES_SETTING,
    can_broadcast,
    estimate_max_source_bytes,
)
from tripflow.staging import stage

ROWS = Table("rows", {"key": "bigint", "position": "bigint", "value": "bigint"})
LOOKUP = Table("lookup", {"key": "bigint", "label": "string"})


def generate_skewed_rows() -> list[tuple]:
    rng = random.Random(1)
    keys = [0] * 200 + [1] * 60 + [rng.randrange(2, 40) for _ in range(200)]
    rows = [(key, n, rng.choice([None, *range(-5, 50)])) for n, key in enumerate(keys)]
    return rng.sample(rows, len(rows))


def run_group_scan(df):
    return (
        Groups.of(df, "key")
        .with_totals(n_rows="count(*)")
        .ordered_by("position")
        .scan(
            n_before=groups.preceding_count(),
            total=groups.preceding_sum("value"),
            most=groups.preceding_max("value"),
            least=groups.preceding_min("value"),
            before=groups.previous_value("position"),
            after=groups.next_value("position"),
        )
        .rows
    )


def compute_expected_scan(rows):
    for _, group_rows in groupby(sorted(rows), key=lambda row: row[0]):
        group = list(group_rows)
        positions = [None, *(row[1] for row in group), None]
        for n, row in enumerate(group):
            preceding = [value for _, _, value in group[:n] if value is not None]
            extrema = max(preceding, default=None), min(preceding, default=None)
            yield *row, len(group), n, sum(preceding), *extrema, positions[
                n
            ], positions[n + 2]


@pytest.mark.parametrize("limit", [20, 100_000])
def test_scan_matches_reference_implementation(spark, limit_tasks, limit):
    limit_tasks(limit)
    rows = generate_skewed_rows()
    assert to_multiset(run_group_scan(create_df(spark, ROWS, rows))) == to_multiset(
        compute_expected_scan(rows)
    )


def test_heavy_group_and_slice_limits_preserve_all_rows(
    spark, limit_tasks, monkeypatch
):
    limit_tasks(20)
    monkeypatch.setattr(groups, "MAX_HEAVY_GROUPS", 1)
    monkeypatch.setattr(groups, "MAX_SLICES", 3)
    rows = generate_skewed_rows()
    assert to_multiset(run_group_scan(create_df(spark, ROWS, rows))) == to_multiset(
        compute_expected_scan(rows)
    )


def test_scan_is_correct_after_task_retry(spark, limit_tasks):
    def fail_first_attempt(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 0
            ):
                raise OSError("failure made up for the test")

    limit_tasks(100)
    rows = generate_skewed_rows()
    flaky_df = (
        create_df(spark, ROWS, rows)
        .coalesce(2)
        .mapInArrow(fail_first_attempt, ROWS.ddl)
    )
    assert to_multiset(run_group_scan(flaky_df)) == to_multiset(
        compute_expected_scan(rows)
    )


def test_duplicate_rows_are_split_into_slices_within_task_limit(spark, limit_tasks):
    limit_tasks(5_000)
    df = spark.range(150_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "7 AS position"
    )
    ordered_groups = Groups.of(df, "key").ordered_by("position")
    slice_sizes = [
        size for _, size in ordered_groups.heavy.groupBy(SLICE).count().collect()
    ]
    assert sum(slice_sizes) == 50_000
    assert max(slice_sizes) <= 5_000
    row_numbers_df = (
        ordered_groups.scan(n=groups.preceding_count())
        .rows.filter("key = -1")
        .select("n")
    )
    assert sorted(row.n for row in collect_records(row_numbers_df)) == list(
        range(50_000)
    )


def test_detects_skew_in_highly_compressed_input(spark, limit_tasks):
    limit_tasks(10_000)
    duplicates_df = stage(spark.range(100_000).selectExpr("7 AS key"))
    assert estimate_max_source_bytes(duplicates_df) < 10_000
    assert Groups.of(duplicates_df, "key").light.isEmpty()


def test_splits_skewed_null_key_group(spark, limit_tasks):
    limit_tasks(20)
    df = spark.range(100).selectExpr("if(id < 90, NULL, id) AS key", "id")
    grouped = Groups.of(df, "key").with_totals(size="count(*)").ordered_by("id")
    assert grouped.light.count() == 10
    expected = [(None, n, 90, n) for n in range(90)] + [
        (n, n, 1, 0) for n in range(90, 100)
    ]
    assert to_multiset(grouped.scan(n=groups.preceding_count()).rows) == to_multiset(
        expected
    )


def test_can_broadcast_uses_uncompressed_size_of_all_sources(spark, configure):
    configure(BROADCAST_BYTES_SETTING, 100_000)
    staged_df = stage(spark.range(4_000).selectExpr("7 AS key"))
    assert estimate_max_source_bytes(staged_df) < 5_000
    assert can_broadcast(staged_df) and not can_broadcast(staged_df.union(staged_df))


def test_no_grouping_keys_yields_single_group(spark, limit_tasks):
    limit_tasks(10)
    global_group = (
        Groups.of(spark.range(50)).with_totals(total="sum(id)").ordered_by("id")
    )
    numbered_df = global_group.scan(n=groups.preceding_count()).rows
    assert to_multiset(numbered_df) == to_multiset((n, 1225, n) for n in range(50))


def test_with_totals_by_aggregates_subgroups(spark, limit_tasks):
    limit_tasks(20)
    rows = [
        (key, position, position % 2) for key, position, _ in generate_skewed_rows()
    ]
    grouped = Groups.of(create_df(spark, ROWS, rows), "key").with_totals_by(
        ["value"], n="count(*)"
    )
    subgroup_sizes = Counter((key, value) for key, _, value in rows)
    assert to_multiset(grouped.rows) == to_multiset(
        (*row, subgroup_sizes[row[0], row[2]]) for row in rows
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_builtin_join(spark, limit_tasks, how):
    limit_tasks(20)
    df = create_df(spark, ROWS, generate_skewed_rows() + [(None, 0, 0)] * 30)
    lookup_df = create_df(
        spark, LOOKUP, [(key, f"label {key}") for key in range(0, 60, 2)]
    )
    assert to_multiset(lookup_join(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = generate_skewed_rows()
    numbered_df = sort_with_row_number(create_df(spark, ROWS, rows), "key", "position")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_records(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted(rows), start=1)
    ]
