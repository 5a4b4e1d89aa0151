"""Check the physical plan properties that matter for performance on large tables."""

import re

import pytest

from tests.helpers import at, create_df, trip
from tripflow.operators.groups import Groups, preceding_count, preceding_max
from tripflow.operators.lookups import get_rider_trips
from tripflow.operators.overlaps import flag_overlaps
from tripflow.queries import duplicates, guard, inputs, live_table, migration
from tripflow.schemas import STORED_TRIPS


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(query) -> str:
        query(spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}$", plan, re.MULTILINE))


def test_cleaning_parses_once_without_shuffle_and_prunes_unused_columns(plan_of):
    plan = plan_of(inputs.rides)
    assert count("Exchange", plan) == 0
    assert plan.count("regexp_replace") == 1
    assert "origin_name" not in plan


def test_migration_uses_one_shuffle_and_one_sort(plan_of):
    plan = plan_of(migration.migrate)
    assert (count("Exchange", plan), count("Sort", plan)) == (1, 1)


def test_deduplication_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 2, Partial" in plan_of(duplicates.dedupe_trips)


@pytest.mark.parametrize(
    "query",
    [guard.anti_join_overlaps, guard.overlap_counts, live_table.trip_at_instant],
)
def test_overlap_checks_use_one_shuffle_and_no_join(plan_of, query):
    plan = plan_of(query)
    assert count("Exchange", plan) == 1
    assert "Join" not in plan


def test_chained_scans_of_skewed_group_share_one_shuffle(plan_of, limit_tasks):
    def scan_twice(*query_args):
        rider_groups = Groups.of(
            inputs.stored_trips(*query_args), "user_id"
        ).ordered_by("start_ts")
        return (
            rider_groups.scan(n=preceding_count()).scan(most=preceding_max("n")).heavy
        )

    limit_tasks(20)
    shuffles = re.findall(r"\) Exchange\nInput .*", plan_of(scan_twice))
    assert sum("period_code" in shuffle for shuffle in shuffles) == 1


def test_small_batch_prunes_history_scan(spark, plan_of, limit_tasks):
    limit_tasks(1000)
    batch_df = create_df(spark, STORED_TRIPS, [trip(0, 10)])
    plan = plan_of(
        lambda *query_args: flag_overlaps(batch_df, inputs.stored_trips(*query_args))
    )
    assert "GreaterThanOrEqual(end_ts,2023-03-26T00:00)" in plan
    assert "LeftSemi" in plan


def test_point_lookup_pushes_filters_down_to_scan(plan_of):
    plan = plan_of(
        lambda *query_args: get_rider_trips(
            inputs.stored_trips(*query_args), 7, at(150)
        )
    )
    assert "EqualTo(user_id,7), EqualTo(start_ts,2023-03-26T02:30)" in plan
