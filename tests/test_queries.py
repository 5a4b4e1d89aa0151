"""Compare queries with their reference SQL on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from tests.helpers import assert_matches_sql
from tripflow.queries import shared_sql
from tripflow.queries.catalog import all_queries

QUERIES = all_queries()


def collect_reference_sql() -> dict[str, str]:
    """Map query names to the SQL constants in the `*_sql` modules, excluding shared constants."""
    module_names = {f"{query.__module__}_sql" for query in QUERIES.values()}
    return {
        name.lower(): statement
        for module_name in sorted(filter(importlib.util.find_spec, module_names))
        for name, statement in vars(importlib.import_module(module_name)).items()
        if name[0].isupper() and not hasattr(shared_sql, name)
    }


REFERENCE_SQL = collect_reference_sql()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, sample_dir), sample_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_edge_case_tables_with_skewed_groups(
    spark, awkward_dir, limit_tasks, name
):
    limit_tasks(40)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, REFERENCE_SQL[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_dir, name):
    result_df = QUERIES[name](spark, empty_dir)
    if name in REFERENCE_SQL:
        assert_matches_sql(result_df, empty_dir, REFERENCE_SQL[name])
    else:
        assert result_df.collect() == []
