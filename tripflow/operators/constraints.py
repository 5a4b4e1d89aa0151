"""Trip table constraints, with violation reports and checks that raise on failure."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tripflow.errors import BadRowsError
from tripflow.functions.expressions import named_exprs
from tripflow.schemas import TRIP_KEY

# Migrated rides must start after this timestamp. The bound does not apply to later inserts.
START_TS_LOWER_BOUND = "TIMESTAMP_NTZ '1900-01-01 00:00:00'"

REQUIRED_COLUMNS = ("user_id", "start_ts", "origin_station", "dest_station", "end_ts")

# Each rule maps a name to a SQL predicate that is true for violating rows.
NOT_NULL_RULES = {f"null_{column}": f"{column} IS NULL" for column in REQUIRED_COLUMNS}
END_TS_RULE = {"end_before_start": "end_ts < start_ts"}
START_TS_RULE = {"early_start": f"start_ts <= {START_TS_LOWER_BOUND}"}
TABLE_RULES = {**NOT_NULL_RULES, **END_TS_RULE}
MIGRATION_RULES = {**TABLE_RULES, **START_TS_RULE}

# Neither predicate ever evaluates to null.
IS_INVALID = f"({' OR '.join(TABLE_RULES.values())})"
IS_VALID = f"NOT {IS_INVALID}"

_MAX_ERROR_EXAMPLES = 3


def find_violations(
    trips: DataFrame, rules: Mapping[str, str] = TABLE_RULES
) -> DataFrame:
    """Return one row per trip and violated rule, with the rule name in `violation`."""
    violation_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in rules.items()
    )
    return (
        trips.filter(" OR ".join(rules.values()))
        .selectExpr("*", f"explode(array({violation_exprs})) AS violation")
        .filter("violation IS NOT NULL")
    )


def first_violation() -> Column:
    """Return the name of the first table rule that a trip violates, or null."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in TABLE_RULES.items()
    )
    return expr(f"CASE {cases} END")


def find_key_collisions(inserts: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the keys that would be duplicated if all inserts were appended to the stored trips."""
    insert_keys = inserts.select(*TRIP_KEY, "arrival").dropna(subset=TRIP_KEY)
    return (
        insert_keys.unionByName(stored.select(*TRIP_KEY), allowMissingColumns=True)
        .groupBy(*TRIP_KEY)
        .agg(
            *named_exprs(
                n_stored="count_if(arrival IS NULL)",
                n_inserts="count(arrival)",
                first_arrival="min(arrival)",
            )
        )
        .filter("n_stored + n_inserts > 1")
    )


def require_empty(df: DataFrame, message: str) -> None:
    """Raise `BadRowsError` if `df` is not empty."""
    count = df.count()
    if count:
        raise BadRowsError(message, count, df.take(_MAX_ERROR_EXAMPLES))


def require_constraints(
    trips: DataFrame,
    rules: Mapping[str, str] = TABLE_RULES,
    key: Sequence[str] = TRIP_KEY,
) -> None:
    """Raise `BadRowsError` unless every trip satisfies `rules` and has a unique key."""
    key_counts = trips.groupBy(*key).agg(
        *named_exprs(
            n_rows="count(*)", n_invalid=f"count_if({' OR '.join(rules.values())})"
        )
    )
    require_empty(
        key_counts.filter("n_rows > 1 OR n_invalid > 0"), "keys break a constraint"
    )
