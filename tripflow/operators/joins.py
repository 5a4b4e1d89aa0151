"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tripflow.operators.groups import find_skewed_keys
from tripflow.sizing import can_broadcast
from tripflow.staging import stage_if_large


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to a `lookup` with at most one row per key, using an inner or any left join type.

    The lookup is broadcast if it is small enough. Otherwise only its rows for the skewed keys,
    which are bounded in number, are broadcast, and all other keys use a shuffle join.
    """
    keys = list(keys)
    lookup = stage_if_large(lookup)
    if can_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    return skew_join(df, lookup, keys, how)


def skew_join(
    df: DataFrame, lookup: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Use a broadcast join for the skewed keys of `df` and a shuffle join for the rest.

    The `lookup` rows for skewed keys are broadcast, so it must have only a few rows per key.
    """
    skewed_keys = find_skewed_keys(df, keys)
    if skewed_keys is None:
        return df.join(lookup, keys, how)
    skewed_joined = skewed_keys.select(df).join(
        broadcast(skewed_keys.select(lookup)), keys, how
    )
    return skewed_keys.exclude(df).join(lookup, keys, how).unionByName(skewed_joined)


def make_semi_join_filter(
    df: DataFrame, *keys: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that filters a DataFrame to the rows whose `keys` also occur in `df`."""
    distinct_keys = stage_if_large(df.select(*keys).distinct())
    return lambda other_df: lookup_join(other_df, distinct_keys, keys, "left_semi")
