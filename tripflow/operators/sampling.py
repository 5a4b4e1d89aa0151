"""Sample by rider, so that each rider's duplicates and trip chains stay intact."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.functions.parsing import parse_id

_N_HASH_BUCKETS = 1_000_000


def sample_riders(raw: DataFrame, share: float) -> DataFrame:
    """Return all raw rows for about `share` of riders, prepending the parsed ID as `sampled_user`.

    Sampling depends only on a hash of the ID, so a larger sample includes every smaller one.
    """
    with_parsed_id = raw.select(parse_id("user_id").alias("sampled_user"), "*")
    is_sampled = f"pmod(xxhash64(sampled_user), {_N_HASH_BUCKETS}) < {round(share * _N_HASH_BUCKETS)}"
    return with_parsed_id.filter(f"sampled_user IS NOT NULL AND {is_sampled}")
