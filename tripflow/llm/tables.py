"""External inputs for the queries: text tables, tokenizer files and the surrogate secret key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tripflow.errors import TripflowError

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_BPE_FILE = "byte_bpe_50k.json"
WORD_BPE_FILE = "word_bpe_49k.json"
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_CONF = "spark.tripflow.surrogateSecret"


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to `filename` in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise TripflowError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def get_surrogate_key(spark: SparkSession) -> str | None:
    """Return the session's secret key for generating surrogates, or None if it is not set."""
    return spark.conf.get(SURROGATE_KEY_CONF, None)
