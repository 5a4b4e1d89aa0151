"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

Filtering runs first, so PII replacement and tokenization only process the remaining documents.
Deduplication and decontamination precede PII replacement so that they match on the original text.
Each stage's output is staged as Parquet in the shared folder and read back by the next stage.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, when

from tripflow.llm import bpe
from tripflow.llm.merge_list import MergeList
from tripflow.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tripflow.llm.pii import replace_pii
from tripflow.llm.queries import train_toxicity_chain
from tripflow.llm.rows import unique_column_name
from tripflow.llm.tables import (
    BYTE_BPE_FILE,
    read_text_table,
    get_surrogate_key,
    get_tokenizer_path,
)
from tripflow.llm.toxicity import drop_flagged
from tripflow.llm.winnowing import drop_leaks
from tripflow.session import build_session
from tripflow.staging import stage_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labels in `sf_dir`.

    Null and empty texts are kept. Each row is classified independently on its full text,
    regardless of its id. All columns are preserved.
    """
    return drop_flagged(docs, train_toxicity_chain(spark, sf_dir), "toxic")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest `doc_id` in each near-duplicate cluster.

    Documents are linked when the five-word shingles of their full texts are at least 80% similar.
    Null texts and texts without words are never clustered and are kept. Duplicate rows collapse
    to one, null ids rank last, and all columns are preserved.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words of a benchmark item, or all of a shorter one.

    Null and empty texts are kept. Each row is checked independently on its full text, regardless
    of its id. All columns are preserved.
    """
    return drop_leaks(docs, read_text_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII in the full text with surrogates and recompute `n_chars` for modified rows.

    All rows are kept, including duplicates. Null and empty texts and other columns are unchanged.
    """
    count_col = unique_column_name(docs, "_n_replaced")
    kinds_col = unique_column_name(docs, "_kinds")
    replaced_df = replace_pii(docs, get_surrogate_key(spark), count_col, kinds_col)
    n_chars = when(col(count_col) > 0, length("text")).otherwise(col("n_chars"))
    return replaced_df.withColumn("n_chars", n_chars).drop(count_col, kinds_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    Null and empty texts produce no tokens. All rows are kept, and existing columns with these
    names are overwritten.
    """
    merges = MergeList.read(get_tokenizer_path(BYTE_BPE_FILE))
    decoded_col = unique_column_name(docs, "_decoded")
    columns = {
        "n_tokens": size("token_ids").cast("bigint"),
        "round_trips": col(decoded_col) == coalesce("text", lit("")),
    }
    return (
        bpe.encode_and_decode(docs, merges, decoded_col)
        .withColumns(columns)
        .drop(decoded_col)
    )


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", replace_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`. Every stage accepts empty input."""
    docs = read_text_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage_with_cleanup(spark, partial(stage_fn, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("tables", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
