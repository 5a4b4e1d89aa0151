"""Small corpora. All texts are made up for the tests."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import to_multiset

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": "int64",
            "text": "str",
            "lang": "str",
            "source": "str",
            "n_chars": "int64",
        }
    ),
    "benchmark": pa.schema({"item_id": "int64", "text": "str"}),
    "labels": pa.schema({"doc_id": "int64", "quality": "int32", "toxic": "int32"}),
    "pages": pa.schema({"page_id": "int64", "url": "str", "html": "str"}),
}
# Names that collide with the operators' intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row_key _key _KEY_ count words names row _pii _measures a.b".split()
)
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu".split()


def prose(seed: int, n_words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two WORDS",
    "ÀÉ Straße İ 日本語 😀 no\u00a0break \x00 \x1c\x85",
    "x" * 70_000,
    "again " * 300,
    prose(-1, 30_000),
]


def table(name: str, rows: Iterable[tuple]) -> pa.Table:
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_corpus_df(
    spark: SparkSession, name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame, padding short rows with nulls and appending `CONFLICTING_COLUMNS`."""
    arrow_table = table(name, rows)
    for column in CONFLICTING_COLUMNS:
        arrow_table = arrow_table.append_column(
            column, pa.array(["kept"] * len(arrow_table), pa.string())
        )
    return spark.createDataFrame(arrow_table)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_corpus_df(spark, "documents", enumerate(texts))


def assert_preserves_other_columns(result_df: DataFrame) -> None:
    passthrough_df = result_df.select(
        *(f"`{column}`" for column in CONFLICTING_COLUMNS)
    )
    assert set(to_multiset(passthrough_df)) == {("kept",) * len(CONFLICTING_COLUMNS)}


def write_corpus(data_dir: Path, **tables: Iterable[tuple]) -> str:
    for name in SCHEMAS:
        pq.write_table(table(name, tables.get(name, [])), data_dir / f"{name}.parquet")
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        ids = [
            str(row[0])
            for row in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        checksums = [zlib.crc32(doc_id.encode()) for doc_id in ids]
        connection.sql(
            f"CREATE MACRO crc32(id) AS ({checksums}::BIGINT[])[list_position({ids}, id)]"
        )
        return connection.sql(query).to_arrow_table()
