"""Read delivered export files as numbered lines.

A delivery is a text file such as `trips-0042.csv.bz2`, or a directory such as `trips-0042/` of
`part-*` files, and is identified by its path. The last number in its name, ignoring extensions, is
its `file_id`; higher IDs were delivered later. The first line of every file is a header. A
delivery must appear atomically, for example by being moved into place; names that start with `_`
or `.` are skipped. Large files are split across tasks.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tripflow.functions.delimited import SEPARATOR
from tripflow.functions.expressions import named_exprs
from tripflow.operators.cleaning import IS_MALFORMED, split_lines
from tripflow.operators.constraints import require_empty
from tripflow.schemas import RAW_COLUMNS
from tripflow.session import setting
from tripflow.sizing import can_broadcast
from tripflow.sources.tables import build_file_stream_reader
from tripflow.staging import stage

# SQL expressions that derive the file path, delivery path and file ID from the `uri` column.
_DECODED_PATH_EXPR = "url_decode(replace(uri, '+', '%2B'))"
_DELIVERY_PATH_EXPR = f"regexp_replace({_DECODED_PATH_EXPR}, '(/part-[^/]*)+$', '')"
_PATH_STEM_EXPR = (
    f"regexp_replace({_DELIVERY_PATH_EXPR}, '([.][A-Za-z][A-Za-z0-9]*)+$', '')"
)
_FILE_ID_EXPR = (
    f"try_cast(regexp_extract({_PATH_STEM_EXPR}, '([0-9]+)[^/0-9]*$', 1) AS BIGINT)"
)
_GLOB_CHAR_PATTERN = r"[][{}*?\\]"

# Only a line feed ends a line, so a stray carriage return stays inside its field.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LINE_WITH_METADATA_EXPRS = (
    "_metadata.file_path AS uri",
    "_metadata.file_block_start AS block",
    "value AS line_text",
)


def read_exports(
    spark: SparkSession, path: str, *, separator: str = SEPARATOR
) -> DataFrame:
    """Read the data lines at or under `path` as `file_id` plus the raw columns, mapped by position.

    Raises `BadRowsError` if any line is malformed.
    """
    lines = scan_exports(spark, path, separator=separator)
    malformed = lines.filter("malformed").select("path", "line_no", "line_text")
    require_empty(malformed, "lines are malformed")
    return lines.selectExpr("file_id", *RAW_COLUMNS)


def scan_exports(
    spark: SparkSession, path: str, *, separator: str = SEPARATOR
) -> DataFrame:
    """Return every data line with its location, text and fields. Fields are null if `malformed`."""
    parsed = parse_lines(read_lines(spark, path), lambda df: split_lines(df, separator))
    return parsed.filter("line_no > 1").selectExpr(
        "file_id",
        "path",
        "line_no",
        "line_text",
        *(f"if({IS_MALFORMED}, NULL, {field}) AS {field}" for field in RAW_COLUMNS),
        f"({IS_MALFORMED}) IS TRUE AS malformed",
    )


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read the lines of the files at or under `paths`, with the metadata `parse_lines` needs."""
    return spark.read.text(paths, **_TEXT_OPTIONS).selectExpr(
        *_LINE_WITH_METADATA_EXPRS
    )


def list_deliveries(spark: SparkSession, directory: str) -> DataFrame:
    """List the `file_id` and `delivery` path of each non-empty file under `directory`."""
    files = spark.read.load(directory, "binaryFile", recursiveFileLookup=True).filter(
        "length > 0"
    )
    uris = files.selectExpr("_metadata.file_path AS uri")
    return uris.selectExpr(
        f"{_FILE_ID_EXPR} AS file_id", f"{_DELIVERY_PATH_EXPR} AS delivery"
    )


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark readers treat the paths literally."""
    return [re.sub(_GLOB_CHAR_PATTERN, r"\\\g<0>", path) for path in paths]


@contextmanager
def data_lines(spark: SparkSession, paths: list[str]) -> Iterator[DataFrame]:
    """Yield the `file_id` and `line_text` of all non-header lines, valid only inside the context.

    Inside the context, each task reads one block of one file. It can therefore detect a header
    without line numbers, and its output belongs to a single delivery.
    """
    block_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with (
        setting(spark, "spark.sql.files.openCostInBytes", block_bytes),
        setting(spark, "spark.sql.files.maxPartitionNum", str(2**31 - 1)),
    ):
        index_in_partition = "monotonically_increasing_id() - shiftleft(bigint(spark_partition_id()), 33)"
        numbered = read_lines(spark, paths).selectExpr(
            "*", f"{index_in_partition} AS place"
        )
        yield numbered.filter("block + place > 0").selectExpr(
            f"{_FILE_ID_EXPR} AS file_id", "line_text"
        )


def stream_lines(
    spark: SparkSession, directory: str, max_files: int | None = None
) -> DataFrame:
    """Stream lines like `read_lines` as files arrive, at most `max_files` files per micro-batch."""
    return (
        build_file_stream_reader(spark, max_files)
        .text(directory, **_TEXT_OPTIONS)
        .selectExpr(*_LINE_WITH_METADATA_EXPRS)
    )


def parse_lines(lines: DataFrame, parse: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply `parse`, which must keep every row, and add `file_id` and `line_no` (1 is the header).

    Files are read and parsed once and the result is staged, so validation and loading see the same
    lines. Each task numbers the lines in its own file blocks; per-block counts give the offsets.
    """
    row_id_exprs = (
        "spark_partition_id() AS task",
        "monotonically_increasing_id() AS serial",
    )
    parsed = stage(parse(lines.selectExpr("*", *row_id_exprs)))
    block_index = stage(_build_block_index(parsed))
    return (
        parsed.join(
            broadcast(block_index) if can_broadcast(block_index) else block_index,
            "task",
        )
        .filter("serial BETWEEN first AND last")
        .selectExpr("*", "first_line_no + serial - first AS line_no")
        .drop("uri", "block", "task", "serial", "first", "last", "first_line_no")
    )


def _build_block_index(lines: DataFrame) -> DataFrame:
    """Return each file block's task, `serial` range, source file and first line number."""
    blocks = lines.groupBy("uri", "block", "task").agg(
        *named_exprs(first="min(serial)", last="max(serial)", size="count(*)")
    )
    return blocks.selectExpr(
        "task",
        "first",
        "last",
        f"{_DECODED_PATH_EXPR} AS path",
        f"{_FILE_ID_EXPR} AS file_id",
        "sum(size) OVER (PARTITION BY uri ORDER BY block) - size + 1 AS first_line_no",
    )
