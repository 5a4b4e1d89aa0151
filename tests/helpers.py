"""Helpers for building small tables and comparing results. All trip data is synthetic."""

from collections import Counter, namedtuple
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.schemas import Table

INPUT_TABLES = {
    table.name: table
    for table in (
        schemas.RAW_TRIPS,
        schemas.EXPORT_LINES,
        schemas.STORED_TRIPS,
        schemas.TRIP_INSERTS,
        schemas.TRIP_UPDATES,
        schemas.TRIP_LOOKUPS,
    )
}
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

Raw = namedtuple("Raw", schemas.RAW_COLUMNS)
Trip = namedtuple("Trip", schemas.TRIP_COLUMNS)
Insert = namedtuple("Insert", schemas.TRIP_INSERTS.columns)

BASE_TIMESTAMP = datetime(2023, 3, 26)


def at(minute: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(minutes=minute)


def trip(start: float, end: float, user: int = 1, **overrides: object) -> Trip:
    """Build a trip with `start` and `end` given in minutes after `BASE_TIMESTAMP`."""
    return Trip("202303", user, at(start), 1, 2, at(end))._replace(**overrides)


def raw(start: int = 0, end: int = 10, user: int = 1, **overrides: str | None) -> Raw:
    """Build the raw export row corresponding to `trip(start, end, user)`."""
    start_ts = f"{at(start):%d/%m/%Y %H:%M}"
    duration = f"0H {end - start}MIN 0SEG"
    row = Raw(
        "202303",
        str(user),
        start_ts,
        "1",
        "NORTH",
        "2",
        "SOUTH",
        duration,
        "01/01/2020",
    )
    return row._replace(**overrides)


def insert(
    arrival: int,
    start: float,
    end: float,
    user: int = 1,
    batch: int | None = None,
    **overrides,
) -> Insert:
    batch_id = arrival if batch is None else batch
    return Insert(arrival, batch_id, at(end), *trip(start, end, user))._replace(
        **overrides
    )


def line(row: Raw) -> str:
    return ";".join(field or "" for field in row)


def to_arrow(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.types.items()}
    )
    return pa.Table.from_pylist([dict(zip(table.columns, row)) for row in rows], schema)


def create_df(spark: SparkSession, table: Table, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(to_arrow(table, rows), table.ddl)


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow(INPUT_TABLES[name], rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def sql(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_TABLES:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def collect_records(rows: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as named tuples."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    record_type = namedtuple("Record", table.column_names, rename=True)
    return [
        record_type(*row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def load(data_dir: str, table: Table) -> list[tuple]:
    return collect_records(pq.read_table(f"{data_dir}/{table.name}.parquet"))


def to_multiset(rows: DataFrame | pa.Table | Iterable[Sequence]) -> Counter:
    """Convert the rows to a multiset for order-insensitive comparison."""
    return Counter(
        map(
            tuple,
            collect_records(rows) if isinstance(rows, DataFrame | pa.Table) else rows,
        )
    )


def to_trip_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Project the rows onto the six trip columns and return them as a multiset."""
    records = collect_records(rows) if isinstance(rows, DataFrame) else rows
    return to_multiset(
        [getattr(row, column) for column in Trip._fields] for row in records
    )


def assert_matches_sql(result_df: DataFrame, data_dir: str, query: str) -> None:
    actual = result_df.toArrow()
    expected = sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra and not missing
    ), f"surplus {[*extra][:3]}, lacking {[*missing][:3]}"
