"""Delivered files, from text to tables. The broken lines are made up for the tests."""

import bz2
import csv
import gzip
from pathlib import Path

import pytest

from tests.helpers import to_multiset, create_df, line, raw, trip, to_trip_multiset
from tripflow.errors import BadRowsError, DeliveryError
from tripflow.plans.deliveries import append_files, load_files, migrate_files
from tripflow.plans.migration import adopt_trips
from tripflow.schemas import (
    BAD_LINES,
    FILE_OUTCOMES,
    FILE_TRIPS,
    STAGED_EXPORTS,
    STORED_TRIPS,
    TRIPS,
)
from tripflow.sources.deliveries import parse_lines, read_exports, read_lines


@pytest.fixture
def landing(tmp_path) -> Path:
    landing_dir = tmp_path / "landing 2024"
    landing_dir.mkdir()
    return landing_dir


def write_landing_file(
    landing_dir: Path,
    file_id: int,
    *rows,
    header: str = "\ufeffHEADER",
    end: str = "\r\n",
):
    lines = [header, *(row if isinstance(row, str) else line(row) for row in rows)]
    (landing_dir / f"trips {file_id} [final+].csv").write_bytes(
        (end.join(lines) + end).encode()
    )


def test_line_numbers_are_continuous_across_file_splits(spark, landing, configure):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    write_landing_file(landing, 7, *map(str, range(2, 2001)), header="1", end="\n")
    lines_df = read_lines(spark, str(landing))
    assert lines_df.rdd.getNumPartitions() > 5
    numbered_df = parse_lines(lines_df, lambda df: df).select(
        "file_id", "line_no", "line_text"
    )
    assert to_multiset(numbered_df) == to_multiset(
        (7, line_no, str(line_no)) for line_no in range(1, 2001)
    )


def test_reads_compressed_and_multipart_deliveries(spark, landing):
    (landing / "trips-1.csv.gz").write_bytes(
        gzip.compress(f"H\n{line(raw(user=1))}".encode())
    )
    (landing / "trips-2").mkdir()
    for user in (2, 3):
        (landing / "trips-2" / f"part-{user}.csv").write_text(
            f"H\n{line(raw(user=user))}\n"
        )
    expected = [(1, *raw(user=1)), (2, *raw(user=2)), (2, *raw(user=3))]
    assert to_multiset(read_exports(spark, str(landing))) == to_multiset(expected)


@pytest.mark.parametrize("separator", ["|", "\t"])
def test_fields_round_trip_through_csv_writer(spark, landing, separator):
    rows = [raw(), raw(origin_name=f'a{separator}"b";', dest_name=" \\")]
    with (landing / "trips-1.csv").open("w", newline="") as file:
        csv.writer(file, delimiter=separator).writerows([["HEADER"], *rows])
    assert to_multiset(
        read_exports(spark, str(landing), separator=separator).drop("file_id")
    ) == to_multiset(rows)


def test_read_exports_raises_on_malformed_line(spark, landing):
    write_landing_file(landing, 1, raw(), "too;short")
    with pytest.raises(BadRowsError) as exc_info:
        read_exports(spark, str(landing))
    assert exc_info.value.examples[0].line_no == 3


def test_each_file_loads_atomically(store, landing):
    write_landing_file(landing, 1, raw(), raw(), header=line(raw()))
    write_landing_file(landing, 2, raw(user=2), "", raw(user=3), end="\n")
    write_landing_file(landing, 3)
    write_landing_file(
        landing, 4, raw(user_id="guest", period_code=None), header="", end="\n"
    )
    load_files(str(landing), store)

    assert to_multiset(store.read(STAGED_EXPORTS)) == to_multiset(
        [(1, *raw()), (1, *raw()), (4, *raw(user_id="guest", period_code=None))]
    )
    assert to_multiset(
        store.read(FILE_OUTCOMES).select("file_id", "outcome")
    ) == to_multiset([(1, "loaded"), (2, "malformed"), (3, "loaded"), (4, "loaded")])
    assert to_multiset(store.read(BAD_LINES).drop("path")) == to_multiset(
        [(2, 3, "", "malformed_line")]
    )


def test_each_file_is_migrated_independently(store, landing):
    write_landing_file(landing, 1, raw(0, 30), raw(20, 60), raw(duration="n/a"))
    write_landing_file(landing, 2, raw(50, 70))
    write_landing_file(landing, 3, raw(user=2), raw(start_ts="31/02/2023"))
    migrate_files(str(landing), store)

    assert to_multiset(store.read(FILE_TRIPS)) == to_multiset(
        [(1, *trip(0, 60)), (2, *trip(50, 70))]
    )
    assert to_multiset(
        store.read(FILE_OUTCOMES).select("file_id", "outcome", "n_trips")
    ) == to_multiset([(1, "migrated", 1), (2, "migrated", 1), (3, "faulty", None)])
    assert to_multiset(
        store.read(BAD_LINES).select("line_no", "reason")
    ) == to_multiset([(3, "bad_start")])


def test_append_validates_files_in_order_and_is_idempotent(spark, store, landing):
    adopt_trips(create_df(spark, STORED_TRIPS, [trip(0, 10)]), store)
    write_landing_file(landing, 8, raw(10, 20), raw(100, 110))
    write_landing_file(landing, 9, raw(100, 110), raw(200, 210))
    write_landing_file(landing, 10, raw(205, 220), raw(300, 310))
    write_landing_file(landing, 11, raw(300, 310), raw(user_id="guest"), "too;short")
    append_files(str(landing), store)

    write_landing_file(landing, 12, raw(100, 110), raw(200, 210))
    write_landing_file(landing, 13, raw(300, 310))
    write_landing_file(landing, 14)
    for _ in range(2):
        append_files(str(landing), store)

    assert sorted(
        to_multiset(store.read(FILE_OUTCOMES).drop("delivery", "action")).elements()
    ) == [
        (8, "overlap", 2, 1),
        (9, "appended", 2, 3),
        (10, "overlap", 2, 3),
        (11, "malformed", None, 3),
        (12, "overlap", 2, 3),
        (13, "appended", 1, 4),
        (14, "appended", 0, 4),
    ]
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        trip(m, m + 10) for m in (0, 100, 200, 300)
    )


def test_empty_file_is_skipped_until_it_has_content(store, landing):
    (landing / "trips-1.csv").touch()
    load_files(str(landing), store)
    (landing / "trips-1.csv").write_text(f"HEADER\n{line(raw())}")
    load_files(str(landing), store)
    assert to_multiset(store.read(STAGED_EXPORTS)) == to_multiset([(1, *raw())])


def test_file_name_without_id_raises(store, landing):
    (landing / "trips.csv").write_text("HEADER\n")
    with pytest.raises(DeliveryError, match="number"):
        load_files(str(landing), store)


def test_file_id_ignores_digits_in_extension(store, landing):
    for file_id in (41, 43):
        text = f"HEADER\n{line(raw(user=file_id))}"
        (landing / f"trips-00{file_id}.csv.bz2").write_bytes(
            bz2.compress(text.encode())
        )
        load_files(str(landing), store)
    assert to_multiset(store.read(STAGED_EXPORTS)) == to_multiset(
        (n, *raw(user=n)) for n in (41, 43)
    )


def test_duplicate_delivery_id_raises(store, landing):
    (landing / "trips-2024-07.csv").write_text("HEADER\n")
    load_files(str(landing), store)
    (landing / "trips-2025-07.csv").write_text("HEADER\n")
    with pytest.raises(DeliveryError, match="two deliveries have the id 7"):
        load_files(str(landing), store)


def test_different_job_type_raises_instead_of_skipping_processed_files(store, landing):
    write_landing_file(landing, 1, raw())
    load_files(str(landing), store)
    with pytest.raises(DeliveryError, match="cannot append"):
        append_files(str(landing), store)


def test_multi_split_files_are_written_once_or_rejected_atomically(
    store, landing, configure
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    rows = [raw(user=user) for user in range(40)]
    write_landing_file(landing, 1, *rows, header=line(rows[0]))
    write_landing_file(landing, 2, *rows, "too;short")
    load_files(str(landing), store)
    assert to_multiset(store.read(STAGED_EXPORTS)) == to_multiset(
        (1, *row) for row in rows
    )
    assert to_multiset(
        store.read(BAD_LINES).select("file_id", "line_no")
    ) == to_multiset([(2, 42)])
