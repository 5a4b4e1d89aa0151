"""End-to-end CLI tests covering the lifecycle of a trip table."""

import pyarrow.parquet as pq

from tests.helpers import (
    at,
    to_multiset,
    insert,
    line,
    raw,
    collect_records,
    trip,
    to_trip_multiset,
    write_tables,
)
from tripflow.cli import main
from tripflow.queries.catalog import all_queries
from tripflow.schemas import TRIPS


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_migrate_insert_stream_update_repair_and_export(store, tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    export_path.write_text("\r\n".join(["HEADER", line(raw(0, 30)), line(raw(20, 60))]))
    inserts_dir = write_tables(
        tmp_path / "first", trip_inserts=[insert(1, 50, 70), insert(2, 70, 80)]
    )
    stream_dir = write_tables(
        tmp_path / "feed", trip_inserts=[insert(3, 80, 90), insert(4, 100, 110)]
    )
    updates_dir = write_tables(
        tmp_path / "updates", trip_updates=[(1, 1, at(0), False, 2, at(75))]
    )

    assert run("migrate", export_path, store.path, "--strict") == 0
    assert "commit 1, trips: 1 rows" in capsys.readouterr().out
    assert run("migrate", export_path, store.path) == 0
    assert "nothing to do" in capsys.readouterr().out
    assert run("insert", "in-order", inserts_dir, store.path, "--job", "monday") == 0
    assert run("stream", "guard", stream_dir, store.path, "--until-idle") == 0
    assert run("update", updates_dir, store.path, "--job", "corrections") == 0
    assert run("compact", "trips", store.path) == 0
    assert run("repair", store.path, "--job", "repair") == 0
    assert run("show", "trips", store.path, "--output", tmp_path / "out") == 0
    assert to_trip_multiset(
        collect_records(pq.read_table(tmp_path / "out"))
    ) == to_multiset([trip(0, 80), trip(100, 110)])


def test_migrates_text_file_and_validates_later_writes(store, tmp_path, capsys):
    duplicate_keys = [
        raw(0, end, user=1, dest_station=str(end)) for end in (30, 10, 20)
    ]
    split_chain = [
        raw(*span, user=2) for span in [(0, 20), (10, 90), (15, 25), (40, 50)]
    ]
    nested = [raw(0, 60, user=3), raw(10, 20, user=3)]
    duplicates_with_tie = [raw(0, end, user=4) for end in (50, 9, 7, 50, 8)]
    rows = duplicate_keys + split_chain + nested + duplicates_with_tie
    export_path = tmp_path / "export.csv"
    append_path = tmp_path / "export (copy).txt"
    export_path.write_bytes(
        "".join(f"{text}\r\n" for text in ["HEADER", *map(line, rows)]).encode()
    )
    append_path.write_text(
        f"HEADER\n{line(raw(20, 30))}\n{line(raw(40, 50))}\n".replace(";", "|")
    )
    inserts_dir = write_tables(
        tmp_path / "load", trip_inserts=[insert(1, 70, 80), insert(2, 50, 60)]
    )

    assert run("migrate", export_path, store.path, "--strict") == 0
    assert run("migrate", append_path, store.path, "--separator", "|") == 1
    assert run("append", append_path, store.path, "--separator", "|", "--strict") == 1
    assert run("append", append_path, store.path, "--separator", "|") == 0
    assert run("insert", "all", inserts_dir, store.path, "--job", "monday") == 1
    assert capsys.readouterr().err.endswith("the first is arrival 2: overlaps_stored\n")
    migrated = [
        trip(0, 20, dest_station=20),
        trip(0, 25, 2),
        trip(40, 50, 2),
        trip(0, 20, 3),
    ]
    assert to_trip_multiset(store.read(TRIPS)) == to_multiset(
        [*migrated, trip(0, 8, 4), trip(40, 50)]
    )


def test_versions_and_monthly_files(store, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        raw_trips=[raw(0, 10)],
        trip_updates=[(5, 1, at(0), False, 2, at(20))],
    )
    export_path = f"{tables_dir}/raw_trips.parquet"
    updates_path = f"{tables_dir}/trip_updates.parquet"
    assert run("migrate", export_path, store.path, "--parquet") == 0
    assert run("versions", updates_path, store.path, "--job", "history") == 0
    assert (
        run("update", updates_path, store.path, "--job", "corrections", "--guarded")
        == 0
    )
    assert run("rewind", store.path, 4, "--output", tmp_path / "before") == 0
    assert run("months", export_path, store.path, tmp_path / "months", "--parquet") == 0
    assert to_trip_multiset(
        collect_records(pq.read_table(tmp_path / "before"))
    ) == to_multiset([trip(0, 10)])
    (march_file,) = (tmp_path / "months" / "month=202303").rglob("*.txt")
    _, *lines = march_file.read_text().splitlines()
    assert lines == ["202303;1;26/03/2023 00:00:00;1;NORTH;2;SOUTH;0H 20MIN 0SEG;"]


def test_lists_and_runs_queries(spark, sample_dir, capsys):
    assert run("list") == 0
    assert len(capsys.readouterr().out.splitlines()) == len(all_queries())
    assert run("query", "duration_shapes", sample_dir) == 0
    assert "passes_filter" in capsys.readouterr().out


def test_errors_are_reported_in_one_line(store, capsys):
    assert run("show", "trips", store.path) == 1
    assert capsys.readouterr().err.endswith("holds no table trips\n")
