"""Run the jobs and reports from the command line."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException, StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tripflow import schemas
from tripflow.errors import TripflowError
from tripflow.functions.delimited import SEPARATOR
from tripflow.operators.versions import trips_as_of
from tripflow.plans import deliveries, inserts, maintenance, migration
from tripflow.plans.monthly_files import publish_monthly_files
from tripflow.queries.catalog import all_queries
from tripflow.reports.stations import resolve_station_names
from tripflow.schemas import (
    RAW_TRIPS,
    TRIP_INSERTS,
    TRIP_UPDATES,
    TRIP_VERSIONS,
    TRIPS,
    Table,
)
from tripflow.session import build_session
from tripflow.sources.deliveries import read_exports, stream_lines
from tripflow.sources.store import Store, derive_job_name
from tripflow.sources.tables import read_parquet_stream, read_parquet
from tripflow.streaming.exports import dedupe_rides, load_exports, migrate_continuously
from tripflow.streaming.inserts import (
    count_station_hours,
    guard_inserts,
    monitor_inserts,
)

_TABLES = {
    table.name: table for table in vars(schemas).values() if isinstance(table, Table)
}
_FILE_JOBS = {
    "load": deliveries.load_files,
    "migrate": deliveries.migrate_files,
    "append": deliveries.append_files,
}
_INSERT_JOBS = {
    "all": inserts.insert_all,
    "in-order": inserts.insert_in_order,
    "batches": inserts.insert_batches,
    "by-key": inserts.insert_by_key,
    "backfill": inserts.backfill,
    "merge": inserts.merge_inserts,
}
_EXPORT_STREAMS = {"dedupe": dedupe_rides, "migrate": migrate_continuously}
_INSERT_STREAMS = {
    "guard": guard_inserts,
    "monitor": monitor_inserts,
    "station-hours": count_station_hours,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.run(arguments)
    except (TripflowError, AnalysisException, StreamingQueryException) as error:
        print(f"tripflow: {error}", file=sys.stderr)
        return 1
    return 0


def _list(_: Namespace) -> None:
    """List the queries."""
    for name, query in all_queries().items():
        print(f"{name:26} {inspect.getdoc(query)}")


def _query(arguments: Namespace) -> None:
    """Run a query on a folder of input tables."""
    query = all_queries()[arguments.name]
    if arguments.store and "store_dir" not in inspect.signature(query).parameters:
        raise TripflowError(
            f"{arguments.name} publishes nothing; use --output to keep its result"
        )
    options = {"store_dir": arguments.store} if arguments.store else {}
    _write_or_show(
        query(_get_or_create_session(), arguments.data_dir, **options), arguments.output
    )


def _migrate(arguments: Namespace) -> None:
    """Create the trip table from an export."""
    with _open_store_and_report(arguments) as store:
        raw = _read_export(arguments)
        migration.migrate(
            raw, store, strict=arguments.strict, job=derive_job_name("migrate", raw)
        )


def _append(arguments: Namespace) -> None:
    """Migrate a further export, of any name, and append its trips through the overlap guard."""
    with _open_store_and_report(arguments) as store:
        migration.append_export(_read_export(arguments), store, strict=arguments.strict)


def _files(arguments: Namespace) -> None:
    """Take in the new files of a landing folder, each whole or not at all."""
    with _open_store_and_report(arguments) as store:
        _FILE_JOBS[arguments.how](arguments.landing, store)


def _insert(arguments: Namespace) -> None:
    """Offer a Parquet table of inserts to the trip table."""
    with _open_store_and_report(arguments) as store:
        offered = read_parquet(store.spark, arguments.inserts, TRIP_INSERTS)
        _INSERT_JOBS[arguments.how](offered, store, job=arguments.job)


def _update(arguments: Namespace) -> None:
    """Apply a Parquet table of corrections to the trip table."""
    with _open_store_and_report(arguments) as store:
        updates = read_parquet(store.spark, arguments.updates, TRIP_UPDATES)
        maintenance.apply_updates(
            updates, store, job=arguments.job, guarded=arguments.guarded
        )


def _versions(arguments: Namespace) -> None:
    """Publish the versions that a Parquet table of corrections gives the present trips."""
    with _open_store_and_report(arguments) as store:
        updates = read_parquet(store.spark, arguments.updates, TRIP_UPDATES)
        maintenance.publish_versions(
            updates, store.read(TRIPS), store, job=arguments.job
        )


def _rewind(arguments: Namespace) -> None:
    """Show or export the trips as they stood after an update, from the published versions."""
    store = _store(arguments)
    if not store.has_table(TRIP_VERSIONS):
        raise TripflowError(f"{store.path} holds no table {TRIP_VERSIONS.name}")
    _write_or_show(
        trips_as_of(store.read(TRIP_VERSIONS), arguments.update_id), arguments.output
    )


def _months(arguments: Namespace) -> None:
    """Write the trips as monthly export files, with the station names of an export."""
    names = resolve_station_names(_read_export(arguments))
    publish_monthly_files(_store(arguments).read(TRIPS), names, arguments.folder)


def _repair(arguments: Namespace) -> None:
    """Merge the overlapping trips in the trip table."""
    with _open_store_and_report(arguments) as store:
        maintenance.repair_overlaps(store, job=arguments.job)


def _stream(arguments: Namespace) -> None:
    """Run a streaming job on the files that appear in a folder."""
    store = _store(arguments)
    how = arguments.how
    until_idle = arguments.until_idle
    if how == "load":
        lines = stream_lines(store.spark, arguments.feed, arguments.max_files)
        query = load_exports(lines, store, until_idle=until_idle)
    elif how in _EXPORT_STREAMS:
        raw = read_parquet_stream(
            store.spark, arguments.feed, RAW_TRIPS, arguments.max_files
        )
        query = _EXPORT_STREAMS[how](raw, store, until_idle=until_idle)
    else:
        offered = read_parquet_stream(
            store.spark, arguments.feed, TRIP_INSERTS, arguments.max_files
        )
        options = (
            {"allow_stragglers": arguments.allow_stragglers} if how == "guard" else {}
        )
        query = _INSERT_STREAMS[how](offered, store, until_idle=until_idle, **options)
    query.awaitTermination()


def _show(arguments: Namespace) -> None:
    """Show or export a table of a store."""
    _write_or_show(
        _store(arguments).read(_get_existing_table(arguments)), arguments.output
    )


def _compact(arguments: Namespace) -> None:
    """Rewrite a table that many jobs have added to, so that it reads faster."""
    with _open_store_and_report(arguments) as store:
        store.compact(_get_existing_table(arguments))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tripflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *paths: str, **choices: Sequence[str]
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for argument, allowed in choices.items():
            added.add_argument(
                argument, choices=allowed, metavar=argument, help=", ".join(allowed)
            )
        for path in paths:
            added.add_argument(path)
        return added

    command(_list)
    query = command(_query, "data_dir", name=list(all_queries()))
    query.add_argument(
        "--store", help="where the query publishes; by default a scratch folder"
    )
    migrate = command(_migrate, "export", "store")
    append = command(_append, "export", "store")
    migrate.add_argument("--strict", action="store_true", help="fail on a faulty row")
    append.add_argument(
        "--strict", action="store_true", help="fail on a faulty row or an overlap"
    )
    for reader in (migrate, append, command(_months, "export", "store", "folder")):
        reader.add_argument(
            "--separator", default=SEPARATOR, help="the character between fields"
        )
        reader.add_argument(
            "--parquet", action="store_true", help="the export is a staging table"
        )
    command(_files, "landing", "store", how=list(_FILE_JOBS))
    insert = command(_insert, "inserts", "store", how=list(_INSERT_JOBS))
    update = command(_update, "updates", "store")
    versions = command(_versions, "updates", "store")
    update.add_argument(
        "--guarded", action="store_true", help="refuse what creates an overlap"
    )
    for change in (insert, update, versions, command(_repair, "store")):
        change.add_argument(
            "--job", required=True, help="a name; each name is applied only once"
        )
    stream = command(
        _stream, "feed", "store", how=["load", *_EXPORT_STREAMS, *_INSERT_STREAMS]
    )
    stream.add_argument(
        "--until-idle", action="store_true", help="stop when nothing is waiting"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one increment")
    stream.add_argument(
        "--allow-stragglers",
        action="store_true",
        help="guard inserts that come out of order too",
    )
    rewind = command(_rewind, "store")
    rewind.add_argument("update_id", type=int)
    for result in (query, rewind, command(_show, "store", table=list(_TABLES))):
        result.add_argument(
            "--output", help="write the rows to this new Parquet folder"
        )
    command(_compact, "store", table=list(_TABLES))
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _read_export(arguments: Namespace) -> DataFrame:
    if arguments.parquet:
        return read_parquet(_get_or_create_session(), arguments.export, RAW_TRIPS)
    return read_exports(
        _get_or_create_session(), arguments.export, separator=arguments.separator
    ).drop("file_id")


def _store(arguments: Namespace) -> Store:
    return Store(_get_or_create_session(), arguments.store)


@contextmanager
def _open_store_and_report(arguments: Namespace) -> Iterator[Store]:
    """Open the store, and say afterwards what has been published to it."""
    store = _store(arguments)
    n_before = len(store.parts())
    yield store
    published = store.parts()[n_before:]
    for part in published:
        n_rows = store.spark.read.schema("removed boolean").parquet(part.path).count()
        print(f"commit {part.number}, {part.table}: {n_rows} rows ({part.change})")
    if not published:
        print("nothing to do: this has been published before")


def _get_existing_table(arguments: Namespace) -> Table:
    table = _TABLES[arguments.table]
    if not _store(arguments).has_table(table):
        raise TripflowError(f"{arguments.store} holds no table {table.name}")
    return table


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)
