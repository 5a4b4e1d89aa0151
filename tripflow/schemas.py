"""Declared schemas of the tables that the jobs read and write.

Timestamps are wall-clock times without a zone, so no result depends on the session's time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class Table:
    """A table definition: name, ordered column types and optional primary key."""

    name: str
    types: Mapping[str, str]
    key: tuple[str, ...] = ()
    # Columns that a writer may omit; they default to null.
    optional: tuple[str, ...] = ()
    # Sort order within a monthly partition, enabling data skipping for filters on these columns.
    layout: tuple[str, ...] = ()
    # A timestamp column in the key, plus the end timestamp if any. Determines the month partition.
    span: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


# The nine export fields, in the order they appear in a delivered line.
RAW_COLUMNS = (
    "period_code",
    "user_id",
    "start_ts",
    "origin_station",
    "origin_name",
    "dest_station",
    "dest_name",
    "duration",
    "created_on",
)

_RAW_TYPES = dict.fromkeys(RAW_COLUMNS, "string")
_COMMON_TRIP_TYPES = {
    "period_code": "string",
    "user_id": "bigint",
    "start_ts": "timestamp_ntz",
    "origin_station": "bigint",
    "dest_station": "bigint",
}
_RIDE_TYPES = {**_COMMON_TRIP_TYPES, "duration_s": "bigint"}
_TRIP_TYPES = {**_COMMON_TRIP_TYPES, "end_ts": "timestamp_ntz"}

# A ride is a cleaned export row and has a duration. A trip has an end timestamp instead.
RIDE_COLUMNS = tuple(_RIDE_TYPES)
TRIP_COLUMNS = tuple(_TRIP_TYPES)
TRIP_KEY = ("user_id", "start_ts")

# Inputs.

RAW_TRIPS = Table("raw_trips", _RAW_TYPES)
EXPORT_LINES = Table(
    "export_lines", {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
)
STORED_TRIPS = Table("stored_trips", _TRIP_TYPES, TRIP_KEY)
TRIP_INSERTS = Table(
    "trip_inserts",
    {
        "arrival": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        **_TRIP_TYPES,
    },
)
TRIP_UPDATES = Table(
    "trip_updates",
    {
        "update_id": "bigint",
        "user_id": "bigint",
        "start_ts": "timestamp_ntz",
        "cancelled": "boolean",
        "dest_station": "bigint",
        "end_ts": "timestamp_ntz",
    },
)
TRIP_LOOKUPS = Table(
    "trip_lookups",
    {"lookup_id": "bigint", "user_id": "bigint", "at_ts": "timestamp_ntz"},
)

# The live table. Its last six columns record provenance and are null where they do not apply:
# the source file, the insert batch, the insert's arrival number, the last update, the number of
# rows that a repair merged into this one, and the job that appended its export.

_PROVENANCE_TYPES = {
    **dict.fromkeys(
        ("file_id", "batch_id", "arrival", "last_update_id", "n_trips"), "bigint"
    ),
    "export_job": "string",
}
TRIPS = Table(
    "trips",
    {**_TRIP_TYPES, **_PROVENANCE_TYPES},
    TRIP_KEY,
    optional=tuple(_PROVENANCE_TYPES),
    layout=TRIP_KEY,
    span=("start_ts", "end_ts"),
)

# Other outputs.

STAGED_EXPORTS = Table("staged_exports", {"file_id": "bigint", **_RAW_TYPES})
STAGED_RIDES = Table(
    "staged_rides", {"file_id": "bigint", **_RIDE_TYPES}, optional=("file_id",)
)
FILE_TRIPS = Table(
    "file_trips", {"file_id": "bigint", **_TRIP_TYPES}, ("file_id", *TRIP_KEY)
)
RIDES_BY_DURATION = Table("rides_by_duration", {"place": "bigint", **_RIDE_TYPES})
TRIPS_BY_START = Table(
    "trips_by_start", {"place": "bigint", "user_place": "bigint", **_TRIP_TYPES}
)
TRIP_VERSIONS = Table(
    "trip_versions",
    {
        **_TRIP_TYPES,
        **dict.fromkeys(("version_no", "opened_by", "closed_by"), "bigint"),
        "cancelled": "boolean",
    },
    (*TRIP_KEY, "version_no"),
)

# Quarantined and rejected records, with reasons.

QUARANTINE = Table("quarantine", {**_RAW_TYPES, "reason": "string"})
BAD_LINES = Table(
    "bad_lines",
    {
        "file_id": "bigint",
        "path": "string",
        "line_no": "bigint",
        "line_text": "string",
        "reason": "string",
    },
)
FILE_OUTCOMES = Table(
    "file_outcomes",
    {
        "file_id": "bigint",
        "outcome": "string",
        "n_trips": "bigint",
        "n_table": "bigint",
        "delivery": "string",
        "action": "string",
    },
    optional=("n_trips", "n_table"),
)
REFUSED_INSERTS = Table(
    "refused_inserts",
    {**TRIP_INSERTS.types, "reason": "string"},
    optional=("batch_id", "received_at"),
)
REFUSED_BATCHES = Table(
    "refused_batches", {"batch_id": "bigint", "n_rows": "bigint", "reason": "string"}
)
REFUSED_TRIPS = Table("refused_trips", {**_TRIP_TYPES, "reason": "string"})
REFUSED_UPDATES = Table("refused_updates", {**TRIP_UPDATES.types, "reason": "string"})

# Tables maintained by the streaming jobs.

LAST_ARRIVAL = Table("last_arrival", {"arrival": "bigint"})
RECEIVED_RIDES = Table(
    "received_rides", _RIDE_TYPES, layout=TRIP_KEY, span=("start_ts",)
)
COUNTED_TRIPS = Table(
    "counted_trips",
    {
        column: data_type
        for column, data_type in _TRIP_TYPES.items()
        if column != "period_code"
    },
    span=("start_ts",),
)
WINNERS = Table(
    "winners",
    {
        **_RIDE_TYPES,
        "n_rows": "bigint",
        "shorter": "struct<period_code: string, origin_station: bigint,"
        " dest_station: bigint, duration_s: bigint>",
    },
    TRIP_KEY,
    span=("start_ts",),
)
INSERT_HOURS = Table(
    "insert_hours",
    {
        "hour_start": "timestamp_ntz",
        "n_rows": "bigint",
        "n_invalid": "bigint",
        "n_late": "bigint",
        "n_conflicts": "bigint",
    },
    ("hour_start",),
    span=("hour_start",),
)
STATION_HOURS = Table(
    "station_hours",
    {
        "station_id": "bigint",
        "hour_start": "timestamp_ntz",
        "n_pickups": "bigint",
        "n_returns": "bigint",
    },
    ("station_id", "hour_start"),
    span=("hour_start",),
)
