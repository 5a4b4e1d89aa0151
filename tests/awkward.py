"""Small synthetic input tables with edge cases and deliberately corrupt records.

Timestamps are drawn from a coarse grid, so trips are often adjacent, nested, duplicated or aligned
to the hour. The grid covers a DST gap, a year boundary and the 1900 lower bound. The data is
skewed: one user has a third of the rows, and one key is heavily duplicated.
"""

import random
from datetime import datetime, timedelta

from tests.helpers import Insert, Raw, Trip, line, raw

KIOSK_USER_ID = 1000

_BASE_TIMESTAMPS = [
    datetime(2023, 3, 26),
    datetime(2023, 12, 31, 18),
    datetime(1899, 12, 31, 20),
]
_DURATIONS_MIN = [0, 5, 5, 10, 10, 15, 20, 30, 60, 65, 360]
_PERIOD_CODES = [
    "202303",
    "202303",
    "202312",
    "202313",
    "57",
    "",
    " 202303",
    "ñ",
    "\U0001f6b2",
    None,
]
_STATION_NAMES = [
    "NORTH",
    " NORTH ",
    "north",
    "CAÑADA",
    "CAN\u0303ADA",
    "A;B",
    'SAY "HI"',
    "",
    "  ",
    None,
]
_EDGE_CASE_IDS = [
    " 2",
    "+2",
    "002\t",
    "-3",
    "2147483648",
    "2.0",
    "\uff12",
    "x",
    "",
    "\x012",
    None,
]
_EDGE_CASE_FIELDS = {
    "user_id": _EDGE_CASE_IDS,
    "origin_station": _EDGE_CASE_IDS,
    "dest_station": _EDGE_CASE_IDS,
    "start_ts": [
        "26/3/2023 2:30",
        " 2023-03-26 02:30:15\n",
        "2023-03-26",
        "31/02/2023 04:05",
        "26/03/2023 24:00",
        "2023-3-26",
        "01/01/1900 00:00",
        "",
        None,
    ],
    "duration": [
        "1h 2m 3s",
        "30H 90MIN 75SEG",
        "0H -4MIN 0SEG",
        "H MIN SEG",
        "0H 0MIN 1234567SEG",
        "0h 4min 1seg",
        "0H 4MIN 1SEG\n",
        "",
        None,
    ],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    stored = list(
        {(row.user_id, row.start_ts): row for row in _generate_trips(rng, 200)}.values()
    )
    return {
        "raw_trips": _generate_raw_rows(rng),
        "export_lines": _generate_export_lines(rng),
        "stored_trips": stored,
        "trip_inserts": _generate_inserts(rng, stored),
        "trip_updates": _generate_updates(rng, stored),
        "trip_lookups": _generate_lookups(rng, stored),
    }


def _generate_trips(rng: random.Random, count: int, days_later: int = 0) -> list[Trip]:
    trips = []
    for _ in range(count):
        (base_ts,) = rng.choices(_BASE_TIMESTAMPS, [6, 3, 1])
        start = base_ts + timedelta(days=days_later, minutes=5 * rng.randrange(150))
        duration = timedelta(minutes=rng.choice(_DURATIONS_MIN))
        duration += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
        jitter = timedelta(microseconds=rng.choice([0] * 6 + [1, 400_000]))
        user = KIOSK_USER_ID if rng.random() < 0.35 else rng.randrange(1, 16)
        stations = rng.randrange(1, 5), rng.randrange(1, 6)
        trips.append(
            Trip(
                rng.choice(_PERIOD_CODES),
                user,
                start - jitter,
                *stations,
                start + duration,
            )
        )
    return trips


def _to_raw_row(rng: random.Random, trip: Trip) -> Raw:
    minutes = (trip.end_ts - trip.start_ts) // timedelta(minutes=1)
    return Raw(
        trip.period_code,
        str(trip.user_id),
        f"{trip.start_ts:%d/%m/%Y %H:%M}",
        str(trip.origin_station),
        rng.choice(_STATION_NAMES),
        str(trip.dest_station),
        f"DOCK {trip.dest_station // 2}",
        f"{minutes // 60}H {minutes % 60}MIN 0SEG",
        rng.choice(["01/01/2020", "", None]),
    )


def _generate_raw_rows(rng: random.Random) -> list[Raw]:
    rows = [_to_raw_row(rng, trip) for trip in _generate_trips(rng, 400)]
    edge_cases = [
        raw(**{field: value})
        for field, values in _EDGE_CASE_FIELDS.items()
        for value in values
    ]
    hot_key_rows = [
        raw(30, rng.choice([35, 40]), user=3, period_code=code)
        for code in _PERIOD_CODES * 6
    ]
    return (
        rows + rng.sample(rows, 30) + edge_cases + hot_key_rows + [Raw(*[None] * 9)] * 2
    )


def _generate_export_lines(rng: random.Random) -> list[tuple]:
    def to_quoted_line(row: Raw) -> str:
        return ";".join(
            "" if f is None else '"' + f.replace('"', '""') + '"' for f in row
        )

    def generate_valid_lines(count: int, days_later: int) -> list[str]:
        trips = [
            row
            for row in _generate_trips(rng, count, days_later)
            if row.start_ts.year > 1900
        ]
        return [
            to_quoted_line(_to_raw_row(rng, row)) + rng.choice(["\r", ""])
            for row in trips
        ]

    first_file = generate_valid_lines(150, 10)
    valid_line = line(raw(user=77))
    files = [
        first_file,
        first_file,
        [],
        first_file[:20] + generate_valid_lines(5, 20),
        generate_valid_lines(30, 0),
    ]
    files += [generate_valid_lines(5, 20) for _ in range(8)]
    for bad_line in [
        "",
        "\r",
        valid_line + ";",
        valid_line[7:],
        '"' + valid_line,
        valid_line + 'x"',
        line(raw(user_id="x")),
    ]:
        files.append([*generate_valid_lines(3, 30), bad_line, valid_line])
    files.append(
        [line(raw(duration="n/a")), line(raw(user=78, origin_name="A\rB")) + "\r\r"]
    )
    headers = ["\ufeffPERIOD;USER\r", "", valid_line, '"']
    return [
        (10 * file_no, line_no, text)
        for file_no, lines in enumerate(files, start=1)
        for line_no, text in enumerate([headers[file_no % 4], *lines], start=1)
    ]


def _generate_inserts(rng: random.Random, stored: list[Trip]) -> list[Insert]:
    new_trips = _generate_trips(rng, 150, days_later=3)
    long_trip = stored[0]._replace(
        user_id=KIOSK_USER_ID, start_ts=datetime(1970, 1, 1), end_ts=_BASE_TIMESTAMPS[1]
    )
    trips_with_nulls = [
        new_trips[0]._replace(**{column: None}) for column in Trip._fields
    ]
    negative_duration_trip = new_trips[1]._replace(
        end_ts=new_trips[1].start_ts - timedelta(microseconds=1)
    )
    trips = (
        _generate_trips(rng, 100)
        + new_trips
        + [new_trips[2]] * 45
        + stored[:10]
        + trips_with_nulls
    )
    trips += [long_trip, negative_duration_trip, Trip(*[None] * 6)]
    rng.shuffle(trips)
    inserts, batch_id = [], 0
    for i, trip in enumerate(trips):
        batch_id += 5 * (rng.random() < 0.6)
        received_ts = _BASE_TIMESTAMPS[0] + timedelta(
            days=1, minutes=10 * rng.randrange(60)
        )
        inserts.append(Insert(3 * i, batch_id, received_ts, *trip))
    return inserts


def _generate_updates(rng: random.Random, stored: list[Trip]) -> list[tuple]:
    updates = []
    for trip in (
        rng.choices(stored[:60], k=120) + [stored[61]] * 50 + _generate_trips(rng, 5, 9)
    ):
        end = trip.start_ts + timedelta(minutes=rng.choice([-5, *_DURATIONS_MIN]))
        values = [trip.user_id, trip.start_ts, rng.randrange(1, 6), end]
        user, start, dest, end = (
            None if rng.random() < 0.05 else value for value in values
        )
        updates.append(
            (user, start, trip != stored[61] and rng.random() < 0.1, dest, end)
        )
    rng.shuffle(updates)
    return [(7 * i, *update) for i, update in enumerate(updates)]


def _generate_lookups(rng: random.Random, stored: list[Trip]) -> list[tuple]:
    lookups = [
        (None, None),
        (None, _BASE_TIMESTAMPS[0]),
        (404, None),
        (404, _BASE_TIMESTAMPS[0]),
        (KIOSK_USER_ID, None),
    ] * 2
    for trip in rng.choices(stored, k=80):
        jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 1]))
        lookups.append(
            (trip.user_id, rng.choice([trip.start_ts, trip.end_ts]) + jitter)
        )
    return [(i, *lookup) for i, lookup in enumerate(lookups)]
