"""Brute-force reference implementations of the order-dependent rules, to verify the Spark jobs."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from itertools import combinations


def is_valid(row) -> bool:
    required = (
        row.user_id,
        row.start_ts,
        row.end_ts,
        row.origin_station,
        row.dest_station,
    )
    return None not in required and row.end_ts >= row.start_ts


def overlap(a, b) -> bool:
    return a.user_id == b.user_id and a.start_ts <= b.end_ts and b.start_ts <= a.end_ts


class TripHistory:
    def __init__(self, trips: Iterable = ()) -> None:
        self._by_user = defaultdict(list)
        self.add(trips)

    def add(self, trips: Iterable) -> None:
        for trip in trips:
            self._by_user[trip.user_id].append(trip)

    def overlapping(self, trip) -> list:
        return [other for other in self._by_user[trip.user_id] if overlap(trip, other)]

    def blocks(self, trip) -> bool:
        return bool(self.overlapping(trip))


def compute_insert_outcomes(
    inserts: list, stored: list, sort_key: Callable = lambda row: row.arrival
) -> dict:
    """Apply the inserts one at a time in `sort_key` order and return their outcomes by arrival."""
    stored_history = TripHistory(stored)
    accepted_history = TripHistory()
    outcomes = {}
    for row in sorted(filter(is_valid, inserts), key=sort_key):
        if stored_history.blocks(row):
            outcomes[row.arrival] = "overlaps_stored"
        elif accepted_history.blocks(row):
            outcomes[row.arrival] = "overlaps_accepted"
        else:
            outcomes[row.arrival] = "accepted"
            accepted_history.add([row])
    return {row.arrival: outcomes.get(row.arrival, "invalid") for row in inserts}


def accepted(
    inserts: list, stored: list, sort_key: Callable = lambda row: row.arrival
) -> list:
    outcomes = compute_insert_outcomes(inserts, stored, sort_key)
    return [row for row in inserts if outcomes[row.arrival] == "accepted"]


def earliest_end(row) -> tuple:
    return row.end_ts, row.arrival


def find_accepted_batches(
    rows: list, stored: list, batch_col: str = "batch_id"
) -> set[int]:
    """Apply each batch atomically in id order and return the ids of the accepted batches."""
    batches = defaultdict(list)
    history = TripHistory(stored)
    accepted_ids = set()
    for row in rows:
        batches[getattr(row, batch_col)].append(row)
    for batch_id, batch in sorted(batches.items()):
        if not all(map(is_valid, batch)) or any(map(history.blocks, batch)):
            continue
        if not any(overlap(a, b) for a, b in combinations(batch, 2)):
            accepted_ids.add(batch_id)
            history.add(batch)
    return accepted_ids


def apply_guarded_updates(updates: list, stored: list) -> list[tuple]:
    """Return each remaining trip with its last applied update id and its blocked update count."""
    trips_by_key = {(trip.user_id, trip.start_ts): trip for trip in stored}
    last_update_ids, n_blocked = {}, Counter()
    for update in sorted(updates):
        key = update.user_id, update.start_ts
        if key not in trips_by_key:
            continue
        old = trips_by_key[key]
        new = old._replace(dest_station=update.dest_station, end_ts=update.end_ts)
        if update.cancelled:
            del trips_by_key[key]
        elif not is_valid(new):
            continue
        elif any(
            overlap(new, other) and not overlap(old, other)
            for other in trips_by_key.values()
        ):
            n_blocked[key] += 1
        else:
            trips_by_key[key], last_update_ids[key] = new, update.update_id
    return [
        (*trip, last_update_ids.get(key), n_blocked[key])
        for key, trip in trips_by_key.items()
    ]


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> list[tuple]:
    """Return (node, smallest node in its component, component size) for each node."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    sizes = Counter(labels.values())
    return [(node, component, sizes[component]) for node, component in labels.items()]
