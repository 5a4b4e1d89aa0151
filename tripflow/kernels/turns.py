"""First-come, first-served conflict resolution for the interval claims within a single task."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa


def resolve_claims_in_order(claims: pa.Table, order_by: Sequence[str]) -> pa.Table:
    """Process units in `order_by` order and flag the claims whose outcome can be decided locally.

    A unit is a group of claims that is accepted or rejected atomically. A claim is `blocked` if its
    unit must be rejected, and `clear` if it overlaps no earlier unit that can still be accepted.
    A unit is accepted once all its `n_claims` are clear. An `exposed` claim may conflict with
    claims outside this task, so it cannot be cleared here.
    """
    claims = claims.sort_by([(column, "ascending") for column in order_by])
    low, high = _to_index_intervals(claims)
    n_claims, exposed, clear = (
        claims[column].to_numpy().tolist()
        for column in ("n_claims", "exposed", "clear")
    )
    blocked = np.zeros(claims.num_rows, dtype=bool)
    accepted_mask = bytearray(max(high))
    pending_mask = bytearray(max(high))
    pending_single_claims = _MinimalIntervalSet()

    units = claims["unit"].to_numpy()
    unit_starts = np.flatnonzero(units[1:] != units[:-1]) + 1
    for start, stop in pairwise([0, *unit_starts.tolist(), claims.num_rows]):
        claim_indices = range(start, stop)
        # A claim that contains an earlier pending single-claim unit is always rejected: it
        # overlaps either that unit, if accepted, or the claim that caused its rejection.
        if any(
            accepted_mask.find(1, low[i], high[i]) >= 0
            or pending_single_claims.any_inside(low[i], high[i])
            for i in claim_indices
        ):
            blocked[start:stop] = True
            continue
        for i in claim_indices:
            clear[i] = clear[i] or not (
                exposed[i] or pending_mask.find(1, low[i], high[i]) >= 0
            )
        is_accepted = len(claim_indices) == n_claims[start] and all(clear[start:stop])
        mask = accepted_mask if is_accepted else pending_mask
        for i in claim_indices:
            mask[low[i] : high[i]] = b"\x01" * (high[i] - low[i])
        if not is_accepted and n_claims[start] == 1:
            pending_single_claims.add(low[start], high[start])

    resolved = claims.drop_columns("clear").append_column("clear", pa.array(clear))
    return resolved.append_column("blocked", pa.array(blocked))


def find_rejected_units(claims: pa.Table, order_by: Sequence[str]) -> pa.Table:
    """Return the rejected units. `claims` must hold complete units and all conflicting claims."""
    _, unit_indices, unit_sizes = np.unique(
        claims["unit"].to_numpy(), return_inverse=True, return_counts=True
    )
    all_false = pa.array(np.zeros(claims.num_rows, dtype=bool))
    claims = claims.append_column("n_claims", pa.array(unit_sizes[unit_indices]))
    resolved = resolve_claims_in_order(
        claims.append_column("exposed", all_false).append_column("clear", all_false),
        order_by,
    )
    return pa.table({"unit": resolved["unit"].filter(resolved["blocked"]).unique()})


def _to_index_intervals(claims: pa.Table) -> tuple[list[int], list[int]]:
    """Map each claim to a half-open index range over the distinct (user, timestamp) endpoints."""
    user_ids = np.tile(claims["user_id"].to_numpy(), 2)
    timestamps = np.concatenate(
        [claims["start_ts"].to_numpy(), claims["end_ts"].to_numpy()]
    )
    sort_order = np.lexsort((timestamps, user_ids))
    user_ids = user_ids[sort_order]
    timestamps = timestamps[sort_order]
    is_new = (user_ids[1:] != user_ids[:-1]) | (timestamps[1:] != timestamps[:-1])
    ranks = np.zeros(len(sort_order), dtype=np.int64)
    ranks[sort_order[1:]] = np.cumsum(is_new)
    return ranks[: claims.num_rows].tolist(), (ranks[claims.num_rows :] + 1).tolist()


class _MinimalIntervalSet:
    """A set of non-nested intervals, so lower and upper bounds share the same sort order."""

    def __init__(self) -> None:
        self._lows: list[int] = []
        self._highs: list[int] = []

    def any_inside(self, low: int, high: int) -> bool:
        index = bisect_left(self._lows, low)
        return index < len(self._lows) and self._highs[index] <= high

    def add(self, low: int, high: int) -> None:
        """Add an interval, replacing any that enclose it. It must not contain a stored interval."""
        enclosing = slice(bisect_left(self._highs, high), bisect_right(self._lows, low))
        self._lows[enclosing] = [low]
        self._highs[enclosing] = [high]
