"""Properties of the steps that run inside tasks."""

from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import to_multiset, insert, collect_records, to_arrow
from tripflow.kernels.graphs import component_roots
from tripflow.kernels.turns import find_rejected_units, resolve_claims_in_order
from tripflow.schemas import TRIP_INSERTS

thorough_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@st.composite
def batches(draw) -> list:
    """Crowded inserts of two riders, in batches whose own rows do not overlap."""
    fields = st.tuples(
        st.integers(0, 20), st.integers(0, 8), st.integers(1, 2), st.integers(0, 15)
    )
    rows = []
    for start, length, user, batch in draw(st.lists(fields, min_size=1, max_size=30)):
        row = insert(len(rows), start, start + length, user, batch)
        if not any(
            other.batch_id == batch and brute_force.overlap(row, other)
            for other in rows
        ):
            rows.append(row)
    return rows


def to_claims_table(rows: list, **more: list) -> pa.Table:
    claims = to_arrow(TRIP_INSERTS, rows).rename_columns({"batch_id": "unit"})
    for column, values in more.items():
        claims = claims.append_column(column, pa.array(values))
    return claims


@thorough_settings
@given(batches())
def test_a_full_view_settles_every_unit(rows):
    refused = {row.batch_id for row in rows} - brute_force.find_accepted_batches(
        rows, []
    )
    assert to_multiset(
        find_rejected_units(to_claims_table(rows), ["unit"])
    ) == to_multiset([unit] for unit in refused)


@thorough_settings
@given(batches(), st.data())
def test_a_partial_view_only_says_what_is_true(rows, data):
    seen = data.draw(st.lists(st.sampled_from(rows), min_size=1, unique=True))
    unseen = brute_force.TripHistory(set(rows) - set(seen))
    sizes = Counter(row.batch_id for row in rows)
    claims = to_claims_table(
        seen,
        n_claims=[sizes[row.batch_id] for row in seen],
        exposed=[unseen.blocks(row) for row in seen],
        clear=[False] * len(seen),
    )
    accepted = brute_force.find_accepted_batches(rows, [])
    for claim in collect_records(resolve_claims_in_order(claims, ["unit"])):
        earlier = (
            row
            for row in rows
            if row.batch_id in accepted and row.batch_id < claim.unit
        )
        assert not (claim.blocked and claim.unit in accepted)
        assert not (claim.clear and brute_force.TripHistory(earlier).blocks(claim))


@thorough_settings
@given(
    st.lists(
        st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40
    )
)
def test_component_roots_are_the_least_connected_nodes(links):
    a, b = zip(*links)
    expected = [
        row[:2] for row in brute_force.find_connected_components({*a, *b}, links)
    ]
    assert to_multiset(component_roots(pa.table({"a": a, "b": b}))) == to_multiset(
        expected
    )
