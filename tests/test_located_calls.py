"""Test that prefiltering location events does not change the located call reports."""

import random

import pytest

from celltrail.plans import located_calls, located_calls_sql
from tests.support import assert_matches_sql, make_call, make_events, write_feeds


@pytest.fixture(scope="module")
def tangled_tables(tmp_path_factory):
    """Write synthetic calls whose windows overlap, span time buckets and wrap the bucket index."""
    rng, legs, events = random.Random(7), [], []
    for call_id in range(300):
        phone = str(call_id % 30)
        start = rng.randrange(-300, 900)
        end = start + rng.choice([0, 5, 60, 300, 700])
        legs.append(make_call(call_id, start, end, phone))
        boundary_events = make_events(phone, f"A1@{start} D{rng.randint(1, 2)}@{end}")
        events += [
            {**event, "eci": rng.choice([event["eci"], None])}
            for event in boundary_events
        ]
        for _ in range(15):
            events += make_events(
                phone, f"R{rng.choice([1, 1, 1, 2, 3])}@{rng.randrange(-400, 1_800)}"
            )
    wrap_period = 2**18
    legs.append(make_call(300, 0, 3 * wrap_period, "long"))
    events += make_events(
        "long",
        f"A1@0 R2@1000 R1@{wrap_period} R1@{wrap_period + 1} R3@{wrap_period + 999} D1@{3 * wrap_period}",
    )
    return write_feeds(tmp_path_factory.mktemp("tangled"), sip_invite=legs, ebs=events)


def test_call_traffic_matches_sql_for_overlapping_windows(spark, tangled_tables):
    traffic_df = located_calls.cell_call_traffic(spark, tangled_tables)
    assert (
        assert_matches_sql(traffic_df, tangled_tables, located_calls_sql.CALL_TRAFFIC)
        == 3
    )


def test_cell_paths_match_sql_for_overlapping_windows(spark, tangled_tables):
    paths_df = located_calls.call_cell_paths(spark, tangled_tables)
    assert (
        assert_matches_sql(paths_df, tangled_tables, located_calls_sql.CELL_PATHS) > 250
    )
    assert paths_df.filter("subscriber = 'long'").first().cell_path == [1, 2, 1, 3, 1]
