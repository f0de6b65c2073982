"""Test travel companion detection at crowded sites. All SIMs and cells are synthetic."""

import random

import pytest

from celltrail.plans import journeys, journeys_sql
from celltrail.schemas import EVENTS
from celltrail.session import session_options
from celltrail.sources.feeds import read_events
from tests.support import (
    assert_matches_sql,
    make_events,
    make_feed_df,
    get_physical_plan,
    collect_rows,
    write_feeds,
)


def test_pruning_crowded_sites_preserves_all_pairs(spark, awkward_tables):
    pairs_df = journeys.travel_companions(read_events(spark, awkward_tables), crowd=2)
    assert (
        assert_matches_sql(pairs_df, awkward_tables, journeys_sql.TRAVEL_COMPANIONS) > 0
    )


def test_crowded_cell_does_not_cause_join_explosion(spark, monkeypatch):
    events = [
        row for imsi in range(3_000) for row in make_events("a", "R1@1000", imsi=imsi)
    ]
    events += make_events("a", "R300@2000 R600@2990 R600@3000", imsi=1)
    events += make_events("a", "R300@2300 R600@3295", imsi=2) + make_events(
        "a", "R300@2301", imsi=3
    )
    row_counts = []
    original_meetings = journeys._meetings

    def meetings_spy(*args):
        row_counts.append(original_meetings(*args).count())
        return original_meetings(*args)

    monkeypatch.setattr(journeys, "_meetings", meetings_spy)
    pairs_df = journeys.travel_companions(make_feed_df(spark, EVENTS, events))
    assert collect_rows(pairs_df) == {(1, 2, 3, 3, 1_000, 3_000): 1}
    assert sum(row_counts) < 20


def test_colocation_join_emits_each_match_once_and_reuses_shuffle(spark, monkeypatch):
    # Cover matches within an even time bucket, within an odd one, and across the end of each.
    events = make_events("a", "R1@10 R300@400 R600@900 R900@1200", imsi=1)
    events += make_events("a", "R1@20 R300@410 R600@910 R900@1210", imsi=2)
    recorded_results = []
    original_meetings = journeys._meetings

    def meetings_spy(*args):
        colocations_df = original_meetings(*args)
        recorded_results.append(
            (len(colocations_df.collect()), get_physical_plan(colocations_df))
        )
        return colocations_df

    monkeypatch.setattr(journeys, "_meetings", meetings_spy)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        pairs_df = journeys.travel_companions(make_feed_df(spark, EVENTS, events))
    assert collect_rows(pairs_df) == {(1, 2, 4, 4, 10, 1_200): 1}
    count, plan = recorded_results[0]
    assert count == 4 and "ReusedExchange" in plan


@pytest.mark.parametrize(("min_sites", "crowd"), [(1, 2), (2, 0), (3, 4), (4, 2)])
def test_companions_match_sql_on_edge_cases_across_crowd_thresholds(
    spark, tmp_path, min_sites, crowd
):
    choice = random.Random(min_sites).choice
    cell_ids = [None, -257, -1, 0, 0, 0, 1, 255, 256, 256, 512, 513, 768, 1_024]
    timestamps = [
        None,
        0,
        -5,
        1,
        300,
        301,
        601,
        602,
        902,
        903,
        1_203,
        1_204,
        1_505,
        2**62,
    ]
    events = [
        {
            "imsi": choice([None, *range(-2, 20)]),
            "eci": choice(cell_ids),
            "event_time": choice(timestamps),
        }
        for _ in range(400)
    ]
    tables = write_feeds(tmp_path, ebs=events + events[::3])
    pairs_df = journeys.travel_companions(
        read_events(spark, tables), 300, min_sites, crowd
    )
    query = journeys_sql.TRAVEL_COMPANIONS.replace(
        "sites >= 3", f"sites >= {min_sites}"
    )
    assert assert_matches_sql(pairs_df, tables, query) > 0
