"""Tests for cell detection on inputs small enough to verify by hand."""

from collections import Counter, defaultdict

import pytest

from celltrail.plans.clocks import compute_clock_corrections, apply_clock_corrections
from celltrail.plans.detection import (
    ANY_HOUR_KEYS,
    Variant,
    extract_call_legs,
    detect_cells,
    detect_cells_by_number,
    pair_windows,
    tightest_windows,
)
from celltrail.schemas import CALLS, DETECTED_CELLS, EVENTS
from tests.support import (
    make_call,
    make_events,
    make_feed_df,
    collect_rows,
    collect_sorted_values,
)

WINDOW_COLUMNS = ("call_id", "activate_time", "deactivate_time")

# Three sample calls with five events each. Several bearer edges are exactly at the tolerance limit.
BASIC_CALLS = [
    make_call(10001, 40, 60, "+09876543210", to_phone_enc="+12345678900"),
    make_call(
        10002, 38, 49, "+09876543211", to_phone_enc="+12345678901", call_type="MT"
    ),
    make_call(10003, 42, 60, "+09876543212", to_phone_enc="+12345678902"),
]
BASIC_EVENTS = [
    *make_events("+09876543210", "A74559@37 R31333@38 R31397@39 R61529@40 D21621@60"),
    *make_events("+12345678901", "A24090@35 R98274@36 R22678@37 R11478@38 D87873@47"),
    *make_events("+09876543212", "A54867@39 R92717@40 R29812@41 R66282@42 D43763@57"),
]

# All rows from here on are synthetic.
EDGE_CASE_CALLS = [
    make_call(1, 100, 200, "retried"),
    make_call(2, 100, 200, "unclosed"),
    make_call(3, 100, 102, "crossed"),
    make_call(4, 100, 200, "too early"),
    make_call(5, 100, 200, "repeated"),
    make_call(5, 100, 200, "repeated"),
    make_call(6, 100, 200, None),
]
EDGE_CASE_EVENTS = [
    *make_events("retried", "A1@98 A2@101 R3@100 R4@150 D5@199 D6@202"),
    *make_events("unclosed", "A7@97 R8@120"),
    *make_events("crossed", "A9@101 D10@100 D13@104"),
    *make_events("too early", "A11@96 D12@200"),
    *make_events("repeated", "A14@100 D15@200"),
    *make_events(None, "A16@100 D17@200"),
]


def make_feed_dfs(spark, call_rows, event_rows):
    return make_feed_df(spark, CALLS, call_rows), make_feed_df(
        spark, EVENTS, event_rows
    )


def cells_by_window(detected_df) -> dict:
    cells = defaultdict(list)
    for *window, eci in sorted(detected_df.select(*WINDOW_COLUMNS, "eci").collect()):
        cells[tuple(window)].append(eci)
    return cells


@pytest.mark.parametrize("variant", Variant)
def test_variants_agree_on_basic_calls(spark, variant):
    detected_df = detect_cells(
        *make_feed_dfs(spark, BASIC_CALLS, BASIC_EVENTS), variant
    )
    assert detected_df.schema == DETECTED_CELLS
    assert cells_by_window(detected_df) == {
        (10001, 37, 60): [21621, 31333, 31397, 61529, 74559],
        (10002, 35, 47): [11478, 22678, 24090, 87873, 98274],
        (10003, 39, 57): [29812, 43763, 54867, 66282, 92717],
    }


def test_different_phone_formats_match_only_after_normalisation(spark):
    phone_columns = ("from_phone_enc", "to_phone_enc")
    legs_without_plus = [
        {**leg, **{name: leg[name][1:] for name in phone_columns}}
        for leg in BASIC_CALLS
    ]
    calls_df, events_df = make_feed_dfs(spark, legs_without_plus, BASIC_EVENTS)
    assert detect_cells(calls_df, events_df).count() == 0
    assert collect_rows(detect_cells_by_number(calls_df, events_df), "msisdn") == {
        ("9876543210",): 5,
        ("12345678901",): 5,
        ("9876543212",): 5,
    }


def test_tightest_windows_may_have_null_or_reversed_bounds(spark):
    calls_df, events_df = make_feed_dfs(spark, EDGE_CASE_CALLS, EDGE_CASE_EVENTS)
    assert collect_rows(
        tightest_windows(extract_call_legs(calls_df), events_df), *WINDOW_COLUMNS
    ) == Counter(
        [(1, 101, 199), (2, 97, None), (3, 101, 100), (4, None, 200), (5, 100, 200)]
    )
    assert cells_by_window(detect_cells(calls_df, events_df)) == {
        (1, 101, 199): [2, 4, 5],
        (5, 100, 200): [14, 15],
    }


def test_pairs_variant_builds_one_window_per_edge_pair(spark):
    calls_df, events_df = make_feed_dfs(spark, EDGE_CASE_CALLS, EDGE_CASE_EVENTS)
    expected_cells = {
        (1, 98, 199): [1, 2, 3, 4, 5],
        (1, 98, 202): [1, 2, 3, 4, 5, 6],
        (1, 101, 199): [2, 4, 5],
        (1, 101, 202): [2, 4, 5, 6],
        (3, 101, 104): [9, 13],
        (5, 100, 200): [14, 14, 15, 15],
    }
    assert (
        cells_by_window(detect_cells(calls_df, events_df, Variant.PAIRS))
        == expected_cells
    )
    assert collect_rows(
        pair_windows(extract_call_legs(calls_df), events_df), *WINDOW_COLUMNS
    ) == Counter([*expected_cells, (3, 101, 100), (5, 100, 200)])


@pytest.mark.parametrize(("tolerance", "located"), [(0, {5}), (4, {1, 4, 5})])
def test_tolerance_controls_which_calls_are_located(spark, tolerance, located):
    detected_df = detect_cells(
        *make_feed_dfs(spark, EDGE_CASE_CALLS, EDGE_CASE_EVENTS), tolerance=tolerance
    )
    assert set(collect_sorted_values(detected_df, "call_id")) == located


def test_cross_hour_call_matches_only_without_hour_join_key(spark):
    events = make_events("a", "A1@100") + make_events(
        "a", "R2@900000 D3@9000000", label="2023-10-01-6"
    )
    calls, events = make_feed_dfs(spark, [make_call(1, 100, 9_000_000, "a")], events)
    assert detect_cells(calls, events).count() == 0
    assert collect_sorted_values(
        detect_cells(calls, events, keys=ANY_HOUR_KEYS), "eci"
    ) == [1, 2, 3]


def test_clock_skew_correction_recovers_unmatched_calls(spark):
    # Both site clocks are eight seconds ahead, but cell 999's site has too few calls to measure it.
    eci_by_start = {start: 1 if start < 600 else 999 for start in range(100, 800, 100)}
    timeline = " ".join(
        f"A{eci}@{start + 8} D{eci}@{start + 58}" for start, eci in eci_by_start.items()
    )
    legs = [make_call(start, start, start + 50, "a") for start in eci_by_start]
    calls_df, events_df = make_feed_dfs(spark, legs, make_events("a", timeline))

    assert detect_cells(calls_df, events_df).count() == 0
    corrected_df = apply_clock_corrections(
        events_df, compute_clock_corrections(calls_df, events_df)
    )
    assert cells_by_window(detect_cells(calls_df, corrected_df)) == {
        (start, start, start + 50): [1, 1] for start in range(100, 600, 100)
    }


def test_corrects_large_clock_offsets_and_logs_uncorrected_sites(spark, caplog):
    offsets_by_site = {
        0: [20] * 20,
        1: [-900] * 20,
        2: [1] * 20,
        3: [40] * 2,
        4: range(30, 630, 30),
    }
    legs, events = [], []
    for site, offsets in offsets_by_site.items():
        for i, offset in enumerate(offsets):
            phone, eci = f"{site}-{i}", 256 * site
            legs.append(make_call(site, 1_000, 1_050, phone))
            events += make_events(
                phone, f"A{eci}@{1_000 + offset} D{eci}@{1_050 + offset}"
            )
    calls, events = make_feed_dfs(spark, legs, events)

    corrections_df = compute_clock_corrections(calls, events)
    assert sorted(map(tuple, corrections_df.collect())) == [
        (0, 20, "corrected"),
        (1, -900, "corrected"),
        (2, 1, "on_time"),
        (3, None, "unknown"),
        (4, None, "unknown"),
    ]
    detected_df = detect_cells(calls, apply_clock_corrections(events, corrections_df))
    assert collect_rows(detected_df, "call_id") == {(0,): 40, (1,): 40, (2,): 40}
    assert "2 sites stay uncorrected" in caplog.text
