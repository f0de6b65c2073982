"""Test each report on a small dataset against hand-calculated results. All data is synthetic."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from celltrail.plans import (
    calls,
    cells,
    clocks,
    diagnostics,
    located_calls,
    mobility,
    quality,
    subscribers,
)
from tests.support import HOUR_5, make_call, make_events, collect_rows, write_feeds

DATE, HOUR = "2023-10-01", 3_600

# Legs 1 and 2 overlap. Leg 1 starts with a null cell, visits cells 1, 2, 3, 1 and ends in a call drop.
OVERLAPPING_CALL_FEEDS = {
    "sip_invite": [
        *[make_call(1, 100, 200, "a", answer_ts=105, stop_reason="DROP")] * 2,
        make_call(2, 140, 160, "a", answer_ts=141),
    ],
    "ebs": [
        *make_events("a", "A0@99", eci=None),
        *make_events(
            "a", "A9@98 R1@110 R1@120 A2@140 R2@150 R3@150 D3@160 R1@190 D1@201 D1@201"
        ),
    ],
}
LEG_1 = (1, 100, 200, "a", HOUR_5)
LEG_2 = (2, 140, 160, "a", HOUR_5)

UNMATCHED_CALL_FEEDS = {
    "sip_invite": [
        *(
            make_call(1, 100, 200, phone)
            for phone in ("silent", "idle", "late", "open", None)
        ),
        make_call(1, 100, 102, "crossed"),
    ],
    "ebs": [
        *make_events("idle", "R1@150"),
        *make_events("late", "A1@105 A1@107 D1@200"),
        *make_events("open", "A300@100"),
        *make_events("crossed", "A1@103 D1@101"),
    ],
}
# One SIM visits cells 1, 2, 1, 2, then 3 outside the handover window. Another visits cells 1, 3.
MOBILITY_FEEDS = {
    "ebs": make_events("a", "R1@0 R2@10 R1@40 R2@71 R3@132", imsi=1)
    + make_events("a", "R1@0 R3@60", imsi=2)
}


def _make_unmatched_row(phone: str | None, reason: str, end: int = 200) -> tuple:
    return 1, 100, end, phone, HOUR_5, reason


def _make_user(user_id: int, name: str, ts: int, **extra_fields) -> dict:
    return {"user_id": user_id, "name": name, "ts": ts, **extra_fields}


EXAMPLES = {
    located_calls.call_cell_paths: (
        OVERLAPPING_CALL_FEEDS,
        [(*LEG_1, (1, 2, 3, 1), 1, 1, 3, 3), (*LEG_2, (2, 3), 2, 3, 1, 2)],
    ),
    located_calls.cell_call_traffic: (
        OVERLAPPING_CALL_FEEDS,
        [
            (1, HOUR_5, 1, 30 + 11, 41 / HOUR),
            (2, HOUR_5, 2, 10 + 10, 20 / HOUR),
            (3, HOUR_5, 2, 40 + 10, 50 / HOUR),
        ],
    ),
    located_calls.cell_drop_rates: (
        OVERLAPPING_CALL_FEEDS,
        [(1, 1, 1, 1.0, 1), (3, 1, 0, 0.0, 2)],
    ),
    located_calls.cell_to_cell_call_flows: (
        {
            "sip_invite": [
                make_call(call_id, 100, 200, "a", to_phone_enc=callee)
                for call_id, callee in enumerate("bbc")
            ],
            "ebs": make_events("a", "A9@98 A1@103 A2@103")
            + make_events("b", "A5@97 A6@104", "other"),
        },
        [(2, 5, 2, 1)],
    ),
    # Leg 1 matches 10 events from t=99 and 11 from t=98, times two deactivations and two copies of the leg.
    diagnostics.compare_detection_variants: (
        OVERLAPPING_CALL_FEEDS,
        [(*LEG_1, 2, 2, 2, 10, 2 * 2 * 21)],
    ),
    diagnostics.call_last_known_cell: (
        OVERLAPPING_CALL_FEEDS,
        [(1, 100, "a", 9, 98, 2), (2, 140, "a", 2, 140, 0)],
    ),
    diagnostics.unlocated_call_reasons: (
        UNMATCHED_CALL_FEEDS,
        [
            _make_unmatched_row(None, "incomplete_leg"),
            _make_unmatched_row("silent", "no_events"),
            _make_unmatched_row("idle", "no_edges"),
            _make_unmatched_row("late", "no_activation"),
            _make_unmatched_row("open", "no_deactivation"),
            _make_unmatched_row("crossed", "reversed", end=102),
        ],
    ),
    diagnostics.tolerance_sweep: (
        UNMATCHED_CALL_FEEDS,
        [
            (seconds, 6, seconds >= 5, seconds >= 3, seconds >= 7)
            for seconds in range(11)
        ],
    ),
    diagnostics.orphan_bearer_edges: (
        UNMATCHED_CALL_FEEDS,
        [(1, 3, 2, 2, 0), (300, 1, 0, 0, 0)],
    ),
    clocks.site_clock_offsets: (UNMATCHED_CALL_FEEDS, [(0, 2, 3, 1), (1, 1, 0, 0)]),
    calls.overlapping_call_legs: (
        OVERLAPPING_CALL_FEEDS,
        [(1, "a", 105, 200, 1, 0), (2, "a", 141, 160, 1, 1)],
    ),
    calls.call_quality_rollup: (
        {
            "sip_invite": [
                *[
                    make_call(
                        1, 10, 50, "a", ringing_ts=12, answer_ts=20, stop_reason="DROP"
                    )
                ]
                * 2,
                make_call(2, 10, 30, "a", hour=6, ringing_ts=16, call_state="SUCCESS"),
            ]
        },
        [
            ("hour", DATE, 5, 1, 1, 0, 1, 1.0, 1.0, 2.0, 30.0),
            ("hour", DATE, 6, 1, 0, 1, 0, 0.0, None, 6.0, None),
            ("day", DATE, None, 2, 1, 1, 1, 0.5, 1.0, 4.0, 30.0),
            ("all", None, None, 2, 1, 1, 1, 0.5, 1.0, 4.0, 30.0),
        ],
    ),
    calls.pair_call_legs: (
        {
            "sip_invite": [
                make_call(
                    call_id, start, 200, "a", to_phone_enc="b", call_type=call_type
                )
                for call_id, start, call_type in [
                    (1, 100, "MO"),
                    (2, 103, "MO"),
                    (3, 102, "MT"),
                ]
            ]
        },
        [(1, 100, "a", "b", None, None), (2, 103, "a", "b", 3, -1)],
    ),
    calls.peak_concurrent_calls: (
        {
            "sip_invite": [
                make_call(1, *interval, "a")
                for interval in [(3_590, 3_620), (3_610, 3_630), (0, 9)]
            ]
        },
        [(0, 1, 3_590, 10), (HOUR, 2, 3_610, 40)],
    ),
    cells.cell_silence_gaps: (
        {
            "ebs": make_events(
                "a", "R1@400 R1@401 R1@4000 R1@14800 R1@25599 R2@4000 R2@9000 R300@9000"
            )
        },
        [(1, 4_000, 14_800, 2, 1)],
    ),
    cells.cell_busy_hours: (
        {"ebs": make_events("a", "R1@10 R1@4000 R1@4499 R1@4500 R1@86400")},
        [(1, 0, 1_800, 3, 4, 0.75), (1, 86_400, 86_400, 1, 1, 1.0)],
    ),
    mobility.cell_handover_matrix: (
        MOBILITY_FEEDS,
        [(1, 2, 2, 1, 2 / 3, 1), (1, 3, 1, 1, 1 / 3, 2), (2, 1, 1, 1, 1.0, 1)],
    ),
    mobility.ping_pong_cell_pairs: (MOBILITY_FEEDS, [(1, 2, 1, 1, 3, 1 / 3)]),
    quality.normalise_phone_numbers: (
        {
            "sip_invite": [make_call(1, 1, 2, "+07", to_phone_enc="+0")],
            "ebs": make_events(" 7", "R1@1 R1@2"),
        },
        [("+07", "7", 0, 1, 2), (" 7", "7", 2, 0, 2), ("+0", None, 0, 1, None)],
    ),
    quality.hourly_input_counts: (
        {
            "sip_invite": [make_call(1, 1, 2, "a"), make_call(1, 1, 2, "a", hour=None)],
            "ebs": make_events("a", "A1@1 R1@2")
            + make_events("a", "D1@3", f"{DATE}-05"),
        },
        [
            (HOUR_5, 2, 1, 1, True),
            (f"{DATE}-05", 1, 1, 0, False),
            (None, 0, 0, 1, False),
        ],
    ),
    quality.csv_rejected_lines: (
        {
            "ebs_csv": [
                {"file_name": "f", "line_no": line_no, "line": line}
                for line_no, line in enumerate(
                    ["x", '"a,b",,"1",,,', 'a"b', "", ",,1.0,,,"], 1
                )
            ]
        },
        [
            ("ebs_csv", "f", 3, 'a"b', "quoting"),
            ("ebs_csv", "f", 4, "", "field_count"),
            ("ebs_csv", "f", 5, ",,1.0,,,", "bad_integer"),
        ],
    ),
    quality.validate_call_legs: (
        {
            "sip_invite": [
                *[make_call(1, 1, 2, "a")] * 2,
                make_call(2, 5, 4, "a"),
                make_call(2, 5, 6, "a", call_type="MT"),
                make_call(None, 0, 6, "a", hour=24, call_type="mo"),
            ]
        },
        [
            *((2, 5, DATE, 5, rule) for rule in ["conflicting_key"] * 2),
            *((2, 5, DATE, 5, rule) for rule in ("time_order", "missing_subscriber")),
            *((None, 0, DATE, 24, rule) for rule in ("missing_key", "bad_partition")),
            *((None, 0, DATE, 24, rule) for rule in ("missing_time", "unknown_type")),
        ],
    ),
    quality.misfiled_events_report: (
        {
            "ebs": make_events(
                "a", "R1@0 R1@1 R1@7199 R1@7200 R1@10800", "1970-01-01-2"
            )
            + make_events("a", "R1@7200", "1970-01-01-02")
        },
        [
            ("1970-01-01-02", "bad_label", 1, None),
            ("1970-01-01-2", "no_time", 1, None),
            ("1970-01-01-2", "late", 2, 2),
            ("1970-01-01-2", "on_time", 1, 0),
            ("1970-01-01-2", "early", 1, 1),
        ],
    ),
    subscribers.bearer_sessions: (
        {
            "ebs": make_events(
                "a", "D1@1 A1@2 A1@3 A2@3 D1@90000 D1@90009 A1@90009", imsi=7
            )
        },
        [
            (7, None, 1, "unopened", None),
            (7, 2, None, "unclosed", None),
            (7, 3, 90_000, "closed", 89_997),
            (7, 90_009, 90_009, "closed", 0),
        ],
    ),
    subscribers.subscriber_daily_usage: (
        {
            "sip_invite": [
                *[make_call(1, 1, 30, "a", to_phone_enc="c", answer_ts=10)] * 2,
                make_call(2, 1, 5, "b", to_phone_enc="a", call_type="MT", answer_ts=9),
                make_call(3, 1, 2, "a"),
            ]
        },
        [("a", DATE, 3, 1, 2, 20, 2, "b")],
    ),
    subscribers.subscriber_home_work_cells: (
        # After conversion to local time, UTC hours 15 and 16 are night, 2 and 9 are daytime, and 10 is neither.
        {
            "ebs": make_events(
                "a", f"R5@{15 * HOUR} R5@{16 * HOUR} R8@{2 * HOUR} R7@{9 * HOUR}"
            )
            + make_events("a", f"R4@{15 * HOUR} R4@{15 * HOUR + 1} R4@{15 * HOUR + 2}")
            + make_events("b", f"R1@{10 * HOUR}")
        },
        [("a", 5, 2, 7, 1), ("b", None, 0, None, 0)],
    ),
    subscribers.sim_history: (
        {
            "ebs": make_events("+1", "R1@1 R1@9000", imsi=30)
            + make_events("01", "R1@20", imsi=10)
            + make_events("1", "R1@9000", imsi=20)
            + make_events("1", "R1@9001", imsi=5)
        },
        [
            ("1", 30, 1, 9_000, 2, 1, None, "first"),
            ("1", 10, 20, 20, 1, 2, 30, "overlap"),
            ("1", 20, 9_000, 9_000, 1, 3, 10, "overlap"),
            ("1", 5, 9_001, 9_001, 1, 4, 20, "swap"),
        ],
    ),
    subscribers.user_change_feed: (
        {
            "user_profiles": [_make_user(1, "ann", 5)],
            "user_updates": [
                _make_user(1, "ann", 5, batch_no=1),
                _make_user(1, "amy", 3, batch_no=2),
                _make_user(1, "ada", 2, batch_no=2),
                _make_user(2, "ben", 1, batch_no=2),
            ],
        },
        [
            (2, 1, "update", "ann", None, 5, "amy", None, 3),
            (2, 2, "insert", None, None, None, "ben", None, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run all reports concurrently, since a single report leaves most cores idle."""

    def run_report(report, input_dir: str) -> Counter:
        rows = report(spark, input_dir).collect()
        return Counter(
            tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
        )

    with ThreadPoolExecutor(4) as pool:
        yield {
            report: pool.submit(
                run_report,
                report,
                write_feeds(tmp_path_factory.mktemp("feeds"), **feeds),
            )
            for report, (feeds, _) in EXAMPLES.items()
        }


@pytest.mark.parametrize("report", EXAMPLES, ids=lambda report: report.__name__)
def test_report_returns_expected_rows(results, report):
    assert results[report].result() == Counter(EXAMPLES[report][1])


def test_schema_report_profiles_columns(spark, tmp_path):
    input_dir = write_feeds(
        tmp_path, ebs=make_events("é ", "R4@1 R-2@1 R4@1") + make_events(None, "R4@1")
    )
    profiles = collect_rows(quality.schema_report(spark, input_dir))
    assert profiles.total() == 6 + 14
    assert {
        ("ebs", "msisdn", 2, "string", 4, 1, 1, 2, 2),
        ("ebs", "eci", 4, "bigint", 4, 0, 2, -2, 4),
        ("sip_invite", "call_id", 1, "bigint", 0, 0, 0, None, None),
    } < set(profiles)
