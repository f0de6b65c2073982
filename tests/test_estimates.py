"""Compare sketch estimates with exact counts on synthetic feeds that exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from celltrail.jobs.summaries import approx_cell_subscribers, sketch_cells
from celltrail.plans import estimates
from tests.awkward import generate_edge_case_feeds
from tests.support import HOUR_5, make_call, write_feeds

PHASES = {
    "setup": ("start_ts", "ringing_ts"),
    "ringing": ("ringing_ts", "answer_ts"),
    "talk": ("answer_ts", "end_call_ts"),
}


@pytest.fixture(scope="module")
def feeds():
    rng = random.Random(1)
    feeds = generate_edge_case_feeds(seed=3)
    phones = [str(rng.randrange(90_000)) for _ in range(68_510)]
    phones += ["storm"] * 30_000 + [""] * 1_010 + ["almost"] * 480
    rng.shuffle(phones)
    feeds["ebs"] += [
        {"msisdn": phone, "eci": rng.choice([1, 1, 2, 300]), "date_hour": HOUR_5}
        for phone in phones
    ]
    feeds["ebs"].append({"msisdn": "1", "eci": 1, "date_hour": "an hour without calls"})
    for phone in range(60_000, 100_000):
        end = 50 + int(rng.lognormvariate(6, 1.5))
        feeds["sip_invite"].append(
            make_call(1, 10, end, str(phone), ringing_ts=12, answer_ts=50)
        )
    return feeds


@pytest.fixture(scope="module")
def tables(feeds, tmp_path_factory):
    return write_feeds(tmp_path_factory.mktemp("estimates"), **feeds)


def approx_count(count: int, scale: int | None = None):
    return pytest.approx(count, abs=max(2, 0.05 * (scale or count)))


def test_estimates_distinct_subscribers_per_area(spark, feeds, tables):
    phones_by_area = defaultdict(list)
    for event in feeds["ebs"]:
        if event["msisdn"] and event["eci"] is not None:
            for area in (
                ("cell", event["eci"]),
                ("site", event["eci"] // 256),
                ("all", 0),
            ):
                phones_by_area[area].append(event["msisdn"])
    expected = [
        (*area, len(phones_by_area[area]), approx_count(len(set(phones_by_area[area]))))
        for area in sorted(phones_by_area)
    ]
    assert (
        sorted(map(tuple, approx_cell_subscribers(spark, tables).collect())) == expected
    )


def test_merges_daily_sketches(spark, settings):
    phones_by_day = {
        "2023-10-01": ["a", "b"],
        "2023-10-02": ["b", "c"],
        "2023-10-03": ["d"],
    }
    events = [
        {"msisdn": phone, "eci": 1, "date_hour": f"{day}-5"}
        for day in phones_by_day
        for phone in phones_by_day[day]
    ]
    write_feeds(settings.inputs, ebs=events)
    for day in ("2023-10-01", "2023-10-02", "2023-10-02"):
        table = sketch_cells(spark, settings, day)
    assert ("all", 0, 4, 3) in estimates.estimate_area_subscribers(
        table.read()
    ).collect()


def test_estimates_call_phase_duration_quantiles(spark, feeds, tables):
    durations = defaultdict(list)
    for leg in feeds["sip_invite"]:
        for phase, (start, end) in PHASES.items():
            if 0 < (leg[start] or 0) <= (leg[end] or 0):
                durations[leg["part_date"], leg["part_hour"], phase].append(
                    leg[end] - leg[start]
                )

    rows = estimates.approx_call_time_quantiles(spark, tables).collect()
    assert Counter(row[:3] for row in rows) == Counter(list(durations))
    for row in rows:
        values = sorted(durations[row[:3]])
        assert row.value_count == len(values)
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert estimate in values
            assert bisect_left(values, estimate) / len(values) <= quantile + 0.005
            assert bisect_right(values, estimate) / len(values) >= quantile - 0.005


def test_finds_heavy_hitter_subscribers(spark, feeds, tables):
    pairs = [(event["date_hour"], event["msisdn"]) for event in feeds["ebs"]]
    counts = Counter(pair for pair in pairs if None not in pair)
    totals = Counter(hour for hour, _ in counts.elements())

    def get_heavy_hitters(min_share: float) -> set:
        return {
            pair
            for pair, count in counts.items()
            if count >= min_share * totals[pair[0]]
        }

    rows = estimates.approx_heavy_subscribers(spark, tables).collect()
    assert (
        (HOUR_5, "")
        in get_heavy_hitters(0.01)
        <= {row[:2] for row in rows}
        <= get_heavy_hitters(0.005)
    )
    for hour, phone, hour_rows, estimated_rows in rows:
        assert hour_rows == totals[hour]
        assert abs(estimated_rows - counts[hour, phone]) <= 0.005 * hour_rows


def test_estimates_subscriber_overlap_between_feeds(spark, feeds, tables):
    call_phones = defaultdict(set)
    event_phones = defaultdict(set)
    for leg in feeds["sip_invite"]:
        phone = leg["to_phone_enc" if leg["call_type"] == "MT" else "from_phone_enc"]
        if None not in (phone, leg["part_date"], leg["part_hour"]):
            call_phones[f"{leg['part_date']}-{leg['part_hour']}"].add(phone)
    for event in feeds["ebs"]:
        if None not in (event["msisdn"], event["date_hour"]):
            event_phones[event["date_hour"]].add(event["msisdn"])

    rows = estimates.approx_subscriber_overlap(spark, tables).collect()
    assert sorted(row.date_hour for row in rows) == sorted(
        call_phones.keys() | event_phones.keys()
    )
    assert ("an hour without calls", 0, 1, 0) in rows
    for hour, in_calls, in_events, in_both in rows:
        assert (in_calls, in_events) == (
            approx_count(len(call_phones[hour])),
            approx_count(len(event_phones[hour])),
        )
        assert in_both == approx_count(
            len(call_phones[hour] & event_phones[hour]),
            len(call_phones[hour] | event_phones[hour]),
        )


@pytest.mark.parametrize(
    "report",
    [
        approx_cell_subscribers,
        estimates.approx_call_time_quantiles,
        estimates.approx_heavy_subscribers,
        estimates.approx_subscriber_overlap,
    ],
)
def test_empty_feeds_produce_no_estimates(spark, empty_tables, report):
    assert report(spark, empty_tables).count() == 0
