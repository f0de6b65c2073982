"""Test temporal joins against nested loops on random rows with duplicates, nulls and extreme times."""

import random
from collections import Counter

import pytest

from celltrail.operators.joins import band_join, interval_join, lookup_join
from celltrail.operators.sequences import asof_join
from tests.support import LONG_MAX, LONG_MIN, collect_rows, make_df


def generate_timestamped_rows(seed: int, count: int, span: int) -> list[tuple]:
    """Generate random (key, timestamp, value) rows, duplicating the first ten."""
    rng = random.Random(seed)

    def generate_timestamp():
        edge_case = rng.choice(
            [None, 0, LONG_MIN, LONG_MIN + 2, LONG_MAX, LONG_MAX - 2]
        )
        return edge_case if rng.random() < 0.15 else rng.randint(-span, span)

    keys = ["hot", "hot", "hot", "cold", "", None]
    values = [None, *range(9)]
    rows = [
        (rng.choice(keys), generate_timestamp(), rng.choice(values))
        for _ in range(count)
    ]
    return rows + rows[:10]


def is_join_candidate(left_key, left_ts, right_key, right_ts) -> bool:
    return None not in (left_key, left_ts, right_ts) and left_key == right_key


@pytest.mark.parametrize(
    ("how", "tolerance"),
    [
        ("inner", 0),
        ("inner", 3),
        ("inner", 40),
        ("left", 3),
        ("left_semi", 1),
        ("left_anti", 1),
    ],
)
def test_band_join(spark, how, tolerance):
    left_rows = generate_timestamped_rows(1, 120, 150)
    right_rows = generate_timestamped_rows(2, 120, 150)
    expected = Counter()
    for left_row in left_rows:
        matches = [
            (*left_row, ts, value)
            for key, ts, value in right_rows
            if is_join_candidate(*left_row[:2], key, ts)
            and abs(ts - left_row[1]) <= tolerance
        ]
        rows_by_join_type = {
            "inner": matches,
            "left": matches or [(*left_row, None, None)],
            "left_semi": [left_row] if matches else [],
            "left_anti": [] if matches else [left_row],
        }
        expected.update(rows_by_join_type[how])

    joined_df = band_join(
        make_df(spark, "key string, asked long, anchor long", left_rows),
        make_df(spark, "key string, seen long, mark long", right_rows),
        ["key"],
        "asked",
        "seen",
        tolerance,
        how,
    )
    assert expected and collect_rows(joined_df) == expected


@pytest.mark.parametrize("short_history", [False, True])
@pytest.mark.parametrize(("slot_bits", "max_slots"), [(6, 4_096), (2, 4), (0, 1)])
def test_interval_join(spark, slot_bits, max_slots, short_history):
    points = generate_timestamped_rows(3, 80, 200)
    end_rows = generate_timestamped_rows(4, 50, 200)
    intervals = [
        (key, start, end)
        for (key, start, _), (_, end, _) in zip(
            generate_timestamped_rows(5, 50, 200), end_rows, strict=True
        )
    ]
    intervals.append(("hot", LONG_MIN, LONG_MAX))
    expected = Counter(
        (key, start, end, ts, value)
        for key, start, end in intervals
        for point_key, ts, value in points
        if is_join_candidate(key, start, point_key, ts)
        and end is not None
        and start <= ts <= end
    )

    joined_df = interval_join(
        make_df(spark, "key string, since long, until long", intervals),
        make_df(spark, "key string, seen long, point long", points),
        ["key"],
        "since",
        "until",
        "seen",
        slot_bits,
        max_slots,
        short_history,
    )
    assert expected and collect_rows(joined_df) == expected


@pytest.mark.parametrize("span", [20, 2_000_000], ids=["ties", "many days"])
def test_asof_join(spark, span):
    left_rows = generate_timestamped_rows(6, 100, span)
    right_rows = generate_timestamped_rows(7, 60, span)
    expected = Counter()
    for left_row in left_rows:
        candidates = [
            (ts, value)
            for key, ts, value in right_rows
            if is_join_candidate(*left_row[:2], key, ts)
            and value is not None
            and ts <= left_row[1]
        ]
        expected[(*left_row, *max(candidates, default=(None, None)))] += 1

    joined_df = asof_join(
        make_df(spark, "key string, asked long, anchor long", left_rows),
        make_df(spark, "key string, seen long, mark long", right_rows),
        ["key"],
        "asked",
        "seen",
        "mark",
    )
    assert collect_rows(joined_df) == expected


def test_lookup_join_keeps_unmatched_rows(spark):
    df = make_df(spark, "key string", [("a",), ("a",), ("b",), (None,)])
    lookup_df = make_df(spark, "key string, size long", [("a", 2), (None, 1)])
    assert collect_rows(lookup_join(df, lookup_df, ["key"])) == {
        ("a", 2): 2,
        ("b", None): 1,
        (None, None): 1,
    }


def test_lookup_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        lookup_join(
            make_df(spark, "key int", []), make_df(spark, "key long", []), ["key"]
        )


@pytest.mark.parametrize(("tolerance", "how"), [(-1, "inner"), (3, "right")])
def test_band_join_rejects_invalid_arguments(spark, tolerance, how):
    df = make_df(spark, "key string, seen long", [])
    with pytest.raises(ValueError):
        band_join(df, df, ["key"], "seen", "seen", tolerance, how)
