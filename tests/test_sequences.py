"""Block-partitioned window operations match a single window over all rows of each key."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from celltrail.functions.times import DAY, floor_div
from celltrail.operators.sequences import (
    with_adjacent_rows,
    with_running_aggregates,
    compute_running_counts,
)
from tests.support import collect_rows, make_df

SCHEMA = "key string, place long, amount long"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    return [
        (key, position, rng.choice([None, None, -5, 1, 7]))
        for key, count in (("hot", 90), ("sparse", 6), ("single", 1), (None, 8))
        for position in rng.sample(range(-100, 100), count)
    ]


def bucket_by_tens():
    return floor_div(F.col("place"), 10)


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals(spark, rows, include_current):
    expected = Counter()
    for key, position, amount in rows:
        frame_end = position if include_current else position - 1
        amounts = [
            a for k, p, a in rows if k == key and p <= frame_end and a is not None
        ]
        expected[
            key,
            position,
            amount,
            sum(amounts) if amounts else None,
            max(amounts, default=None),
        ] += 1

    totals_df = with_running_aggregates(
        make_df(spark, SCHEMA, rows),
        ["key"],
        ["place"],
        bucket_by_tens(),
        sums={"total": F.col("amount")},
        maxima={"most": F.col("amount")},
        include_current=include_current,
    )
    assert collect_rows(totals_df) == expected


def test_running_counts_accumulate_across_days(spark, rows):
    timestamped_rows = [
        (key, position // 4 * DAY // 3, amount) for key, position, amount in rows
    ]
    gains = [
        (key, time)
        for key, time, amount in timestamped_rows
        if amount is not None and amount > 0
    ]
    expected = Counter(
        (
            key,
            time,
            gains.count((key, time)),
            sum(k == key and t <= time for k, t in gains),
        )
        for key, time in {row[:2] for row in timestamped_rows}
    )
    counts_df = compute_running_counts(
        make_df(spark, SCHEMA, timestamped_rows),
        ["key"],
        "place",
        gains=F.col("amount") > 0,
    )
    assert collect_rows(counts_df, "key", "place", "gains", "gains_so_far") == expected


def test_adjacent_rows_are_found_across_empty_blocks(spark, rows):
    expected = Counter()
    for key, position, _ in rows:
        previous_position = max(
            (p for k, p, _ in rows if k == key and p < position), default=None
        )
        next_position = min(
            (p for k, p, _ in rows if k == key and p > position), default=None
        )
        expected[key, position, previous_position, next_position] += 1

    result_df = with_adjacent_rows(
        make_df(spark, SCHEMA, rows), ["key"], ["place"], bucket_by_tens()
    )
    assert (
        collect_rows(result_df, "key", "place", "previous.place", "next.place")
        == expected
    )
