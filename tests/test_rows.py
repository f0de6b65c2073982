"""Test the deduplication, row repetition, heavy hitter and upsert operators."""

import pytest

from celltrail.operators.merge import ConflictPolicy, upsert
from celltrail.operators.rows import greatest_per_key, find_heavy_hitters, repeat_rows
from celltrail.schemas import SchemaError
from tests.support import collect_rows, make_df, collect_sorted_values

USERS_SCHEMA = "user_id long, name string, ts long"


def test_greatest_per_key_breaks_ties_on_remaining_columns(spark):
    rows = [
        (1, "z", None),
        (1, "a", 1),
        (2, None, 5),
        (2, "", 5),
        # Strings are ordered by code point, which differs from UTF-16 ordering.
        (3, "～", 5),
        (3, "\U0001f4f6", 5),
        (4, None, None),
    ]
    deduplicated_df = greatest_per_key(
        make_df(spark, USERS_SCHEMA, rows), ["user_id"], ["ts"], count_as="seen"
    )
    assert set(collect_rows(deduplicated_df)) == {
        (1, "a", 1, 2),
        (2, "", 5, 2),
        (3, "\U0001f4f6", 5, 2),
        (4, None, None, 1),
    }


def test_rows_are_repeated_across_chunks(spark):
    counts = [
        ("none", 0),
        ("unknown", None),
        ("one", 1),
        ("full", 4),
        ("many", 9),
        ("many", 9),
    ]
    repeated_df = repeat_rows(
        make_df(spark, "name string, times long", counts), "times", chunk=4
    )
    assert collect_rows(repeated_df) == {("one",): 1, ("full",): 4, ("many",): 18}


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    values = (
        ["big"] * 900
        + ["just"] * 300
        + ["short"] * 200
        + [str(n) for n in range(1_600)]
    )
    df = make_df(spark, "value string", [(value,) for value in values + [None] * 999])
    heavy_hitters = {
        row.value: row
        for row in find_heavy_hitters(df.repartition(5), "value", 0.1).collect()
    }
    assert heavy_hitters.keys() == {"big", "just"}
    for value, row in heavy_hitters.items():
        assert row.total_rows == 3_000
        assert abs(row.estimated_rows - values.count(value)) <= 300 / 8


@pytest.mark.parametrize(
    ("policy", "names"),
    [
        (ConflictPolicy.INCOMING, ["a", "a", "b2", "c2", "d"]),
        (ConflictPolicy.NEWEST, ["a", "a", "b", "c2", "d"]),
    ],
)
def test_upsert_applies_conflict_policy_and_is_idempotent(spark, policy, names):
    target_df = make_df(
        spark, USERS_SCHEMA, [(1, "a", 10), (2, "b", 10), (4, "z", 7)] * 2
    )
    batch_df = make_df(
        spark, USERS_SCHEMA, [(2, "b2", 9), (3, "c", 5), (3, "c2", 6), (4, "d", 7)]
    )
    merged_df = upsert(target_df, batch_df, ["user_id"], ["ts"], policy)
    assert collect_sorted_values(merged_df, "name") == names
    assert (
        collect_sorted_values(
            upsert(merged_df, batch_df, ["user_id"], ["ts"], policy), "name"
        )
        == names
    )


def test_upsert_error_lists_missing_batch_columns(spark):
    target_df = make_df(spark, USERS_SCHEMA, [])
    with pytest.raises(SchemaError, match="lacks columns: ts$"):
        upsert(target_df, target_df.drop("ts"), ["user_id"], ["ts"])
