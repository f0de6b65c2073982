"""Unit tests for column expressions."""

import pytest
from pyspark.sql import functions as F

from celltrail.functions.calls import contact, date_hour, subscriber
from celltrail.functions.events import site_id
from celltrail.functions.phones import is_digits, normalise_phone
from celltrail.functions.times import (
    floor_div,
    floor_to,
    hour_start,
    hour_start_col,
    saturating_add,
)
from celltrail.schemas import CALLS
from tests.support import (
    LONG_MAX,
    LONG_MIN,
    make_call,
    make_feed_df,
    collect_rows,
    make_df,
)


def assert_maps(spark, data_type, expression, expected: dict):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", expression).collect()) == expected


def test_normalise_phone_strips_spaces_one_plus_and_leading_zeros(spark):
    expected = {
        "+0987": "987",
        "00987": "987",
        "  +987 ": "987",
        "++987": "+987",
        "0+987": "+987",
        "+ 987": " 987",
        "\t987": "\t987",
        "9870": "9870",
        "+０１": "０１",
        "Anonymous": "Anonymous",
        **dict.fromkeys(["", " ", "+", "+000", None]),
    }
    assert_maps(spark, "string", normalise_phone("value"), expected)


def test_is_digits_accepts_only_ascii_digits(spark):
    expected = {
        "012": True,
        "": False,
        "+12": False,
        "12\n": False,
        "１２": False,
        None: None,
    }
    assert_maps(spark, "string", is_digits("value"), expected)


def test_subscriber_is_callee_only_for_exact_mt_call_type(spark):
    call_types = ["MT", "MO", "mt", " MT", "FWD", None]
    legs = [
        make_call(1, 1, 2, "caller", to_phone_enc="callee", call_type=call_type)
        for call_type in call_types
    ]
    actual = collect_rows(
        make_feed_df(spark, CALLS, legs), "call_type", subscriber(), contact()
    )
    assert set(actual) == {("MT", "callee", "caller")} | {
        (call_type, "caller", "callee") for call_type in call_types[1:]
    }


def test_date_hour_is_unpadded_and_null_if_either_part_is_null(spark):
    legs = [
        make_call(1, 1, 2, "a"),
        make_call(2, 1, 2, "a", hour=None),
        make_call(3, 1, 2, "a", part_date=None),
    ]
    labels = dict(
        make_feed_df(spark, CALLS, legs).select("call_id", date_hour()).collect()
    )
    assert labels == {1: "2023-10-01-5", 2: None, 3: None}


def test_floor_division_rounds_down_without_precision_loss(spark):
    values = [0, 899, 900, -1, -900, -901, 2**53 + 1, LONG_MAX]
    assert_maps(
        spark, "long", floor_div(F.col("value"), 900), {v: v // 900 for v in values}
    )
    assert_maps(
        spark, "long", floor_to(F.col("value"), 900), {v: v - v % 900 for v in values}
    )
    assert_maps(spark, "long", site_id("value"), {v: v // 256 for v in values})


def test_saturating_add_does_not_overflow(spark):
    assert_maps(
        spark,
        "long",
        saturating_add(F.col("value"), 3),
        {1: 4, LONG_MAX - 1: LONG_MAX, None: None},
    )
    assert_maps(
        spark,
        "long",
        saturating_add(F.col("value"), -3),
        {1: -2, LONG_MIN + 1: LONG_MIN},
    )


def test_hour_start_requires_valid_date_and_unpadded_hour(spark):
    invalid_labels = [
        "2023-10-01-05",
        "2023-10-01-24",
        "2023-02-30-5",
        "2023-10-01-5\n",
        "",
        None,
    ]
    expected = {
        "2023-10-01-5": 1_696_136_400,
        "1969-12-31-23": -3_600,
        **dict.fromkeys(invalid_labels),
    }
    assert_maps(spark, "string", hour_start_col(F.col("value")), expected)


def test_parsed_hours_compare_chronologically():
    assert hour_start("2023-10-01-5") == 1_696_136_400
    assert hour_start("2023-10-01-9") < hour_start("2023-10-01-10")
    with pytest.raises(ValueError, match="not an hour"):
        hour_start("yesterday")
