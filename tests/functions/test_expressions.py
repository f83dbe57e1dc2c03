"""Column expressions on borderline values. The damaged texts are made up for the tests."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from bannercast.functions.clock import to_seconds, moment, subtract_months, week_start
from bannercast.functions.json_text import (
    is_json,
    json_integer,
    parse_json_strict,
    variant_integer,
)
from bannercast.functions.labels import daypart_label
from bannercast.functions.numeric import round_hundredths, round_whole
from tests.support import at, make_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of a dict to its value."""

    def assert_mapping(column_fn, data_type: str, expected: dict) -> None:
        df = make_df(spark, [(value,) for value in expected], f"value {data_type}")
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == expected

    return assert_mapping


def test_round_hundredths_matches_numpy(check):
    fractions = {
        numerator / denominator
        for denominator in range(1, 201)
        for numerator in range(denominator + 1)
    }
    check(
        round_hundredths, "double", {value: np.round(value, 2) for value in fractions}
    )


def test_round_whole_rounds_half_to_even(check):
    check(round_whole, "double", {0.5: 0, 1.5: 2, 2.5: 2, -1.5: -2, None: None})


def test_subtract_months_preserves_time_and_clamps_day(check):
    expected = {
        at("2024-03-31 10:30"): at("2024-02-29 10:30"),
        at("2024-01-15 00:00:00.5"): at("2023-12-15 00:00:00.5"),
        # The result falls in a DST gap of the session time zone, which must not affect it.
        at("2024-04-10 02:30"): at("2024-03-10 02:30"),
    }
    check(lambda ts: subtract_months(ts, 1), "timestamp_ntz", expected)


def test_durations_ignore_daylight_saving(check):
    expected = {at("2024-03-11", 0.000001): 86400.000001, at("2024-03-09"): -86400.0}
    check(
        lambda ts: to_seconds(ts - moment(at("2024-03-10"))), "timestamp_ntz", expected
    )


def test_weeks_start_on_monday(check):
    expected = {
        at("2024-01-07 23:59:59"): date(2024, 1, 1),
        at("2024-01-08"): date(2024, 1, 8),
    }
    check(week_start, "timestamp_ntz", expected)


def test_moment_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="without a zone"):
        moment(datetime(2024, 1, 1, tzinfo=UTC))


def test_daypart_label_maps_hours_to_labels(check):
    labels = {
        0: "새벽",
        5: "새벽",
        6: "오전",
        11: "오전",
        12: "오후",
        18: "저녁",
        23: "저녁",
    }
    check(daypart_label, "int", labels | dict.fromkeys([-1, 24, None]))


INVALID_JSON = [
    "",
    "<html>",
    '{"total": 5',
    '{"total": 5} junk',
    '{"total": 5}]',
    '{"total": 5}, {"total": 6}',
    '{"total": 5}, {"total": 6}]',
    '{"total": 5, "data": [1, }',
    '{"total": 5, "ok": tru}',
    '{"total": 5,}',
    "{'total': 5}",
    '{"total": 05}',
]


def test_is_json_accepts_only_a_single_complete_value(check):
    valid = ["{}", " [1] \n", "null", "7", '"text"', '{"a": {"b": "]"}}']
    check(
        is_json,
        "string",
        dict.fromkeys(valid, True) | dict.fromkeys(INVALID_JSON, False),
    )


def parsed_integer(text, path):
    return variant_integer(parse_json_strict(text), path)


@pytest.mark.parametrize("integer", [json_integer, parsed_integer])
def test_extracts_top_level_json_integer(check, integer):
    valid_cases = {
        '{"total": 12}': 12,
        '{\n "page": {"total": 1},\n "total": "-007"\n}': -7,
        '{"total": 9223372036854775807}': 2**63 - 1,
    }
    invalid_values = [
        "null",
        "1.0",
        "1e3",
        "true",
        '"1 "',
        '"1\\n"',
        '""',
        "[1]",
        "9223372036854775808",
    ]
    invalid_bodies = [
        None,
        "12",
        '[{"total": 1}]',
        '{"Total": 1}',
        '{"page": {"total": 1}}',
        *INVALID_JSON,
    ]
    invalid_bodies += [f'{{"total": {value}}}' for value in invalid_values]
    check(
        lambda body: integer(body, ["total"]),
        "string",
        valid_cases | dict.fromkeys(invalid_bodies),
    )


@pytest.mark.parametrize("integer", [json_integer, parsed_integer])
def test_extracts_nested_json_integer(check, integer):
    invalid_bodies = [
        '{"b": 3}',
        '{"a": 3}',
        '{"a": ""}',
        '{"a": [{"b": 3}]}',
        '{"a": {"b": 3}',
        '{"a": {"b": 3, "c": tru}}',
        '{"a": {"b": 3}, "c": tru}',
    ]
    expected = {'{"b": 1, "a": {"c": [{}], "b": 3}}': 3} | dict.fromkeys(invalid_bodies)
    check(lambda body: integer(body, ["a", "b"]), "string", expected)
