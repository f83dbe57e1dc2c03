"""Check the follower response schema census against Python's JSON parser."""

import json
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq

from bannercast.reports.census import follower_schema_census
from tests.support import assert_same_rows, at, write_tables

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}
# Synthetic response bodies covering edge cases and malformed JSON.
BODIES = [
    '{"total": 1, "total": "2", "Total": null, "t\\u006ftal": [true]}',
    '{"a.b": 1.5, "a": {"b": 1e999, "": {}}, "a[]": 123456789012345678901234567890123456789012}',
    ' [ [1, "x", [ ] ] ,\n {"한": [null, {"deep": [[[0]]]}]} ] ',
    *(
        "null",
        "7",
        '"text"',
        "",
        " ",
        "{} x",
        "1,2",
        "[1]]",
        "NaN",
        "{'a': 1}",
        '{"a": 01}',
        None,
    ),
]


def walk_json(value, path: str = "$"):
    yield path, JSON_TYPES.get(type(value), "number")
    if isinstance(value, dict):
        for key, member in value.items():
            yield from walk_json(member, f"{path}.{key}")
    elif isinstance(value, list):
        for element in value:
            yield from walk_json(element, f"{path}[]")


def brute_force_census(data_dir: str) -> list[tuple]:
    occurrences = Counter()
    response_counts = Counter()
    weekly_totals = Counter()
    for row in pq.read_table(f"{data_dir}/follower_response.parquet").to_pylist():
        day = row["fetched_at"].date()
        week_key = row["platform"], day - timedelta(day.weekday())
        try:
            fields = list(walk_json(json.loads(row["body"] or "", parse_constant=int)))
        except ValueError:
            fields = [("$", "invalid")]
        weekly_totals[week_key] += 1
        occurrences.update(week_key + field for field in fields)
        response_counts.update(week_key + field for field in set(fields))
    return [
        (*key, occurrences[key], n, n / weekly_totals[key[:2]])
        for key, n in response_counts.items()
    ]


def test_census_matches_brute_force_on_stored_responses(spark, data_dir):
    assert_same_rows(
        follower_schema_census(spark, data_dir), brute_force_census(data_dir)
    )


def test_census_matches_brute_force_on_edge_cases(spark, tmp_path):
    times = at("2024-01-14 23:59"), at("2024-01-15"), at("2024-01-15")
    rows = [("other", "one", time, body) for body in BODIES for time in times]
    data_dir = write_tables(tmp_path, follower_response=rows)
    assert_same_rows(
        follower_schema_census(spark, data_dir), brute_force_census(data_dir)
    )
