"""Test column expressions against equivalent Python implementations."""

import math
from datetime import UTC, datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from terracetalk import windows
from terracetalk.functions import calendar
from terracetalk.functions.numbers import parse_number, round_score
from terracetalk.functions.tags import first_tag, string_tags, tags_match
from terracetalk.functions.text import name_key, normalize_like_patterns
from terracetalk.sources.literals import create_literal_df
from terracetalk.windows import TimeWindow
from tests.samples import jan_utc
from tests.support import collect_rows

few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, values, schema="x string"):
    result_df = create_literal_df(spark, zip(values), schema).select(expression)
    return [value for (value,) in collect_rows(result_df)]


@pytest.mark.parametrize("places", [2, 3])
def test_round_score_matches_python_near_ties(spark, places):
    ties = [step / (2 * 10**places) for step in range(-4000, 4000)]
    values = ties + [
        math.nextafter(tie, direction) for tie in ties for direction in (-9e9, 9e9)
    ]
    rounded = evaluate(spark, round_score(F.col("x"), places), values, "x double")
    assert rounded == [round(value, places) for value in values]
    assert all(math.copysign(1, value) > 0 for value in rounded if value == 0)


@few_examples
@given(st.lists(st.floats(allow_nan=False), min_size=100, max_size=100))
def test_round_score_matches_python_on_arbitrary_doubles(spark, values):
    rounded = evaluate(spark, round_score(F.col("x"), 2), values, "x double")
    assert rounded == [round(value, 2) for value in values]


def test_parse_number_accepts_only_finite_decimals(spark):
    numbers = {
        " 12 ": 12,
        "1.5": 1.5,
        "+3": 3,
        "-1": -1,
        "12e1": 120,
        ".5": 0.5,
        "5.": 5,
    }
    invalid = [
        None,
        "",
        "x",
        "NaN",
        "Infinity",
        "12d",
        "1f",
        "12,000",
        "1e999",
        "0x1p3",
        "1 2",
        "٣",
    ]
    parsed = evaluate(spark, parse_number(F.col("x")), [*numbers, *invalid])
    assert parsed == [*numbers.values()] + [0] * len(invalid)


def test_name_key_matches_python_strip_and_lower(spark):
    names = [
        "\tAna  One\xa0",
        "\u2003ÄBC\n",
        "\x1cX\x85",
        "İLKAY",
        "ΟΔΟΣ",
        " ",
        "",
        "\u200bA",
    ]
    keys = evaluate(spark, name_key("x"), [*names, None])
    assert keys == [name.strip().lower() for name in names] + [None]


def test_first_tag(spark):
    cases = {
        '["A", "B"]': "A",
        '["K\\u00f6ln"]': "Köln",
        '[1904, "B"]': "1904",
        '["null"]': "null",
        '[null, "B"]': None,
        "[]": None,
        '{"club": "A"}': None,
        '"A"': None,
        "['A']": None,
        '["A"': None,
        '["A"] more': None,
        '["a"]}': None,
        '["a"]]': None,
        '["a"],"x":1': None,
        '["a"],"tags":["b"]': None,
        '["a"],["b"]': None,
        " [ 1.50 ] ": "1.50",
        "[-1E+2, 3]": "-1E+2",
        "[1.50": None,
        "[true]": "true",
        None: None,
    }
    assert evaluate(spark, first_tag("x"), cases) == list(cases.values())


def test_string_tags_excludes_non_string_values(spark):
    tags = ['["A", 1, null, ["B"], "A", "1"]', "{}"]
    assert evaluate(spark, string_tags("x"), tags) == [["A", "1"], None]


def test_backslash_escapes_any_character_in_like_patterns(spark):
    patterns = [["a\\b", "\\%", "\\\\", "end\\", None, "ab"], None]
    normalized = evaluate(
        spark, normalize_like_patterns("x"), patterns, "x array<string>"
    )
    assert normalized == [["ab", "\\%", "\\\\"], None]
    matches = evaluate(
        spark, tags_match(["\\1_\\%"]), ["10%", "100", None], "tags string"
    )
    assert matches == [True, False, None]


@pytest.mark.parametrize(
    ("as_of", "cutoff", "start"),
    [
        (jan_utc("29 12:00"), jan_utc("29 09:00"), jan_utc("19 19:30")),
        (jan_utc("26 09:00"), jan_utc("26 09:00"), jan_utc("19 19:30")),
        (jan_utc("26 08:59:59"), jan_utc("25 09:00"), jan_utc("12 19:30")),
        (
            jan_utc("01 00:00"),
            jan_utc("01 09:00") - timedelta(1),
            jan_utc("01 19:30") - timedelta(10),
        ),
    ],
)
def test_cumulative_window(as_of, cutoff, start):
    assert windows.cumulative_window(windows.daily_cutoff(as_of)) == TimeWindow(
        start, cutoff
    )


def test_daily_cutoff_uses_utc():
    tokyo_time = datetime(2024, 1, 29, 17, 59, tzinfo=timezone(timedelta(hours=9)))
    assert windows.daily_cutoff(tokyo_time) == jan_utc("28 09:00")
    assert windows.daily_cutoff(datetime(2024, 1, 29, 9)) == jan_utc("29 09:00")


def test_rejects_invalid_cutoff_hour_and_empty_window():
    with pytest.raises(ValueError, match="cutoff hour"):
        windows.daily_cutoff(jan_utc("29 12:00"), 24)
    with pytest.raises(ValueError, match="start before"):
        TimeWindow(jan_utc("29 12:00"), jan_utc("29 12:00"))


@few_examples
@given(
    st.lists(
        st.datetimes(datetime(1960, 1, 1), datetime(2100, 1, 1)),
        min_size=50,
        max_size=50,
    ),
    st.integers(0, 23),
    st.sampled_from(list(windows.WINDOW_KINDS)),
)
def test_calendar_expressions_match_python_windows(spark, times, hour, kind):
    times = [time.replace(tzinfo=UTC) for time in times]
    end = calendar.latest_cutoff("x", F.lit(hour))
    start = calendar.window_start(F.lit(kind), end)
    actual_df = create_literal_df(spark, zip(times), "x timestamp").select(
        start, calendar.window_midpoint(start, end), end, calendar.utc_date("x")
    )
    expected = [
        windows.WINDOW_KINDS[kind](windows.daily_cutoff(time, hour)) for time in times
    ]
    assert collect_rows(actual_df) == [
        (w.start, w.midpoint, w.end, t.date()) for w, t in zip(expected, times)
    ]
