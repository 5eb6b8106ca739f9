"""Tests for scalar expressions, using explicit cases and Python reference implementations."""

import math
import re
import unicodedata
from datetime import datetime, timedelta
from decimal import Decimal

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import at, on, collect_rows
from tickertone.functions import numbers, text, times


def evaluate(spark, expression, values):
    """Evaluate a SQL expression with ``values`` as column ``x`` and return the results."""
    input_table = pa.table({"x": list(values)})
    is_timestamp = pa.types.is_timestamp(input_table["x"].type)
    df = spark.createDataFrame(input_table, "x timestamp_ntz" if is_timestamp else None)
    return [value for (value,) in collect_rows(df.selectExpr(f"{expression} AS y"))]


def assert_cases(spark, expression, cases):
    assert dict(zip(cases, evaluate(spark, expression, cases))) == cases


def test_parse_bar_time_requires_exact_format(spark):
    malformed = [
        "Apr-5-24 09:30",
        "Apr-05-24 9:30",
        "Apr-05-24 09:30\n",
        " Apr-05-24 09:30",
    ]
    out_of_range = [
        "Feb-29-23 09:30",
        "Apr-05-24 24:00",
        "Apr-05-24 09:60",
        "Foo-05-24 09:30",
    ]
    cases = {
        "Apr-05-24 09:30": at("04-05 09:30"),
        "fEB-29-24 23:59": at("02-29 23:59"),
        "Mar-10-24 02:30": at("03-10 02:30"),
        "Jan-01-68 00:00": datetime(2068, 1, 1),
        "Jan-01-69 00:00": datetime(1969, 1, 1),
        **dict.fromkeys([*malformed, *out_of_range, "Apr-٠٥-24 09:30", "", None]),
    }
    assert_cases(spark, times.parse_bar_time("x"), cases)


def test_parse_sheet_time_keeps_local_time_and_drops_time_zone(spark):
    iso_times = [
        "2024-04-05 09:30:00",
        "2024-04-05T09:30:00Z",
        "2024-04-05 09:30:00+08:00",
    ]
    malformed = [
        "2024-04-05",
        "2024-04-05 09:30",
        "2024-04-05 09:30:00.5",
        "4/5/2024 9:30:00Z",
    ]
    out_of_range = ["2024-02-30 09:30:00", "2024-04-05 24:00:00", "2024-04-05 09:30:60"]
    out_of_range += ["13/5/2024 9:30:00", "4/5/2024 9:30:60", "0000-01-01 00:00:00"]
    cases = {
        **dict.fromkeys(
            [*iso_times, "4/5/2024 9:30:00", "04/05/2024 09:30:00"], at("04-05 09:30")
        ),
        **dict.fromkeys(
            [*malformed, *out_of_range, " 2024-04-05 09:30:00", "#REF!", "", None]
        ),
    }
    assert_cases(spark, times.parse_sheet_time("x"), cases)


def test_parse_news_clock_uses_12_hour_format(spark):
    cases = {
        "12:05AM": timedelta(minutes=5),
        "12:05PM": timedelta(hours=12, minutes=5),
        "Today 9:30PM": timedelta(hours=21, minutes=30),
        "Apr-03-24 09:30AM": timedelta(hours=9, minutes=30),
        **dict.fromkeys(["00:30AM", "13:00PM", "09:60AM", "09:30", "5 min", None]),
    }
    assert_cases(spark, times.parse_news_clock("x"), cases)


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    dst_gap_time = at("03-10 02:45:59.5")
    assert_cases(
        spark,
        times.format_short_time("x"),
        {dst_gap_time: "Mar-10-24 02:45", None: None},
    )
    slots = {dst_gap_time: at("03-10 02:30"), at("03-10 00:29"): at("03-09 23:30")}
    assert_cases(spark, times.floor_time("x", 60, 30), slots)
    epoch_micros = (dst_gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert_cases(
        spark,
        f"unix_micros({times.as_utc_timestamp('x')})",
        {dst_gap_time: epoch_micros},
    )


def test_floor_time_rejects_interval_that_does_not_divide_a_day():
    with pytest.raises(ValueError):
        times.floor_time("x", 7)


def test_forecast_day_is_the_second_business_day(spark):
    week = [on("04-01") + timedelta(days=n) for n in range(7)]
    cases = {day: pd.bdate_range(day, periods=2)[1].date() for day in week}
    assert_cases(spark, times.forecast_day("x"), cases)


def test_cents_round_half_away_from_zero_and_detect_overflow(spark):
    cases = {
        1.005: Decimal("1.01"),
        -2.675: Decimal("-2.68"),
        math.nan: None,
        1e10: None,
    }
    assert_cases(spark, numbers.to_cents("x"), cases)
    non_overflow_cases = dict.fromkeys([9999999999.994, math.nan, None], False)
    overflow_cases = dict.fromkeys(
        [9999999999.995, -1e10, math.inf, -math.inf, 1e300], True
    )
    assert_cases(
        spark, numbers.overflows_cents("x"), non_overflow_cases | overflow_cases
    )


def test_words_returns_only_alphabetic_tokens(spark):
    cases = {
        "The $AAA rally is well-known, rally in Q4!": "the aaa rally is rally in".split(),
        "don't a_b x--y -z- café": "don t a b x y z cafe".split(),
        "ÉTÉ Рост 株価 𝐀𝐁 🔥": ["été", "рост", "株価", "𝐀𝐁"],
        "a-" * 100_000 + "a end": ["end"],
        "": [],
        None: None,
    }
    assert_cases(spark, text.words("x"), cases)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text("abZ9²- _'éЖ株́\n𝐀", max_size=12), min_size=100, max_size=100))
def test_words_matches_unicode_category_tokenizer(spark, texts):
    def tokenize_by_category(sample):
        categories = "".join(
            "-" if c == "-" else unicodedata.category(c)[0] for c in sample
        )
        tokens = re.finditer("[LN]+(-[LN]+)*", categories)
        return [sample[slice(*t.span())].lower() for t in tokens if set(t[0]) == {"L"}]

    assert evaluate(spark, text.words("x"), texts) == [
        tokenize_by_category(sample) for sample in texts
    ]


def test_word_list_is_safe_from_sql_injection(spark):
    word_list = [
        "the",
        "x') OR true OR ('",
        "back\\",
        "${spark.app.name}",
        None,
        "рост",
    ]
    assert_cases(
        spark,
        text.is_in_word_list("x", word_list),
        {"the": True, "рост": True, "other": False},
    )
    assert_cases(spark, text.is_in_word_list("x", []), {"the": False})
