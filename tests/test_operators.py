"""Tests for window and join operators against pandas and brute-force results on generated rows."""

import math
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows, at, on, collect_rows
from tickertone.functions.numbers import scale, unscale
from tickertone.operators import series
from tickertone.operators.asof import asof_join

KEY = ["key"]
few_examples = settings(max_examples=4, deadline=None, database=None)
many_series = st.lists(
    st.lists(st.none() | st.floats(-1e3, 1e3), min_size=1, max_size=15),
    min_size=10,
    max_size=10,
)
timestamps = st.integers(0, 60).map(
    lambda n: at("03-09 20:00") + timedelta(minutes=20 * n)
)
timestamped_rows = st.lists(
    st.tuples(st.integers(0, 2), timestamps), min_size=30, max_size=60
)


def make_df(spark, schema, rows):
    column_names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), column_names), schema
    )


def make_daily_series(spark, series_values):
    """Build a DataFrame with one series per list of values, with rows three days apart."""
    rows = [
        (key, on("04-01") + timedelta(days=3 * n), value)
        for key, values in enumerate(series_values)
        for n, value in enumerate(values)
    ]
    return make_df(spark, "key bigint, date date, x double", rows[::-1])


@few_examples
@given(many_series, st.integers(1, 6))
def test_moving_average_and_forward_fill_match_pandas(
    spark, series_values, window_size
):
    smoothed = series.with_moving_average(
        make_daily_series(spark, series_values), KEY, "x", window_size
    )
    result = (
        series.fill_forward(smoothed, KEY, ["x"])
        .orderBy("key", "date")
        .drop("key", "date")
    )
    expected = [
        tuple(None if math.isnan(value) else value for value in pair)
        for column in (pd.Series(values, dtype=float) for values in series_values)
        for pair in zip(
            column.ffill(), column.rolling(window_size, min_periods=1).mean()
        )
    ]
    assert_rows(result, expected, ordered=True)


@few_examples
@given(many_series)
def test_min_max_scaling_is_bounded_and_invertible(spark, series_values):
    df = series.with_bounds(
        make_daily_series(spark, [*series_values, [5.0, 5.0]]), KEY, ["x"]
    )
    for x, scaled, restored in collect_rows(
        df.selectExpr("x", scale("x"), unscale("x", scale("x")))
    ):
        assert restored == pytest.approx(x, abs=1e-9)
        assert x is None or 0 <= scaled <= 1


def test_sample_inputs_are_rows_preceding_target(spark):
    values = [[1, 2, 3, 4, 5], [1, 2, 3], [1, 2], [None, 2, 3, 4, None, 6]]
    samples = series.build_samples(
        make_daily_series(spark, values), KEY, ["x"], "x", steps=3
    )
    expected = [
        (0, on("04-10"), [1, 2, 3], 4),
        (0, on("04-13"), [2, 3, 4], 5),
        (0, on("04-16"), [3, 4, 5], None),
        (1, on("04-09"), [1, 2, 3], None),
    ]
    flattened = samples.selectExpr("key", "date", "flatten(inputs)", "target")
    assert collect_rows(flattened.orderBy("key", "date")) == expected


def test_train_split_has_exact_row_counts(spark):
    df = make_daily_series(spark, [[0] * n for n in (1, 14, 100)])
    split = series.with_split(df, KEY, 0.29, is_sample="true")
    assert_rows(split.where("is_train").groupBy("key").count(), [(1, 4), (2, 29)])
    with pytest.raises(ValueError):
        series.with_split(df, KEY, 80)


@few_examples
@given(timestamped_rows, timestamped_rows, st.sampled_from([20, 120, 1440]))
def test_asof_join_matches_each_event_to_latest_quote(
    spark, events, quotes, slot_minutes
):
    events, quotes = [*events, (None, at("03-10")), (9, at("03-10"))], set(quotes[:12])
    joined = asof_join(
        make_df(spark, "key bigint, time timestamp_ntz", events),
        make_df(spark, "key bigint, since timestamp_ntz", quotes),
        "key",
        "time",
        "since",
        slot_minutes,
    )
    expected = [
        (key, time, max((t for k, t in quotes if k == key and t <= time), default=None))
        for key, time in events
    ]
    assert_rows(joined, expected)
