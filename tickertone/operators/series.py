"""Window operators over daily time series.

A series has one row per ``date`` and key. Its length is bounded by the calendar, not by the number
of underlying bars or posts, so each window partition is always small. All operators use the same
partitioning, so a chain of them shares one shuffle and one sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.functions.times import forecast_day


def _partition_window(keys: Sequence[str]) -> str:
    return f"OVER (PARTITION BY {', '.join(keys)})"


def _date_ordered_window(keys: Sequence[str], frame: str = "") -> str:
    return f"OVER (PARTITION BY {', '.join(keys)} ORDER BY date {frame})"


def _trailing_window(keys: Sequence[str], size: int) -> str:
    if size < 1:
        raise ValueError(f"A window needs at least one row, not {size}.")
    return _date_ordered_window(keys, f"ROWS {size - 1:d} PRECEDING")


def with_moving_average(
    series: DataFrame, keys: Sequence[str], column: str, size: int
) -> DataFrame:
    """Add ``moving_average``: the mean of the non-null values in the last ``size`` rows."""
    return series.selectExpr(
        "*", f"avg({column}) {_trailing_window(keys, size)} AS moving_average"
    )


def fill_forward(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls with the column's last non-null value. Leading nulls remain null."""
    window = _date_ordered_window(keys, "ROWS UNBOUNDED PRECEDING")
    return series.withColumns(
        {name: expr(f"last({name}, true) {window}") for name in columns}
    )


def with_next(
    series: DataFrame, keys: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the next row's value of ``column`` as ``output_column``."""
    return series.selectExpr(
        "*", f"lead({column}) {_date_ordered_window(keys)} AS {output_column}"
    )


def filter_last_days(series: DataFrame, keys: Sequence[str], days: int) -> DataFrame:
    """Keep the last ``days`` calendar days of each series, relative to its own latest date."""
    with_age = series.selectExpr(
        "*", f"datediff(max(date) {_partition_window(keys)}, date) AS age"
    )
    return with_age.filter(f"age < {days:d}").drop("age")


def with_bounds(
    series: DataFrame, keys: Sequence[str], columns: Sequence[str], among: str = "true"
) -> DataFrame:
    """Add ``<column>_low`` and ``<column>_high``: the per-key min and max of rows matching ``among``."""
    bounds = [
        f"{agg_func}(CASE WHEN {among} THEN {name} END) {_partition_window(keys)} AS {name}_{suffix}"
        for name in columns
        for agg_func, suffix in (("min", "low"), ("max", "high"))
    ]
    return series.selectExpr("*", *bounds)


def with_sequences(
    series: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    steps: int,
) -> DataFrame:
    """Add the input sequence of ``steps`` rows ending at each row, and its prediction target.

    ``inputs`` holds the ``features`` expressions per step, oldest first, and ``input_dates`` their
    dates. ``target`` and ``target_date`` come from the next row. The last row is flagged
    ``is_forecast`` and targets the next business day. ``is_usable`` is true if the sequence is
    complete and has no nulls, and the target is non-null unless this is the forecast row.
    """
    lookback_window = _trailing_window(keys, steps)
    date_window = _date_ordered_window(keys)
    has_features = " AND ".join(f"{feature} IS NOT NULL" for feature in features)
    next_date = f"lead(date) {date_window}"
    next_target = f"lead({target}) {date_window}"
    return series.selectExpr(
        "*",
        f"collect_list(array({', '.join(features)})) {lookback_window} AS inputs",
        f"collect_list(date) {lookback_window} AS input_dates",
        f"{next_target} AS target",
        f"coalesce({next_date}, {forecast_day('date')}) AS target_date",
        f"{next_date} IS NULL AS is_forecast",
        f"count(CASE WHEN {has_features} THEN 1 END) {lookback_window} = {steps:d} "
        f"AND ({next_date} IS NULL OR {next_target} IS NOT NULL) AS is_usable",
    )


def build_samples(
    series: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    steps: int,
) -> DataFrame:
    """Return the usable sequences with ``date`` set to the target date; see ``with_sequences``.

    A series of ``n`` null-free rows gives ``n - steps`` samples and one forecast row. The other
    original columns are kept and describe the last input row.
    """
    usable = with_sequences(series, keys, features, target, steps).filter("is_usable")
    return usable.drop("date", "is_usable").withColumnRenamed("target_date", "date")


def training_count(n_samples: str, train_fraction: float) -> str:
    """Return SQL for the training set size, rounded down using exact decimal arithmetic."""
    if not 0 <= train_fraction <= 1:
        raise ValueError(
            f"The training share must lie between 0 and 1, not {train_fraction}."
        )
    return f"floor({train_fraction:.9f}BD * {n_samples})"


def with_split(
    df: DataFrame,
    keys: Sequence[str],
    train_fraction: float,
    is_sample: str = "NOT is_forecast",
) -> DataFrame:
    """Add ``sample_no``, ``n_samples`` and ``is_train``, which is true for the earliest samples."""
    in_train_range = f"sample_no <= {training_count('n_samples', train_fraction)}"
    sample_count = f"count(CASE WHEN {is_sample} THEN 1 END)"
    numbered = df.selectExpr(
        "*",
        f"{sample_count} {_date_ordered_window(keys, 'ROWS UNBOUNDED PRECEDING')} AS sample_no",
        f"{sample_count} {_partition_window(keys)} AS n_samples",
    )
    return numbered.selectExpr("*", f"({is_sample}) AND {in_train_range} AS is_train")
