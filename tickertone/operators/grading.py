"""Evaluate published forecasts against the actual prices loaded afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.functions import first_matching_rule, named_columns
from tickertone.functions.numbers import FLAT_TOLERANCE, mean
from tickertone.operators.keys import skew_safe_join
from tickertone.operators.totals import with_company

_FORECAST_KEYS = ["stock", "forecast_date"]


def evaluate_forecasts(
    forecasts: DataFrame, company: DataFrame, price: DataFrame
) -> DataFrame:
    """Add the day's mean close, the previous mean close, ``status`` and errors to each forecast.

    A forecast is 'graded' only if it is finite, was published before its day's first bar, and has
    both prices. The previous-price window runs over one row per ticker and day, not over forecasts.
    """
    aggregations = named_columns(
        actual=mean("sum(close_price)", "count(close_price)"),
        first_bar_time="min(bar_time)",
    )
    daily = price.groupBy(
        "company_id", *named_columns(forecast_date="date(bar_time)")
    ).agg(*aggregations)
    stock_prices = with_company(daily, company).withColumnRenamed(
        "stock_symbol", "stock"
    )
    previous_price = (
        "lag(actual) IGNORE NULLS OVER (PARTITION BY stock ORDER BY forecast_date)"
    )
    actuals = stock_prices.join(
        forecasts.select(*_FORECAST_KEYS).distinct(), _FORECAST_KEYS, "full"
    ).selectExpr(
        *_FORECAST_KEYS,
        "first_bar_time",
        "actual",
        f"{previous_price} AS previous_price",
    )

    finite_prediction = expr(
        "CASE WHEN abs(predicted) < double('inf') THEN predicted END"
    )
    status = first_matching_rule(
        invalid="predicted IS NULL",
        no_price="actual IS NULL OR previous_price IS NULL",
        late="first_bar_time <= published_at",
        graded="true",
    )
    return (
        skew_safe_join(
            forecasts.withColumn("predicted", finite_prediction),
            actuals,
            _FORECAST_KEYS,
        )
        .selectExpr(
            *forecasts.columns, "actual", "previous_price", f"{status} AS status"
        )
        .selectExpr(
            "*",
            "CASE WHEN status = 'graded' THEN predicted - actual END AS forecast_error",
            "CASE WHEN status = 'graded' THEN previous_price - actual END AS baseline_error",
        )
        .selectExpr(
            "*",
            f"abs(baseline_error) - abs(forecast_error) > {FLAT_TOLERANCE} AS beats_baseline",
        )
    )
