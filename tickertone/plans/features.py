"""Jobs that build the forecasting feature table and transform it into model inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions import named_columns
from tickertone.functions.numbers import FLAT_TOLERANCE, scale, span
from tickertone.operators import series
from tickertone.operators.features import (
    MEASURES,
    MOVING_AVERAGE,
    MOVING_AVERAGE_ROWS,
    PRICE,
    STOCK,
    TRAIN_SHARE,
    FeatureSpec,
    build_unscaled_samples,
    check_training_readiness,
    with_training_period,
)
from tickertone.plans.common import Totals, select_stocks, stock_series
from tickertone.sources.inputs import Source
from tickertone.sources.table import Outputs

_SCALED_COLUMNS = (
    f"{scale('sentiment_value')} AS scaled_sentiment",
    f"{scale('moving_average')} AS scaled_moving_average",
    f"{scale(PRICE)} AS scaled_price",
)


def daily_features(
    spark: SparkSession,
    source: Source,
    ticker: str | None = None,
    window: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Compute signed sentiment, mean price and its moving average per ticker and day.

    Only days with both bars and posts are included, and the average spans ``window`` such days.
    Nulls are forward-filled; leading nulls remain.
    """
    features = Totals(spark, source, ticker).features(window)
    return features.selectExpr("date", "stock_symbol", *MEASURES)


def sentiment_features(
    spark: SparkSession,
    source: Source,
    ticker: str | None = None,
    company_name: str | None = None,
) -> DataFrame:
    """Return ``daily_features`` with the company name and without the moving average."""
    features = Totals(spark, source, ticker, company_name).features()
    return features.selectExpr(
        "date", "stock_symbol", "company_name", "sentiment_value", PRICE
    )


def scaled_features(spark: SparkSession, source: Source) -> DataFrame:
    """Min-max scale each ticker's features, including the bounds needed to unscale prices."""
    return series.with_bounds(stock_series(spark, source), STOCK, MEASURES).selectExpr(
        "stock AS stock_symbol",
        "date",
        *_SCALED_COLUMNS,
        f"{PRICE}_low AS price_low",
        f"{span(PRICE)} AS price_span",
    )


def holdout_scaled_features(
    spark: SparkSession, source: Source, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Min-max scale features using training-period bounds; later values may fall outside 0..1."""
    flagged = with_training_period(
        stock_series(spark, source), MOVING_AVERAGE, train_share
    )
    return series.with_bounds(flagged, STOCK, MEASURES, among="in_training").selectExpr(
        "stock AS stock_symbol", "date", "in_training", *_SCALED_COLUMNS
    )


def _explode_steps(
    samples: DataFrame,
    design: FeatureSpec,
    leading_cols: list[str],
    trailing_cols: list[str],
) -> DataFrame:
    """Explode samples into one row per input time step."""
    explode_expr = "posexplode(arrays_zip(input_dates, inputs)) AS (position, input)"
    return samples.selectExpr("*", explode_expr).selectExpr(
        *leading_cols,
        "position + 1 AS step",
        "input.input_dates AS step_date",
        *(f"input.inputs[{i}] AS {name}" for i, name in enumerate(design.features)),
        *trailing_cols,
    )


def sequence_samples(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    design: FeatureSpec = MOVING_AVERAGE,
) -> DataFrame:
    """Build supervised samples of lagged features and a target price, one row per input step.

    Also writes the ``samples`` table to ``output``, with one row per sample.
    """
    samples = build_unscaled_samples(stock_series(spark, source), design).filter(
        "NOT is_forecast"
    )
    saved = Outputs(spark, output, "samples").save(
        "samples",
        samples.selectExpr("stock", "date", "input_dates", "inputs", "target"),
    )
    return _explode_steps(saved, design, ["stock", "date"], ["target"])


def forecast_inputs(
    spark: SparkSession, source: Source, design: FeatureSpec = MOVING_AVERAGE
) -> DataFrame:
    """Return each ticker's latest feature rows and the business day to forecast."""
    latest = build_unscaled_samples(stock_series(spark, source), design).filter(
        "is_forecast"
    )
    return _explode_steps(latest, design, ["stock", "date AS forecast_date"], [])


def chronological_split(
    spark: SparkSession,
    source: Source,
    train_share: float = TRAIN_SHARE,
    design: FeatureSpec = MOVING_AVERAGE,
) -> DataFrame:
    """Split each ticker's samples chronologically into train and test sets."""
    samples = build_unscaled_samples(stock_series(spark, source), design).filter(
        "NOT is_forecast"
    )
    return series.with_split(samples, STOCK, train_share).selectExpr(
        "stock",
        "date",
        "target",
        "sample_no",
        "n_samples",
        "if(is_train, 'train', 'test') AS split",
    )


def forecast_readiness(
    spark: SparkSession, source: Source, design: FeatureSpec = MOVING_AVERAGE
) -> DataFrame:
    """Report whether each ticker has enough usable history to forecast, with a reason if not."""
    return check_training_readiness(
        stock_series(spark, source), select_stocks(spark, source), design
    )


def sentiment_return_correlation(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the Pearson correlation of daily sentiment and next-day return per ticker.

    The correlation is null if either variable is constant.
    """
    pairs = (
        series.with_next(stock_series(spark, source), STOCK, PRICE, "next_price")
        .selectExpr(
            "stock", "sentiment_value AS x", f"try_divide(next_price, {PRICE}) - 1 AS y"
        )
        .filter("x IS NOT NULL AND y IS NOT NULL")
    )
    pearson = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    has_variance = (
        f"max(x) - min(x) >= {FLAT_TOLERANCE} AND max(y) - min(y) >= {FLAT_TOLERANCE}"
    )
    return pairs.groupBy(*named_columns(stock_symbol="stock")).agg(
        *named_columns(
            n_pairs="count(*)",
            mean_sentiment="avg(x)",
            mean_next_return="avg(y)",
            correlation=f"CASE WHEN {has_variance} THEN greatest(-1, least(1, {pearson})) END",
        )
    )
