"""Build the daily feature table and convert it to model inputs according to a feature spec."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickertone.functions import first_matching_rule, named_columns
from tickertone.functions.numbers import FLAT_TOLERANCE, scale
from tickertone.operators import series
from tickertone.operators.totals import AVERAGE_PRICE, SENTIMENT_VALUE, with_company

PRICE = "average_stock_price"
MEASURES = ("sentiment_value", "moving_average", PRICE)
STOCK = ("stock",)

MOVING_AVERAGE_ROWS = 5
TRAIN_SHARE = 0.8


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns and number of lookback rows used to predict a day's price."""

    features: tuple[str, ...]
    steps: int

    @property
    def measures(self) -> tuple[str, ...]:
        """The feature and target columns that need scaling bounds."""
        return tuple(dict.fromkeys((*self.features, PRICE)))

    @property
    def bounds(self) -> list[str]:
        return [
            f"{name}_{suffix}" for name in self.measures for suffix in ("low", "high")
        ]


MOVING_AVERAGE = FeatureSpec(("sentiment_value", "moving_average"), steps=7)
SENTIMENT_ONLY = FeatureSpec(("sentiment_value",), steps=10)


def features_from_totals(
    totals: DataFrame, company: DataFrame, window_size: int = MOVING_AVERAGE_ROWS
) -> DataFrame:
    """Compute the three ``MEASURES`` for each ticker and date with both a bar and a post.

    The order of the steps matters: days without posts are dropped first, the moving average runs
    over the remaining rows, and only then are nulls forward-filled.
    """
    keys = ["stock_symbol"]
    daily = with_company(
        totals.filter("n_bars > 0 AND n_posts > 0"), company
    ).selectExpr(
        "*", f"{SENTIMENT_VALUE} AS sentiment_value", f"{AVERAGE_PRICE} AS {PRICE}"
    )
    smoothed = series.with_moving_average(daily, keys, PRICE, window_size)
    return series.fill_forward(smoothed, keys, MEASURES)


def to_stock_series(features: DataFrame) -> DataFrame:
    """Project a feature table to the model input schema: ``stock``, ``date`` and the measures."""
    return features.selectExpr("stock_symbol AS stock", "date", *MEASURES)


def find_changed_stocks(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Return each ``stock`` whose dates, nulls or values differ between two feature tables."""
    old, new = (
        df.selectExpr("*", "true AS is_there") for df in (previous_df, current_df)
    )
    matches = [
        f"(old.{m} <=> new.{m} OR abs(old.{m} - new.{m}) <= {FLAT_TOLERANCE})"
        for m in MEASURES
    ]
    joined = old.alias("old").join(new.alias("new"), ["stock", "date"], "full")
    is_unchanged = " AND ".join(["old.is_there", "new.is_there", *matches])
    return joined.filter(f"({is_unchanged}) IS NOT TRUE").select("stock").distinct()


def build_unscaled_samples(features: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Build samples and forecast rows per ``stock``, in the measures' original units."""
    return series.build_samples(features, STOCK, spec.features, PRICE, spec.steps)


def build_scaled_samples(
    features: DataFrame, spec: FeatureSpec, keys: Sequence[str] = STOCK
) -> DataFrame:
    """Build samples and forecast rows with scaled ``inputs`` and ``scaled_target``.

    ``features`` must include the spec's scaling bounds, from ``series.with_bounds``
    or from a saved model. ``actual`` and ``previous_price`` stay in price units.
    """
    inputs = [scale(name) for name in spec.features]
    return series.build_samples(features, keys, inputs, PRICE, spec.steps).selectExpr(
        *keys,
        "date",
        "is_forecast",
        "inputs",
        f"{scale(PRICE, 'target')} AS scaled_target",
        "target AS actual",
        f"{PRICE} AS previous_price",
        *spec.bounds,
    )


def with_training_period(
    features: DataFrame, spec: FeatureSpec, train_fraction: float
) -> DataFrame:
    """Add ``in_training``, true for rows dated on or before the ticker's last training sample.

    Tickers without a training sample are dropped.
    """
    sequences = series.with_sequences(features, STOCK, spec.features, PRICE, spec.steps)
    split = series.with_split(
        sequences, STOCK, train_fraction, "is_usable AND NOT is_forecast"
    )
    train_end = "max(CASE WHEN is_train THEN target_date END) OVER (PARTITION BY stock)"
    flagged = split.selectExpr(*features.columns, f"date <= {train_end} AS in_training")
    return flagged.filter("in_training IS NOT NULL")


def check_training_readiness(
    features: DataFrame,
    tickers: DataFrame,
    spec: FeatureSpec,
    train_fraction: float = 1.0,
) -> DataFrame:
    """Summarise the history of each ``stock`` in ``tickers`` and whether it is enough to train on."""
    history = (
        series.with_sequences(features, STOCK, spec.features, PRICE, spec.steps)
        .groupBy("stock")
        .agg(
            *named_columns(
                n_days="count(*)",
                last_date="max(date)",
                n_samples="count_if(is_usable AND NOT is_forecast)",
            )
        )
    )
    status = first_matching_rule(
        no_days="n_days IS NULL",
        too_short=f"n_days <= {spec.steps:d}",
        only_nulls="n_samples = 0",
        too_few_samples=f"{series.training_count('n_samples', train_fraction)} = 0",
        ready="true",
    )
    return tickers.join(history, "stock", "left").selectExpr(
        "stock",
        "coalesce(n_days, 0) AS n_days",
        "last_date",
        "coalesce(n_samples, 0) AS n_samples",
        f"{status} AS status",
    )


def skipped_tickers(
    features: DataFrame,
    tickers: DataFrame,
    spec: FeatureSpec,
    train_fraction: float = 1.0,
) -> DataFrame:
    """Return the ``check_training_readiness`` rows of tickers that are not ready for training."""
    return check_training_readiness(features, tickers, spec, train_fraction).filter(
        "status <> 'ready'"
    )
