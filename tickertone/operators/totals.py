"""Additive totals of bars and posts per company and period, used by most reports.

Each side is pre-aggregated to one row per key before joining (Yan and Larson, "Eager
Aggregation and Lazy Aggregation", VLDB 1995). Even a company with a third of all rows therefore
causes no join skew, and metrics defined over bar-post pairs are computed by multiplying counts
instead of materialising the pairs. Totals that a report does not use are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame

from tickertone.functions import named_columns
from tickertone.functions.numbers import mean, polarity

COMPANY_DATE = ("company_id", "date")
MENTION_DAYS = 7

AVERAGE_PRICE = mean("close_total", "n_closes")
# The classifier's confidence in its own label: a strongly negative post also scores close to 1.
AVERAGE_SCORE = mean("score_total", "n_scores")
# Signed sentiment, from -1 for all negative to 1 for all positive.
SENTIMENT_VALUE = mean("polarity_total", "n_labels")

_ANALYSIS_TOTALS = {
    "score_total": "sum(sentiment_score)",
    "n_scores": "count(sentiment_score)",
    "polarity_total": f"sum({polarity('sentiment_label')})",
    "n_labels": f"count({polarity('sentiment_label')})",
}


class TimeGrain(Enum):
    """Granularity of an aggregate's ``date`` column: a calendar day or an exact timestamp."""

    DAY = "date({})"
    INSTANT = "{}"

    def of(self, time_column: str) -> str:
        return self.value.format(time_column)


def bar_totals(
    price: DataFrame,
    grain: TimeGrain = TimeGrain.DAY,
    keys: Sequence[str] = COMPANY_DATE,
) -> DataFrame:
    """Compute ``n_bars``, ``volume_total``, ``close_total`` and ``n_closes`` per key."""
    totals = named_columns(
        n_bars="count(*)",
        volume_total="sum(volume)",
        close_total="sum(close_price)",
        n_closes="count(close_price)",
    )
    return (
        price.selectExpr("*", f"{grain.of('bar_time')} AS date")
        .groupBy(*keys)
        .agg(*totals)
    )


def post_counts(
    posts: DataFrame,
    grain: TimeGrain = TimeGrain.DAY,
    keys: Sequence[str] = COMPANY_DATE,
) -> DataFrame:
    """Count the posts per key as ``n_posts``."""
    dated_posts = posts.selectExpr("*", f"{grain.of('post_time')} AS date")
    return dated_posts.groupBy(*keys).agg(*named_columns(n_posts="count(*)"))


def sentiment_totals(
    posts: DataFrame, analysis: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Aggregate posts and all their analyses per key.

    ``n_posts`` counts each post once, ``n_analyses`` its analyses, and ``n_verdicts`` the
    analyses plus the posts without one. ``score_total``, ``n_scores``, ``polarity_total`` and
    ``n_labels`` give the two means. Analyses are summed per post first, so the join is one-to-one.
    """
    per_post = analysis.groupBy("tweet_id").agg(
        *named_columns(n_analyses="count(*)", **_ANALYSIS_TOTALS)
    )
    totals = named_columns(
        n_posts="count(*)",
        n_analyses="coalesce(sum(n_analyses), 0)",
        n_verdicts="sum(coalesce(n_analyses, 1))",
        **{name: f"sum({name})" for name in _ANALYSIS_TOTALS},
    )
    return posts.join(per_post, "tweet_id", "left").groupBy(*keys).agg(*totals)


def post_totals(
    posts: DataFrame, analysis: DataFrame, grain: TimeGrain = TimeGrain.DAY
) -> DataFrame:
    """Compute ``sentiment_totals`` per company and date."""
    dated_posts = posts.selectExpr(
        "tweet_id", "company_id", f"{grain.of('post_time')} AS date"
    )
    return sentiment_totals(dated_posts, analysis, COMPANY_DATE)


def activity_totals(
    price: DataFrame,
    posts: DataFrame,
    grain: TimeGrain = TimeGrain.DAY,
    keys: Sequence[str] = COMPANY_DATE,
) -> DataFrame:
    """Left join bar totals to post counts per key; ``n_posts`` is null if there are no posts."""
    return bar_totals(price, grain, keys).join(
        post_counts(posts, grain, keys), list(keys), "left"
    )


def trading_totals(
    price: DataFrame,
    posts: DataFrame,
    analysis: DataFrame,
    grain: TimeGrain = TimeGrain.DAY,
) -> DataFrame:
    """Left join bar totals to post totals by company and date; post totals are null without posts."""
    sentiment = post_totals(posts, analysis, grain)
    return bar_totals(price, grain).join(sentiment, list(COMPANY_DATE), "left")


def with_company(df: DataFrame, company: DataFrame) -> DataFrame:
    """Add ``stock_symbol``, ``company_name`` and ``sector``, dropping rows with no matching company.

    The company table grows with the data, so there is no broadcast hint: Spark broadcasts it
    while its measured size is within the threshold, and shuffles it otherwise.
    """
    return df.join(
        company.withColumnRenamed("ticker_symbol", "stock_symbol"), "company_id"
    )


def rolling_mentions(daily_counts: DataFrame, days: int) -> DataFrame:
    """Compute ``count_of_mentions`` per company over each ``as_of_date`` and the ``days`` days before.

    Each daily count is exploded to every date whose window contains it, including dates without posts.
    """
    day_offsets = f"explode(sequence(0, {days:d})) AS age"
    return (
        daily_counts.selectExpr("*", day_offsets)
        .groupBy("company_id", *named_columns(as_of_date="date_add(date, age)"))
        .agg(*named_columns(count_of_mentions="sum(n_posts)"))
    )
