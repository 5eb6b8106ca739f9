"""Sentiment reports over the stored analyses.

The reports use two metrics. ``average_sentiment_score`` is the classifier's confidence in its
predicted label, so it does not indicate polarity. ``sentiment_value`` is signed, from -1 to 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import first

from tickertone.functions import named_columns
from tickertone.functions.numbers import is_known_label, mean
from tickertone.operators.series import filter_last_days
from tickertone.operators.totals import (
    AVERAGE_SCORE,
    SENTIMENT_VALUE,
    TimeGrain,
    with_company,
)
from tickertone.plans import defaults
from tickertone.plans.common import POST_TABLES, Totals
from tickertone.sources.inputs import Source, read_tables

# Means over all (bar, analysis) pairs per company and date, without materializing the pairs.
_PAIRED_SCORE = mean("sum(n_bars * score_total)", "sum(double(n_bars) * n_scores)")
_PAIRED_PRICE = mean(
    "sum(coalesce(n_verdicts, 1) * close_total)",
    "sum(coalesce(n_verdicts, 1) * double(n_closes))",
)


def _trading_totals(
    spark: SparkSession, source: Source, grain: TimeGrain, ticker: str | None = None
) -> DataFrame:
    totals = Totals(spark, source, ticker, grain=grain)
    return with_company(totals.trading(), totals.company)


def avg_stock_sentiment(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """Return mean confidence per ticker and day with a bar and an analysis, ordered by date."""
    return (
        _trading_totals(spark, source, TimeGrain.DAY, ticker)
        .filter("n_analyses > 0")
        .selectExpr(
            "date",
            f"{AVERAGE_SCORE} AS average_sentiment_score",
            "company_name",
            "stock_symbol",
        )
        .orderBy("date", "stock_symbol")
    )


def avg_stock_sentiment_by_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean confidence per company name and bar timestamp, ordered by time.

    Only posts whose timestamp exactly matches a bar are included. Share classes with the same
    company name are aggregated together, and an analysis counts once per matching bar.
    """
    return (
        _trading_totals(spark, source, TimeGrain.INSTANT)
        .filter("n_analyses > 0")
        .groupBy("date", "company_name")
        .agg(*named_columns(average_sentiment_score=_PAIRED_SCORE))
        .selectExpr("date", "average_sentiment_score", "company_name")
        .orderBy("date", "company_name")
    )


def avg_daily_sentiment(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """Return mean signed sentiment per company and day with posts; null if no label is known."""
    totals = Totals(spark, source, ticker)
    return with_company(totals.posts(), totals.company).selectExpr(
        "date", "company_id", "company_name", f"{SENTIMENT_VALUE} AS sentiment_value"
    )


def _scored_posts(spark: SparkSession, source: Source, grain: TimeGrain) -> DataFrame:
    posts, analysis = read_tables(spark, source, "tweet_headline", "analysis")
    return posts.join(analysis, "tweet_id").selectExpr(
        f"{grain.of('post_time')} AS date",
        "content AS tweets_news_headline",
        "sentiment_label",
        "sentiment_score",
    )


def post_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return each analysis with its post's text and date."""
    return _scored_posts(spark, source, TimeGrain.DAY)


def post_sentiment_by_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return each analysis with its post's text and timestamp."""
    return _scored_posts(spark, source, TimeGrain.INSTANT)


def _paired_sector_means(
    spark: SparkSession, source: Source, grain: TimeGrain
) -> DataFrame:
    return (
        _trading_totals(spark, source, grain)
        .groupBy("date", "sector")
        .agg(
            *named_columns(
                average_sentiment_score=_PAIRED_SCORE, average_price=_PAIRED_PRICE
            )
        )
        .orderBy("date", "sector")
    )


def sector_sentiment(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean confidence and mean price per sector and trading day, ordered by date.

    Both are averaged over each company's (bar, post) pairs, so companies with more posts have more
    weight in the price. Use ``sector_sentiment_unweighted`` to count each row once.
    """
    return _paired_sector_means(spark, source, TimeGrain.DAY)


def sector_sentiment_by_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return ``sector_sentiment`` per bar timestamp, matching posts on the exact timestamp."""
    return _paired_sector_means(spark, source, TimeGrain.INSTANT)


def sector_sentiment_unweighted(spark: SparkSession, source: Source) -> DataFrame:
    """Return unweighted mean price, confidence and signed sentiment per sector and day.

    Only companies that traded on that day are included.
    """
    return (
        _trading_totals(spark, source, TimeGrain.DAY)
        .groupBy("date", "sector")
        .agg(
            *named_columns(
                n_companies="count(*)",
                average_sentiment_score=mean("sum(score_total)", "sum(n_scores)"),
                sentiment_value=mean("sum(polarity_total)", "sum(n_labels)"),
                average_price=mean("sum(close_total)", "sum(n_closes)"),
            )
        )
    )


def _build_calendar(totals: Totals, days: int) -> DataFrame:
    recent_totals = filter_last_days(totals.posts(), ["company_id"], days)
    return with_company(recent_totals, totals.company).selectExpr(
        "date", "stock_symbol", "company_name", f"{SENTIMENT_VALUE} AS sentiment_value"
    )


def sentiment_calendar(
    spark: SparkSession,
    source: Source,
    ticker: str | None = None,
    company_name: str | None = None,
    days: int = defaults.CALENDAR_DAYS,
) -> DataFrame:
    """Return heat map data: daily signed sentiment over each company's own last ``days`` days."""
    return _build_calendar(Totals(spark, source, ticker, company_name), days)


def sentiment_calendar_wide(
    spark: SparkSession,
    source: Source,
    tickers: Sequence[str] = defaults.CALENDAR_TICKERS,
    days: int = defaults.CALENDAR_DAYS,
) -> DataFrame:
    """Pivot the heat map to one row per date (ascending) and one lowercase column per ticker."""
    tickers = list(dict.fromkeys(tickers))
    return (
        _build_calendar(Totals(spark, source, tickers), days)
        .groupBy("date")
        .pivot("stock_symbol", tickers)
        .agg(first("sentiment_value"))
        .orderBy("date")
        .toDF("date", *(ticker.lower() for ticker in tickers))
    )


def approx_score_quantiles(
    spark: SparkSession, source: Source, accuracy: int = 1000
) -> DataFrame:
    """Return the approximate 10th, 50th and 90th confidence percentiles per sector and label.

    Uses mergeable sketches with a relative rank error of at most ``1 / accuracy``, which avoids
    sorting the few, large groups.
    """
    company, posts, analysis = read_tables(spark, source, *POST_TABLES)
    valid_analyses = analysis.filter(
        f"{is_known_label('sentiment_label')} "
        "AND sentiment_score IS NOT NULL AND NOT isnan(sentiment_score)"
    )
    quantiles = (
        f"approx_percentile(sentiment_score, array(0.1, 0.5, 0.9), {accuracy:d})"
    )
    return (
        with_company(valid_analyses.join(posts, "tweet_id"), company)
        .groupBy("sector", "sentiment_label")
        .agg(*named_columns(n_scores="count(*)", q=quantiles))
        .selectExpr(
            "sector",
            "sentiment_label",
            "n_scores",
            "q[0] AS p10",
            "q[1] AS p50",
            "q[2] AS p90",
        )
    )
