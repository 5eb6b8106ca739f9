"""Reports on trading volume and post activity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from tickertone.functions import named_columns
from tickertone.operators.keys import top_n_per_key
from tickertone.operators.totals import (
    MENTION_DAYS,
    SENTIMENT_VALUE,
    TimeGrain,
    activity_totals,
    rolling_mentions,
    with_company,
)
from tickertone.plans import defaults
from tickertone.plans.common import Totals, recent_mentions
from tickertone.sources.inputs import Source, read_tables

# Paired metrics reproduce the fan-out of joining bars to posts; unweighted ones count each row once.
_PAIRED_METRICS = (
    "volume_total * coalesce(n_posts, 1) AS trading_volume",
    "n_bars * coalesce(n_posts, 0) AS number_of_tweets_news",
)
_UNWEIGHTED_METRICS = (
    "volume_total AS trading_volume",
    "n_bars",
    "coalesce(n_posts, 0) AS number_of_tweets_news",
)


def _market_activity(
    spark: SparkSession, source: Source, grain: TimeGrain, figures: Sequence[str]
) -> DataFrame:
    price, posts = read_tables(spark, source, "price", "tweet_headline")
    totals = activity_totals(price, posts, grain, ["date"]).selectExpr("date", *figures)
    return totals.orderBy(desc_nulls_first("trading_volume"), "date")


def _stock_activity(
    spark: SparkSession, source: Source, grain: TimeGrain, figures: Sequence[str]
) -> DataFrame:
    totals = Totals(spark, source, grain=grain)
    return with_company(totals.activity(), totals.company).selectExpr(
        "date", "stock_symbol AS stock", "company_name", *figures
    )


def _order_by_volume(totals: DataFrame) -> DataFrame:
    return totals.orderBy(desc_nulls_first("trading_volume"), "date", "stock")


def most_active_trading_days(spark: SparkSession, source: Source) -> DataFrame:
    """Rank trading days by market volume (nulls first), with their post counts.

    Both metrics include the bar-post join fan-out: volume is multiplied by the day's post count,
    and the post count by its bar count. Use ``daily_market_totals`` for unweighted totals.
    """
    return _market_activity(spark, source, TimeGrain.DAY, _PAIRED_METRICS)


def most_active_times(spark: SparkSession, source: Source) -> DataFrame:
    """Compute ``most_active_trading_days`` per bar timestamp, joining posts on the exact time."""
    return _market_activity(spark, source, TimeGrain.INSTANT, _PAIRED_METRICS)


def most_active_trading_days_by_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each ticker's trading days by volume, including the bar-post join fan-out."""
    return _order_by_volume(
        _stock_activity(spark, source, TimeGrain.DAY, _PAIRED_METRICS)
    )


def most_active_times_by_stock(spark: SparkSession, source: Source) -> DataFrame:
    """Rank each ticker's bar timestamps by volume, including the bar-post join fan-out."""
    return _order_by_volume(
        _stock_activity(spark, source, TimeGrain.INSTANT, _PAIRED_METRICS)
    )


def daily_market_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return unweighted market volume, bar count and post count per trading day, by volume."""
    return _market_activity(spark, source, TimeGrain.DAY, _UNWEIGHTED_METRICS)


def daily_stock_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return unweighted volume, bar count and post count per ticker and trading day."""
    return _stock_activity(spark, source, TimeGrain.DAY, _UNWEIGHTED_METRICS)


def top_active_days_per_stock(
    spark: SparkSession, source: Source, ticker: str | None = None, n: int = 5
) -> DataFrame:
    """Return each ticker's top ``n`` days by volume, with post count and sentiment."""
    totals = Totals(spark, source, ticker)
    daily = totals.trading().filter("volume_total IS NOT NULL")
    top_days = top_n_per_key(
        daily, ["company_id"], "volume_total DESC, date", n, "day_rank"
    )
    return with_company(top_days, totals.company).selectExpr(
        "stock_symbol AS stock",
        "day_rank",
        "date",
        "volume_total AS trading_volume",
        "coalesce(n_posts, 0) AS number_of_tweets_news",
        f"{SENTIMENT_VALUE} AS sentiment_value",
    )


def top_mentioned_stocks(
    spark: SparkSession,
    source: Source,
    today: date = defaults.TODAY,
    days: int = MENTION_DAYS,
) -> DataFrame:
    """Rank tickers by post count over the past week, including posts dated after ``today``."""
    return recent_mentions(spark, source, today, days).selectExpr(
        "stock_symbol", "company_name", "count_of_mentions"
    )


def mention_ranking_history(
    spark: SparkSession, source: Source, days: int = MENTION_DAYS, n: int = 5
) -> DataFrame:
    """Return the top ``n`` tickers by rolling weekly mentions, as of each date with a post."""
    totals = Totals(spark, source)
    company, daily = totals.company, totals.mentions()
    # Referencing n_posts keeps both plans for `daily` identical, so Spark reuses the shuffle.
    dates = (
        with_company(daily, company)
        .filter("n_posts > 0")
        .selectExpr("date AS as_of_date")
    )
    weekly = with_company(rolling_mentions(daily, days), company)
    ranked = top_n_per_key(
        weekly,
        ["as_of_date"],
        "count_of_mentions DESC, stock_symbol",
        n,
        "mention_rank",
    )
    return ranked.join(dates.distinct(), "as_of_date").selectExpr(
        "as_of_date",
        "mention_rank",
        "stock_symbol",
        "company_name",
        "count_of_mentions",
    )


def approx_distinct_mentions(
    spark: SparkSession, source: Source, precision: int = 14
) -> DataFrame:
    """Return the post count and approximate distinct text count per ticker.

    Only HyperLogLog sketches of ``2 ** precision`` registers are shuffled, never the texts. The
    default has a standard error of 0.8% and is nearly exact at low cardinality.
    """
    company, posts = read_tables(spark, source, "company", "tweet_headline")
    hashed = posts.selectExpr(
        "company_id",
        "CASE WHEN content IS NOT NULL THEN xxhash64(content) END AS text_hash",
    )
    estimate = f"hll_sketch_estimate(hll_sketch_agg(text_hash, {precision:d}))"
    counts = hashed.groupBy("company_id").agg(
        *named_columns(
            count_of_mentions="count(*)",
            distinct_texts=f"least({estimate}, count(text_hash))",
        )
    )
    return with_company(counts, company).selectExpr(
        "stock_symbol", "count_of_mentions", "distinct_texts"
    )
