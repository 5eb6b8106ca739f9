"""Reports on prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tickertone.functions import named_columns
from tickertone.functions.numbers import mean, valid_price_or_null
from tickertone.functions.times import floor_time
from tickertone.ingest.bars import timed_bars
from tickertone.operators import series
from tickertone.operators.asof import asof_join
from tickertone.operators.features import MOVING_AVERAGE_ROWS, PRICE
from tickertone.operators.keys import latest
from tickertone.operators.resample import aggregate_bars
from tickertone.operators.totals import AVERAGE_PRICE, with_company
from tickertone.plans import defaults
from tickertone.plans.common import Totals
from tickertone.schemas import PRICE_COLUMNS
from tickertone.sources.inputs import Source, read_table, read_tables


def avg_stock_price(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """Return the mean closing price per ticker and day, oldest first, including duplicate bars."""
    totals = Totals(spark, source, ticker)
    return (
        with_company(totals.bars(), totals.company)
        .selectExpr(
            "date", f"{AVERAGE_PRICE} AS {PRICE}", "company_name", "stock_symbol"
        )
        .orderBy("date", "stock_symbol")
    )


def avg_stock_price_by_time(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean closing price per company name and bar timestamp, across share classes."""
    company, price = read_tables(spark, source, "company", "price")
    return (
        with_company(price, company)
        .groupBy(*named_columns(date="bar_time"), "company_name")
        .agg(
            *named_columns(
                average_stock_price=mean("sum(close_price)", "count(close_price)")
            )
        )
        .selectExpr("date", PRICE, "company_name")
        .orderBy("date", "company_name")
    )


def price_history(
    spark: SparkSession,
    source: Source,
    ticker: str = defaults.TICKER,
    company_id: int | None = None,
) -> DataFrame:
    """Return all stored bars for ``company_id`` if given, otherwise ``ticker``, newest first."""
    if company_id is None:
        (price,) = read_tables(spark, source, "price", ticker=ticker)
    else:
        price = read_table(spark, source, "price").filter(
            col("company_id") == company_id
        )
    return price.orderBy(desc("bar_time"), "price_id")


def price_moving_average(
    spark: SparkSession,
    source: Source,
    ticker: str | None = None,
    window: int = MOVING_AVERAGE_ROWS,
) -> DataFrame:
    """Compute the daily price and its trailing average over ``window`` trading days.

    Nulls are forward-filled. Unlike the feature table, this includes days without posts.
    """
    totals = Totals(spark, source, ticker)
    keys = ["company_id"]
    daily = totals.bars().selectExpr(
        *keys, "date", f"{AVERAGE_PRICE} AS {PRICE}", f"{AVERAGE_PRICE} AS filled_price"
    )
    smoothed = series.with_moving_average(daily, keys, PRICE, window)
    filled = series.fill_forward(smoothed, keys, ["filled_price", "moving_average"])
    return with_company(filled, totals.company).selectExpr(
        "stock_symbol", "date", PRICE, "filled_price", "moving_average"
    )


def resample_bars_daily(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """Resample stored bars to one per ticker and day, deduplicating by the latest load."""
    company, price = read_tables(spark, source, "company", "price", ticker=ticker)
    deduped = latest(
        price.drop("dividends", "stock_splits"),
        ["company_id", "bar_time"],
        ["price_id"],
    )
    daily = aggregate_bars(
        deduped.selectExpr("*", "date(bar_time) AS date"), ["company_id", "date"]
    )
    return with_company(daily, company).selectExpr(
        "stock_symbol", "date", *PRICE_COLUMNS, "volume", "n_bars"
    )


def resample_bars_hourly(
    spark: SparkSession,
    source: Source,
    interval: str = "5m",
    minutes: int = 60,
    offset_minutes: int = 30,
) -> DataFrame:
    """Resample raw five-minute bars to hourly buckets aligned with the market open at minute 30.

    Bars are deduplicated by keeping the latest fetch; invalid prices are treated as null.
    """
    raw_bars = timed_bars(read_table(spark, source, "raw_bars"), interval)
    price_exprs = [f"{valid_price_or_null(name)} AS {name}" for name in PRICE_COLUMNS]
    cleaned = raw_bars.filter("bar_time IS NOT NULL").selectExpr(
        "ticker",
        "bar_time AS started_at",
        "fetched_at",
        "row_no",
        *price_exprs,
        "volume",
    )
    deduped = latest(cleaned, ["ticker", "started_at"], ["fetched_at", "row_no"])
    bucket_start = floor_time("started_at", minutes, offset_minutes)
    bucketed = deduped.selectExpr("*", f"{bucket_start} AS bar_time")
    return aggregate_bars(bucketed, ["ticker", "bar_time"], time="started_at")


def posts_with_latest_bar(
    spark: SparkSession, source: Source, ticker: str | None = None
) -> DataFrame:
    """As-of join each post to its company's latest bar with a closing price, if any."""
    company, price, posts = read_tables(
        spark, source, "company", "price", "tweet_headline", ticker=ticker
    )
    close_prices = price.filter("close_price IS NOT NULL").selectExpr(
        "company_id", "bar_time", "price_id", "close_price"
    )
    bars = close_prices.groupBy("company_id", "bar_time").agg(
        *named_columns(
            price_id="max(price_id)", close_price="max_by(close_price, price_id)"
        )
    )
    joined = asof_join(
        posts.drop("content"), bars, "company_id", "post_time", "bar_time"
    )
    return with_company(joined, company).selectExpr(
        "tweet_id", "stock_symbol", "post_time", "price_id", "bar_time", "close_price"
    )
