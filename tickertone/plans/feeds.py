"""Jobs that parse and validate raw feeds without loading them into a warehouse."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions import first_matching_rule, named_columns
from tickertone.functions.time_formats import COMMON_FORMATS
from tickertone.functions.times import floor_time, hours_before
from tickertone.ingest import RUN_HOURS
from tickertone.ingest.bars import HOURLY, timed_bars, validate_bars
from tickertone.ingest.news import news_rows
from tickertone.ingest.sheets import tweet_rows
from tickertone.runtime import checkpoint, settled
from tickertone.sources.inputs import Source, read_table, read_tables
from tickertone.sources.table import Outputs


def news_headline_rows(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse the headline, publisher and timestamp of every fetched story, keeping duplicates.

    Rows missing any of these are written to the ``rejects`` table in ``output`` with a reason.
    """
    parsed = checkpoint(news_rows(read_table(spark, source, "news_pages")))
    Outputs(spark, output, "headlines").table("rejects").replace(
        parsed.filter("reason IS NOT NULL")
    )
    return parsed.filter("reason IS NULL").selectExpr(
        "page_id", "row_pos", "ticker", "published_at", "headline", "source"
    )


def tweet_sheet_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Parse all tweet spreadsheets into one typed table, matching columns by header name."""
    return tweet_rows(read_table(spark, source, "tweet_sheets")).selectExpr(
        "sheet_id",
        "row_no",
        "original_time",
        "mock_time",
        "tweet",
        "stock_name",
        "company_name",
    )


def infer_sheet_times(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    time_formats: Sequence[str] = COMMON_FORMATS,
) -> DataFrame:
    """Parse tweet timestamps by inferring each sheet's format, including day-first formats.

    Of the ``time_formats`` that match a cell, the one that parses most of its sheet is used, with
    ties broken by list order. A row ``is_ambiguous`` if tied formats disagree on either timestamp.
    Writes three tables to ``output``: ``ambiguous_sheets``, ``rejects`` (rows with no
    ``mock_time``) and ``dated`` (all rows, which ``dated_delivery`` passes to the tweet load).
    The load jobs also accept ``time_formats`` directly.
    """
    tweets = tweet_rows(
        read_table(spark, source, "tweet_sheets"), time_formats=time_formats
    )
    ambiguous_expr = (
        "original_time_is_ambiguous OR mock_time_is_ambiguous AS is_ambiguous"
    )
    outputs = Outputs(spark, output, "sheet-times")
    parsed = outputs.save("dated", tweets.selectExpr("*", ambiguous_expr))

    ambiguity_aggs = named_columns(
        n_rows="count(*)",
        n_ambiguous="count_if(is_ambiguous)",
        first_row_no="min(row_no) FILTER (WHERE is_ambiguous)",
    )
    reason = first_matching_rule(no_time="mock_date_text IS NULL", bad_time="true")
    outputs.save_all(
        ambiguous_sheets=parsed.groupBy("sheet_id")
        .agg(*ambiguity_aggs)
        .filter("n_ambiguous > 0"),
        rejects=parsed.filter("mock_time IS NULL").selectExpr(
            "*", f"{reason} AS reason"
        ),
    )
    text_cols = ("date_text", "mock_date_text")
    time_cols = ("original_time", "mock_time")
    return parsed.select("sheet_id", "row_no", *text_cols, *time_cols, "is_ambiguous")


def bar_validation(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Split raw bars into the ``valid`` and ``rejects`` tables and return the rejects."""
    with settled(validate_bars(*read_tables(spark, source, "raw_bars", "company"))) as (
        validated,
        _,
    ):
        rejects = Outputs(spark, output, "bar-validation").save_all(
            rejects=validated.filter("reason IS NOT NULL"),
            valid=validated.filter("reason IS NULL").drop("reason"),
        )
    return rejects.selectExpr(
        "ticker", "fetched_at", "bar_interval", "row_no", "datetime_text", "reason"
    )


def feed_quality_report(
    spark: SparkSession, source: Source, lookback_hours: int = RUN_HOURS
) -> DataFrame:
    """Count malformed, late, on-time and future-dated raw rows per feed and run."""
    bars, pages, sheets = read_tables(
        spark, source, "raw_bars", "news_pages", "tweet_sheets"
    )
    prices = timed_bars(bars, HOURLY.interval).selectExpr(
        "'prices' AS feed", "fetched_at", "bar_time AS row_time"
    )
    news = news_rows(pages).selectExpr(
        "'news'", "fetched_at", "CASE WHEN reason IS NULL THEN published_at END"
    )
    tweets = tweet_rows(sheets).selectExpr(
        "'tweets'", "fetched_at", "CASE WHEN tweet IS NOT NULL THEN mock_time END"
    )
    window_start = hours_before("fetched_at", lookback_hours)
    return (
        prices.union(news)
        .union(tweets)
        .groupBy(
            "feed", *named_columns(run_at=floor_time("fetched_at", RUN_HOURS * 60))
        )
        .agg(
            *named_columns(
                n_rows="count(*)",
                n_malformed="count_if(row_time IS NULL)",
                n_late=f"count_if(row_time < {window_start})",
                n_on_time=f"count_if(row_time BETWEEN {window_start} AND fetched_at)",
                n_future="count_if(row_time > fetched_at)",
            )
        )
    )
