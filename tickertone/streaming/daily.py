"""Daily aggregate tables updated incrementally from streams of bars and posts.

Rows are included no matter how late they arrive, so a watermark could never evict these aggregates
from a state store. Instead, each micro-batch adds its partial aggregates to a persisted table.
``source`` provides the ``company`` and ``analysis`` tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions import named_columns
from tickertone.ingest.summary import DailySummary
from tickertone.operators.features import MEASURES, PRICE, features_from_totals
from tickertone.operators.keys import latest
from tickertone.operators.totals import (
    MENTION_DAYS,
    post_counts,
    rolling_mentions,
    with_company,
)
from tickertone.sources.folded import AggregateTable, sum_by
from tickertone.sources.inputs import Source, filter_by_companies, read_table
from tickertone.sources.table import Batch
from tickertone.streaming.files import for_each_batch

_BAR_FIELDS = ("company_id", "bar_time", "close_price", "volume")
_POST_FIELDS = ("company_id", "post_time", "tweet_id")

_FEATURES_SCHEMA = (
    f"date date, stock_symbol string, {' double, '.join(MEASURES)} double, batch bigint"
)
_MENTIONS_SCHEMA = "company_id bigint, as_of_date date, count_of_mentions bigint"


class _LiveSummary:
    def __init__(self, spark: SparkSession, source: Source, folder: str):
        self._spark = spark
        self._source = source
        self._progress = f"{folder}/_progress"
        self._summary = DailySummary(spark, f"{folder}/totals")

    def _stored(self, table_name: str) -> DataFrame:
        return read_table(self._spark, self._source, table_name)


class LiveDailyPrice(_LiveSummary):
    """Maintains the daily mean closing price and bar count for each ticker."""

    def start(
        self, bars: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._summary.merge(batch, bars=batch_df)

        return for_each_batch(
            bars.selectExpr(*_BAR_FIELDS), merge_batch, self._progress, trigger_interval
        )

    def read(self) -> DataFrame:
        daily_summary = self._summary.read(self._stored("company"))
        return daily_summary.selectExpr(
            "date", "stock_symbol", "company_name", PRICE, "n_bars"
        )


class LiveDailySentiment(_LiveSummary):
    """Maintains the daily post count and signed sentiment for each ticker."""

    def start(
        self, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def merge_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._summary.merge(
                batch, posts=batch_df, analysis=self._stored("analysis")
            )

        return for_each_batch(
            posts.selectExpr(*_POST_FIELDS),
            merge_batch,
            self._progress,
            trigger_interval,
        )

    def read(self) -> DataFrame:
        daily_summary = self._summary.read(self._stored("company"))
        return daily_summary.selectExpr(
            "date", "stock_symbol", "n_posts", "sentiment_value"
        )


class LiveDailyFeatures(_LiveSummary):
    """Maintains the forecasting feature table, whether a day's bars or posts arrive first.

    A late row also affects later moving averages and filled values, so each micro-batch rewrites
    the features of its tickers from the earliest affected date onward.
    """

    def __init__(self, spark: SparkSession, source: Source, folder: str):
        super().__init__(spark, source, folder)
        keep_latest = partial(latest, keys=["stock_symbol", "date"], order=["batch"])
        self._features = AggregateTable(
            spark, f"{folder}/features", _FEATURES_SCHEMA, keep_latest
        )

    def start(
        self, bars: DataFrame, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        combined = bars.selectExpr(*_BAR_FIELDS).unionByName(
            posts.selectExpr(*_POST_FIELDS), allowMissingColumns=True
        )
        return for_each_batch(combined, self._refresh, self._progress, trigger_interval)

    def read(self) -> DataFrame:
        return self._features.read().drop("batch")

    def _refresh(self, batch_df: DataFrame, batch: Batch) -> None:
        bars = batch_df.filter("tweet_id IS NULL")
        posts = batch_df.filter("tweet_id IS NOT NULL")
        self._summary.merge(batch, bars, posts, self._stored("analysis"))
        affected_companies = batch_df.groupBy("company_id").agg(
            *named_columns(first_touched="date(min(coalesce(bar_time, post_time)))")
        )
        (partial_totals,) = filter_by_companies(
            affected_companies, [self._summary.totals.parts.read()]
        )
        totals = self._summary.totals.fold(partial_totals).join(
            affected_companies, "company_id"
        )
        features = features_from_totals(totals, self._stored("company"))
        updated_features = features.filter("date >= first_touched")
        self._features.add(
            updated_features.selectExpr("*", f"{batch.number:d}L AS batch"), batch
        )


class LiveWeeklyMentions:
    """Maintains rolling post counts per ticker over ``as_of_date`` and the preceding ``days`` days."""

    def __init__(
        self, spark: SparkSession, source: Source, folder: str, days: int = MENTION_DAYS
    ):
        self._spark = spark
        self._source = source
        self._days = days
        self._progress = f"{folder}/_progress"
        sum_mentions = sum_by(["company_id", "as_of_date"])
        self._counts = AggregateTable(
            spark, f"{folder}/mentions", _MENTIONS_SCHEMA, sum_mentions
        )

    def start(
        self, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def update_counts(batch_df: DataFrame, batch: Batch) -> None:
            self._counts.add(rolling_mentions(post_counts(batch_df), self._days), batch)

        company_posts = posts.filter("company_id IS NOT NULL").selectExpr(
            "company_id", "post_time"
        )
        return for_each_batch(
            company_posts, update_counts, self._progress, trigger_interval
        )

    def read(self) -> DataFrame:
        company = read_table(self._spark, self._source, "company")
        return with_company(self._counts.read(), company).selectExpr(
            "as_of_date", "stock_symbol", "count_of_mentions"
        )
