"""Streaming feed ingestion, using the same steps as the batch loads.

The watchlist and profiles are reloaded from ``source`` for every micro-batch, so new companies are
added as they appear. Rows are deduplicated against stored data; no state is held in memory.
A stream may contain either a feed's rows or a listing of its files, which each micro-batch reads.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickertone.ingest import RUN_HOURS, bars
from tickertone.ingest.companies import sync_watchlist
from tickertone.ingest.intake import ParsedFeed, ingest_feed
from tickertone.ingest.news import news_delivery
from tickertone.ingest.posts import compact_posts, describe_posts, load_posts
from tickertone.ingest.sheets import tweet_delivery
from tickertone.models import Scorer
from tickertone.operators.keys import latest
from tickertone.sources.folded import AggregateTable
from tickertone.sources.inputs import Source, opened
from tickertone.sources.table import Batch, Days
from tickertone.sources.warehouse import Warehouse
from tickertone.streaming.files import for_each_batch

_LIVE_BARS_SCHEMA = (
    "company_id bigint, bar_time timestamp_ntz, open_price decimal(12,2), "
    "close_price decimal(12,2), high_price decimal(12,2), low_price decimal(12,2), "
    "volume bigint, fetched_at timestamp_ntz, row_no int"
)


class LiveBars:
    """Upserts into ``live_bars``, keeping each bar's latest fetched version regardless of arrival order."""

    def __init__(
        self,
        warehouse: Warehouse,
        source: Source,
        request: bars.BarRequest = bars.HOURLY,
    ):
        self._warehouse = warehouse
        self._source = source
        self._request = request
        self._folder = f"{warehouse.folder}/live_bars"
        keep_latest = partial(latest, keys=bars.BAR_KEY, order=bars.FETCH_ORDER)
        self._table = AggregateTable(
            warehouse.spark, self._folder, _LIVE_BARS_SCHEMA, keep_latest
        )

    def start(
        self, raw_bars: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return for_each_batch(
            raw_bars, self._load, f"{self._folder}/_progress", trigger_interval
        )

    def read(self) -> DataFrame:
        return bars.describe_bars(self._table.read(), self._warehouse.company.read())

    def _load(self, batch_df: DataFrame, batch: Batch) -> None:
        def write_bars(valid_bars: DataFrame, days: Days) -> int:
            return self._table.add(bars.last_revisions(valid_bars), batch)

        parsed_feed = bars.bar_delivery(opened("raw_bars", batch_df), self._request)
        ingest_feed(
            self._warehouse,
            parsed_feed,
            sync_watchlist(self._warehouse, self._source),
            write_bars,
        )


class _LivePosts:
    """Appends a feed's new posts and their analyses to the warehouse in each micro-batch."""

    _origin: str

    def __init__(
        self,
        warehouse: Warehouse,
        source: Source,
        scorer: Scorer,
        lookback_hours: int = RUN_HOURS,
    ):
        self._warehouse = warehouse
        self._source = source
        self._scorer = scorer
        self._lookback_hours = lookback_hours

    def start(
        self, documents: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        checkpoint_path = f"{self._warehouse.posts.path}/_progress/{self._origin}"
        return for_each_batch(documents, self._load, checkpoint_path, trigger_interval)

    def read(self) -> DataFrame:
        """Return all stored posts from this feed, with their analyses."""
        return describe_posts(self._warehouse, origin=self._origin)

    def _deliver(self, batch_df: DataFrame) -> ParsedFeed:
        raise NotImplementedError

    def _load(self, batch_df: DataFrame, batch: Batch) -> None:
        watchlist_companies = sync_watchlist(self._warehouse, self._source)
        load_posts(
            self._warehouse, self._deliver(batch_df), watchlist_companies, self._scorer
        )
        compact_posts(self._warehouse)


class LiveNews(_LivePosts):
    """Extracts, scores and stores recent headlines from a ``news_pages`` stream."""

    _origin = "news"

    def _deliver(self, batch_df: DataFrame) -> ParsedFeed:
        return news_delivery(opened("news_pages", batch_df), self._lookback_hours)


class LiveTweets(_LivePosts):
    """Filters, scores and stores recent tweets from a ``tweet_sheets`` stream."""

    _origin = "tweet"

    def __init__(
        self,
        warehouse: Warehouse,
        source: Source,
        scorer: Scorer,
        lookback_hours: int = RUN_HOURS,
        time_formats: Sequence[str] | None = None,
    ):
        super().__init__(warehouse, source, scorer, lookback_hours)
        self._time_formats = time_formats

    def _deliver(self, batch_df: DataFrame) -> ParsedFeed:
        sheets = opened("tweet_sheets", batch_df)
        return tweet_delivery(
            sheets, self._lookback_hours, time_formats=self._time_formats
        )
