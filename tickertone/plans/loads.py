"""Jobs that load raw feeds into a warehouse.

``source`` holds the feeds and is read-only. ``warehouse`` is the target folder; if it is new or
omitted, it is seeded with any warehouse tables in the source. Each row's ``fetched_at`` is used
instead of the system clock, so old feeds can be backfilled at any time. Jobs are idempotent.
Invalid rows and raw files with invalid names are quarantined under ``rejects`` with a reason. If
``time_formats`` is given, each tweet sheet's timestamps are parsed with the best-matching formats,
as in ``infer_sheet_times``.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions import named_columns
from tickertone.ingest import RUN_HOURS, audit
from tickertone.ingest.bars import (
    FIVE_MINUTE,
    HOURLY,
    BarRequest,
    describe_bars,
    load_bars,
)
from tickertone.ingest.companies import sync_watchlist
from tickertone.ingest.intake import ParsedFeed, quarantine_misnamed
from tickertone.ingest.news import news_delivery
from tickertone.ingest.posts import analysed_posts, describe_posts, load_posts
from tickertone.ingest.running_totals import refresh_totals
from tickertone.ingest.sheets import tweet_delivery
from tickertone.models import Scorer
from tickertone.models.lstm import Lstm
from tickertone.models.per_ticker import Regressor
from tickertone.models.reuse import current_forecasts
from tickertone.operators.features import (
    MOVING_AVERAGE,
    to_stock_series,
    features_from_totals,
    skipped_tickers,
)
from tickertone.operators.keys import union_by_name
from tickertone.plans import defaults
from tickertone.plans.common import (
    POST_TABLES,
    lexicon_scorer,
    open_warehouse,
    saved_scorer,
)
from tickertone.plans.scoring import train_phrase_scorer
from tickertone.runtime import checkpoint, new_folder, preferring, run_concurrently
from tickertone.sources.exports import publish
from tickertone.sources.folder import small_file_settings
from tickertone.sources.inputs import (
    Source,
    stream_arrivals,
    opened,
    read_table,
    read_tables,
)
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse
from tickertone.streaming.backlog import NewsBacklog, TweetBacklog
from tickertone.streaming.files import COMMIT_BYTES, catch_up

_TABLE_OF_ORIGIN = {"news": "news_pages", "tweet": "tweet_sheets"}


def company_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Insert new watchlist tickers with their profile name and sector; return all companies."""
    store = open_warehouse(spark, source, warehouse, "company")
    last_id = store.last_id("company_id")
    sync_watchlist(store, source)
    return store.company.read().selectExpr("*", f"company_id > {last_id}L AS is_new")


def _ingest_bars(
    spark: SparkSession, source: Source, warehouse: str | None, request: BarRequest
) -> DataFrame:
    store = open_warehouse(spark, source, warehouse, "company", "price")
    last_id = store.last_id("price_id")
    raw_bars = read_table(spark, source, "raw_bars")
    quarantine_misnamed(store, source, "raw_bars")
    load_bars(store, raw_bars, sync_watchlist(store, source), request)
    return describe_bars(
        store.price.read_above("price_id", last_id), store.company.read()
    )


def price_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    lookback_hours: int = RUN_HOURS,
    interval: str = HOURLY.interval,
) -> DataFrame:
    """Load bars (hourly by default) within each fetch's lookback window; return the new bars."""
    return _ingest_bars(spark, source, warehouse, BarRequest(interval, lookback_hours))


def intraday_bar_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    lookback_hours: int = FIVE_MINUTE.lookback_hours,
) -> DataFrame:
    """Load five-minute bars from the last day of each fetch and return the new bars."""
    return price_ingest(spark, source, warehouse, lookback_hours, FIVE_MINUTE.interval)


def _ingest_posts(
    source: Source,
    warehouse: str | None,
    feed: ParsedFeed,
    origin: str,
    scorer: Scorer | None,
) -> DataFrame:
    spark = feed.rows.sparkSession
    store = open_warehouse(spark, source, warehouse, *POST_TABLES)
    last_id = store.last_id("tweet_id")
    scorer = scorer or lexicon_scorer(spark, source)
    quarantine_misnamed(store, source, _TABLE_OF_ORIGIN[origin])
    load_posts(store, feed, sync_watchlist(store, source), scorer)
    return describe_posts(store, above=last_id, origin=origin)


def news_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    lookback_hours: int = RUN_HOURS,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Load and score recent headlines from the fetched pages and return the new posts."""
    feed = news_delivery(read_table(spark, source, "news_pages"), lookback_hours)
    return _ingest_posts(source, warehouse, feed, "news", scorer)


def news_archive_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    scorer: Scorer | None = None,
) -> DataFrame:
    """Backfill and score all fetched headlines, regardless of age, and return the new posts."""
    feed = news_delivery(read_table(spark, source, "news_pages"), lookback_hours=None)
    return _ingest_posts(source, warehouse, feed, "news", scorer)


def tweet_ingest(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    lookback_hours: int = RUN_HOURS,
    time_column: str = "mock_time",
    scorer: Scorer | None = None,
    time_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Load and score recent tweets for watchlist tickers and return the new posts."""
    sheets = read_table(spark, source, "tweet_sheets")
    feed = tweet_delivery(sheets, lookback_hours, time_column, time_formats)
    return _ingest_posts(source, warehouse, feed, "tweet", scorer)


def order_aware_sentiment_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    output: str | None = None,
    cutoff: date = defaults.TRAINING_CUTOFF,
) -> DataFrame:
    """Train a scorer that handles negation and word order, then load headlines and tweets with it.

    Writes the model and its accuracy to ``output``, as in ``train_phrase_scorer``. Returns the
    source's posts from ``cutoff`` onward, with ``origin`` 'stored', plus the newly appended posts.
    """
    output = output or new_folder(spark, "phrase-scorer")
    _, store = run_concurrently(
        spark,
        partial(train_phrase_scorer, spark, source, output, cutoff),
        partial(open_warehouse, spark, source, warehouse, *POST_TABLES),
    )
    watchlist = sync_watchlist(store, source)
    last_id = store.last_id("tweet_id")
    pages, sheets = read_tables(spark, source, "news_pages", "tweet_sheets")

    def load_feed(table: str, feed: ParsedFeed) -> None:
        quarantine_misnamed(store, source, table)
        load_posts(store, feed, watchlist, saved_scorer(output))

    run_concurrently(
        spark,
        partial(load_feed, "news_pages", news_delivery(pages)),
        partial(load_feed, "tweet_sheets", tweet_delivery(sheets)),
    )
    holdout_posts = (
        Table(spark, f"{output}/labels").read().selectExpr("*", "'stored' AS origin")
    )
    new_posts = analysed_posts(store, last_id).selectExpr(
        "*", "string(NULL) AS stored_label"
    )
    columns = "tweet_id origin post_time content stored_label sentiment_label sentiment_score".split()
    return holdout_posts.select(columns).union(new_posts.select(columns))


def ingest_file_backlog(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    max_commit_bytes: int | Mapping[str, int] = COMMIT_BYTES,
    max_commits: int | None = None,
    scorer: Scorer | None = None,
    lookback_hours: int = RUN_HOURS,
    time_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Ingest the backlog of raw page and sheet files in size-limited commits, tracking each file.

    Each commit contains whole files up to ``max_commit_bytes``, which can also be a mapping keyed
    by feed ('news' and 'tweets'). After ``max_commits`` for a feed, or any interruption, the next
    call resumes and replays at most one commit. Returns every file processed so far, with its
    status (loaded or quarantined), reason, commit, and counts of retained and appended rows.
    """
    store = open_warehouse(spark, source, warehouse, *POST_TABLES)
    watchlist, scorer = sync_watchlist(store, source), scorer or lexicon_scorer(
        spark, source
    )
    backlogs = NewsBacklog(store, lookback_hours), TweetBacklog(
        store, lookback_hours, time_formats
    )

    def process_backlog(backlog: NewsBacklog | TweetBacklog) -> DataFrame:
        is_per_feed = isinstance(max_commit_bytes, Mapping)
        max_bytes = max_commit_bytes[backlog.feed] if is_per_feed else max_commit_bytes
        backlog.work_off(source, watchlist, scorer, max_bytes, max_commits)
        return backlog.outcomes()

    with preferring(spark, small_file_settings(spark)):
        return union_by_name(
            run_concurrently(
                spark, *(partial(process_backlog, backlog) for backlog in backlogs)
            )
        )


def check_load_completeness(spark: SparkSession, source: Source) -> DataFrame:
    """Check per audited batch that prices, news and tweets all loaded, so forecasting can run."""
    return audit.gate(read_table(spark, source, "load_audit"))


def _load_feeds(
    store: Warehouse,
    source: Source,
    watchlist: DataFrame,
    scorer: Scorer | None,
    request: BarRequest,
    run_at: datetime | None,
    time_formats: Sequence[str] | None = None,
    only_new_files: bool = False,
    max_commit_bytes: int = COMMIT_BYTES,
) -> int:
    """Load all three feeds concurrently with the request's lookback and return the batch ID."""
    spark = store.spark
    scorer = scorer or lexicon_scorer(spark, source)

    def load_prices(bars: DataFrame) -> int:
        return load_bars(store, bars, watchlist, request)

    def load_news(pages: DataFrame) -> int:
        return load_posts(
            store, news_delivery(pages, request.lookback_hours), watchlist, scorer
        )

    def load_tweets(sheets: DataFrame) -> int:
        feed = tweet_delivery(sheets, request.lookback_hours, time_formats=time_formats)
        return load_posts(store, feed, watchlist, scorer)

    def run_load(loader: Callable[[DataFrame], int], table: str) -> int:
        quarantine_misnamed(store, source, table)
        if only_new_files:
            stream = stream_arrivals(spark, source, table, max_commit_bytes)
            checkpoint_dir = f"{store.folder}/_progress/{table}"
            return catch_up(
                stream, lambda batch: loader(opened(table, batch)), checkpoint_dir
            )
        return loader(read_table(spark, source, table))

    loads = {
        "prices": partial(run_load, load_prices, "raw_bars"),
        "news": partial(run_load, load_news, "news_pages"),
        "tweets": partial(run_load, load_tweets, "tweet_sheets"),
    }
    return audit.run_loads(store, loads, run_at)


def load_feeds(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    run_at: datetime | None = None,
    scorer: Scorer | None = None,
    lookback_hours: int = RUN_HOURS,
    interval: str = HOURLY.interval,
    time_formats: Sequence[str] | None = None,
    only_new_files: bool = False,
    max_commit_bytes: int = COMMIT_BYTES,
) -> DataFrame:
    """Load all three feeds concurrently and return each feed's row count and status."""
    store = open_warehouse(spark, source, warehouse)
    watchlist = sync_watchlist(store, source)
    request = BarRequest(interval, lookback_hours)
    read_options = time_formats, only_new_files, max_commit_bytes
    batch_id = _load_feeds(
        store, source, watchlist, scorer, request, run_at, *read_options
    )
    return (
        store.load_audit.read()
        .filter(f"batch_id = {batch_id}")
        .select("feed", "n_rows", "ok")
    )


def load_new_files(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    run_at: datetime | None = None,
    scorer: Scorer | None = None,
    lookback_hours: int = RUN_HOURS,
    interval: str = HOURLY.interval,
    time_formats: Sequence[str] | None = None,
    max_commit_bytes: int = COMMIT_BYTES,
) -> DataFrame:
    """Incrementally load new files from all three feeds; return each feed's row count and status.

    Previously loaded files are listed but never reread. A backlog is written in commits of at most
    ``max_commit_bytes``, which bounds the work lost to an interruption.
    """
    options = run_at, scorer, lookback_hours, interval, time_formats
    return load_feeds(
        spark,
        source,
        warehouse,
        *options,
        only_new_files=True,
        max_commit_bytes=max_commit_bytes,
    )


def catch_up_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    lookback_hours: int = FIVE_MINUTE.lookback_hours,
    interval: str = FIVE_MINUTE.interval,
    run_at: datetime | None = None,
    scorer: Scorer | None = None,
    time_formats: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill rows the eight-hour loads miss, using a longer lookback or another bar interval.

    The regular load runs first. For each feed and ticker, ``n_scheduled`` counts the rows it added
    and ``n_recovered`` counts the rows found only by the backfill.
    """
    store = open_warehouse(spark, source, warehouse)
    watchlist = sync_watchlist(store, source)
    scorer = scorer or lexicon_scorer(spark, source)
    initial_bar_id = store.last_id("price_id")
    initial_post_id = store.last_id("tweet_id")
    _load_feeds(store, source, watchlist, scorer, HOURLY, run_at, time_formats)
    scheduled_bar_id = store.last_id("price_id")
    scheduled_post_id = store.last_id("tweet_id")
    backfill_request = BarRequest(interval, lookback_hours)
    _load_feeds(
        store, source, watchlist, scorer, backfill_request, run_at, time_formats
    )

    bars = store.price.read_above("price_id", initial_bar_id).selectExpr(
        "'prices' AS feed",
        "company_id",
        f"CASE WHEN price_id > {scheduled_bar_id}L THEN bar_time END AS recovered",
    )
    posts = store.posts.read_above("tweet_id", initial_post_id).selectExpr(
        "if(origin = 'news', 'news', 'tweets')",
        "company_id",
        f"CASE WHEN tweet_id > {scheduled_post_id}L THEN post_time END",
    )
    metrics = {
        "n_scheduled": "count_if(recovered IS NULL)",
        "n_recovered": "count(recovered)",
        "first_recovered": "min(recovered)",
        "last_recovered": "max(recovered)",
    }
    stats = (
        bars.union(posts).groupBy("feed", "company_id").agg(*named_columns(**metrics))
    )
    return stats.join(store.company.read(), "company_id").select(
        "feed", "ticker_symbol", *metrics
    )


def scheduled_run(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    only_new_files: bool = False,
    run_at: datetime | None = None,
    scorer: Scorer | None = None,
    regressor: Regressor = Lstm(),
    lookback_hours: int = RUN_HOURS,
    interval: str = HOURLY.interval,
    time_formats: Sequence[str] | None = None,
    max_commit_bytes: int = COMMIT_BYTES,
    retrain_all: bool = False,
) -> DataFrame:
    """Run the eight-hourly pipeline: load all feeds, train per watchlist ticker, and publish.

    The three feeds load concurrently and are logged in ``load_audit``; ``only_new_files`` makes the
    load incremental, as in ``load_new_files``. If a feed fails, ``LoadFailed`` is raised and the
    ``predictions`` export is left unchanged. Rerunning after any interruption completes the work.
    Features come from running daily totals, so only the first run scans the full history. Unless
    ``retrain_all`` is set, only tickers whose features changed are retrained; the ``forecasts``
    table retains the other tickers' rows and records each training batch in ``trained_in``.
    """
    store = open_warehouse(spark, source, warehouse)
    watchlist = sync_watchlist(store, source)
    request = BarRequest(interval, lookback_hours)
    read_options = time_formats, only_new_files, max_commit_bytes
    batch_id = _load_feeds(
        store, source, watchlist, scorer, request, run_at, *read_options
    )
    audit.require_ready(store, batch_id)

    stocks = watchlist.selectExpr("ticker AS stock")
    company = store.company.read().join(watchlist, "company_id", "left_semi")
    features = checkpoint(
        to_stock_series(features_from_totals(refresh_totals(store), company))
    )
    training_args = features, MOVING_AVERAGE, regressor, batch_id, retrain_all
    predictions, _ = run_concurrently(
        spark,
        partial(current_forecasts, store.table("forecasts"), *training_args),
        partial(
            store.table("skipped").replace,
            skipped_tickers(features, stocks, MOVING_AVERAGE),
        ),
    )
    return publish(predictions, store.predictions)
