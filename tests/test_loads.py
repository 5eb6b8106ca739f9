"""Tests that loads are idempotent and restartable, using synthetic feeds."""

import shutil
import threading
from contextlib import suppress
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import (
    LEXICON,
    SHEET_HEADER,
    make_quote_page,
    make_profile_json,
    make_news_row,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    at,
    collect_rows,
    sample_tables_dir,
    write_tables,
)
from tickertone.plans import feeds, loads
from tickertone.plans.sql import load_statement
from tickertone.runtime import run_concurrently
from tickertone.sources.inputs import read_table
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse

FETCHED_AT = at("04-05 16:00")
WATCHLIST_TABLES = {
    "company": [(1, "Alpha", "A")],
    "watchlist": [("A",)],
    "sentiment_lexicon": LEXICON,
}


def failing_scorer(df, text_column):
    raise OSError("The model is out of reach.")


def make_sheet(sheet_id, *tweets):
    grid = [SHEET_HEADER, *([str(time), "A", text] for time, text in tweets)]
    return (sheet_id, "stock_tweets", FETCHED_AT, grid)


def test_company_upsert_uses_only_latest_profile(spark, tmp_path):
    invalid_profiles = {
        "CUT": ('{"longName": "Cut", "sec', "bad_profile"),
        "TAIL": (make_profile_json("Tail") + " and more", "bad_profile"),
        "BRACKET": ('{"longName": "B"}] junk', "bad_profile"),
        "TWO": ('{"longName": "B"}, {"sector": "x"}]', "bad_profile"),
        "EMPTY": ("", "bad_profile"),
        "QUOTES": ("{'longName': 'Quotes'}", "bad_profile"),
        "NULL": (None, "bad_profile"),
        "NESTED": (make_profile_json(None), "no_name"),
        "NAME": (make_profile_json("é" * 256), "name_too_long"),
        "SECTOR": (make_profile_json("S", "s" * 101), "sector_too_long"),
        "ELEVENCHARS": (make_profile_json("Long"), "ticker_too_long"),
    }
    latest = {ticker: text for ticker, (text, _) in invalid_profiles.items()} | {
        "a": make_profile_json("🔥" * 255)
    }
    source = write_tables(
        tmp_path,
        company=[(1, "Alpha", "A")],
        watchlist=[(ticker,) for ticker in ["A", "NONE", *latest, *latest]],
        company_profiles=[
            (ticker, at("01-01"), make_profile_json("Older")) for ticker in latest
        ]
        + [(ticker, at("02-01"), text) for ticker, text in latest.items()],
        price=[(1, 10**9, FETCHED_AT)],
    )
    first_run, rerun = (
        collect_rows(loads.company_upsert(spark, source, tmp_path / "w"))
        for _ in range(2)
    )

    existing, inserted = sorted(first_run)
    assert existing == (1, "Alpha", "A", None, False)
    assert inserted[1:] == ("🔥" * 255, "a", None, True)
    assert inserted[0] > 10**9, "a new company must not adopt the orphaned bar"
    assert sorted(rerun) == [existing, (*inserted[:-1], False)]
    reasons = [
        ("NONE", "no_profile"),
        *((ticker, reason) for ticker, (_, reason) in invalid_profiles.items()),
    ]
    rejects = Warehouse(spark, tmp_path / "w").rejects("companies").read()
    assert_rows(rejects.select("ticker", "reason"), reasons)


def test_lookback_is_inclusive_and_only_news_allows_future_timestamps(spark, tmp_path):
    offsets = {"early": -481, "start": -480, "end": 0, "ahead": 1}
    posts = [(FETCHED_AT + timedelta(minutes=n), text) for text, n in offsets.items()]
    stories = [make_news_row(f"{time:%I:%M%p}", text) for time, text in posts]
    source = write_tables(
        tmp_path,
        **WATCHLIST_TABLES,
        news_pages=[(1, "A", FETCHED_AT, make_quote_page(*stories))],
        tweet_sheets=[make_sheet(1, *posts)],
    )
    news = loads.news_ingest(spark, source, tmp_path / "w").select("content")
    assert_rows(news, [("start",), ("end",), ("ahead",)])
    tweets = loads.tweet_ingest(spark, source, tmp_path / "w").select("content")
    assert_rows(tweets, [("start",), ("end",)])


def test_tweet_ingest_deduplicates_across_sheets_but_not_within_a_sheet(
    spark, tmp_path
):
    repeated = (FETCHED_AT, "thrice")
    single = (FETCHED_AT, "once")
    source = write_tables(
        tmp_path,
        **WATCHLIST_TABLES,
        tweet_sheets=[
            make_sheet(1, repeated, repeated, repeated, single),
            make_sheet(2, repeated, repeated, single),
        ],
        tweet_headline=[
            (n, 1, text, FETCHED_AT)
            for n, text in enumerate(["thrice", "once", "once"])
        ],
    )
    assert_rows(loads.tweet_ingest(spark, source).select("content"), [("thrice",)] * 2)


def test_concurrent_post_loads_do_not_lose_rows(spark, tmp_path, monkeypatch):
    source = sample_tables_dir("sf0.001")
    barrier = threading.Barrier(2)
    original_commit = Table._commit

    def commit_with_barrier(table, version):
        """Wait at the barrier before committing posts; the other job must not reach it meanwhile."""
        if table.path.endswith("tweet_headline") and version.number > 1:
            with suppress(threading.BrokenBarrierError):
                barrier.wait(5)
        original_commit(table, version)

    monkeypatch.setattr(Table, "_commit", commit_with_barrier)
    news, tweets = run_concurrently(
        spark,
        partial(loads.news_ingest, spark, source, tmp_path),
        partial(loads.tweet_ingest, spark, source, f"file:{tmp_path}/"),
    )
    assert barrier.broken
    assert_matches_sql(news, source, load_statement("news_ingest"))
    assert_matches_sql(tweets, source, load_statement("tweet_ingest"))
    ids = collect_rows(Warehouse(spark, tmp_path).posts.read().select("tweet_id"))
    n_imported = read_table(spark, source, "tweet_headline").count()
    assert len(set(ids)) == len(ids) == n_imported + news.count() + tweets.count()


def test_catch_up_load_is_idempotent_and_quarantines_invalid_rows(spark, tmp_path):
    def make_raw_bar(row_no, time, interval="1h", ticker="A", price=1.0):
        return (ticker, FETCHED_AT, interval, row_no, time, price)

    in_window = at("04-05 05:00")
    before_window = at("04-05 03:59")
    stories = [
        make_news_row("3:00PM", "due"),
        make_news_row("5:00AM", "old"),
        make_news_row("3:59AM", "older"),
    ]
    stories += [make_news_row("soon", "x"), "<tr><td>Advert</td></tr>"]
    source = write_tables(
        tmp_path,
        **WATCHLIST_TABLES,
        raw_bars=[
            make_raw_bar(0, "Apr-05-24 09:30"),
            make_raw_bar(1, "Feb-30-24 09:30"),
            make_raw_bar(2, "Apr-05-24 10:30", price=1e10),
            make_raw_bar(3, "Apr-05-24 10:30", ticker="B"),
            *(
                make_raw_bar(n, f"Apr-05-24 {t}", "15m")
                for n, t in enumerate(["03:45", "04:00", "09:30"])
            ),
        ],
        news_pages=[
            (1, "A", FETCHED_AT, make_quote_page(*stories)),
            (2, "B", FETCHED_AT, make_quote_page(stories[0])),
        ],
        tweet_sheets=[
            make_sheet(
                7,
                *[(in_window, "old")] * 2,
                (before_window, "x"),
                ("soon", "x"),
                (in_window, None),
            )
        ],
    )
    run_catch_up = partial(
        loads.catch_up_load, spark, source, tmp_path / "w", 12, "15m"
    )
    expected_backfill = [
        ("prices", 1, 1, at("04-05 04:00")),
        ("news", 1, 1, in_window),
        ("tweets", 0, 2, in_window),
    ]
    assert_rows(
        run_catch_up(),
        [(feed, "A", *counts, time, time) for feed, *counts, time in expected_backfill],
    )
    assert not collect_rows(run_catch_up())

    expected_rejects = {
        "prices": [
            ("A", 1, "bad_time"),
            ("A", 2, "price_overflow"),
            ("B", 3, "unknown_ticker"),
        ],
        "news": [
            ("A", 4, "bad_time"),
            ("A", 5, "no_headline"),
            ("B", 1, "unknown_ticker"),
        ],
        "tweets": [("A", 4, "bad_time"), ("A", 5, "no_text")],
    }
    for feed, rows in expected_rejects.items():
        rejects = Warehouse(spark, tmp_path / "w").rejects(feed).read()
        assert_rows(rejects.select("ticker", "row_no", "reason"), rows)
    bars = loads.price_ingest(spark, source, lookback_hours=13, interval="15m")
    assert bars.count() == 3
    load_summary = loads.load_new_files(
        spark, source, lookback_hours=12, interval="15m"
    )
    assert_rows(
        load_summary, [("prices", 2, True), ("news", 2, True), ("tweets", 2, True)]
    )


def test_empty_feeds_count_as_loaded(spark, empty_source):
    assert not collect_rows(loads.scheduled_run(spark, empty_source))


def test_union_of_valid_and_rejected_bars_equals_input(spark, odd_source, tmp_path):
    feeds.bar_validation(spark, odd_source, tmp_path)
    raw_bars = read_table(spark, odd_source, "raw_bars")
    valid, rejects = (
        Table(spark, tmp_path / name).read() for name in ("valid", "rejects")
    )
    assert_rows(
        valid.select(raw_bars.columns).union(rejects.select(raw_bars.columns)), raw_bars
    )
