"""Tests for raw file and database sources, using synthetic files."""

import csv
import math
import os

import pytest

from tests.odd_tables import (
    SHEET_HEADER,
    make_quote_page,
    make_profile_json,
    make_news_row,
)
from tests.support import assert_rows, at, collect_rows
from tickertone.operators.grids import GRID_ROWS
from tickertone.plans import features, loads, prices
from tickertone.sources import fetched_files, sheet_files
from tickertone.sources.inputs import read_table


def save(folder, tag, ticker, fetched_at, extension, text):
    folder.mkdir(parents=True, exist_ok=True)
    name = fetched_files.file_name(tag, ticker, fetched_at, extension)
    (folder / name).write_bytes(text.encode())


def save_sheet(path, rows, encoding="utf-8"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file).writerows(rows)


def test_pages_round_trip_unchanged(spark, tmp_path):
    tickers = ["A.B", " A B ", "0042", "", "a_b/c:d%20+*[x]", "株"]
    text = "﻿ <p>é\r\n\r🔥\0</p>\n\n"
    pages = [
        (n - 2**62, ticker, at("03-10 02:30:00.25"), text)
        for n, ticker in enumerate(tickers)
    ]
    for page_id, ticker, fetched_at, html in pages:
        save(tmp_path / f"day={page_id % 2}", page_id, ticker, fetched_at, "html", html)
    (tmp_path / "index.html").write_text("not a page")
    assert_rows(fetched_files.read_page_folder(spark, tmp_path), pages)


def test_bar_files_are_parsed_with_per_file_headers(spark, tmp_path):
    fetched_at = at("04-05 16:00")
    full_csv = "Datetime,Open,High,Low,Close,Adj Close,Volume\r\nApr-05-24 09:30,1,4,0.5,2,3,7.0\r\n"
    save(tmp_path, "1h", "A", fetched_at, "csv", full_csv)
    save(
        tmp_path, "5m", "B", fetched_at, "csv", "Close,Datetime,Open\ninf,,NaN\nx,soon"
    )
    expected = [
        ("A", fetched_at, "1h", 0, "Apr-05-24 09:30", 1.0, 2.0, 4.0, 0.5, 3.0, 7),
        ("B", fetched_at, "5m", 0, None, math.nan, math.inf, None, None, None, None),
        ("B", fetched_at, "5m", 1, "soon", *[None] * 6),
    ]
    assert_rows(fetched_files.read_bar_folder(spark, tmp_path), expected)


def test_sheet_columns_are_matched_by_header_name(spark, tmp_path):
    text = ' "a", b\\\r\n\r🔥 ' + "x" * 200_000
    sheets_dir = tmp_path / "stock_tweets"
    first_sheet = [
        ["sheet_id", "row_no", "Tweet", "Date", "Tweet"],
        [1, 1, text, "", "x"],
        [2, 1],
    ]
    second_sheet = [
        ["Stock Name", "Likes", "tweet", "row_no", "sheet_id"],
        ["A", 3, "x", 5, 3],
    ]
    save_sheet(sheets_dir / "a.csv", first_sheet)
    save_sheet(sheets_dir / "more/b.csv", second_sheet, "utf-8-sig")
    save_sheet(sheets_dir / "empty.csv", [])
    save_sheet(tmp_path / "stock_tweets_old/c.csv", first_sheet)
    expected = [
        (1, 1, None, None, text, None, None),
        (2, 1, None, None, None, None, None),
        (3, 5, None, None, None, "A", None),
    ]
    assert_rows(sheet_files.read_tweet_files(spark, tmp_path), expected)


def test_large_sheet_file_is_read_in_chunks(spark, tmp_path):
    n_rows = 2 * GRID_ROWS + 5
    folder = tmp_path / "my 100% landing"
    save_sheet(
        folder / "stock_tweets/a b%20.csv",
        [["Tweet"], *([n + 1] for n in range(n_rows))],
    )
    sizes_df = sheet_files.read_sheet_folder(spark, folder).selectExpr("size(grid) - 1")
    assert_rows(sizes_df, [(GRID_ROWS,), (GRID_ROWS,), (5,)])
    tweets_df = sheet_files.read_tweet_files(spark, folder).select("row_no", "tweet")
    assert_rows(tweets_df, [(n, str(n)) for n in range(1, n_rows + 1)])


@pytest.mark.parametrize(
    "read",
    [
        fetched_files.read_page_folder,
        fetched_files.read_bar_folder,
        fetched_files.read_profile_folder,
        sheet_files.read_tweet_files,
    ],
)
def test_empty_folder_returns_no_rows(spark, tmp_path, read):
    assert not collect_rows(read(spark, tmp_path))


def test_raw_files_are_loaded_incrementally_exactly_once(spark, tmp_path):
    def run_load():
        results = collect_rows(
            loads.load_new_files(spark, tmp_path, tmp_path / "store")
        )
        return {feed: n_rows for feed, n_rows, _ in results}

    fetched_at = at("04-05 16:00")
    save(
        tmp_path / "news_pages",
        1,
        "A",
        fetched_at,
        "html",
        make_quote_page(make_news_row("9:30AM", "A gain")),
    )
    save(
        tmp_path / "raw_bars",
        "1h",
        "A",
        fetched_at,
        "csv",
        "Datetime,Close\nApr-05-24 09:30,2.5",
    )
    save(
        tmp_path / "company_profiles",
        "profile",
        "A",
        fetched_at,
        "json",
        make_profile_json("Alpha"),
    )
    (tmp_path / "tweet_sheets").mkdir()
    save_sheet(tmp_path / "watchlist.csv", [["ticker"], ["A"]])
    weight_columns = ["positive_weight", "neutral_weight", "negative_weight"]
    save_sheet(
        tmp_path / "sentiment_lexicon.csv",
        [["word", *weight_columns], ["gain", 9, 0, 0]],
    )
    assert run_load() == {"prices": 1, "news": 1, "tweets": 0}

    save(
        tmp_path / "news_pages",
        1,
        "A",
        fetched_at,
        "html",
        make_quote_page(make_news_row("9:45AM", "Not read")),
    )
    sheet_path = (
        tmp_path
        / "tweet_sheets"
        / sheet_files.sheet_file_name("stock_tweets", "a", fetched_at)
    )
    save_sheet(
        sheet_path, [SHEET_HEADER, ["2024-04-05 09:00:00", "A", "no listed words"]]
    )
    assert run_load() == {"prices": 0, "news": 0, "tweets": 1}
    features_df = features.daily_features(spark, tmp_path / "store")
    assert collect_rows(features_df) == [(fetched_at.date(), "A", 0.5, 2.5, 2.5)]


def test_partitioned_folder_returns_only_schema_columns(spark, odd_source, tmp_path):
    price_df = read_table(spark, odd_source, "price")
    writer = price_df.selectExpr("*", "month(bar_time) AS month").write.partitionBy(
        "month"
    )
    writer.parquet(str(tmp_path / "price.parquet"))
    assert_rows(read_table(spark, tmp_path, "price"), price_df)
