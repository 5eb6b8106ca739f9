"""Tests that CSV parsing is independent of byte-range splits, using synthetic files."""

import codecs
import csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import assert_rows, collect_rows
from tickertone.sources.csv_ranges import read_grids, scan_range
from tickertone.sources.sheet_files import (
    list_sheet_files,
    read_sheet_folder,
    read_tweet_files,
)

CSV_FRAGMENTS = [
    b'"',
    b'"',
    b'""',
    b",",
    b"\n",
    b"\r\n",
    b"\r",
    b"a",
    "é".encode(),
    codecs.BOM_UTF8,
]


def parse_csv_records(content):
    return list(
        csv.reader(io.StringIO(content.decode("utf-8-sig", "replace"), newline=""))
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(CSV_FRAGMENTS), max_size=40).map(b"".join),
    st.integers(1, 12),
)
def test_chained_range_scans_count_all_records(tmp_path_factory, content, split_bytes):
    file = tmp_path_factory.getbasetemp() / "surveyed.csv"
    file.write_bytes(content)
    in_quotes = total = 0
    for start in range(0, len(content), split_bytes):
        ends_in_quotes, n_records = scan_range(
            file.as_uri(), start, start + split_bytes
        )
        total = total + n_records[in_quotes]
        in_quotes = ends_in_quotes[in_quotes]
    assert total == len(parse_csv_records(content))


@pytest.mark.parametrize("split_bytes, n_files", [(3, 3), (17, 12), (10_000, 12)])
def test_parses_unbalanced_quotes_and_mixed_newlines_across_splits(
    spark, tmp_path, split_bytes, n_files
):
    rng, expected = random.Random(split_bytes), []
    (tmp_path / "stock_tweets").mkdir()
    for file_index in range(n_files):
        content = b"".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(90)))
        (tmp_path / f"stock_tweets/{file_index}.csv").write_bytes(content)
        header, *rows = parse_csv_records(content) or [[]]
        expected += [
            (f"{file_index}.csv", n, header, cells) for n, cells in enumerate(rows, 1)
        ]
    grids = read_grids(list_sheet_files(spark, tmp_path), split_bytes)
    rows = grids.selectExpr("*", "posexplode(grid)").filter("pos > 0")
    actual = rows.selectExpr(
        "substring_index(uri, '/', -1)", "rows_before + pos", "grid[0]", "col"
    )
    assert_rows(actual, expected)


def test_large_file_is_read_in_parallel_and_preserves_row_numbers(spark, tmp_path):
    rng = random.Random(0)
    tweets = [
        "".join(rng.choices(['"', ",", "\r\n", "\n1,2\n", "🔥 x"], k=9))
        for _ in range(5000)
    ]
    tweets[2000] = 'a cell that spans ranges,"\n' * 3000
    file = tmp_path / "stock_tweets/all.csv"
    file.parent.mkdir()
    with file.open("w", newline="", encoding="utf-8-sig") as sheet:
        csv.writer(sheet).writerows(
            [["Tweet", "Two\nlines"], *([tweet, "x"] for tweet in tweets)]
        )

    tweets_df = read_tweet_files(spark, tmp_path, split_bytes=20_000)
    assert_rows(tweets_df.select("row_no", "tweet"), list(enumerate(tweets, 1)))
    grids = read_sheet_folder(spark, tmp_path, split_bytes=20_000)
    assert len(set(collect_rows(grids.selectExpr("spark_partition_id()")))) >= 8
