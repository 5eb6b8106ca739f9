"""Tests for parsing news stories from synthetic quote pages, including malformed ones."""

import pyarrow.parquet as pq
import pytest
from tests.odd_tables import make_quote_page, make_news_row
from tests.support import assert_rows, at, write_tables
from tickertone.plans.feeds import news_headline_rows
from tickertone.sources.table import Table

ROW = make_news_row("09:30AM", "Up")
PARSED_ROW = ("09:30AM", "Up", "Wire")


HTML_FRAGMENTS = """<table>|</table>|<tr>|<TR class="a">|</tr>|<td align=right>|<td ALIGN = 'right' >|<td>|
|</td>|<th>|<a class="x tab-link-news">|<a title="a>b" class=tab-link-news href=/y/>|</a>|<div>|
|<a class="tab-link-news"/>|<div class="news-link-right">|</div>|<span>|</span >|<span/>|<br>|<br/>|
|<b>|</b>|<!-- <tr> -->|<script>a<tr></script>|<p title="<tr>">|x|(y)|&amp;|&nbsp;|&#x27;|1 < 2"""
PREAMBLE_FRAGMENTS = """<title/>|<title>a</title>|<script src="a.js"/>|<script src=a.js/></script>|<style\n/>|
|<script x='>'>1<2</script>|</p id=news-table>|<textarea />|<!doctype html>|<br id=news-table>"""


def test_dates_are_forward_filled_only_within_a_page(spark, tmp_path):
    first_page = make_quote_page(
        make_news_row("7:00AM", "before any date"),
        make_news_row("Apr-03-24 11:15PM", "dated"),
        make_news_row("Apr-02-24 10:00PM", "no link").replace("tab-link-news", "other"),
        make_news_row("Feb-30-24 09:00PM", "impossible"),
        make_news_row("12:05AM", "still the third"),
        make_news_row("Apr-01-24 08:00PM", "no publisher").replace("span", "b"),
        make_news_row("12:05PM", "dated by the row without a publisher"),
        make_news_row("Today 06:00AM", "today again"),
        make_news_row("05:00AM", "still today"),
    )
    pages = [
        (1, "A", at("04-05 08:00"), first_page),
        (2, "A", at("04-06 08:00"), make_quote_page(ROW)),
    ]
    headlines = news_headline_rows(
        spark, write_tables(tmp_path, news_pages=pages), tmp_path / "out"
    )

    times_by_row = {
        1: "04-05 07:00",
        2: "04-03 23:15",
        5: "04-03 00:05",
        7: "04-01 12:05",
    }
    times_by_row |= {8: "04-05 06:00", 9: "04-05 05:00"}
    expected = [
        *((1, n, at(time)) for n, time in times_by_row.items()),
        (2, 1, at("04-06 09:30")),
    ]
    assert_rows(headlines.select("page_id", "row_pos", "published_at"), expected)
    rejects = Table(spark, tmp_path / "out/rejects").read().select("row_pos", "reason")
    assert_rows(rejects, [(3, "no_headline"), (4, "bad_time"), (6, "no_source")])
