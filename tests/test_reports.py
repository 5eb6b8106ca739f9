"""Tests for reports against hand-computed results, and for approximate aggregate error bounds."""

import bisect
import math

import pytest

from tests.support import (
    assert_rows,
    at,
    on,
    collect_rows,
    run_sql,
    sample_tables_dir,
    write_tables,
)
from tickertone.plans import activity, features, prices, sentiment
from tickertone.sources.inputs import (
    filter_by_companies,
    read_table,
    read_tables,
    register_views,
)


def make_bar(price_id, company_id, time, close, volume):
    return (price_id, company_id, at(time), None, close, None, None, None, volume)


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("small"),
        company=[
            (1, "Alpha", "AAA", "Tech"),
            (2, "Alpha", "B.B", "Tech"),
            (3, "Gamma", "CCC"),
        ],
        price=[
            make_bar(1, 1, "04-01 09:30", 10, 100),
            make_bar(2, 1, "04-01 10:30", 12, 200),
            make_bar(3, 2, "04-01 09:30", 50, 1000),
            make_bar(4, 1, "04-02 09:30", 20, 300),
            make_bar(5, 1, "04-03 09:30", 17, 400),
            make_bar(6, 3, "04-04 09:30", 5, None),
        ],
        tweet_headline=[
            (1, 1, "up", at("04-01 09:30")),
            (2, 1, "down", at("04-01 11:00")),
            (3, 1, "up up", at("04-01 12:00")),
            (4, 1, None, at("04-03 08:00")),
            (5, 2, "level", at("04-06 10:00")),
        ],
        analysis=[
            (1, 1, 0.875, "positive"),
            (2, 2, 0.625, "negative"),
            (3, 3, 0.75, "positive"),
            (4, 5, 0.5, "neutral"),
        ],
    )


def test_confidence_is_unsigned_and_sentiment_is_signed(spark, small):
    confidence = sentiment.avg_stock_sentiment(spark, small, ticker="AAA")
    assert_rows(confidence, [(on("04-01"), 0.75, "Alpha", "AAA")])
    signed_sentiment = sentiment.avg_daily_sentiment(spark, small, ticker="AAA")
    assert_rows(
        signed_sentiment,
        [(on("04-01"), 1, "Alpha", 1 / 3), (on("04-03"), 1, "Alpha", None)],
    )


def test_join_fan_out_inflates_totals_and_null_volumes_sort_first(spark, small):
    days = [
        ("04-04", None, 0),
        ("04-01", 3900, 9),
        ("04-03", 400, 1),
        ("04-02", 300, 0),
    ]
    expected = [(on(day), *metrics) for day, *metrics in days]
    assert_rows(activity.most_active_trading_days(spark, small), expected, ordered=True)
    assert collect_rows(activity.daily_market_totals(spark, small))[1] == (
        on("04-01"),
        1300,
        3,
        3,
    )
    assert collect_rows(sentiment.sector_sentiment(spark, small))[0][2:] == (
        0.75,
        116 / 7,
    )


@pytest.mark.parametrize(
    ("today", "mentions"), [("04-08", 4), ("04-09", 1), ("04-02", 4)]
)
def test_weekly_window_includes_eight_dates_and_future_posts(
    spark, small, today, mentions
):
    ranking = activity.top_mentioned_stocks(spark, small, today=on(today))
    assert collect_rows(ranking) == [("AAA", "Alpha", mentions), ("B.B", "Alpha", 1)]


def test_moving_average_skips_days_without_posts(spark, small):
    expected = [
        (on("04-01"), "AAA", 1 / 3, 11.0, 11.0),
        (on("04-03"), "AAA", 1 / 3, 14.0, 17.0),
    ]
    assert_rows(features.daily_features(spark, small), expected)


def test_reports_filter_by_company_name_or_id(spark, small):
    calendar = sentiment.sentiment_calendar(spark, small, company_name="Alpha", days=2)
    assert_rows(
        calendar,
        [(on("04-03"), "AAA", "Alpha", None), (on("04-06"), "B.B", "Alpha", 0.0)],
    )
    assert not collect_rows(
        features.sentiment_features(spark, small, company_name="Gamma")
    )
    history = prices.price_history(spark, small, company_id=1)
    assert [row[0] for row in collect_rows(history)] == [5, 4, 2, 1]


def test_company_filter_join_fallback_returns_same_rows(spark, small):
    company, price = read_tables(spark, small, "company", "price")
    selected = company.filter("sector = 'Tech'")
    assert_rows(
        *filter_by_companies(selected, [price], listed_limit=1),
        *filter_by_companies(selected, [price])
    )


def test_wide_calendar_accepts_dotted_and_unknown_tickers(spark, small):
    calendar = sentiment.sentiment_calendar_wide(spark, small, tickers=["B.B", "NOPE"])
    assert calendar.columns == ["date", "b.b", "nope"]
    assert collect_rows(calendar) == [(on("04-06"), 0.0, None)]


def test_tables_can_be_passed_as_dataframes_and_registered_as_views(spark, small):
    overrides = {
        "company": read_table(spark, small, "company").filter("company_id = 3")
    }
    assert_rows(
        prices.avg_stock_price(spark, [overrides, small]),
        [(on("04-04"), 5.0, "Gamma", "CCC")],
    )
    register_views(spark, small)
    assert (
        spark.sql("SELECT count(*) FROM price JOIN company USING (company_id)").first()[
            0
        ]
        == 6
    )
    with pytest.raises(FileNotFoundError):
        prices.avg_stock_price(spark, overrides)


@pytest.fixture(params=["sample", "odd", "empty"])
def source(request, odd_source, empty_source):
    sources = {
        "sample": sample_tables_dir("sf0.1"),
        "odd": odd_source,
        "empty": empty_source,
    }
    return sources[request.param]


def test_approx_distinct_mentions_are_within_error_bound(spark, source):
    exact_sql = """SELECT ticker_symbol, count(*), count(DISTINCT content)
               FROM tweet_headline JOIN company USING (company_id) GROUP BY ALL"""
    estimates = sorted(collect_rows(activity.approx_distinct_mentions(spark, source)))
    for estimate, exact in zip(
        estimates, sorted(collect_rows(run_sql(source, exact_sql))), strict=True
    ):
        assert estimate[:2] == exact[:2]
        assert math.isclose(estimate[2], exact[2], rel_tol=0.05, abs_tol=2)


def test_approx_score_quantiles_are_within_rank_error_bound(spark, source):
    exact_sql = """SELECT sector, sentiment_label, list(sentiment_score ORDER BY sentiment_score)
               FROM {{post_verdicts}} JOIN company USING (company_id)
               WHERE polarity IS NOT NULL AND NOT isnan(sentiment_score) GROUP BY ALL"""
    scores_by_group = {
        row[:2]: row[2] for row in collect_rows(run_sql(source, exact_sql))
    }
    for sector, label, n, *estimates in collect_rows(
        sentiment.approx_score_quantiles(spark, source)
    ):
        scores = scores_by_group.pop((sector, label))
        assert n == len(scores)
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates):
            min_rank = scores.index(estimate) + 1
            max_rank = bisect.bisect_right(scores, estimate)
            assert (
                min_rank - (0.01 * n + 1) <= quantile * n <= max_rank + (0.01 * n + 1)
            )
    assert not scores_by_group
