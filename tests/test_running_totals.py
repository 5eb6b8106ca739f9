"""Tests that reports from running totals match the fact tables. Totals apply only while current."""

import shutil

import pytest

from tests.support import assert_matches_sql
from tickertone.ingest.running_totals import refresh_totals
from tickertone.plans import activity, features, prices, sentiment
from tickertone.plans.sql import load_statement
from tickertone.schemas import STORED_SCHEMAS
from tickertone.sources.inputs import read_tables
from tickertone.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def grown(spark, odd_source, tmp_path_factory):
    """Load the edge-case tables in three batches; analyses arrive before and after their posts."""
    company, price, posts, analysis = read_tables(spark, odd_source, *STORED_SCHEMAS)
    warehouse = Warehouse(spark, tmp_path_factory.mktemp("grown")).create(
        {"company": company}
    )
    for batch in range(3):
        warehouse.price.append(price.filter(f"pmod(hash(price_id), 3) = {batch}"))
        warehouse.posts.append(
            posts.filter(f"tweet_id % 3 = {batch}").to(warehouse.posts.read().schema)
        )
        warehouse.analysis.append(
            analysis.filter(f"pmod(hash(analysis_id), 3) = {batch}")
        )
        refresh_totals(warehouse)
    return warehouse


@pytest.fixture
def copy(spark, grown, tmp_path):
    return Warehouse(spark, shutil.copytree(grown.folder, tmp_path / "copy"))


@pytest.mark.parametrize(
    "report",
    [
        prices.avg_stock_price,
        prices.price_moving_average,
        sentiment.avg_stock_sentiment,
        sentiment.avg_daily_sentiment,
        sentiment.sector_sentiment,
        sentiment.sector_sentiment_unweighted,
        sentiment.sentiment_calendar_wide,
        activity.most_active_trading_days_by_stock,
        activity.top_active_days_per_stock,
        activity.mention_ranking_history,
        features.daily_features,
    ],
)
def test_report_reads_totals_instead_of_fact_tables(spark, odd_source, grown, report):
    result = report(spark, grown.folder)
    assert all(
        "/company/" in file or "/daily_totals/" in file for file in result.inputFiles()
    )
    assert_matches_sql(result, odd_source, load_statement(report.__name__))


def test_each_batch_is_merged_exactly_once(grown):
    version_before = grown.table("daily_totals").version()
    assert len(version_before.writes) == 3
    refresh_totals(grown)
    assert grown.table("daily_totals").version() == version_before
