"""Tests that catalog tables stay in sync with loads and that bucketing reduces shuffles and reads."""

import re

import pyarrow.parquet as pq
import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    STATIC_PLAN_CONF,
    assert_matches_sql,
    assert_rows,
    at,
    configured,
    get_physical_plan,
    collect_rows,
    scan_metrics,
    write_tables,
)
from tickertone.cli import main
from tickertone.plans import loads, sentiment, serving
from tickertone.plans.common import open_warehouse
from tickertone.plans.sql import load_statement
from tickertone.schemas import STORED_SCHEMAS, columns
from tickertone.sources.catalog import NameableTable, catalog_name
from tickertone.sources.folder import Folder
from tickertone.sources.inputs import read_table


def assert_views_match_tables(session, folder, prefix=""):
    for name in STORED_SCHEMAS:
        view_df = session.sql(f"SELECT {', '.join(columns(name))} FROM {prefix}{name}")
        assert_rows(view_df, read_table(session, folder, name))


def test_parameterized_month_filter_prunes_catalog_partitions(spark, tmp_path):
    bars = [(month, 1, at(f"{month:02d}-15")) for month in range(1, 13)] + [
        (13, 1, None)
    ]
    spark.sql(f"CREATE DATABASE market LOCATION '{tmp_path}/market'")
    warehouse = open_warehouse(
        spark, write_tables(tmp_path / "source", price=bars), tmp_path / "store"
    )
    warehouse.offer_to_sql("market")
    assert_views_match_tables(spark.newSession(), warehouse.folder, "market.")
    with configured(spark, STATIC_PLAN_CONF):
        sql = "SELECT price_id FROM market.price WHERE month >= :first"
        recent = spark.sql(sql, args={"first": at("11-01").date()})
        assert sorted(recent.collect()) == [(11,), (12,)]
    assert [scan["numFiles"] for scan in scan_metrics(recent)] == [2]


def test_next_job_syncs_missed_commit_to_catalog(
    spark, odd_source, tmp_path, monkeypatch
):
    reader_session = spark.newSession()
    warehouse = open_warehouse(reader_session, odd_source, tmp_path)
    warehouse.offer_to_sql()
    with monkeypatch.context() as patch:
        patch.setattr(NameableTable, "announce", lambda table: None)
        warehouse.price.replace(warehouse.price.read().limit(1))
    assert reader_session.table("price").count() > 1
    open_warehouse(spark, odd_source, tmp_path)
    assert reader_session.table("price").count() == 1


def test_cli_runs_sql_statement(spark, odd_source, tmp_path, capsys):
    sql_args = ["--statement", "SELECT lower(ticker_symbol) FROM company"]
    with pytest.raises(SystemExit):
        main(["query_warehouse", str(tmp_path), *sql_args], spark)
    folder = open_warehouse(spark, odd_source, None, "company").folder
    main(["query_warehouse", folder, *sql_args], spark.newSession())
    assert "zqvo" in capsys.readouterr().out


@pytest.fixture(scope="module")
def clustered(spark, odd_source, tmp_path_factory):
    folder = tmp_path_factory.mktemp("clustered")
    serving.cluster_tables(spark, odd_source, folder, buckets=3)
    return folder


@pytest.mark.parametrize(
    "report",
    [
        sentiment.post_sentiment,
        sentiment.avg_daily_sentiment,
        sentiment.sector_sentiment,
    ],
)
def test_bucketed_join_of_posts_and_analyses_avoids_shuffle(
    spark, odd_source, clustered, report
):
    shuffle_pattern = r"Exchange hashpartitioning\(tweet_id"
    with configured(spark, STATIC_PLAN_CONF):
        assert re.search(shuffle_pattern, get_physical_plan(report(spark, odd_source)))
        result = report(spark, clustered)
        assert "Join [tweet_id" in get_physical_plan(result) and not re.search(
            shuffle_pattern, get_physical_plan(result)
        )
        assert_matches_sql(result, odd_source, load_statement(report.__name__))


def test_bucketed_copy_is_readable_without_existing_catalog_entry(
    spark, odd_source, clustered
):
    spark.sql(f"DROP TABLE {catalog_name(Folder(spark, clustered / 'price'))}")
    assert_rows(
        read_table(spark, clustered, "price"), read_table(spark, odd_source, "price")
    )


def test_bucketed_copy_updates_incrementally_and_detects_source_mismatch(
    spark, tmp_path
):
    def cluster_and_count(name, rows):
        source = write_tables(tmp_path / name, price=rows)
        result = serving.cluster_tables(spark, source, tmp_path / "copy", buckets=2)
        return collect_rows(result.filter("table_name = 'price'").drop("table_name"))

    bars = sorted(make_edge_case_tables()["price"], key=lambda bar: bar[0])
    assert cluster_and_count("first", bars[:50]) == [(50, 50)]
    assert cluster_and_count("loaded", bars) == [(len(bars) - 50, len(bars))]
    assert cluster_and_count("unchanged", bars) == [(0, len(bars))]
    assert_rows(
        *(read_table(spark, tmp_path / name, "price") for name in ("copy", "loaded"))
    )
    with pytest.raises(ValueError, match="out of step with price"):
        cluster_and_count("repaired", bars[1:])
    with pytest.raises(FileExistsError):
        serving.cluster_tables(spark, tmp_path / "first", tmp_path / "loaded")
