"""Serving layer: expose the stored tables as SQL views and as a read-optimized copy."""

from __future__ import annotations

import math
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions.numbers import polarity
from tickertone.operators.keys import union_by_name
from tickertone.plans import defaults
from tickertone.plans.common import open_warehouse
from tickertone.plans.loads import load_feeds
from tickertone.runtime import checkpoint, new_folder, run_concurrently
from tickertone.schemas import STORED_SCHEMAS
from tickertone.sources.clustered import ROW_GROUP_BYTES, ROWS_PER_BUCKET, ClusteredCopy
from tickertone.sources.inputs import Source, read_tables
from tickertone.sources.warehouse import Warehouse

_HOLDINGS_SQL = f"""
    WITH bars AS (
        SELECT company_id, count(*) AS n_bars FROM price GROUP BY company_id
    ), verdicts AS (
        SELECT tweet_id, count(*) AS n_analyses, sum(polarity) AS total, count(polarity) AS n_labels
        FROM (SELECT tweet_id, {polarity("sentiment_label")} AS polarity FROM analysis)
        GROUP BY tweet_id
    ), posts AS (
        SELECT company_id, count(*) AS n_posts, sum(n_analyses) AS n_analyses,
               count_if(post_time >= CAST(:since AS TIMESTAMP_NTZ)) AS n_recent_posts,
               try_divide(sum(total), sum(n_labels)) AS sentiment_value
        FROM tweet_headline LEFT JOIN verdicts USING (tweet_id)
        GROUP BY company_id
    )
    SELECT ticker_symbol AS stock_symbol, zeroifnull(n_bars) AS n_bars,
           zeroifnull(n_posts) AS n_posts, zeroifnull(n_analyses) AS n_analyses,
           zeroifnull(n_recent_posts) AS n_recent_posts, sentiment_value
    FROM company LEFT JOIN bars USING (company_id) LEFT JOIN posts USING (company_id)
"""


def live_sql_tables(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    since: datetime = defaults.WEEK_START,
) -> DataFrame:
    """Return per-ticker statistics from the same SQL query before and after loading all feeds.

    The four tables are registered once and stay registered for the rest of the session. The load
    is a regular load, unaware of the views. Posts at or after ``since`` count as recent.
    """
    store = open_warehouse(spark, source, warehouse)
    store.offer_to_sql()

    def snapshot_ticker_stats(stage: str) -> DataFrame:
        stats = spark.sql(_HOLDINGS_SQL, args={"since": since.isoformat()})
        return checkpoint(stats.selectExpr(f"'{stage}' AS stage", "*"))

    before_load = snapshot_ticker_stats("before")
    load_feeds(spark, source, store.folder)
    return before_load.union(snapshot_ticker_stats("after"))


def query_warehouse(spark: SparkSession, source: Source, statement: str) -> DataFrame:
    """Run a SQL ``statement`` against the four tables of the warehouse at ``source``."""
    Warehouse(spark, source).offer_to_sql()
    return spark.sql(statement)


def cluster_tables(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    buckets: int | None = None,
    row_group_bytes: int = ROW_GROUP_BYTES,
) -> DataFrame:
    """Create or incrementally update a read-optimized copy of the stored tables in ``output``.

    Reports that read the copy join posts to analyses without a shuffle, and single-ticker reports
    skip other tickers' row groups. Later calls append only newly loaded rows. By default,
    ``buckets`` is sized for the core count and the current number of posts. It cannot be changed
    later, so allow for growth. Returns ``n_added`` and ``n_rows`` per table, with ``n_rows``
    counted by reading the copy back.
    """
    tables = dict(zip(STORED_SCHEMAS, read_tables(spark, source, *STORED_SCHEMAS)))
    copy = ClusteredCopy(spark, output or new_folder(spark, "clustered"))
    if not copy.exists():
        min_buckets = math.ceil(tables["tweet_headline"].count() / ROWS_PER_BUCKET)
        copy.create(
            buckets or max(min_buckets, spark.sparkContext.defaultParallelism),
            row_group_bytes,
        )
    added_counts = run_concurrently(
        spark, *(partial(copy.top_up, *table) for table in tables.items())
    )
    row_counts = {
        name: copy.read(name).selectExpr("count(*) AS n_rows") for name in tables
    }
    return union_by_name(
        row_counts[name].selectExpr(
            f"'{name}' AS table_name", f"{n_added:d}L AS n_added", "n_rows"
        )
        for name, n_added in zip(tables, added_counts)
    )
