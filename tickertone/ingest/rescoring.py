"""Rescore posts with a different scorer and replace their stored analyses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tickertone.models import Scorer
from tickertone.operators.keys import with_new_ids
from tickertone.runtime import settled, repartition_small_scan
from tickertone.schemas import STORED_SCHEMAS
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse

_SENTIMENT_COLUMNS = ["tweet_id", "sentiment_score", "sentiment_label"]


def get_superseded_table(warehouse: Warehouse) -> Table:
    """Return the archive of analyses replaced by ``rescore``, with all columns and original ids."""
    table = Table(warehouse.spark, f"{warehouse.folder}/superseded/analysis")
    table.create(STORED_SCHEMAS["analysis"])
    return table


def rescore(
    warehouse: Warehouse,
    scorer: Scorer,
    since: date | None = None,
    loaded_only: bool = False,
) -> None:
    """Replace the analyses of each selected post that has text with a single one from ``scorer``.

    An analysis that matches the new result keeps its id, and other posts are unaffected. Each text
    is scored once. Old analyses are archived before the table is replaced in a single commit, so
    the operation is idempotent: a rerun completes an interrupted run and otherwise writes nothing.
    """
    with warehouse.lock("tweet_headline"):
        posts = warehouse.posts.read(since=since).filter("content IS NOT NULL")
        if loaded_only:
            posts = posts.filter("origin IS NOT NULL")
        scored = scorer(
            repartition_small_scan(posts.select("tweet_id", "content"), "tweet_id"),
            "content",
        )
        with settled(scored.select(*_SENTIMENT_COLUMNS)) as (sentiments, _):
            _replace_analyses(warehouse, sentiments.dropna())


def _replace_analyses(warehouse: Warehouse, sentiments: DataFrame) -> None:
    existing = warehouse.analysis.read()
    archive = get_superseded_table(warehouse)
    min_ids = (
        existing.groupBy(*_SENTIMENT_COLUMNS)
        .min("analysis_id")
        .toDF(*_SENTIMENT_COLUMNS, "analysis_id")
    )
    matched = sentiments.join(min_ids, _SENTIMENT_COLUMNS, "left")
    with settled(matched, n_new="count_if(analysis_id IS NULL)") as (matched, metrics):
        unchanged = matched.filter("analysis_id IS NOT NULL")
        in_scope = existing.join(sentiments.select("tweet_id"), "tweet_id", "left_semi")
        outdated = _exclude_analyses(in_scope, unchanged).select(*existing.columns)
        if not metrics["n_new"] and outdated.isEmpty():
            return
        archive.append(_exclude_analyses(outdated, archive.read()))
        inserts = matched.filter("analysis_id IS NULL").drop("analysis_id")
        inserts = with_new_ids(
            inserts, "analysis_id", warehouse.last_id("analysis_id"), ["tweet_id"]
        )
        out_of_scope = existing.join(
            sentiments.select("tweet_id"), "tweet_id", "left_anti"
        )
        warehouse.analysis.replace(
            inserts.unionByName(unchanged).unionByName(out_of_scope)
        )


def _exclude_analyses(analyses: DataFrame, excluded: DataFrame) -> DataFrame:
    return analyses.join(excluded.select("analysis_id"), "analysis_id", "left_anti")
