"""Incrementally maintain the warehouse's daily summary, tracking which writes it covers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickertone.ingest.summary import DailySummary
from tickertone.operators.totals import COMPANY_DATE, bar_totals, post_totals
from tickertone.runtime import run_concurrently
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse

DAILY_TOTALS = "daily_totals"


def _get_daily_summary(warehouse: Warehouse) -> DailySummary:
    return DailySummary(warehouse.spark, f"{warehouse.folder}/{DAILY_TOTALS}")


def _fact_writes(warehouse: Warehouse) -> list[str]:
    tables = (warehouse.price, warehouse.posts, warehouse.analysis)
    return [write for table in tables for write in table.version().writes]


def _find_existing_rows(
    batch: DataFrame, table: Table, new_writes: set[str]
) -> DataFrame:
    """Return pre-existing rows that may share a ``tweet_id`` with the batch (usually none)."""
    (min_id,) = batch.selectExpr("min(tweet_id)").first()
    if min_id is None:
        return table.read(days=[])
    candidates = table.read(
        skipping=new_writes | table.ending_before("tweet_id", min_id)
    )
    return candidates.filter(f"tweet_id >= {min_id}L")


def _compute_post_deltas(
    warehouse: Warehouse, old_writes: set[str], new_writes: set[str]
) -> list[DataFrame]:
    """Return the deltas that ``new_writes`` contribute to the post totals of ``old_writes``.

    A new analysis may belong to an existing post, whose contribution is then retracted and re-added.
    """
    posts = warehouse.posts
    analysis = warehouse.analysis
    new_posts = posts.read(skipping=old_writes)
    new_analyses = analysis.read(skipping=old_writes)
    if not old_writes:
        return [post_totals(new_posts, new_analyses)]
    candidates = _find_existing_rows(new_analyses, posts, new_writes)
    revised_posts = candidates.join(
        new_analyses.select("tweet_id").distinct(), "tweet_id"
    )
    affected_posts = new_posts.unionByName(revised_posts)
    old_analyses = _find_existing_rows(affected_posts, analysis, new_writes)
    old_totals = post_totals(revised_posts, old_analyses)
    negated = [
        name if name in COMPANY_DATE else f"-{name} AS {name}"
        for name in old_totals.columns
    ]
    return [
        old_totals.selectExpr(*negated),
        post_totals(affected_posts, old_analyses.union(new_analyses)),
    ]


def refresh_totals(warehouse: Warehouse) -> DataFrame:
    """Incrementally update the totals from new writes and return them.

    Falls back to a full recompute if already aggregated rows were rewritten, e.g. by a repair.
    """
    with warehouse.lock("price"), warehouse.lock("tweet_headline"):
        summary = _get_daily_summary(warehouse)
        writes = _fact_writes(warehouse)
        parts = summary.totals.parts
        old_writes = set(parts.version().covers)
        if not old_writes.issubset(writes):
            parts.replace(parts.read(days=[]))
            old_writes = set()
        if new_writes := set(writes) - old_writes:
            bar_deltas = bar_totals(warehouse.price.read(skipping=old_writes))
            summary.add(
                [bar_deltas, *_compute_post_deltas(warehouse, old_writes, new_writes)],
                covers=writes,
            )
    return summary.totals.read()


def current_totals(warehouse: Warehouse) -> DataFrame | None:
    """Return the totals from the last ``refresh_totals``, or None if they are missing or stale."""
    version = warehouse.table(DAILY_TOTALS).version()
    if version.number and version.covers == _fact_writes(warehouse):
        return _get_daily_summary(warehouse).totals.read()
    return None


def compact_keeping_totals(warehouse: Warehouse) -> None:
    """Compact the four tables. No rows change, so up-to-date totals remain valid."""
    with warehouse.lock("company"), warehouse.lock("price"), warehouse.lock(
        "tweet_headline"
    ):
        were_current = current_totals(warehouse) is not None
        run_concurrently(
            warehouse.spark, *(table.compact for table in warehouse.tables.values())
        )
        if were_current:
            parts = _get_daily_summary(warehouse).totals.parts
            parts.append(parts.read(days=[]), covers=_fact_writes(warehouse))
