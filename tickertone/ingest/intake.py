"""Ingestion steps shared by all three feeds, run between parsing and writing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.operators.keys import skew_safe_join
from tickertone.runtime import settled, run_concurrently
from tickertone.sources.inputs import Source, list_files
from tickertone.sources.table import Days, days_of
from tickertone.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ParsedFeed:
    """The parsed rows of a feed that are either ready to load or malformed.

    ``rows`` has ``ticker``, ``fetched_at``, the ``time_column`` and ``reason``, which is null for
    valid rows. The ``row_keys`` columns identify each row's location in the source feed.
    """

    feed: str
    rows: DataFrame
    time_column: str
    row_keys: Sequence[str]


def ingest_feed(
    warehouse: Warehouse,
    parsed_feed: ParsedFeed,
    company_df: DataFrame,
    write_fn: Callable[[DataFrame, Days], int],
) -> int:
    """Resolve company IDs, quarantine invalid rows, and write the rest with ``write_fn``.

    The feed is parsed once. ``write_fn`` receives the accepted rows and their dates, so it only has
    to compare them with existing rows for those dates. Returns the row count from ``write_fn``.
    """
    reason = expr(
        "coalesce(reason, CASE WHEN company_id IS NULL THEN 'unknown_ticker' END)"
    )

    def quarantine(rejected_df: DataFrame, days: Days) -> None:
        if days:
            rejected_df = rejected_df.drop("company_id")
            warehouse.quarantine(
                parsed_feed.feed, rejected_df, parsed_feed.row_keys, days
            )

    with settled(
        skew_safe_join(parsed_feed.rows, company_df, ["ticker"]).withColumn(
            "reason", reason
        ),
        days=days_of(f"CASE WHEN reason IS NULL THEN {parsed_feed.time_column} END"),
        reject_days=days_of("CASE WHEN reason IS NOT NULL THEN fetched_at END"),
    ) as (resolved_df, metrics):
        n_written, _ = run_concurrently(
            warehouse.spark,
            partial(write_fn, resolved_df.filter("reason IS NULL"), metrics["days"]),
            partial(
                quarantine,
                resolved_df.filter("reason IS NOT NULL"),
                metrics["reject_days"],
            ),
        )
    return n_written


def quarantine_files(
    warehouse: Warehouse, table_name: str, files_df: DataFrame
) -> None:
    """Record files that have a ``reason`` in the ``files`` rejects table, without moving them."""
    rejected_df = files_df.filter("reason IS NOT NULL").selectExpr(
        f"'{table_name}' AS table_name", "path", "n_bytes", "fetched_at", "reason"
    )
    warehouse.quarantine("files", rejected_df, ["path"])


def quarantine_misnamed(warehouse: Warehouse, source: Source, table_name: str) -> None:
    """Run ``quarantine_files`` on an entire feed if it is delivered as raw files."""
    if (files_df := list_files(warehouse.spark, source, table_name)) is not None:
        quarantine_files(warehouse, table_name, files_df)
