"""Warehouse tables maintained by the load jobs and stored under one root folder."""

from __future__ import annotations

import threading
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone.operators.keys import skew_safe_join
from tickertone.runtime import new_folder, run_concurrently
from tickertone.schemas import SCHEMAS, STORED_SCHEMAS, TIME_COLUMNS
from tickertone.sources.catalog import NameableTable
from tickertone.sources.exports import Export
from tickertone.sources.folder import Folder
from tickertone.sources.table import Days, Table

# Posts also record their feed ('news' or 'tweet') and publisher. Both are null for imported posts.
_EXTRA_COLUMNS = {"tweet_headline": ", origin string, source string"}

_ID_COLUMNS = {
    "company": ["company_id"],
    "price": ["price_id", "company_id"],
    "tweet_headline": ["tweet_id", "company_id"],
    "analysis": ["analysis_id", "tweet_id"],
    "load_audit": ["batch_id"],
}


def stored_table(spark: SparkSession, folder: str, name: str) -> NameableTable:
    """Return the table ``name`` from the warehouse at ``folder``."""
    return NameableTable(
        spark,
        f"{folder}/{name}",
        time_column=TIME_COLUMNS.get(name),
        id_columns=_ID_COLUMNS.get(name, ()),
    )


class Warehouse:
    """Tables of companies, bars, posts and analyses, plus rejected rows and the load audit log.

    ``folder`` defaults to a new folder in shared storage. Jobs in the same application serialise
    access to each table with locks. On a write conflict with another application, one of the two
    jobs fails before modifying that table and can be rerun to completion.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_folder(spark, "warehouse"))
        self.tables = {name: self.table(name) for name in STORED_SCHEMAS}
        self.company = self.tables["company"]
        self.price = self.tables["price"]
        self.posts = self.tables["tweet_headline"]
        self.analysis = self.tables["analysis"]
        self.load_audit = self.table("load_audit")
        self.predictions = Export(spark, f"{self.folder}/predictions")

    def lock(self, name: str) -> threading.Lock:
        """Return a table's read-modify-write lock. The posts lock also guards analyses."""
        return Folder(self.spark, self.folder).lock(name)

    def table(self, name: str) -> NameableTable:
        """Return any table in the warehouse folder by name, such as the ``skipped`` tickers."""
        return stored_table(self.spark, self.folder, name)

    def create(
        self, history: Mapping[str, DataFrame | None] | None = None
    ) -> Warehouse:
        """Create any missing tables, backfilling each from ``history`` where provided.

        Existing tables are unchanged, so this is idempotent and resumes an interrupted setup.
        """
        with self.lock("set-up"):
            backfill_tasks = []
            for name, table in self.tables.items():
                history_df = (history or {}).get(name)
                if table.exists():
                    table.announce()
                elif history_df is None:
                    table.create(_stored_schema(name))
                else:
                    backfill_tasks.append(partial(self.fill, name, history_df))
            run_concurrently(self.spark, *backfill_tasks)
        return self

    def fill(self, name: str, history_df: DataFrame) -> None:
        """Overwrite one of the four stored tables with historical data."""
        self.tables[name].replace(_to_stored_layout(history_df, name))

    def extend(self, name: str, history_df: DataFrame) -> None:
        """Append historical data that already has ids to one of the four stored tables."""
        self.tables[name].append(_to_stored_layout(history_df, name))

    def offer_to_sql(self, database: str | None = None) -> None:
        """Register the four stored tables for SQL queries, under names that reflect later loads.

        Without a ``database``, the names are session-scoped. Unless the applications share a
        metastore, call this again to see data loaded by another application.
        """
        if not all(table.exists() for table in self.tables.values()):
            raise FileNotFoundError(f"There is no warehouse at {self.folder}.")
        for name, table in self.tables.items():
            table.offer_as(name, database)

    def last_id(self, id_column: str) -> int:
        """Return the high-water mark above which new ids can be assigned.

        Foreign key values count as used, so orphaned rows never match a new company or post.
        Ids in a dump's rejected rows also count, since those rows may be repaired later.
        """
        names = [name for name in STORED_SCHEMAS if id_column in _ID_COLUMNS[name]]
        tables = [
            table
            for name in names
            for table in (self.tables[name], *self.dump_rejects(name))
        ]
        return max(table.highest(id_column) for table in tables)

    def dump_rejects(self, name: str) -> list[Table]:
        """Return the tables of rows rejected by a validated import and of rows left unrepaired."""
        paths = (
            f"{self.folder}/rejects/{stage}/{name}" for stage in ("dump", "unrepaired")
        )
        return [Table(self.spark, path, id_columns=_ID_COLUMNS[name]) for path in paths]

    def rejects(self, feed: str) -> Table:
        """Return the table of a feed's rejected rows, each with its ``reason``."""
        return Table(
            self.spark, f"{self.folder}/rejects/{feed}", time_column="fetched_at"
        )

    def quarantine(
        self,
        feed: str,
        rejected_df: DataFrame,
        keys: Sequence[str],
        fetch_days: Days | None = None,
    ) -> int:
        """Append rejected rows whose ``keys`` are not yet quarantined and return their count."""
        table = self.rejects(feed)
        with self.lock(f"rejects/{feed}"):
            if table.exists():
                existing_keys_df = table.read(fetch_days).select(*keys).distinct()
                rejected_df = skew_safe_join(
                    rejected_df, existing_keys_df, keys, "left_anti"
                ).selectExpr(*rejected_df.columns)
            return table.append(rejected_df)


def _stored_schema(name: str) -> str:
    return SCHEMAS[name] + _EXTRA_COLUMNS.get(name, "")


def _to_stored_layout(df: DataFrame, name: str) -> DataFrame:
    return _rebalance_by_month(
        df.to(StructType.fromDDL(_stored_schema(name))), TIME_COLUMNS.get(name)
    )


def _rebalance_by_month(df: DataFrame, time_column: str | None) -> DataFrame:
    """Rebalance by month if ``df`` has more partitions than the default parallelism.

    Without this, each partition would write a file for every month. Spark still splits a large
    month across several tasks.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if not time_column or df.rdd.getNumPartitions() <= cores:
        return df
    with_month_df = df.selectExpr("*", f"trunc(date({time_column}), 'month') AS month")
    return with_month_df.hint("rebalance", "month").drop("month")
