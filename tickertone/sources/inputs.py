"""Resolve a job's input tables by name.

A ``source`` is usually a folder, where the table ``name`` resolves to the first path that exists:

    name/           a table in a warehouse or a clustered copy
    name.parquet    a Parquet file or folder
    name/           a feed's raw files
    name.csv        a CSV file with a header, handy for the watchlist and the word lists
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickertone.runtime import collect_if_small
from tickertone.schemas import SCHEMAS, STORED_SCHEMAS, TIME_COLUMNS, columns
from tickertone.sources.clustered import BUCKETS_FILE, ClusteredCopy
from tickertone.sources.fetched_files import (
    bars_of,
    list_responses,
    pages_of,
    profiles_of,
)
from tickertone.sources.folder import Folder, batch_limit_options, parquet_stream
from tickertone.sources.sheet_files import list_sheet_files, sheets_of
from tickertone.sources.table import VERSIONS
from tickertone.sources.warehouse import stored_table


class TableProvider(Protocol):
    """Any object that maps table names to DataFrames, such as a dict or a ``Database``."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


Location = str | os.PathLike | TableProvider
# A list of locations is searched in order, and the first one that contains the table is used.
Source = Location | list[Location]


class _FileFeed(NamedTuple):
    """Functions that list a feed's files and parse that listing into the feed's table."""

    listed: Callable[..., DataFrame]
    opened: Callable[[DataFrame], DataFrame]


_FILE_FEEDS = {
    "raw_bars": _FileFeed(partial(list_responses, "raw_bars"), bars_of),
    "news_pages": _FileFeed(partial(list_responses, "news_pages"), pages_of),
    "tweet_sheets": _FileFeed(list_sheet_files, sheets_of),
    "company_profiles": _FileFeed(
        partial(list_responses, "company_profiles"), profiles_of
    ),
}


def is_folder(place: Location) -> bool:
    return isinstance(place, (str, os.PathLike))


def find_table(
    spark: SparkSession, source: Source, name: str, since: date | None = None
) -> DataFrame | None:
    """Return a table with its declared schema, or None if it is not found.

    For warehouse tables, days before ``since`` are pruned.
    """
    if isinstance(source, list):
        candidates = (find_table(spark, location, name, since) for location in source)
        return next((df for df in candidates if df is not None), None)
    if not is_folder(source):
        if name not in source:
            return None
        # A long sheet may be split into several grids, each with its row offset in rows_before.
        df = source[name]
        return df.selectExpr(*columns(name), *{"rows_before"}.intersection(df.columns))

    folder = Folder(spark, source)
    path = f"{folder.path}/{name}"
    if folder.has(f"{name}/{VERSIONS}"):
        return (
            stored_table(spark, folder.path, name)
            .read(since=since)
            .selectExpr(*columns(name))
        )
    if name in STORED_SCHEMAS and folder.has(BUCKETS_FILE):
        return ClusteredCopy(spark, folder.path).read(name)
    if folder.has(f"{name}.parquet"):
        # Partition discovery can add columns, so select only the declared ones.
        df = spark.read.load(f"{path}.parquet", "parquet", SCHEMAS[name])
        return df.selectExpr(*columns(name))
    if name in _FILE_FEEDS and folder.has(name):
        return opened(name, _FILE_FEEDS[name].listed(spark, path))
    if folder.has(f"{name}.csv"):
        strict_options = {
            "header": "true",
            "enforceSchema": "false",
            "mode": "FAILFAST",
        }
        return spark.read.load(
            f"{path}.csv", "csv", SCHEMAS[name], escape='"', **strict_options
        )
    return None


def read_table(
    spark: SparkSession, source: Source, name: str, since: date | None = None
) -> DataFrame:
    """Read a required table. ``since`` limits bars and posts to that date and later."""
    df = find_table(spark, source, name, since)
    if df is None:
        raise FileNotFoundError(f"There is no table {name} in {source}.")
    if since:
        return df.filter(
            f"{TIME_COLUMNS[name]} >= TIMESTAMP_NTZ'{since:%Y-%m-%d} 00:00:00'"
        )
    return df


def list_files(
    spark: SparkSession,
    source: Source,
    name: str,
    stream: bool = False,
    max_bytes: int | None = None,
) -> DataFrame | None:
    """List a feed's raw files, or return None if it uses another format. See ``list_responses``."""
    for location in source if isinstance(source, list) else [source]:
        if not is_folder(location):
            if name in location:
                return None
        elif (folder := Folder(spark, location)).has(f"{name}.parquet"):
            return None
        elif folder.has(name):
            return _FILE_FEEDS[name].listed(
                spark, f"{folder.path}/{name}", stream, max_bytes
            )
    return None


def stream_arrivals(
    spark: SparkSession, source: Source, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a table's Parquet rows, or a listing of its raw files to be parsed by ``opened``.

    Each file is delivered once. A micro-batch holds up to ``max_bytes`` of files, or a single
    larger file.
    """
    for location in filter(is_folder, source if isinstance(source, list) else [source]):
        folder = Folder(spark, location)
        if folder.has(f"{name}.parquet"):
            # A file stream accepts a single file as well as a folder only if the path is a glob.
            path = f"{folder.path}/{{{name}.parquet}}"
            return parquet_stream(
                spark, path, SCHEMAS[name], **batch_limit_options(max_bytes)
            )
        if name in _FILE_FEEDS and folder.has(name):
            return list_files(spark, location, name, True, max_bytes)
    raise FileNotFoundError(f"There are no files of {name} in {source}.")


def opened(name: str, df: DataFrame) -> DataFrame:
    """Parse a file listing into the table ``name``. Already parsed rows are returned unchanged."""
    return _FILE_FEEDS[name].opened(df) if "n_bytes" in df.columns else df


def read_stream(
    spark: SparkSession, source: Source, name: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream a table's rows from ``stream_arrivals``, parsing raw files if needed."""
    return opened(name, stream_arrivals(spark, source, name, max_bytes))


def read_tables(
    spark: SparkSession, source: Source, *names: str, ticker: str | None = None
) -> list[DataFrame]:
    """Read several tables, optionally filtering companies, bars and posts to one ticker."""
    tables = [read_table(spark, source, name) for name in names]
    if ticker is None:
        return tables
    companies_df = read_table(spark, source, "company")
    return filter_by_companies(
        companies_df.filter(col("ticker_symbol") == ticker), tables
    )


def filter_by_companies(
    companies_df: DataFrame, tables: list[DataFrame], listed_limit: int = 100
) -> list[DataFrame]:
    """Filter each table that has a ``company_id`` to the given companies, leaving others unchanged.

    Up to ``listed_limit`` ids are collected so that the filter can be pushed down to the scans.
    Larger sets use a semi join.
    """
    ids_df = companies_df.select("company_id")
    id_rows = collect_if_small(ids_df, listed_limit)

    def apply_filter(df: DataFrame) -> DataFrame:
        if id_rows is None:
            return df.join(ids_df, "company_id", "left_semi").select(df.columns)
        return df.filter(col("company_id").isin([row.company_id for row in id_rows]))

    return [apply_filter(df) if "company_id" in df.columns else df for df in tables]


def register_views(spark: SparkSession, source: Source, *names: str) -> None:
    """Register current table snapshots as temp views, by default for the four stored tables.

    For names that also reflect later loads, see ``Warehouse.offer_to_sql``.
    """
    for name in names or STORED_SCHEMAS:
        read_table(spark, source, name).createOrReplaceTempView(name)


def run_statement(
    spark: SparkSession, source: Source, statement: str, *names: str, **params: object
) -> DataFrame:
    """Run SQL with bound ``params``, exposing the tables in ``names`` to this statement only."""
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in names)
    tables = {name: read_table(spark, source, name) for name in names}
    return spark.sql(f"WITH {ctes} SELECT * FROM ({statement})", params, **tables)
