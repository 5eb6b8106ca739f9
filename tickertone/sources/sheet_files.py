"""Read spreadsheets saved as CSV files, each with its own header:

    <folder>/<URL-encoded sheet name>/<any tag>_20240405T160000.csv

As with the other feeds, the file name ends with the fetch timestamp. Files may be nested in
arbitrary subfolders.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, substring_index, xxhash64

from tickertone.functions import first_matching_rule
from tickertone.operators.grids import cells_by_header
from tickertone.schemas import TWEET_HEADERS, TWEET_SHEET, columns
from tickertone.sources.csv_ranges import SPLIT_BYTES, read_grids
from tickertone.sources.fetched_files import fetch_time, format_fetch_time
from tickertone.sources.folder import Folder, read_binary_files
from tickertone.sources.table import empty_dataframe


def sheet_folder_name(sheet_name: str) -> str:
    """Return the URL-encoded subfolder name for ``sheet_name``."""
    return quote(sheet_name, safe="").replace(".", "%2E")


def sheet_file_name(sheet_name: str, tag: int | str, fetched_at: datetime) -> str:
    """Return the relative path where a fetcher saves a sheet."""
    return f"{sheet_folder_name(sheet_name)}/{tag}_{format_fetch_time(fetched_at)}.csv"


def list_sheet_files(
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    max_bytes: int | None = None,
    sheet_name: str = TWEET_SHEET,
) -> DataFrame:
    """List the files for ``sheet_name`` without reading their contents.

    Files that cannot be loaded get a rejection ``reason``. Other sheets' files are never listed.
    """
    subfolder = sheet_folder_name(sheet_name)
    if stream or Folder(spark, folder).has(subfolder):
        # A glob pattern allows the subfolder to be created after the stream has started.
        path = f"{folder}/{{{subfolder}}}" if stream else f"{folder}/{subfolder}"
        files_df = read_binary_files(spark, path, "csv", stream, max_bytes)
        files_df = files_df.selectExpr(
            "path", "length AS n_bytes", "_metadata.file_path AS uri"
        )
    else:
        files_df = empty_dataframe(spark, "path string, n_bytes bigint, uri string")
    tag_expr = r"regexp_extract(path, r'([^/]*)_\d{8}T[^/]*\z', 1) AS tag"
    reason_expr = first_matching_rule(bad_fetch_time="fetched_at IS NULL")
    return _with_sheet_metadata(files_df, sheet_name).selectExpr(
        "*", tag_expr, f"{reason_expr} AS reason"
    )


def sheets_of(
    files: DataFrame, sheet_name: str = TWEET_SHEET, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Parse a file listing into a ``tweet_sheets`` table for the tweet load.

    Tasks read the files with PyArrow, splitting large ones into ranges of ``split_bytes``. Each
    file yields small grids that repeat its header and carry their row offset in ``rows_before``.
    If the file name has no valid fetch timestamp, ``fetched_at`` is null and loads skip its rows.
    """
    grids_df = _with_sheet_metadata(read_grids(files, split_bytes), sheet_name)
    return grids_df.select(*columns("tweet_sheets"), "rows_before")


def read_sheet_folder(
    spark: SparkSession,
    folder: str,
    sheet_name: str = TWEET_SHEET,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """List all files for ``sheet_name`` and parse them with ``sheets_of``."""
    files_df = list_sheet_files(spark, folder, sheet_name=sheet_name)
    return sheets_of(files_df, sheet_name, split_bytes)


def read_tweet_files(
    spark: SparkSession,
    folder: str,
    sheet_name: str = TWEET_SHEET,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Read the data rows of the tweet files as strings. Empty and missing cells become null.

    A file can hold several sheets by providing ``sheet_id`` and ``row_no`` columns. Otherwise it
    is treated as a single sheet. File names need not follow the naming convention.
    """
    headers = {"own_sheet_id": "sheet_id", "own_row_no": "row_no", **TWEET_HEADERS}
    sheets_df = read_sheet_folder(spark, folder, sheet_name, split_bytes)
    return cells_by_header(sheets_df, headers).selectExpr(
        "coalesce(try_cast(own_sheet_id AS BIGINT), sheet_id) AS sheet_id",
        "coalesce(try_cast(own_row_no AS INT), row_no) AS row_no",
        *(f"nullif({name}, '') AS {name}" for name in TWEET_HEADERS),
    )


def _with_sheet_metadata(df: DataFrame, sheet_name: str) -> DataFrame:
    """Add ``sheet_name``, plus the ``sheet_id`` and ``fetched_at`` derived from ``uri``."""
    # Hash only the relative path, so sheet ids stay stable if the folder is copied or moved.
    relative_path = substring_index(
        "uri", f"/{quote(sheet_folder_name(sheet_name))}/", -1
    )
    return df.select(
        "*",
        xxhash64(relative_path).alias("sheet_id"),
        lit(sheet_name).alias("sheet_name"),
        expr(f"{fetch_time('uri')} AS fetched_at"),
    )
