"""Read raw responses saved by a fetcher: quote pages, company profiles and bars.

Metadata is encoded in the file name, ``<tag>_<fetch time>_<URL-encoded ticker>.<extension>``:

    17_20240405T080142_ABC.B.html        a page, tagged with its ID
    profile_20240405T080142_ABC.B.json   a profile
    1h_20240405T080142_ABC.B.csv         bars, tagged with their interval

The timestamp may include fractional seconds, and any subdirectory layout is allowed. Files with a
malformed name or an invalid timestamp produce no rows; loads report them as rejects.
"""

from __future__ import annotations

from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tickertone.functions import first_matching_rule
from tickertone.operators.grids import cells_by_header, csv_grid
from tickertone.schemas import BAR_HEADERS, PRICE_COLUMNS
from tickertone.sources.folder import read_binary_files

_TIMESTAMP_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)"
# File extension and tag validation predicate for each feed.
_FEED_FILE_TYPES = {
    "news_pages": (
        "html",
        r"tag RLIKE r'^-?\d+\z' AND try_cast(tag AS BIGINT) IS NOT NULL",
    ),
    "company_profiles": ("json", "tag = 'profile'"),
    "raw_bars": ("csv", "tag <> ''"),
}
_TEXT = "make_valid_utf8(string(content))"


def format_fetch_time(fetched_at: datetime) -> str:
    """Format a fetch timestamp for use in a file name."""
    return fetched_at.isoformat().replace("-", "").replace(":", "")


def file_name(tag: int | str, ticker: str, fetched_at: datetime, extension: str) -> str:
    """Build the file name for a fetched response."""
    return f"{tag}_{format_fetch_time(fetched_at)}_{quote(ticker, safe='')}.{extension}"


def fetch_time(path: str) -> str:
    """Build SQL to parse the first timestamp in ``path``'s file name; null if absent or invalid."""
    pattern = rf"r'_{_TIMESTAMP_PATTERN}[^/]*\z'"
    *integer_parts, seconds = (
        f"regexp_extract({path}, {pattern}, {i})" for i in range(1, 7)
    )
    parts = [
        *(f"int({part})" for part in integer_parts),
        f"CAST({seconds} AS DECIMAL(8, 6))",
    ]
    return f"CASE WHEN {path} RLIKE {pattern} THEN try_make_timestamp_ntz({', '.join(parts)}) END"


def list_responses(
    table: str,
    spark: SparkSession,
    folder: str,
    stream: bool = False,
    max_bytes: int | None = None,
) -> DataFrame:
    """List a feed's files with their file name metadata and, if invalid, a rejection ``reason``.

    A file is only opened if its ``content`` column is selected.
    """
    extension, has_valid_tag = _FEED_FILE_TYPES[table]
    name_pattern = rf"r'/([^/_]+)_{_TIMESTAMP_PATTERN}_([^/]*)\.\w+\z'"
    reason = first_matching_rule(
        bad_name=f"NOT ({has_valid_tag}) OR ticker IS NULL",
        bad_fetch_time="fetched_at IS NULL",
    )
    files = read_binary_files(spark, folder, extension, stream, max_bytes).selectExpr(
        "path",
        "length AS n_bytes",
        f"regexp_extract(path, {name_pattern}, 1) AS tag",
        f"try_url_decode(regexp_extract(path, {name_pattern}, 8)) AS ticker",
        f"{fetch_time('path')} AS fetched_at",
        "content",
    )
    return files.selectExpr("*", f"{reason} AS reason")


def pages_of(files: DataFrame) -> DataFrame:
    """Convert listed files to a ``news_pages`` table, preserving each file's raw text."""
    pages = files.filter("reason IS NULL")
    return pages.selectExpr(
        "bigint(tag) AS page_id", "ticker", "fetched_at", f"{_TEXT} AS html"
    )


def profiles_of(files: DataFrame) -> DataFrame:
    """Convert listed files to a ``company_profiles`` table; the load rejects malformed profiles."""
    return files.filter("reason IS NULL").selectExpr(
        "ticker", "fetched_at", f"{_TEXT} AS info_json"
    )


def bars_of(files: DataFrame) -> DataFrame:
    """Parse listed files into ``raw_bars`` using each file's header; invalid numbers become null."""
    grids = files.filter("reason IS NULL").select(
        "ticker", "fetched_at", "tag", csv_grid("content")
    )
    return cells_by_header(grids, BAR_HEADERS).selectExpr(
        "ticker",
        "fetched_at",
        "tag AS bar_interval",
        "row_no - 1 AS row_no",
        "nullif(datetime_text, '') AS datetime_text",
        *(
            f"try_cast({name} AS DOUBLE) AS {name}"
            for name in (*PRICE_COLUMNS, "adj_close")
        ),
        "try_cast(try_cast(volume AS DECIMAL(38, 0)) AS BIGINT) AS volume",
    )


def read_page_folder(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read all page files under ``folder`` as a ``news_pages`` table."""
    return pages_of(list_responses("news_pages", spark, folder, stream))


def read_profile_folder(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read all profile files under ``folder`` as a ``company_profiles`` table."""
    return profiles_of(list_responses("company_profiles", spark, folder, stream))


def read_bar_folder(
    spark: SparkSession, folder: str, stream: bool = False
) -> DataFrame:
    """Read all bar files under ``folder`` as a ``raw_bars`` table."""
    return bars_of(list_responses("raw_bars", spark, folder, stream))
