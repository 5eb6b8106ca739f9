"""Read a large CSV file in parallel by byte range, with support for multiline fields.

A task starting mid-file cannot know whether its first line is inside a quoted field, so each range
is first scanned under both assumptions. A prefix sum of quote parities then resolves the actual
state, and a prefix sum of record counts gives each range its first row number (Ge et al.,
"Speculative Distributed CSV Data Parsing", SIGMOD 2019). A record belongs to the range in which it
starts.
"""

from __future__ import annotations

import codecs
import io
import re
from collections.abc import Iterator
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from tickertone.operators.grids import GRID, GRID_ROWS, csv_rows
from tickertone.runtime import checkpoint

SPLIT_BYTES = 32 << 20
_BUFFER_BYTES = 1 << 20
# An opening quote is only valid at the start of a field. The capture group is empty if unclosed.
_QUOTED = re.compile(r'"(?<![^,\r\n]")(?:[^"]++|"")*+("?)')
_RANGE_STATS_SCHEMA = (
    "uri string, start bigint, ends_inside array<int>, n_records array<bigint>"
)
_GRIDS_SCHEMA = "uri string, rows_before int, grid array<array<string>>"


def read_grids(files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read files listed by ``uri`` and ``n_bytes`` into small grids with ``rows_before`` offsets.

    Each grid includes its file's header. Files larger than ``split_bytes`` are read in ranges of
    that size, which does not affect the parsed rows. A streaming input does not support the prefix
    sum, so each file is read by one task; call this function on each micro-batch instead.
    """

    def to_whole_file_ranges(df: DataFrame) -> DataFrame:
        no_limit = "bigint(NULL) AS n_records"
        return df.selectExpr(
            "uri", "0L AS start", "0 AS is_inside", "0L AS n_before", no_limit
        )

    is_large = f"n_bytes > {split_bytes:d}"
    start_offsets = f"explode(sequence(0L, n_bytes - 1, {split_bytes:d}L)) AS start"
    ranges = files.filter(is_large).selectExpr("uri", start_offsets)
    if files.isStreaming or not (n_ranges := ranges.count()):
        return to_whole_file_ranges(files).mapInArrow(_read_ranges, _GRIDS_SCHEMA)
    resolved_ranges = _with_record_offsets(
        ranges.repartition(n_ranges), split_bytes
    ).repartition(n_ranges)
    return (
        to_whole_file_ranges(files.filter(f"NOT {is_large}"))
        .union(resolved_ranges)
        .mapInArrow(_read_ranges, _GRIDS_SCHEMA)
    )


def scan_range(uri: str, start: int, end: int) -> tuple[list[int], list[int]]:
    """Return the final quote state and new record count for the lines that start in a byte range.

    Each list has two entries: the first assumes the range starts outside quotes, the second inside.
    """
    start = _find_line_start(uri, start)
    with _open_at_offset(uri, start, "latin-1") as file:
        text = file.read(end - start - 1) + file.readline() if start < end else ""
    if not start:
        text = text.removeprefix(codecs.BOM_UTF8.decode("latin-1"))
    ends_inside, n_records = [], []
    for quote_prefix in ("", '"'):
        parts = _QUOTED.split(quote_prefix + text)
        masked_text = "x".join(parts[::2])
        n_line_ends = (
            masked_text.count("\n")
            + masked_text.count("\r")
            - masked_text.count("\r\n")
        )
        ends_inside.append(int(len(parts) > 1 and not parts[-2]))
        n_records.append(
            n_line_ends + (masked_text[-1:] not in "\r\n") - len(quote_prefix)
        )
    return ends_inside, n_records


def _with_record_offsets(ranges: DataFrame, split_bytes: int) -> DataFrame:
    """Add ``is_inside``, ``n_before`` and ``n_records``, dropping ranges where no record starts."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            stats = [
                scan_range(**row, end=row["start"] + split_bytes)
                for row in batch.to_pylist()
            ]
            ends_inside, n_records = zip(*stats)
            batch = batch.append_column(
                "ends_inside", pa.array(ends_inside, pa.list_(pa.int32()))
            )
            yield batch.append_column(
                "n_records", pa.array(n_records, pa.list_(pa.int64()))
            )

    file_window = "OVER (PARTITION BY uri ORDER BY start)"
    # If both assumptions give the same final quote state, it is known and the prefix sum restarts.
    segment_id = f"count_if(ends_inside[0] = ends_inside[1]) {file_window} AS stretch"
    parity = (
        "int(sum(ends_inside[0]) OVER (PARTITION BY uri, stretch ORDER BY start) % 2)"
    )
    return (
        checkpoint(ranges.mapInArrow(scan_batches, _RANGE_STATS_SCHEMA))
        .selectExpr("*", segment_id)
        .selectExpr("*", f"{parity} AS parity")
        .selectExpr("*", f"lag(parity, 1, 0) {file_window} AS is_inside")
        .selectExpr("uri", "start", "is_inside", "n_records[is_inside] AS n_records")
        .selectExpr("*", f"sum(n_records) {file_window} - n_records AS n_before")
        .filter("n_records > 0")
        .select("uri", "start", "is_inside", "n_before", "n_records")
    )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            for rows_before, grid in _read_range_grids(**split):
                columns = [
                    [split["uri"]],
                    pa.array([rows_before], "int32"),
                    pa.array([grid], GRID),
                ]
                yield pa.record_batch(columns, ["uri", "rows_before", "grid"])


def _read_range_grids(
    uri: str, start: int, is_inside: int, n_before: int, n_records: int | None
) -> Iterator[tuple[int, list[list[str]]]]:
    """Yield ``(rows_before, grid)`` pairs, reading past the range to complete its last record."""
    with _open_at_offset(
        uri, _find_line_start(uri, start), "utf-8" if start else "utf-8-sig"
    ) as lines:
        records = csv_rows(chain(['"'], lines) if is_inside else lines)
        if is_inside:
            next(records)
        records = islice(records, n_records)
        header, rows_before = _read_header(uri) if start else next(records, []), max(
            n_before - 1, 0
        )
        while chunk := list(islice(records, GRID_ROWS)):
            yield rows_before, [header, *chunk]
            rows_before += len(chunk)


def _read_header(uri: str) -> list[str]:
    with _open_at_offset(uri, 0, "utf-8-sig") as lines:
        return next(csv_rows(lines))


def _find_line_start(uri: str, offset: int) -> int:
    """Return the byte offset of the first line that starts at or after ``offset``."""
    if not offset:
        return 0
    with _open_at_offset(uri, offset - 1, "latin-1") as file:
        return offset - 1 + len(file.readline())


def _open_at_offset(uri: str, offset: int, encoding: str) -> io.TextIOWrapper:
    filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
    raw_file = filesystem.open_input_file(path)
    raw_file.seek(offset)
    buffered = io.BufferedReader(raw_file, _BUFFER_BYTES)
    return io.TextIOWrapper(buffered, encoding, "replace", newline="")
