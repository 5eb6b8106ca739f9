"""Parse grids (two-dimensional arrays of cells) whose first row is a header."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from tickertone.operators.batches import map_values

GRID = pa.list_(pa.list_(pa.string()))
GRID_ROWS = 1000


def csv_rows(lines: Iterable[str]) -> Iterator[list[str]]:
    """Parse CSV lines into records, effectively without a field size limit."""
    csv.field_size_limit(2**31 - 1)
    return csv.reader(lines)


def _parse_csv_file(file: pa.Scalar) -> list[list[str]]:
    return list(
        csv_rows(io.StringIO(file.as_py().decode("utf-8-sig", "replace"), newline=""))
    )


def _parse_csv_files(files: pa.Array) -> pa.Array:
    return map_values(files, _parse_csv_file, GRID)


def csv_grid(content_column: str) -> Column:
    """Parse the bytes of a small CSV file into a ``grid`` column.

    Spark's CSV reader applies one header to all files and assigns cells by position, which silently
    misaligns files whose columns differ. Grids need only one scan, however many headers there are.
    """
    return arrow_udf(_parse_csv_files, "array<array<string>>")(content_column).alias(
        "grid"
    )


def cells_by_header(grids: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Explode each ``grid`` into data rows with a 1-based ``row_no`` and one column per header.

    Each grid uses its own header row, so columns may come in any order; for duplicate headers the
    first is used. A missing column or a short row gives null. Other input columns pass through.
    If a grid continues an earlier one, its row numbers are offset by ``rows_before``.
    """
    row_no = (
        "rows_before + row_no AS row_no" if "rows_before" in grids.columns else "row_no"
    )
    other_columns = [name for name in grids.columns if name != "grid"]
    indexed = grids.withColumn("wanted", lit(list(headers.values()))).selectExpr(
        "*",
        "transform(wanted, name -> int(array_position(get(grid, 0), name)) - 1) AS places",
    )
    # An outer explode stops Spark from computing a grid twice just to check whether it is empty.
    exploded = indexed.selectExpr(
        *other_columns, "places", "posexplode_outer(grid) AS (row_no, cells)"
    )
    cells = [f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(headers)]
    return (
        exploded.filter("row_no > 0")
        .selectExpr(*other_columns, row_no, *cells)
        .drop("rows_before")
    )
