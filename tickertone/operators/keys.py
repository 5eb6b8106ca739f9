"""Skew-resistant operators for unions, joins, deduplication, ranking and id assignment."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

ID_BUCKETS = 16384


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the greatest values in the ``order`` columns.

    Uses an aggregate rather than a window, so duplicates are partially aggregated before the shuffle.
    """
    value_columns = ", ".join(name for name in rows.columns if name not in keys)
    latest_row = expr(
        f"max_by(struct({value_columns}), struct({', '.join(order)})) AS winner"
    )
    return rows.groupBy(*keys).agg(latest_row).selectExpr(*keys, "winner.*")


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: str, n: int, rank_column: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows per key by the SQL ordering ``order``, numbered in ``rank_column``.

    Spark limits each partition to ``n`` rows per key before the shuffle.
    """
    row_number = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order})"
    return rows.selectExpr("*", f"{row_number} AS {rank_column}").filter(
        f"{rank_column} <= {n:d}"
    )


def skew_safe_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed ``rows`` to a computed lookup table with unique keys.

    Adaptive execution splits a skewed key only if both sides come directly from a shuffle, which a
    table already grouped by ``keys`` would not. Also joining on the key hash forces that shuffle.
    """
    key_hash = f"xxhash64({', '.join(keys)}) AS key_hash"
    left = rows.selectExpr("*", key_hash)
    right = lookup_df.selectExpr("*", key_hash)
    return left.join(right, [*keys, "key_hash"], how).drop("key_hash")


def filter_to_id_range(rows: DataFrame, batch: DataFrame, id_column: str) -> DataFrame:
    """Filter ``rows`` to the id range of ``batch``, which is computed eagerly.

    Ids follow load order, so for a recent batch this skips nearly all row groups of a table.
    """
    min_id, max_id = batch.selectExpr(f"min({id_column})", f"max({id_column})").first()
    return rows.filter(
        "false" if min_id is None else f"{id_column} BETWEEN {min_id}L AND {max_id}L"
    )


def find_duplicates(
    rows: DataFrame, keys: Sequence[str], id_column: str, keep: str = "min"
) -> DataFrame:
    """Return the duplicates by ``keys``, excluding the row with each group's ``min`` or ``max`` id.

    Nulls compare as equal. The join is on the unique id, so no group has to fit in one task.
    """
    retained_ids = rows.groupBy(*keys).agg(expr(f"{keep}({id_column}) AS {id_column}"))
    return rows.join(retained_ids.select(id_column), id_column, "left_anti")


def find_rows_with_duplicate_key(rows: DataFrame, key: str) -> DataFrame:
    """Return all rows whose non-null ``key`` occurs more than once."""
    duplicate_keys = rows.groupBy(key).count().filter("count > 1")
    return skew_safe_join(rows, duplicate_keys, [key], "left_semi")


def find_dangling_references(
    rows: DataFrame, parent_df: DataFrame, key: str
) -> DataFrame:
    """Return the rows whose ``key`` is non-null but missing from ``parent_df``."""
    return rows.filter(f"{key} IS NOT NULL").join(
        parent_df.select(key), key, "left_anti"
    )


def find_orphans(rows: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is null or missing from ``parent_df``. Null keys skip the shuffle."""
    return rows.filter(f"{key} IS NULL").unionByName(
        find_dangling_references(rows, parent_df, key)
    )


def with_new_ids(
    rows: DataFrame,
    id_column: str,
    id_offset: int,
    keys: Sequence[str],
    n_buckets: int = ID_BUCKETS,
) -> DataFrame:
    """Assign unique ids greater than ``id_offset``. Rows must be unique by ``keys``.

    Rows are hashed into buckets, and each bucket assigns ids with a stride of ``n_buckets``. This
    needs no global sort, leaves only small gaps, and is deterministic across task retries.
    """
    key_list = ", ".join(keys)
    bucket = f"pmod(xxhash64({key_list}), {n_buckets:d})"
    row_index = f"row_number() OVER (PARTITION BY {bucket} ORDER BY {key_list}) - 1"
    return rows.selectExpr(
        f"{id_offset:d}L + 1 + ({row_index}) * {n_buckets:d}L + {bucket} AS {id_column}",
        "*",
    )
