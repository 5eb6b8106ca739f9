"""A bucketed, read-optimized copy of the stored tables.

The warehouse organizes rows by day, which suits loading. This copy buckets posts and analyses on
their join key, so joining them needs no shuffle. Within each bucket, bars and posts are sorted by
company into small row groups, so a single-ticker query skips nearly all of them. Bars and posts are
bucketed by ID rather than company to avoid skew, even if one company has a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertone.schemas import PRIMARY_KEYS, SCHEMAS, columns
from tickertone.sources.catalog import register_external_table
from tickertone.sources.folder import Folder

BUCKETS_FILE = "_buckets"
ROW_GROUP_BYTES = 8 << 20
ROWS_PER_BUCKET = 8_000_000

# Bucket column and within-bucket sort columns for each table.
_LAYOUTS = {
    "company": ("company_id", "ticker_symbol"),
    "price": ("price_id", "company_id, bar_time"),
    "tweet_headline": ("tweet_id", "company_id, post_time"),
    "analysis": ("tweet_id", "tweet_id"),
}


class ClusteredCopy:
    """A bucketed copy of the tables in ``folder``, which any report can use as its source."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = Folder(spark, folder)

    def exists(self) -> bool:
        return self._folder.has(BUCKETS_FILE)

    def create(self, n_buckets: int, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
        """Initialize an empty copy in an unused directory. The layout cannot be changed later."""
        if n_buckets < 1:
            raise ValueError("A copy needs at least one bucket.")
        if not self._folder.is_unused():
            raise FileExistsError(f"{self._folder.path} is not empty.")
        self._folder.create_text(BUCKETS_FILE, f"{n_buckets:d} {row_group_bytes:d}")

    def read(self, name: str) -> DataFrame:
        """Read a table through the catalog, the optimizer's only source of bucketing metadata."""
        return self._spark.table(self._declared(name))

    def top_up(self, name: str, source_df: DataFrame) -> int:
        """Append rows of ``source_df`` with IDs above the copy's maximum and return their count.

        Loads only append increasing IDs. If the count of older rows differs because of a repair or
        an interrupted append, the copy must be rebuilt in a new directory.
        """
        key = PRIMARY_KEYS[name]
        with self._folder.lock(name):
            n_existing, max_id = (
                self.read(name).selectExpr("count(*)", f"max({key})").first()
            )
            is_new = f"({key} > {max_id or 0}L) IS TRUE" if n_existing else "true"
            n_rows, n_new = source_df.selectExpr(
                "count(*)", f"count_if({is_new})"
            ).first()
            if n_rows - n_new != n_existing:
                raise ValueError(
                    f"{self._folder.path} is out of step with {name}; start a new one."
                )
            if n_new:
                # Use one task per bucket so each writes a single sorted file.
                new_df = source_df.filter(is_new).repartition(
                    self._sizes()[0], _LAYOUTS[name][0]
                )
                new_df.select(*columns(name)).write.insertInto(self._declared(name))
        return n_new

    def _sizes(self) -> list[int]:
        return [int(size) for size in self._folder.read_text(BUCKETS_FILE).split()]

    def _declared(self, name: str) -> str:
        (bucket_column, sort_columns), (n_buckets, row_group_bytes) = (
            _LAYOUTS[name],
            self._sizes(),
        )
        layout = f"""
            OPTIONS ('parquet.block.size' = '{row_group_bytes}')
            CLUSTERED BY ({bucket_column}) SORTED BY ({sort_columns}) INTO {n_buckets} BUCKETS"""
        folder = Folder(self._spark, f"{self._folder.path}/{name}")
        external_table = register_external_table(
            self._spark, folder, SCHEMAS[name], layout
        )
        self._spark.catalog.refreshTable(external_table)
        return external_table
