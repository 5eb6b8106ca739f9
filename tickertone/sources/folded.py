"""Append-only tables that an aggregation reduces to one row per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickertone.functions import named_columns
from tickertone.sources.table import Batch, Table

# Number of writes a streaming sink table may accumulate before the small ones are compacted.
MAX_UNCOMPACTED_WRITES = 64

Aggregator = Callable[[DataFrame], DataFrame]


def sum_by(keys: Sequence[str]) -> Aggregator:
    """Return an aggregator that groups by ``keys`` and sums all other columns, ignoring nulls."""

    def aggregate(df: DataFrame) -> DataFrame:
        sum_exprs = {name: f"sum({name})" for name in df.columns if name not in keys}
        return df.groupBy(*keys).agg(*named_columns(**sum_exprs))

    return aggregate


class AggregateTable:
    """A table that applies the ``fold`` aggregation, such as a sum per key, to all rows on read.

    Each batch appends its own rows without reading existing ones. Small writes are periodically
    aggregated during compaction, so ``fold`` must give the same result however its input is split.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Aggregator,
        tolerated_writes: int = MAX_UNCOMPACTED_WRITES,
    ):
        self.parts = Table(spark, path)
        self.parts.create(schema)
        self._schema = StructType.fromDDL(schema)
        self._fold = fold
        self._tolerated_writes = tolerated_writes

    def fold(self, parts_df: DataFrame) -> DataFrame:
        """Aggregate rows read from ``parts`` and conform the result to the table schema."""
        return self._fold(parts_df).to(self._schema)

    def read(self) -> DataFrame:
        return self.fold(self.parts.read())

    def add(
        self, df: DataFrame, batch: Batch | None = None, covers: list[str] | None = None
    ) -> int:
        """Append rows and return their count. Missing columns are filled with null.

        The append is idempotent when ``batch`` is given.
        """
        n_rows = self.parts.append(df.to(self._schema), batch, covers)
        self.parts.compact(self._tolerated_writes, self.fold)
        return n_rows
