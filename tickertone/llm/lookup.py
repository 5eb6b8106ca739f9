"""Sum lookup table values over the keys in each document, for a table of any size.

The most frequent (hot) keys are broadcast, up to a byte limit, and looked up map-side. Only the
rare keys are joined. This keeps the shuffle small and limits skew, since no join key is more
frequent than the broadcast keys.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
    zeroifnull,
)

from tickertone.llm.ragged import to_list_array, segment_sums
from tickertone.llm.relational import stored

HOT_KEY_BYTES = 12 << 20


class HotKeyLookup:
    """Broadcast lookup by ``key`` over the rows of ``lookup_df`` with the highest ``uses`` count.

    ``schema`` describes the columns that ``sums`` returns and ``complete`` expects.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        key: str,
        uses: str,
        value_columns: Sequence[str],
        max_bytes: int = HOT_KEY_BYTES,
    ):
        self._key, self._values = key, value_columns
        dtypes = dict(lookup_df.dtypes)
        rare_field = f"rare array<struct<{key}: {dtypes[key]}, times: bigint>>"
        self.schema = ", ".join(
            [*(f"{name} {dtypes[name]}" for name in value_columns), rare_field]
        )

        # Eight buckets per doubling of the frequency gives at most 512 buckets.
        bucket = floor(8 * log2(uses))
        size = octet_length(col(key).cast("string")) + 8 * (len(value_columns) + 1)
        hot_buckets = []
        for bucket_id, n_bytes in sorted(
            lookup_df.groupBy(bucket).agg(F.sum(size)).collect(), reverse=True
        ):
            max_bytes -= n_bytes
            if max_bytes >= 0:
                hot_buckets.append(bucket_id)
        hot_rows = (
            lookup_df.filter(bucket.isin(hot_buckets))
            .select(key, *value_columns)
            .toArrow()
        )
        self._shared = lookup_df.sparkSession.sparkContext.broadcast(
            hot_rows.combine_chunks()
        )

    def sums(self, keys: pa.Array, counts: np.ndarray, offsets: np.ndarray) -> dict:
        """Return each document's hot-key sums, weighted by ``counts``, and its unmatched keys."""
        hot_rows = self._shared.value
        indices = (
            pc.index_in(keys, value_set=hot_rows[self._key]).fill_null(-1).to_numpy()
        )
        columns = {
            name: segment_sums(
                np.append(hot_rows[name].to_numpy(), 0)[indices] * counts, offsets
            )
            for name in self._values
        }
        unmatched = np.flatnonzero(indices < 0)
        rare = pa.record_batch(
            {self._key: keys.take(unmatched), "times": counts[unmatched]}
        )
        return columns | {
            "rare": to_list_array(
                rare.to_struct_array(), np.searchsorted(unmatched, offsets)
            )
        }

    def complete(self, partial_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        """Join the rare keys to the full ``lookup_df`` and add their values to the partial sums."""
        indexed_df = stored(
            partial_df.withColumn("_row", monotonically_increasing_id()), "partial-sums"
        )
        rare_df = indexed_df.select("_row", inline("rare")).join(lookup_df, self._key)
        sums = [F.sum(col(name) * col("times")).alias(name) for name in self._values]
        rare_sums_df = rare_df.groupBy("_row").agg(struct(*sums).alias("_rest"))
        totals = {
            name: col(name) + zeroifnull(f"_rest.{name}") for name in self._values
        }
        return (
            indexed_df.join(rare_sums_df, "_row", "left")
            .withColumns(totals)
            .drop("_row", "_rest", "rare")
        )
