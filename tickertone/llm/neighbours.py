"""Approximate nearest neighbour search by inner product, using collision counting."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tickertone.llm.collisions import BlockIndex, CollisionSearchConfig, TopK

_QUERY_BATCH_SIZE = 1024
# The index uses about 4 KB per vector, even for low-dimensional vectors.
_BLOCK_VECTORS = 1 << 15
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    search: CollisionSearchConfig = CollisionSearchConfig(),
    exclude_self: bool = True,
    block_values: int = 1 << 21,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

    The score is the exact inner product in double precision; ties go to the smaller id. With
    ``exclude_self``, rows with the query's id are skipped. A query gets fewer than ``k`` results
    only if fewer exist. Vectors are hash-partitioned into blocks of at most about ``block_values``
    components, so clusters of identical vectors do not cause skew. Each task indexes a block once,
    streams the queries through it, and shuffles only its top ``k`` results per query.

    Rows are dropped if their id or vector is null, or the vector is empty, zero, or has a null or
    non-finite component. Shorter vectors are zero-padded. Duplicate vectors are ranked separately;
    queries are deduplicated by id, keeping the greatest vector. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be 1 or more.")
    vectors = _filter_valid_vectors(vectors, id_column, vector_column)
    queries = _filter_valid_vectors(queries, id_column, vector_column)
    n_vectors, n_values = vectors.agg(count("*"), F.sum(size("vector"))).first()
    n_blocks = math.ceil(
        max(n_vectors / _BLOCK_VECTORS, (n_values or 1) / block_values)
    )
    # Split a block's queries across tasks only when there are fewer blocks than cores.
    n_query_shards = math.ceil(
        vectors.sparkSession.sparkContext.defaultParallelism / n_blocks
    )
    queries = queries.groupBy("id").agg(F.max("vector").alias("vector"))
    # Keep at most k duplicates of each (id, vector) pair, since no more can reach the top k.
    copies = explode(array_repeat("vector", least("count", lit(k)).cast("int")))
    vectors = (
        vectors.groupBy("id", "vector").count().select("id", copies.alias("vector"))
    )

    def search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexed_cell = None
        for (cell, is_query), chunks in groupby(
            _iter_cell_chunks(batches), _get_cell_side
        ):
            if not is_query:
                block = pa.concat_batches(chunks)
                index = BlockIndex(
                    _to_matrix(block["vector"]), block["id"].to_numpy(), search
                )
                indexed_cell = cell
            elif cell == indexed_cell:
                for query_batch in chunks:
                    query_ids = query_batch["id"].to_numpy()
                    top_k = TopK(k, len(query_ids), query_ids if exclude_self else None)
                    index.search(_to_matrix(query_batch["vector"]), top_k)
                    yield pa.record_batch(
                        [query_ids[top_k.queries], top_k.ids, top_k.scores],
                        _RESULT_SCHEMA,
                    )

    def assign_cells(
        df: DataFrame, block: Column, query_shard: Column, is_query: bool
    ) -> DataFrame:
        df = df.select("id", "vector", block.alias("block"), query_shard.alias("lane"))
        cell = f"block * {n_query_shards} + lane AS cell"
        return df.selectExpr("id", "vector", cell, f"{is_query} AS is_query")

    combined = assign_cells(
        vectors, _hash_block_id(n_blocks), _explode_block_ids(n_query_shards), False
    ).union(
        assign_cells(
            queries, _explode_block_ids(n_blocks), _hash_block_id(n_query_shards), True
        )
    )
    combined = combined.repartitionById(
        n_blocks * n_query_shards, "cell"
    ).sortWithinPartitions("cell", "is_query")
    candidates = combined.mapInArrow(
        search_cells, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    df = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    # Spark orders NaN above infinity, and a null component makes the condition null.
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return df.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _iter_cell_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield bounded chunks of consecutive rows with the same ``cell`` and ``is_query``."""
    for batch in batches:
        group_keys = 2 * batch["cell"].to_numpy() + batch["is_query"].to_numpy(
            zero_copy_only=False
        )
        for group_start, group_end in pairwise(
            np.flatnonzero(np.diff(group_keys, prepend=-1, append=-1))
        ):
            for start in range(group_start, group_end, _QUERY_BATCH_SIZE):
                yield batch[start : min(start + _QUERY_BATCH_SIZE, group_end)]


def _get_cell_side(run: pa.RecordBatch) -> tuple[int, bool]:
    return run["cell"][0].as_py(), run["is_query"][0].as_py()


def _hash_block_id(n_blocks: int) -> Column:
    return pmod(xxhash64("id", "vector"), lit(n_blocks)).cast("int")


def _explode_block_ids(n_blocks: int) -> Column:
    return explode(sequence(lit(0), lit(n_blocks - 1)))


def _to_matrix(vectors: pa.ListArray) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix
