"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickertone.llm.relational import with_running_total
from tickertone.llm.tokens import Encoder, as_binary, prepare_for_encoding
from tickertone.runtime import checkpoint

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
# Duplicate rows are assigned to shards round-robin, in groups of this size.
_REPEATS_PER_TURN = 16
# Shards hold more pieces when the average number of pieces per sequence exceeds this.
_PIECES_PER_SEQUENCE = 32


def split_into_pieces(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents and split those longer than ``capacity`` into full pieces and a remainder.

    Returns ``doc_id``, 0-based ``piece``, ``start`` in the document, ``length``, and ``token_ids`` as
    little-endian uint32 values. A null or empty text yields only the end token. Null ids are
    preserved, and duplicate rows are split separately. Empty input returns no rows.
    """

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, tokens, doc_offsets in encoder.encode(batches):
            n_pieces = -(-np.diff(doc_offsets) // capacity)
            doc_index = np.repeat(np.arange(len(n_pieces)), n_pieces)
            piece_index = (
                np.arange(len(doc_index)) - (np.cumsum(n_pieces) - n_pieces)[doc_index]
            )
            piece_offsets = np.append(
                doc_offsets[doc_index] + piece_index * capacity, doc_offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": piece_index * capacity,
                    "length": np.diff(piece_offsets),
                    "token_ids": as_binary(tokens, piece_offsets),
                }
            )

    return prepare_for_encoding(docs, id_column, text_column).mapInArrow(
        split_batches, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 4096, shard_pieces: int = 8192
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, replacing those columns if present.

    Each ``length`` must be between 1 and ``capacity``. Other columns are shuffled too, so drop
    ``token_ids`` first if only the layout is needed. Pieces are hash-partitioned on all columns
    into shards of about ``shard_pieces``. Each shard is packed independently, longest piece first,
    and wastes about half a sequence. Shards hold more pieces when they are very short, so each still
    fills many sequences. The layout does not depend on the input partitioning. Duplicate rows are
    packed separately, with large groups spread across shards. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Spark cannot hash map columns.
    has_map = any("map<" in dtype for _, dtype in pieces.dtypes)
    row_hash = xxhash64(to_json(struct("*")) if has_map else "*").alias("lot")
    wrapped = pieces.select(
        struct("*").alias("piece"), col("length").cast("long"), row_hash
    )
    shards, n_shards = _assign_shards(
        wrapped, shard_pieces, shard_pieces * capacity / _PIECES_PER_SEQUENCE
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("length", "descending"), ("lot", "ascending")])
        sequences, offsets = pack_sum_of_squares(shard["length"].to_pylist(), capacity)
        sequence_ids = sequences * n_shards + shard["shard"][0].as_py()
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    schema = (
        StructType([wrapped.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    packed = shards.groupBy("shard").applyInArrow(pack_shard, schema)
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build training sequences with ``sequence_id``, ``token_ids``, and the ``doc_ids`` and
    ``offsets`` of their pieces, which can be used to build attention masks.

    Null ids keep their position, and duplicate pieces are preserved. Empty input returns no rows.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        aggregate("pieces.token_ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
            "token_ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in input order and return the sequence index and offset of each.

    With N(g) open sequences that have a gap of g, each piece is placed to minimise the sum of all
    N(g) squared, breaking ties by best fit. This keeps a variety of gap sizes available for later
    pieces. A new sequence is opened only when none has room. If it were always an option, many
    pieces of equal length would be spread over half-empty sequences to balance the counts.
    """
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every length must lie between 1 and {capacity}.")
    gap_counts = np.zeros(capacity + 1, np.int64)
    sequences_by_gap = defaultdict(list)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for i, length in enumerate(lengths):
        residuals = np.flatnonzero(gap_counts[length:])
        if len(residuals):
            # Decrementing a count n changes the sum by 1 - 2n, and incrementing it by 2n + 1.
            deltas = 2 * (gap_counts[residuals] - gap_counts[residuals + length]) + (
                residuals > 0
            )
            gap = int(residuals[deltas.argmin()]) + length
            gap_counts[gap] -= 1
            sequence = sequences_by_gap[gap].pop()
        else:
            gap, sequence = capacity, n_sequences
            n_sequences += 1
        if gap > length:
            gap_counts[gap - length] += 1
            sequences_by_gap[gap - length].append(sequence)
        sequences[i], offsets[i] = sequence, capacity - gap
    return sequences, offsets


def _assign_shards(
    pieces: DataFrame, shard_pieces: int, shard_tokens: float
) -> tuple[DataFrame, int]:
    """Return the pieces with a ``shard`` derived from the row hash ``lot``, and the shard count."""
    pieces = checkpoint(pieces.withColumn("serial", monotonically_increasing_id()))
    hash_stats = pieces.groupBy("lot").agg(
        count("*").alias("n"), F.sum("length").alias("length")
    )
    totals = hash_stats.agg(F.sum("n"), F.sum("length"), F.max("n"))
    n_pieces, n_tokens, max_duplicates = totals.fillna(1).first()
    n_shards = max(math.ceil(min(n_pieces / shard_pieces, n_tokens / shard_tokens)), 1)
    shard = pmod("lot", lit(n_shards))
    if max_duplicates > _REPEATS_PER_TURN:
        pieces = with_running_total(pieces, "nth", lit(1), ["serial"], ("lot",))
        shard = (shard + expr(f"(nth - 1) div {_REPEATS_PER_TURN}")) % n_shards
    return pieces.select("piece", "length", "lot", shard.alias("shard")), n_shards
