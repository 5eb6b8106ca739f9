"""Near-duplicate detection using SimHash and a range join on segment bit counts.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit
changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. A point is packed into one integer, with each count
unary-encoded in its own segment. The Manhattan distance is then the number of differing bits, and
the lower and upper corners of a set of points' bounding box are their bitwise AND and OR.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice, repeat, tee

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    bit_and,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftleft,
    struct,
    transform,
    xxhash64,
)

from tickertone.llm.batches import as_bytes, iter_text_chunks, split_text, chunk_slices
from tickertone.llm.components import connected_components, local_components
from tickertone.llm.relational import (
    BROADCAST_ROWS,
    broadcast_if_small,
    look_up,
    stored,
    with_group_totals,
)

SEED = 42
_HASH_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of ``text`` as a signed integer.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    hash of more than half of the shingles, including duplicates. Text with fewer than
    ``shingle_words`` words forms one shingle; null text or text with no words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def fingerprint(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            fingerprints = [
                _compute_fingerprint(text, shingle_words) for text in as_bytes(texts)
            ]
            yield pa.array(fingerprints, pa.int64())

    return fingerprint(text)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and the near-duplicate ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` share an edge. ``component_id`` is the
    smallest id in the connected component, which may be the document's own.

    Null and empty texts have fingerprint 0 and are matched like any other; long texts are not
    truncated. Rows with a null id are also matched, but are ignored when choosing the component
    id. Duplicate rows are preserved. Empty input produces empty output.
    """
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints_df = docs.select(col(id_column).alias("doc_id"), fingerprint)
    return _with_components(fingerprints_df, max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component, unchanged.

    Rows that share an id are each evaluated on their own text, so identical rows are all kept or
    all dropped. A row with a null id is kept only if every id in its component is null.
    """
    join_key = struct(
        col(id_column).alias("id"), xxhash64(text_column).alias("text_hash")
    )
    fingerprint = simhash(text_column, shingle_words).alias("fingerprint")
    fingerprints_df = docs.select(
        col(id_column).alias("doc_id"), join_key.alias("key"), fingerprint
    )
    duplicates_df = _with_components(fingerprints_df, max_distance).filter(
        "NOT doc_id <=> component_id"
    )
    duplicates_df = broadcast_if_small(
        duplicates_df.select("key").distinct(), broadcast_rows
    )
    keyed_df = docs.select(struct("*").alias("row"), join_key.alias("key"))
    return keyed_df.join(duplicates_df, "key", "left_anti").select("row.*")


def segment_counts(fingerprint: Column, segment_bits: int) -> Column:
    """Map a fingerprint to its point by unary-encoding each segment's popcount in its low bits."""
    counts = []
    for shift in range(0, 64, segment_bits):
        count = bit_count(
            fingerprint.bitwiseAND(_bit_mask(range(shift, shift + segment_bits)))
        )
        unary = call_function("shiftleft", _bit_mask([0]), count) - 1
        counts.append(shiftleft(unary, shift))
    return reduce(lambda acc, x: acc.bitwiseOR(x), counts)


def find_spanning_edges(
    fingerprints_df: DataFrame,
    max_distance: int,
    segment_bits: int = 2,
    block_size: int = 512,
) -> DataFrame:
    """Return edges (``a``, ``b``) that span the near-duplicate components of ``fingerprint``.

    The edges give exactly the same connected components as all pairs within ``max_distance``.

    The axes are divided among ``max_distance // 2 + 1`` grids, so a matching pair falls in the same
    or adjacent cells in at least one grid. Each block of points probes its own cell and the next
    cell along each axis, and is paired with the blocks there whose bounding box is within the
    Manhattan distance threshold. Their fingerprints are then compared, and each task reduces its
    edges to star graphs.
    """
    n_grids = max_distance // 2 + 1
    if segment_bits not in (2, 4, 8, 16) or not 1 <= n_grids <= 64 // segment_bits:
        raise ValueError(
            "Segments have 2, 4, 8 or 16 bits, and every grid needs at least one."
        )
    segment_offsets = range(0, 64, segment_bits)
    grids = [segment_offsets[i::n_grids] for i in range(n_grids)]
    blocks_df = _build_blocks(fingerprints_df, grids, segment_bits, block_size)

    cell = col("cell")
    incremented = shiftleft(cell, 1).bitwiseOR(_bit_mask(segment_offsets))
    axis_masks = array(
        *(array(*(_bit_mask(range(b, b + segment_bits)) for b in g)) for g in grids)
    )
    next_cells = transform(
        axis_masks[col("grid")],
        lambda mask: cell.bitwiseOR(incremented.bitwiseAND(mask)),
    )
    boxes_df = blocks_df.drop("members")
    probe_cells = array_union(array(cell), next_cells)
    probes_df = boxes_df.select("*", posexplode(probe_cells).alias("step", "to"))

    join_condition = expr(f"""
        a.grid = b.grid AND a.to = b.cell
        AND (a.step > 0 OR a.block < b.block OR a.block = b.block AND b.n_members > 1)
        AND bit_count(a.low & ~b.high | b.low & ~a.high) <= {max_distance:d}""")
    candidates_df = probes_df.alias("a").join(boxes_df.alias("b"), join_condition)
    candidates_df = candidates_df.selectExpr(
        "a.grid", "a.block AS a_block", "b.block AS b_block"
    )
    # Only bounding boxes are joined by cell. Join members by block to avoid skew from dense cells.
    for side in "ab":
        members_df = blocks_df.selectExpr(
            "grid", f"block AS {side}_block", f"members AS {side}"
        )
        candidates_df = candidates_df.join(members_df, ["grid", f"{side}_block"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for a, b in _verify_candidate_pairs(batches, max_distance):
            yield pa.record_batch({"a": a, "b": b})

    return candidates_df.select("a", "b").mapInArrow(verify, "a bigint, b bigint")


def _with_components(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``component_id`` to a DataFrame with ``doc_id`` and ``fingerprint`` columns."""
    df = stored(df, "simhashes")
    agg_exprs = F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    distinct_df = stored(
        df.groupBy("fingerprint").agg(*agg_exprs), "distinct-simhashes"
    )

    roots_df = connected_components(find_spanning_edges(distinct_df, max_distance))
    nodes_df = distinct_df.join(
        roots_df.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    nodes_df = nodes_df.withColumn("root", coalesce("root", "fingerprint"))
    components_df = with_group_totals(
        nodes_df, "root", "fingerprint", component_id=F.min("first_id")
    )
    components_df = stored(
        components_df.select("fingerprint", "n_rows", "component_id"), "components"
    )
    return look_up(df, components_df, "fingerprint", "n_rows").select(
        *df.columns, "component_id"
    )


def _build_blocks(
    fingerprints_df: DataFrame, grids: list[range], segment_bits: int, block_size: int
) -> DataFrame:
    """Split each cell's sorted points into blocks of at most ``block_size``, with bounding boxes."""
    masks = [
        _bit_mask([b + i for b in grid for i in range(segment_bits)]) for grid in grids
    ]
    point = segment_counts(col("fingerprint"), segment_bits).alias("point")
    cells = posexplode(array(*(col("point").bitwiseAND(mask) for mask in masks)))
    points_df = fingerprints_df.select("fingerprint", point).select(
        "*", cells.alias("grid", "cell")
    )
    sort_keys = "grid", "cell", "point", "fingerprint"
    sorted_df = points_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    numbered_df = sorted_df.selectExpr(
        "*", f"monotonically_increasing_id() div {block_size:d} AS run"
    )
    blocks_df = numbered_df.groupBy("grid", "cell", "run").agg(
        F.min("fingerprint").alias("block"),
        F.count("*").alias("n_members"),
        bit_and("point").alias("low"),
        bit_or("point").alias("high"),
        collect_list("fingerprint").alias("members"),
    )
    return stored(blocks_df, "simhash-blocks")


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare fingerprints in candidate block pairs and yield the matches as star graph edges."""
    leaves = roots = np.empty(0, np.int64)
    for batch in batches:
        n_a, n_b = (
            batch[side].value_lengths().to_numpy().astype(np.int64) for side in "ab"
        )
        for row_slice in chunk_slices(n_a * n_b, _PAIR_BATCH_SIZE):
            a = batch["a"][row_slice]
            b = batch["b"][row_slice]
            candidates = b.take(np.repeat(np.arange(len(a)), n_a[row_slice]))
            a = np.repeat(a.flatten().to_numpy(), candidates.value_lengths().to_numpy())
            b = candidates.flatten().to_numpy()
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            leaves, roots = local_components(
                np.append(leaves, a[is_match]), np.append(roots, b[is_match])
            )
            if len(leaves) > _PAIR_BATCH_SIZE // 8:
                yield leaves, roots
                leaves = roots = np.empty(0, np.int64)
    yield leaves, roots


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = chain.from_iterable(
        chunk.lower().split() for chunk in split_text(text, b" ")
    )
    first_shingle = list(islice(words, shingle_words))
    shifted = (
        islice(it, i, None)
        for i, it in enumerate(tee(chain(first_shingle, words), len(first_shingle)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _HASH_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_hashes).tobytes(), "little", signed=True
    )


def _bit_mask(bits: range | list[int]) -> Column:
    """Return a 64-bit integer literal with the given bits set."""
    value = reduce(
        operator.or_, (-(1 << 63) if bit == 63 else 1 << bit for bit in bits)
    )
    return lit(value).cast("long")
