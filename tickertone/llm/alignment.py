"""Align two tokenizers, A and B, over a corpus to learn a mapping between their token ids.

Token boundaries shared by both tokenizers split a text into *groups*. A *link* is an A token and a
B token whose byte ranges overlap. Most groups are a pair of byte-identical tokens, called *twins*.
Twin links are identified by their A id alone, so they are counted and looked up in dense vectors
the size of A's vocabulary. Only non-twin links are shuffled as id pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    shiftleft,
    split,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.types import StructType

from tickertone.llm.batches import text_chunk_slices
from tickertone.llm.lookup import HOT_KEY_BYTES, HotKeyLookup
from tickertone.llm.ragged import (
    to_list_array,
    offsets_to_parent_indices,
    pack_lists,
    segment_sums,
    unpack_lists,
)
from tickertone.llm.relational import stored
from tickertone.llm.tokenizer_pair import TokenizerPair
from tickertone.llm.tokens import prepare_for_encoding

# An id pair is packed into one integer, with the B id in this many low bits.
_ID_BITS = 24
# Record layouts for a document's distinct links and their occurrence counts.
_TWIN_LINK_DTYPE = np.dtype([("key", "<u4"), ("times", "<u4")])
_OTHER_LINK_DTYPE = np.dtype([("key", "<i8"), ("times", "<u4")])
_CHUNK_BYTES = 3 << 20
# Count vectors are summed in slices of this many ids, so no task receives every vector in full.
_SLICE_IDS = 256
_ALIGNED_SCHEMA = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
    "twin_links binary, other_links binary"
)
_SUM_COLUMNS = ("n_best", "count_sum")


def align_documents(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``groups``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` for each document.

    Groups are serialised as ``a1,a2|b1;a3|b2,b3``; ``parse_group_ids`` converts them to arrays. Links
    are packed into ``twin_links`` and ``other_links`` for ``count_links`` and ``with_link_support``.

    Texts are encoded in full, and special-token strings are treated as plain text. A text has no
    tokens if it is null, empty, or does not round-trip exactly through both tokenizers. Null ids and
    duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], _CHUNK_BYTES):
                alignment = tokenizers.align(batch["text"][chunk])
                offsets = alignment.linked_a.offsets.to_numpy().astype(np.int64)
                a_ids = alignment.linked_a.values.to_numpy()
                b_ids = alignment.linked_b.values.to_numpy()
                # Twins can also overlap in an irregular group, and must still be counted only once.
                is_twin = tokenizers.twins[a_ids] == b_ids
                keys = offsets_to_parent_indices(offsets) << _ID_BITS | a_ids
                other_keys = keys[~is_twin] << _ID_BITS | b_ids[~is_twin]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_a": alignment.n_a,
                        "n_b": alignment.n_b,
                        "n_groups": alignment.n_groups,
                        "n_links": np.diff(offsets),
                        "groups": alignment.groups,
                        "twin_links": _count_keys_per_doc(
                            keys[is_twin], _ID_BITS, len(offsets), _TWIN_LINK_DTYPE
                        ),
                        "other_links": _count_keys_per_doc(
                            other_keys, 2 * _ID_BITS, len(offsets), _OTHER_LINK_DTYPE
                        ),
                    }
                )
            pa.default_memory_pool().release_unused()

    return prepare_for_encoding(docs, id_column, text_column).mapInArrow(
        align_batches, _ALIGNED_SCHEMA
    )


def parse_group_ids(groups: Column | str) -> Column:
    """Parse serialised groups into an array of structs with token id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",") for side in (1, -1)
        )
        return struct(
            a_ids.cast("array<int>").alias("a"), b_ids.cast("array<int>").alias("b")
        )

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return the document frequency ``n_docs`` of each linked ``a_id`` and ``b_id`` pair.

    ``is_best`` marks the most frequent pairs per A id, including ties; these map A's vocabulary to
    B's. ``is_twin`` marks byte-identical tokens. ``aligned`` is scanned twice.
    """
    counts = _count_twin_links(aligned, tokenizers.twins).unionByName(
        _count_other_links(aligned)
    )
    # Window partitions are bounded: each A id has at most one row per B id.
    max_count = F.max("n_docs").over(Window.partitionBy("a_id"))
    return counts.withColumn("is_best", col("n_docs") == max_count)


def with_link_support(
    aligned: DataFrame, tokenizers: TokenizerPair, hot_key_bytes: int = HOT_KEY_BYTES
) -> DataFrame:
    """Replace each row's packed links with their corpus-wide frequency statistics.

    ``count_sum`` sums ``n_docs`` over the row's links, and ``n_best`` counts its ``is_best`` links,
    including ties. Other columns are carried through, so drop or hash ``groups`` first if it is not
    needed. ``hot_key_bytes`` caps the broadcast of non-twin pairs and does not affect the result.
    """
    aligned = stored(aligned.drop(*_SUM_COLUMNS), "alignment", compression="zstd")
    counts = stored(count_links(aligned, tokenizers), "link-counts").select(
        "a_id",
        "is_twin",
        (shiftleft("a_id", _ID_BITS) + col("b_id")).alias("pair"),
        col("is_best").cast("long").alias("n_best"),
        col("n_docs").alias("count_sum"),
    )
    other_counts = counts.filter("NOT is_twin")
    lookup = HotKeyLookup(
        other_counts, "pair", "count_sum", _SUM_COLUMNS, hot_key_bytes
    )
    twin_counts = counts.filter("is_twin").select("a_id", *_SUM_COLUMNS).toArrow()
    vectors = {name: np.zeros(len(tokenizers.twins), np.int64) for name in _SUM_COLUMNS}
    for name, vector in vectors.items():
        vector[twin_counts["a_id"].to_numpy()] = twin_counts[name].to_numpy()

    def sum_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, offsets = unpack_lists(batch["other_links"], _OTHER_LINK_DTYPE)
            sums = lookup.sums(
                pa.array(links["key"].copy()), links["times"].astype(np.int64), offsets
            )
            links, offsets = unpack_lists(batch["twin_links"], _TWIN_LINK_DTYPE)
            for name, vector in vectors.items():
                sums[name] += segment_sums(
                    vector[links["key"]] * links["times"], offsets
                )
            yield pa.record_batch({"kept": batch["kept"]} | sums)

    link_columns = ["twin_links", "other_links"]
    rows = aligned.select(
        struct(*aligned.drop(*link_columns).columns).alias("kept"), *link_columns
    )
    schema = StructType([rows.schema["kept"], *StructType.fromDDL(lookup.schema)])
    return lookup.complete(rows.mapInArrow(sum_support, schema), other_counts).select(
        "kept.*", *_SUM_COLUMNS
    )


def _count_keys_per_doc(
    keys: np.ndarray, key_bits: int, n_offsets: int, dtype: np.dtype
) -> pa.Array:
    """Count each key per document. The document index is packed above the low ``key_bits`` bits."""
    keys, counts = np.unique(keys, return_counts=True)
    links = np.empty(len(keys), dtype)
    links["key"], links["times"] = keys & (1 << key_bits) - 1, counts
    return pack_lists(links, np.searchsorted(keys, np.arange(n_offsets) << key_bits))


def _count_twin_links(aligned: DataFrame, twin_ids: np.ndarray) -> DataFrame:
    """Count twin links in one dense vector per task, indexed by A id, then sum the vectors."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(twin_ids), np.int64)
        for batch in batches:
            links, _ = unpack_lists(batch["twin_links"], _TWIN_LINK_DTYPE)
            counts += np.bincount(links["key"], minlength=len(counts))
        starts = np.arange(0, len(counts), _SLICE_IDS)
        slices = to_list_array(counts, np.append(starts, len(counts)))
        is_nonzero = np.add.reduceat(counts, starts) > 0
        yield pa.record_batch({"first": starts, "counts": slices}).filter(is_nonzero)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(twin_ids), np.int64)
        for batch in batches:
            for start, counts in zip(batch["first"].to_pylist(), batch["counts"]):
                totals[start : start + _SLICE_IDS] += counts.values.to_numpy()
        a_ids = np.flatnonzero(totals)
        yield pa.record_batch(
            {
                "a_id": a_ids,
                "b_id": twin_ids[a_ids].astype(np.int64),
                "n_docs": totals[a_ids],
            }
        )

    slices = aligned.select("twin_links").mapInArrow(
        count_partition, "first bigint, counts array<bigint>"
    )
    sums = slices.repartition("first").mapInArrow(
        merge_counts, "a_id bigint, b_id bigint, n_docs bigint"
    )
    return sums.withColumn("is_twin", lit(True))


def _count_other_links(aligned: DataFrame) -> DataFrame:
    """Count non-twin links, pre-aggregating per batch and per task before the shuffle."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links, _ = unpack_lists(batch["other_links"], _OTHER_LINK_DTYPE)
            pairs, n_docs = np.unique(links["key"], return_counts=True)
            a_ids, b_ids = np.divmod(pairs, 1 << _ID_BITS)
            yield pa.record_batch({"a_id": a_ids, "b_id": b_ids, "n_docs": n_docs})

    schema = "a_id bigint, b_id bigint, n_docs bigint"
    partial_counts = aligned.select("other_links").mapInArrow(count_batches, schema)
    sums = partial_counts.groupBy("a_id", "b_id").agg(F.sum("n_docs").alias("n_docs"))
    return sums.withColumn("is_twin", lit(False))
