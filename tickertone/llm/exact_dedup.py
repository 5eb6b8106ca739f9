"""Exact deduplication: find candidates with counting quotient filters, then compare their bytes.

Each partition counts its text fingerprints in one filter per fingerprint range, and the filters
are then merged by range. Only documents whose fingerprint occurs more than once have their texts
compared, so a hash collision causes an extra comparison but never drops a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    conv,
    count,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    substring,
    to_json,
    xxhash64,
)

from tickertone.llm.batches import as_bytes, iter_text_chunks
from tickertone.llm.quotient_filter import FILTER_SCHEMA, QuotientFilter
from tickertone.llm.relational import (
    BROADCAST_ROWS,
    broadcast_if_small,
    look_up,
    stored,
    with_group_totals,
)
from tickertone.runtime import checkpoint

FINGERPRINTS_PER_FILTER = 1 << 20


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = 56,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Texts are ASCII-lowercased, then hashed and compared byte for byte. Each duplicate group keeps
    the document with the largest id. Reducing ``fingerprint_bits`` increases the number of
    comparisons but does not affect the result.

    Null text is treated as empty, and texts are compared in full regardless of length. Null ids
    sort first. Repeated rows are each counted, and are all ``kept`` if their id is the
    ``keep_id``. Empty input gives empty output.
    """
    docs = docs.select(col(id_column).alias("doc_id"), col(text_column).alias("text"))
    digests = _compute_digests(docs, "doc_id", "text")
    candidate_ids = broadcast_if_small(
        _find_candidate_ids(digests, fingerprint_bits), broadcast_rows
    )
    is_candidate = col("doc_id").eqNullSafe(candidate_ids.suspect_id)

    singletons = digests.join(candidate_ids, is_candidate, "left_anti").selectExpr(
        "doc_id",
        "doc_id AS keep_id",
        "1L AS group_size",
        "lower(hex(digest)) AS text_sha256",
    )
    candidates = docs.join(candidate_ids, is_candidate, "left_semi").withColumn(
        "text", _normalise_text("text")
    )
    # Ids may be null or duplicated, so salt large duplicate groups with a generated row id.
    candidates = checkpoint(
        candidates.withColumn("serial", monotonically_increasing_id())
    )
    verified = with_group_totals(
        candidates, "text", "serial", keep_id=F.max("doc_id"), group_size=count("*")
    ).selectExpr("doc_id", "keep_id", "group_size", "sha2(text, 256) AS text_sha256")
    return singletons.unionByName(verified).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    fingerprint_bits: int = 56,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return the input rows that ``exact_duplicates`` marks as kept, unchanged.

    If duplicates also share an id, only the row with the largest hash of all its columns is kept,
    so the result does not depend on row order.
    """
    candidate_ids = _find_candidate_ids(
        _compute_digests(docs, id_column, text_column), fingerprint_bits
    )
    candidate_ids = broadcast_if_small(candidate_ids, broadcast_rows)
    is_candidate = docs[id_column].eqNullSafe(candidate_ids.suspect_id)
    candidates = docs.join(candidate_ids, is_candidate, "left_semi").select(
        _normalise_text(text_column).alias("text"),
        struct("*").alias("row"),
        struct(id_column, xxhash64(to_json(struct("*")))).alias("rank"),
    )
    deduplicated = (
        candidates.groupBy("text")
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )
    return docs.join(candidate_ids, is_candidate, "left_anti").union(deduplicated)


def find_duplicate_fingerprints(fingerprints: DataFrame, bits: int) -> DataFrame:
    """Return each ``fingerprint`` that occurs more than once, with its count as ``n_rows``."""
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_ranges = max(4 * parallelism, fingerprints.count() // FINGERPRINTS_PER_FILTER)
    low_bits = max(bits - n_ranges.bit_length(), 1)

    def build_range_filters(chunks: list[np.ndarray]) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(chunks), return_counts=True)
        range_ids, starts = np.unique(values >> low_bits, return_index=True)
        suffixes = np.split(
            (values & (1 << low_bits) - 1).astype(np.uint64), starts[1:]
        )
        return pa.RecordBatch.from_pylist(
            [
                {
                    "range": range_id,
                    **QuotientFilter.of(
                        range_suffixes, range_counts, low_bits
                    )._asdict(),
                }
                for range_id, range_suffixes, range_counts in zip(
                    range_ids, suffixes, np.split(counts, starts[1:])
                )
            ]
        )

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            chunks.append(batch["fingerprint"].to_numpy())
            if sum(map(len, chunks)) >= FINGERPRINTS_PER_FILTER:
                yield build_range_filters(chunks)
                chunks = []
        if any(map(len, chunks)):
            yield build_range_filters(chunks)

    def merge_filters(group: pa.Table) -> pa.Table:
        filters = [
            QuotientFilter(**row) for row in group.drop_columns("range").to_pylist()
        ]
        suffixes, counts = QuotientFilter.merge(filters).entries()
        values = suffixes.astype(np.int64) | group["range"][0].as_py() << low_bits
        return pa.table(
            {"fingerprint": values[counts > 1], "n_rows": counts[counts > 1]}
        )

    filters_df = fingerprints.select("fingerprint").mapInArrow(
        build_partition_filters, f"range bigint, {FILTER_SCHEMA}"
    )
    return filters_df.groupBy("range").applyInArrow(
        merge_filters, "fingerprint bigint, n_rows bigint"
    )


def _find_candidate_ids(digests: DataFrame, bits: int) -> DataFrame:
    """Return the distinct ids of documents whose fingerprint is not unique."""
    if not 1 <= bits <= 56:
        raise ValueError("A fingerprint has 1 to 56 bits.")
    digest_prefix = conv(F.hex(substring("digest", 1, 7)), 16, 10).cast("long")
    fingerprints = digests.select(
        "doc_id", shiftright(digest_prefix, 56 - bits).alias("fingerprint")
    )
    duplicates = stored(
        find_duplicate_fingerprints(fingerprints, bits), "repeated-fingerprints"
    )
    candidates = look_up(fingerprints, duplicates, "fingerprint", "n_rows")
    return candidates.select(col("doc_id").alias("suspect_id")).distinct()


def _compute_digests(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    @arrow_udf("binary")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_chunks(batches):
            yield pa.array(
                [hashlib.sha256(text.lower()).digest() for text in as_bytes(texts)]
            )

    digests = docs.select(
        col(id_column).alias("doc_id"), digest(text_column).alias("digest")
    )
    return stored(digests, "digests")


def _normalise_text(text_column: str) -> Column:
    # Spark's lower() also changes non-ASCII letters, and translate() is many times slower.
    @arrow_udf("string")
    def ascii_lower(texts: pa.Array) -> pa.Array:
        return pc.ascii_lower(texts.fill_null(""))

    return ascii_lower(text_column)
