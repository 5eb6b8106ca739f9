"""BM25 search that scores identical bags of words only once.

Each document is reduced to its term frequencies over the query vocabulary. Documents with the same
frequencies and length norm get the same score for every query, so they are grouped. Groups are
scored, and only the top candidates are exploded back into documents. Document text is never
shuffled, and the cross join of queries and documents is never materialised.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickertone.llm.batches import CHUNK_BYTES, text_chunk_slices
from tickertone.llm.ragged import to_list_array, offsets_to_parent_indices, split_words
from tickertone.llm.relational import stored, with_running_total

# All non-alphanumeric ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
BLOCK_BYTES = 4 << 20
# Per-query overhead added to the text size, so that blocks of very short queries stay bounded.
_QUERY_BYTES = 64
# Number of (query term, document group) products a task holds in memory at once.
_PRODUCT_BATCH_SIZE = 1 << 20
_BAGS_SCHEMA = "doc_id bigint, n_terms bigint, terms array<int>, tfs array<int>"


@dataclass(frozen=True)
class Bm25:
    """BM25 in integer arithmetic, so that scores and ties do not depend on summation order.

    The standard parameters are given as ``k1`` in tenths and ``b`` in hundredths.
    """

    k1_tenths: int = 12
    b_percent: int = 75

    def weight(self, doc_freq: int, n_documents: int) -> int:
        """Return a term's inverse document frequency in thousandths."""
        return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1)))

    def norm(self, length_column: str, n_documents: int, total_terms: int) -> Column:
        """Return the document length norm, which is 100 at the mean length."""
        scaled = (
            f"CAST({length_column} AS DECIMAL(19, 0)) * {self.b_percent * n_documents}"
        )
        return expr(f"{100 - self.b_percent} + ({scaled}) div {total_terms}")

    def impact(self, tfs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return saturated term frequencies in millionths."""
        return 1_000_000_000 * tfs // (1000 * tfs + self.k1_tenths * norms)


def search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scorer: Bm25 = Bm25(),
    block_bytes: int = BLOCK_BYTES,
    query_id_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    Terms are runs of ASCII letters, digits and non-ASCII characters in the full text, with A-Z
    lowercased. Repeated query terms count each time. Only positive scores are ranked, and ties are
    broken by ascending id, nulls first. Texts that are null or have no terms match nothing and are
    excluded from corpus statistics. Duplicate documents are counted and ranked individually.
    Identical queries are deduplicated, while queries that only share an id are ranked separately.
    Empty input returns no rows, and other columns are ignored.

    Queries are broadcast in blocks of at most ``block_bytes`` plus one query, and the corpus is
    scanned once per block.
    """
    docs = docs.select(col(id_column).cast("long"), text_column).toDF("doc_id", "text")
    queries = (
        queries.select(query_id_column, text_column).toDF("query_id", "text").distinct()
    )
    block_results = (
        _search_block(block, queries.schema, docs, k, scorer)
        for block in _iter_query_blocks(queries, block_bytes)
    )
    return reduce(lambda acc, df: acc.unionByName(df), block_results)


def group_identical_bags(bags_df: DataFrame, k: int) -> DataFrame:
    """Group by ``terms``, ``tfs`` and ``norm``, keeping the first ``k`` doc ids as ``members``.

    Rows are sorted by hash first, so the arrays are compared only when hashes match. Members beyond
    the first ``k`` can never be ranked, so each task drops them before the shuffle.
    """
    group_keys = ["bag_hash", "norm", "terms", "tfs"]
    row_number = F.row_number().over(Window.partitionBy(*group_keys).orderBy("doc_id"))
    hashed_df = bags_df.withColumn("bag_hash", xxhash64(*group_keys[1:]))
    first_k_df = hashed_df.withColumn("nth", row_number).filter(col("nth") <= k)
    members = sort_array(collect_list(struct("doc_id"))).getField("doc_id")
    return (
        first_k_df.groupBy(*group_keys).agg(members.alias("members")).drop("bag_hash")
    )


def _iter_query_blocks(queries: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Yield the queries in blocks, or a single empty block if there are none."""
    size = coalesce(octet_length("text"), lit(0)).cast("long") + _QUERY_BYTES
    if (queries.agg(F.sum(size)).first()[0] or 0) <= block_bytes:
        yield queries.toArrow()
        return
    cumulative_df = with_running_total(queries, "end", size, ["query_id", "text"])
    block_id = floor((col("end") - size) / block_bytes)
    blocks_df = stored(
        cumulative_df.select("query_id", "text", block_id.alias("block")), "queries"
    )
    for row in blocks_df.select("block").distinct().toLocalIterator():
        yield blocks_df.filter(col("block") == row.block).drop("block").toArrow()


def _search_block(
    block: pa.Table, query_schema: StructType, docs: DataFrame, k: int, scorer: Bm25
) -> DataFrame:
    words, offsets = split_words(block["text"].combine_chunks(), SEPARATORS)
    vocabulary = words.unique()
    bags_df = stored(
        _build_bags_of_words(docs, vocabulary).filter("n_terms > 0"), "bags"
    )

    n_documents, total_terms = bags_df.agg(count("*"), F.sum("n_terms")).first()
    idfs = np.zeros(len(vocabulary), np.int64)
    doc_freqs = (
        bags_df.select(explode("terms").alias("term")).groupBy("term").count().toArrow()
    )
    idfs[doc_freqs["term"].to_numpy()] = [
        scorer.weight(doc_freq, n_documents)
        for doc_freq in doc_freqs["count"].to_pylist()
    ]
    terms, query_tfs, offsets = _count_terms(words, offsets, vocabulary)
    has_terms = np.diff(offsets) > 0
    postings = {
        "ids": block["query_id"].combine_chunks().filter(has_terms),
        "starts": offsets[:-1][has_terms],
        "terms": terms,
        "weights": idfs[terms] * query_tfs,
    }

    norm = scorer.norm("n_terms", n_documents, total_terms or 1)
    groups_df = group_identical_bags(
        bags_df.filter(F.size("terms") > 0).withColumn("norm", norm), k
    )
    candidates_df = _local_top_k_candidates(
        groups_df, postings, query_schema, k, scorer
    ).select("query", "query_id", explode("members").alias("doc_id"), "score")
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "doc_id")
    )
    ranked_df = candidates_df.select("query_id", rank.alias("rank"), "doc_id", "score")
    return ranked_df.filter(col("rank") <= k)


def _count_terms(
    words: pa.Array, offsets: np.ndarray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted in-vocabulary term ids, their counts, and the per-text offsets."""
    term_ids = pc.index_in(words, value_set=vocabulary).fill_null(-1).to_numpy()
    keys, counts = np.unique(
        (offsets_to_parent_indices(offsets) << 32 | term_ids)[term_ids >= 0],
        return_counts=True,
    )
    text_offsets = np.searchsorted(keys, np.arange(len(offsets)) << 32)
    return keys.astype(np.int32), counts.astype(np.int32), text_offsets


def _build_bags_of_words(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Compute each document's length and its bag of words, restricted to ``vocabulary``."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def build_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
                words, offsets = split_words(batch["text"][chunk], SEPARATORS)
                terms, tfs, bag_offsets = _count_terms(
                    words, offsets, broadcast_vocabulary.value
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "n_terms": np.diff(offsets),
                        "terms": to_list_array(terms, bag_offsets),
                        "tfs": to_list_array(tfs, bag_offsets),
                    }
                )

    return docs.mapInArrow(build_bags, _BAGS_SCHEMA)


def _local_top_k_candidates(
    groups_df: DataFrame, postings: dict, query_schema: StructType, k: int, scorer: Bm25
) -> DataFrame:
    """Return the (query, group) pairs that enter their partition's running top ``k``.

    Each partition is sorted by the first doc id of its groups, so a later group loses ties and
    must strictly exceed the k-th score.
    """
    broadcast_postings = groups_df.sparkSession.sparkContext.broadcast(postings)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = broadcast_postings.value
        top_scores = np.zeros((len(queries["ids"]), k), np.int64)
        chunk_size = _PRODUCT_BATCH_SIZE // (len(queries["terms"]) + 1) + 1
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                scores = _scores(chunk, queries, scorer)
                threshold = top_scores[:, :1]
                top_scores = np.partition(np.hstack([top_scores, scores]), -k)[:, -k:]
                query_idx, group_idx = np.nonzero(
                    (scores > threshold) & (scores >= top_scores[:, :1])
                )
                yield pa.record_batch(
                    {
                        "query_id": queries["ids"].take(query_idx),
                        "members": chunk["members"].take(group_idx),
                        "query": query_idx,
                        "score": scores[query_idx, group_idx],
                    }
                )

    schema = StructType([query_schema["query_id"], groups_df.schema["members"]])
    schema = schema.add("query", "long").add("score", "long")
    return groups_df.sortWithinPartitions(col("members")[0]).mapInArrow(
        score_partition, schema
    )


def _scores(groups: pa.RecordBatch, postings: dict, scorer: Bm25) -> np.ndarray:
    """Compute the score matrix, with one row per query and one column per document group."""
    group_idx = offsets_to_parent_indices(groups["terms"].offsets.to_numpy())
    tfs = groups["tfs"].flatten().to_numpy().astype(np.int64)
    impacts = np.zeros((len(groups), postings["terms"].max() + 1), np.int64)
    impacts[group_idx, groups["terms"].flatten().to_numpy()] = scorer.impact(
        tfs, groups["norm"].to_numpy()[group_idx]
    )
    products = impacts.take(postings["terms"], axis=1)
    products *= postings["weights"]
    return np.add.reduceat(products, postings["starts"], axis=1).T
