"""Score documents by their marginal probability under a unigram subword model.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word
lattices. Each distinct word is therefore scored once, and word scores are summed per document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, lit, log10, zeroifnull

from tickertone.llm.batches import CHUNK_BYTES, text_chunk_slices
from tickertone.llm.lattice import PieceModel
from tickertone.llm.lookup import HOT_KEY_BYTES, HotKeyLookup
from tickertone.llm.ragged import pack_lists, split_words, unpack_lists
from tickertone.llm.relational import stored

_SUM_COLUMNS = ("n_known", "base_score", "score")


def score_documents(
    docs: DataFrame,
    model: PieceModel,
    is_training: Column | bool = True,
    n_iterations: int = 2,
    hot_key_bytes: int = HOT_KEY_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute each document's ``score``: its log10 probability marginalised over segmentations.

    The full text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is
    appended. The model's scores are first fitted to the rows where ``is_training`` is true, or used
    as they are if ``n_iterations`` is 0 or there are no such rows. The vocabulary never changes.

    ``base_score`` is a baseline log10 probability from add-one smoothed whole-token counts over the
    ``train_tokens``. ``n_known`` is how many of the document's ``n_tokens`` were seen in training.

    A null or empty text has only the end-of-text token. Every row is counted and scored, including
    duplicates and null ids. A null ``is_training`` is treated as false. Empty input returns no
    rows, and other columns are ignored. ``hot_key_bytes`` limits the broadcast size and does not
    affect results.
    """
    training_flag = lit(is_training).eqNullSafe(True)
    docs = docs.select(col(id_column).cast("long"), text_column, training_flag)
    docs = docs.toDF("doc_id", "text", "trains")
    counts_df = stored(count_tokens(docs), "token-counts")
    training_df = counts_df.filter("n_training > 0")
    n_distinct, n_training = training_df.agg(
        count("*"), zeroifnull(F.sum("n_training"))
    ).first()
    model = adapt_model(model, training_df, n_iterations)

    def log10_probabilities(words: pa.Array) -> pa.Array:
        return pa.array(model.log_probabilities(words) / math.log(10))

    scores_df = counts_df.withColumns(
        {
            "n_known": (col("n_training") > 0).cast("long"),
            "base_score": log10(
                (col("n_training") + 1) / (n_training + n_distinct + 1)
            ),
            "score": arrow_udf(log10_probabilities, "double")("token"),
        }
    )
    scores_df = stored(scores_df, "token-scores")
    lookup = HotKeyLookup(scores_df, "token", "n_uses", _SUM_COLUMNS, hot_key_bytes)

    def sum_hot_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, offsets in _tokenise_batches(batches):
            sums = lookup.sums(tokens, np.ones(len(tokens), np.int64), offsets)
            yield pa.record_batch(
                {"doc_id": rows["doc_id"], "n_tokens": np.diff(offsets)} | sums
            )

    partial_df = docs.mapInArrow(
        sum_hot_tokens, f"doc_id bigint, n_tokens bigint, {lookup.schema}"
    )
    train_tokens = lit(n_training).cast("long").alias("train_tokens")
    return lookup.complete(partial_df, scores_df).select(
        "doc_id", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def count_tokens(docs: DataFrame) -> DataFrame:
    """Count each ``token`` in ``text``, overall (``n_uses``) and in ``trains`` rows (``n_training``).

    The empty token represents end-of-text.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, tokens, offsets in _tokenise_batches(batches):
            encoded = tokens.dictionary_encode()
            codes = encoded.indices.to_numpy()
            n_codes = len(encoded.dictionary)
            is_training = np.repeat(
                rows["trains"].to_numpy(zero_copy_only=False), np.diff(offsets)
            )
            yield pa.record_batch(
                {
                    "token": encoded.dictionary,
                    "n_uses": np.bincount(codes, minlength=n_codes),
                    "n_training": np.bincount(codes[is_training], minlength=n_codes),
                }
            )

    schema = "token string, n_uses bigint, n_training bigint"
    partial_df = docs.select("text", "trains").mapInArrow(count_batches, schema)
    return partial_df.groupBy("token").agg(
        *(F.sum(name).alias(name) for name in partial_df.columns[1:])
    )


def adapt_model(
    model: PieceModel, counts_df: DataFrame, n_iterations: int
) -> PieceModel:
    """Fit scores to ``count_tokens`` output by expectation maximisation, with ``model`` as prior.

    Each iteration reads every distinct token once and collects only one value per piece.
    """
    fitted = model
    for _ in range(n_iterations):
        fitted = model.updated(_expected_counts(fitted, counts_df))
    return fitted


def _expected_counts(model: PieceModel, counts_df: DataFrame) -> np.ndarray:
    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(model.scores))
        for batch in batches:
            counts += model.expected_counts(
                batch["token"], batch["n_training"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_df = counts_df.select("token", "n_training").mapInArrow(
        run_e_step, "piece bigint, uses double"
    )
    totals = partial_df.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(model.scores)
    )


def _tokenise_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield (rows, tokens, per-row offsets) for each chunk, appending end-of-text to every text."""
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], CHUNK_BYTES):
            words, row_offsets = split_words(batch["text"][chunk])
            data, offsets = unpack_lists(words)
            tokens = pack_lists(
                data,
                np.insert(offsets, row_offsets[1:], offsets[row_offsets[1:]]),
                pa.string(),
            )
            yield batch[chunk], tokens, row_offsets + np.arange(len(row_offsets))
