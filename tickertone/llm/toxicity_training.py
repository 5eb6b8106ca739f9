"""Learn a toxicity lexicon, exception phrases and score calibration from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    least,
    lit,
    log,
    make_valid_utf8,
    sqrt,
    when,
    xxhash64,
)

from tickertone.llm.batches import CHUNK_BYTES, iter_text_chunks, text_chunk_slices
from tickertone.llm.relational import stored
from tickertone.llm.toxicity import Lexicon, Matcher, TextNormaliser

STEM_LENGTHS = (4, 5, 6, 7)
# The cap on occurrences counted per document, and the minimum support for an exception phrase.
VOTES_PER_DOCUMENT = 5
MIN_EXCEPTION_SUPPORT = 6
# Among millions of rare words, some appear only in toxic texts by chance. To smooth this out, every
# term gets a pseudocount of clean occurrences at this rate per word in the sample.
PRESUMED_CLEAN = 1e-6
_STANDARD_ERRORS = 2.0


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_examples: int = 40_000,
    min_weight: float = 0.3,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Lexicon:
    """Fit a lexicon on up to ``max_examples`` labelled documents, sampled by ID hash.

    A word or stem has weight 0 if it appears in toxic documents no more often than the base rate,
    and 1 if it is certain to appear only there. Occurrences are deduplicated by neighbouring words
    and capped per document, which limits the influence of duplicates and long texts. Stems are
    weighted using only words that are not terms themselves. Bigrams containing a term are added to
    ``exceptions`` if they are common in clean documents and absent from toxic ones.

    There is no explicit limit on term count or length, but the lexicon size is still bounded: a
    term's toxic count must be at least ``min_weight * PRESUMED_CLEAN`` times the total word count.

    Rows with a null ID or label are dropped, and null text is treated as empty. A document is toxic
    if any of its labels is. The lexicon has no terms unless there are both toxic and clean words.
    """
    examples = _sample_examples(
        docs.select(col(id_column).alias("id"), col(text_column).alias("text")),
        labels.select(col(id_column).alias("id"), col(label_column).alias("label")),
        max_examples,
    )
    word_counts = examples.mapInArrow(
        _count_words, "word string, toxic boolean, n bigint"
    )
    word_counts = stored(
        word_counts.groupBy("word").agg(*_count_aggregates(col("n"))), "toxicity-words"
    )
    n_toxic_words, n_words = word_counts.agg(F.sum("n_toxic"), F.sum("n")).first()
    if not n_toxic_words or n_toxic_words == n_words:
        return Lexicon({}, tuple(exceptions))

    def select_by_weight(term_counts: DataFrame) -> DataFrame:
        weighted = term_counts.select(
            "term", _term_weight(n_toxic_words, n_words).alias("weight")
        )
        return weighted.where(col("weight") >= min_weight)

    candidates = dict(select_by_weight(_with_stems(word_counts)).collect())
    contexts = stored(_distinct_term_contexts(examples, candidates), "toxicity-uses")
    whole_words = select_by_weight(
        _aggregate_evidence(contexts.where("NOT endswith(term, '*')"), "term")
    )
    unmatched = contexts.join(
        whole_words.selectExpr("term AS word"), "word", "left_anti"
    )
    stems = select_by_weight(
        _aggregate_evidence(unmatched.where("endswith(term, '*')"), "term")
    )
    terms = dict(sorted(whole_words.union(stems).collect()))
    lexicon = Lexicon(terms, (*exceptions, *_find_exception_phrases(contexts)))
    return _calibrate_lexicon(lexicon, examples)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample documents as ``folded`` (normalised text), ``toxic`` and ``example`` (ID hash)."""

    @arrow_udf("string")
    def normalise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normaliser = TextNormaliser()
        for texts in iter_text_chunks(batches):
            yield pa.array(map(normaliser, texts.to_pylist()), pa.string())

    is_toxic = F.max(col("label").cast("boolean")).alias("toxic")
    doc_labels = (
        labels.dropna()
        .groupBy("id")
        .agg(is_toxic)
        .withColumn("example", xxhash64("id"))
    )
    sample = docs.join(
        broadcast(doc_labels.orderBy("example", "id").limit(max_examples)), "id"
    )
    examples = sample.select(
        normalise(make_valid_utf8("text")).alias("folded"), "toxic", "example"
    )
    return stored(examples, "toxicity-examples")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic in (False, True):
            for texts in iter_text_chunks(
                [batch["folded"].filter(pc.equal(batch["toxic"], toxic))]
            ):
                words = pc.ascii_split_whitespace(texts).flatten()
                word, n = pc.value_counts(
                    words.filter(pc.not_equal(words, ""))
                ).flatten()
                yield pa.record_batch(
                    {"word": word, "toxic": pa.repeat(toxic, len(n)), "n": n}
                )


def _count_aggregates(n: Column) -> list[Column]:
    return [F.sum(n * col("toxic").cast("int")).alias("n_toxic"), F.sum(n).alias("n")]


def _with_stems(word_counts: DataFrame) -> DataFrame:
    length = F.length("word")
    stems = [when(length >= n, expr(f"left(word, {n}) || '*'")) for n in STEM_LENGTHS]
    terms = array_compact(array("word", *stems))
    totals = F.sum("n_toxic").alias("n_toxic"), F.sum("n").alias("n")
    return word_counts.withColumn("term", explode(terms)).groupBy("term").agg(*totals)


def _term_weight(n_toxic_words: int, n_words: int) -> Column:
    """Return the Wilson lower bound of a term's toxic rate, scaled from [base rate, 1] to [0, 1]."""
    base_rate = n_toxic_words / n_words
    z = _STANDARD_ERRORS
    n = col("n") + PRESUMED_CLEAN * n_words
    n_toxic = col("n_toxic")
    lower_bound = (
        n_toxic + z * z / 2 - z * sqrt(n_toxic / n * (n - n_toxic) + z * z / 4)
    ) / (n + z * z)
    return (lower_bound - base_rate) / (1 - base_rate)


def _distinct_term_contexts(examples: DataFrame, terms: dict[str, float]) -> DataFrame:
    """Deduplicate matches by term, word, neighbours and label, keeping the lowest example ID."""
    context_fields = dict.fromkeys(["term", "before", "word", "after"], pa.string())
    match_type = pa.struct(
        context_fields | {"toxic": pa.bool_(), "example": pa.int64()}
    )

    def iter_contexts(matcher: Matcher, text: str) -> Iterator[tuple[str, ...]]:
        for pos, _, term in matcher.hits(text):
            end = text.index(" ", pos + 1)
            prev_word = text[text.rfind(" ", 0, pos) + 1 : pos]
            yield term, prev_word, text[pos + 1 : end], text[
                end + 1 : text.find(" ", end + 1)
            ]

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(terms)
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["folded"], CHUNK_BYTES):
                records = [
                    (*context, row["toxic"], row["example"])
                    for row in batch[chunk_slice].to_pylist()
                    for context in set(iter_contexts(matcher, row["folded"]))
                ]
                yield pa.RecordBatch.from_struct_array(pa.array(records, match_type))

    schema = "term string, before string, word string, after string, toxic boolean, example bigint"
    matches = examples.mapInArrow(find_matches, schema)
    return matches.groupBy(*context_fields, "toxic").agg(
        F.min("example").alias("example")
    )


def _aggregate_evidence(contexts: DataFrame, key: str) -> DataFrame:
    """Count total and toxic occurrences by ``key``, capping each example's contribution."""
    per_example = contexts.groupBy(key, "toxic", "example").count()
    return per_example.groupBy(key).agg(
        *_count_aggregates(least("count", lit(VOTES_PER_DOCUMENT)))
    )


def _find_exception_phrases(contexts: DataFrame) -> list[str]:
    bigrams = (
        "array(nullif(before, '') || ' ' || word, word || ' ' || nullif(after, ''))"
    )
    word_contexts = contexts.drop("term").distinct()
    phrases = word_contexts.selectExpr(
        f"explode(array_compact({bigrams})) AS phrase", "toxic", "example"
    )
    clean_phrases = _aggregate_evidence(phrases, "phrase").where(
        f"n_toxic = 0 AND n >= {MIN_EXCEPTION_SUPPORT}"
    )
    return sorted(row.phrase for row in clean_phrases.collect())


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Fit midpoint and steepness by logistic regression on a histogram of example log densities.

    A unit Gaussian prior centred on the current values keeps the fit finite for separable classes.
    """
    log_density = log(lexicon.score("folded").density / lexicon.midpoint)
    binned = examples.select(F.round(log_density, 1).alias("bin"), "toxic")
    histogram = (
        binned.groupBy("bin").agg(*_count_aggregates(lit(1))).toPandas().dropna()
    )
    bins, n_toxic, n = histogram.sort_values("bin").to_numpy(float).T
    inputs = np.column_stack([bins, np.ones_like(bins)])
    prior = coefs = np.array([lexicon.steepness, 0.0])
    # Using a fixed bound on the Hessian guarantees that every step improves the objective.
    inv_hessian_bound = np.linalg.inv(inputs.T * n / 4 @ inputs + np.eye(2))
    for _ in range(2000):
        probs = (1 + np.tanh(inputs @ coefs / 2)) / 2
        coefs = coefs + inv_hessian_bound @ (
            inputs.T @ (n_toxic - n * probs) + prior - coefs
        )
    steepness = max(float(coefs[0]), 0.5)
    midpoint = lexicon.midpoint * float(np.exp(-coefs[1] / steepness))
    return replace(lexicon, midpoint=midpoint, steepness=steepness)
