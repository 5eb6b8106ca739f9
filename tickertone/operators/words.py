"""Tokenise text, remove stop words and compute term frequencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.functions import named_columns
from tickertone.functions.text import is_in_word_list, letter_tokens, words
from tickertone.operators.keys import top_n_per_key
from tickertone.runtime import collect_if_small

# Word lists up to this size are inlined in the query plan; longer ones are joined.
INLINE_WORDS = 2000
# Number of salt buckets for duplicates of one text when results are joined back.
_DUPLICATE_SALT_BUCKETS = 256


def join_by_text(
    df: DataFrame,
    text_column: str,
    aggregate: Callable[[DataFrame], DataFrame],
    tokenise: Callable[[str], str] = words,
) -> DataFrame:
    """Tokenise each text, apply ``aggregate`` to the tokens and left join the result to ``df``.

    ``aggregate`` receives ``text_key``, ``position`` and ``word``, and returns one row per ``text_key``.
    Duplicate texts are processed once per salt bucket, so a very common text does not skew the join.
    """
    key = f"concat(sha2(coalesce({text_column}, ''), 256), pmod(xxhash64(*), {_DUPLICATE_SALT_BUCKETS}))"
    keyed = df.selectExpr("*", f"{key} AS text_key")
    texts = keyed.select("text_key", text_column).distinct()
    tokens = texts.selectExpr(
        "text_key", f"posexplode({tokenise(text_column)}) AS (position, word)"
    )
    return keyed.join(aggregate(tokens), "text_key", "left").drop("text_key")


def with_content_words(
    df: DataFrame,
    text_column: str,
    stop_words: DataFrame,
    inline_limit: int = INLINE_WORDS,
) -> DataFrame:
    """Add ``words``: the text's words in order, without stop words; null for a null text."""
    stop_word_rows = collect_if_small(stop_words, inline_limit)
    if stop_word_rows is not None:
        is_stop_word = is_in_word_list("word", [row.word for row in stop_word_rows])
        return df.selectExpr(
            "*", f"filter({words(text_column)}, word -> NOT {is_stop_word}) AS words"
        )

    def remove_stop_words(tokens: DataFrame) -> DataFrame:
        ordered_words = named_columns(
            words="array_sort(collect_list(struct(position, word))).word"
        )
        return (
            tokens.join(stop_words, "word", "left_anti")
            .groupBy("text_key")
            .agg(*ordered_words)
        )

    return join_by_text(df, text_column, remove_stop_words).withColumn(
        "words",
        expr(f"CASE WHEN {text_column} IS NOT NULL THEN coalesce(words, array()) END"),
    )


def content_words(
    df: DataFrame, keys: Sequence[str], text_column: str, stop_words: DataFrame
) -> DataFrame:
    """Return one row of ``keys`` and ``word`` per word occurrence, excluding stop words."""
    tokens = df.selectExpr(*keys, f"explode({letter_tokens(text_column)}) AS token")
    return tokens.selectExpr(*keys, "lower(token) AS word").join(
        stop_words, "word", "left_anti"
    )


def top_terms(
    occurrences: DataFrame, keys: Sequence[str], term_column: str, n: int
) -> DataFrame:
    """Return the ``n`` most frequent terms per key, with ``frequency`` and ``weight``.

    Ties are broken by code point order; ``weight`` is relative to the most frequent term.
    """
    counts = occurrences.groupBy(*keys, term_column).agg(
        *named_columns(frequency="count(*)")
    )
    weight = (
        f"frequency / max(frequency) OVER (PARTITION BY {', '.join(keys)}) AS weight"
    )
    return top_n_per_key(counts, keys, f"frequency DESC, {term_column}", n).selectExpr(
        *keys, term_column, "frequency", weight
    )
