"""Lexicon-based sentiment scoring using only native Spark operations."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit

from tickertone.functions import named_columns
from tickertone.functions.text import words
from tickertone.operators.words import INLINE_WORDS, join_by_text
from tickertone.runtime import collect_if_small

# Ties are broken in favour of the earlier label.
_LABELS = ("neutral", "positive", "negative")


class LexiconScorer:
    """Assigns each text the label with the highest total word weight, scored by softmax.

    It needs no model files and ignores negation, so results can differ from a language model's.
    A text with no lexicon match is neutral with score 1/3; null text gets a null label and score.
    Weights are integer multiples of ``unit``, and each label's total starts at its ``baseline``.
    Weights of duplicate words are summed; null words and weights are ignored. Lexicons of up to
    ``inline_limit`` rows are inlined in the plan and larger ones are joined, with identical results.
    ``terms`` builds the SQL expression for the terms to look up, which default to the text's words.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        baseline: Mapping[str, int] | None = None,
        unit: float = 1.0,
        inline_limit: int = INLINE_WORDS,
        terms: Callable[[str], str] = words,
    ):
        self._terms = terms
        self._lexicon = lexicon
        self._baseline = [baseline[label] if baseline else 0 for label in _LABELS]
        self._unit = unit
        self._entries = collect_if_small(lexicon, inline_limit)

    def __call__(self, df: DataFrame, text: str) -> DataFrame:
        sum_weights = (
            self._weigh_by_join if self._entries is None else self._weigh_in_place
        )
        totals = [
            f"(coalesce(evidence[{i}], 0) + {n:d})"
            for i, n in enumerate(self._baseline)
        ]
        max_total = f"greatest({', '.join(totals)})"
        cases = " ".join(
            f"WHEN {total} THEN '{label}'" for total, label in zip(totals, _LABELS)
        )
        # Subtract the maximum total so the exponentials cannot overflow on long texts.
        exp_sum = " + ".join(
            f"exp(({total} - {max_total}) * {self._unit!r}D)" for total in totals
        )
        return (
            sum_weights(df, text)
            .selectExpr(
                "*",
                f"CASE WHEN {text} IS NOT NULL THEN CASE {max_total} {cases} END END AS sentiment_label",
                f"CASE WHEN {text} IS NOT NULL THEN 1 / ({exp_sum}) END AS sentiment_score",
            )
            .drop("evidence")
        )

    def _weigh_in_place(self, df: DataFrame, text: str) -> DataFrame:
        """Sum the weights per row, inlining the lexicon as a literal to avoid a shuffle.

        Spark map lookups are linear scans, so the words are hash-bucketed into many small maps.
        """
        buckets = [{} for _ in range(len(self._entries) // 2 + 1)]
        for entry in self._entries:
            if entry.word is not None:
                bucket = buckets[zlib.crc32(entry.word.encode()) % len(buckets)]
                totals = bucket.setdefault(entry.word, [0] * len(_LABELS))
                for i, label in enumerate(_LABELS):
                    totals[i] += entry[f"{label}_weight"] or 0
        lookup = from_json(
            lit(json.dumps(buckets)), "array<map<string, array<bigint>>>"
        )
        weights_expr = f"word_weights[int(crc32(binary(word)) % {len(buckets)})][word]"
        totals_expr = f"""aggregate(
            array_compact(transform({self._terms(text)}, word -> {weights_expr})),
            array(0L, 0L, 0L),
            (total, w) -> array(total[0] + w[0], total[1] + w[1], total[2] + w[2]))"""
        weighted = df.withColumn("word_weights", lookup).selectExpr(
            "*", f"{totals_expr} AS evidence"
        )
        return weighted.drop("word_weights")

    def _weigh_by_join(self, df: DataFrame, text: str) -> DataFrame:
        """Sum the weights using a join, which supports a lexicon of any size."""
        totals = ", ".join(f"sum({label}_weight)" for label in _LABELS)

        def aggregate_weights(text_words: DataFrame) -> DataFrame:
            weighted = text_words.join(self._lexicon, "word")
            return weighted.groupBy("text_key").agg(
                *named_columns(evidence=f"array({totals})")
            )

        return join_by_text(df, text, aggregate_weights, self._terms)
