"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a fixed random vector of +1 and -1. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position. A text profile is the weighted sum of its
trigram vectors, and a language prototype is the profile of all training texts in that language.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    make_valid_utf8,
    posexplode,
    sort_array,
    struct,
    when,
)

from tickertone.llm.batches import iter_text_chunks, split_text
from tickertone.llm.letters import SPACE, letter_table, normalise_words

UNDETERMINED = "und"
_LETTER_BITS = 21
# A four-bit counter can sum a stack of up to 15 vectors. Batches of stacks fit in the CPU cache.
_STACK_HEIGHT = 15
_STACK_BATCH_SIZE = 64
_EVERY_FOURTH_BIT = 0x1111_1111_1111_1111


@dataclass(frozen=True)
class LanguageProfiles:
    """Language classifier with one unit-length prototype vector per entry in ``languages``."""

    languages: tuple[str, ...]
    prototypes: np.ndarray
    seed: int

    @classmethod
    def learn(
        cls,
        examples: DataFrame,
        text_column: str = "text",
        language_column: str = "lang",
        dimensions: int = 2048,
        seed: int = 0,
        max_languages: int = 1000,
    ) -> LanguageProfiles:
        """Count the trigrams of ``examples`` in Spark and build one prototype per language.

        Rows with a null or ``und`` label, or with no letters, are ignored. Rows are not
        deduplicated. Only the prototypes are collected to the driver. Raises ``ValueError`` if there
        are more than ``max_languages``, since the column is then unlikely to hold language labels.
        """
        if dimensions < 64 or dimensions % 64:
            raise ValueError("The dimensions must be a positive multiple of 64.")

        def build_partial_profiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for language, rows in _group_by_language(batches):
                weighted_trigrams = rows["trigram"].to_numpy(), _weights(
                    rows["n"].to_numpy()
                )
                profile = _bundle_trigram_vectors(
                    *weighted_trigrams, [len(rows)], dimensions, seed
                )
                yield pa.record_batch({"language": [language], "part": list(profile)})

        labelled_df = examples.select(
            col(language_column).cast("string").alias("language"),
            make_valid_utf8(text_column).alias("text"),
        ).filter(col("language") != UNDETERMINED)
        trigrams_df = labelled_df.mapInArrow(
            _count_trigrams, "language string, trigram bigint, n bigint"
        )
        counts_df = trigrams_df.groupBy("language", "trigram").agg(
            F.sum("n").alias("n")
        )
        partial_df = counts_df.mapInArrow(
            build_partial_profiles, "language string, part array<double>"
        )
        by_dimension = partial_df.select("language", posexplode("part")).groupBy(
            "language", "pos"
        )
        vector = sort_array(collect_list(struct("pos", "total"))).total
        vectors_df = (
            by_dimension.agg(F.sum("col").alias("total"))
            .groupBy("language")
            .agg(vector)
        )
        collected = vectors_df.orderBy("language").take(max_languages + 1)
        if len(collected) > max_languages:
            raise ValueError(
                f"{language_column} has more than {max_languages} languages."
            )
        prototypes = np.array([row[1] for row in collected]).reshape(
            len(collected), dimensions
        )
        return cls(tuple(row.language for row in collected), _unit(prototypes), seed)

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the nearest ``language`` and its cosine ``score``, clipped at 0.

        Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is
        null or has no letters, or if the model has no languages. Long texts are not truncated.
        """

        @arrow_udf("language string, score double")
        def nearest_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            table = letter_table()
            labels = pa.array([*self.languages, UNDETERMINED])
            for texts in iter_text_chunks(batches, 384 << 10):
                profiles = self._profiles(texts.to_pylist(), table)
                undetermined = np.where(profiles.any(axis=1), -np.inf, np.inf)
                cosines = np.column_stack(
                    [_unit(profiles) @ self.prototypes.T, undetermined]
                )
                scores = (
                    np.nan_to_num(cosines.max(axis=1), posinf=0).clip(0, 1).round(9)
                )
                fields = [labels.take(cosines.argmax(axis=1)), scores]
                yield pa.StructArray.from_arrays(fields, ["language", "score"])

        return nearest_language(make_valid_utf8(text))

    def _profiles(self, texts: list[str], table: np.ndarray) -> np.ndarray:
        per_text = [_trigram_counts(text, table) for text in texts]
        trigrams, counts = map(np.concatenate, zip(*per_text))
        weights = _weights(counts).astype(np.float32)
        sizes = [len(distinct) for distinct, _ in per_text]
        return _bundle_trigram_vectors(
            trigrams, weights, sizes, self.prototypes.shape[1], self.seed
        )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    languages: list[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows whose text is in one of ``languages`` (default: any trained language).

    Drops texts that are null, have no letters or score below ``min_score``. At 2048 dimensions, an
    unrelated text rarely reaches the default threshold for any of a hundred languages. If the model
    has no languages, texts cannot be classified and every text containing a letter is kept.
    """
    if not profiles.languages:
        return docs.filter(col(text_column).rlike(r"\p{L}"))
    detected = profiles.identify(text_column)
    allowed = profiles.languages if languages is None else languages
    return docs.filter(
        when(detected.language.isin(*allowed), detected.score) >= min_score
    )


def _trigrams(text: str, table: np.ndarray) -> np.ndarray:
    """Extract the character trigrams of the space-padded words, each packed into one integer."""
    code_points = normalise_words(text.lower(), table).astype(np.int64)
    packed = (
        code_points[:-2]
        | code_points[1:-1] << _LETTER_BITS
        | code_points[2:] << 2 * _LETTER_BITS
    )
    return packed[code_points[1:-1] != SPACE]


def _trigram_counts(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct trigrams and their counts, working in chunks to bound memory."""
    partials = [
        np.unique(_trigrams(chunk, table), return_counts=True)
        for chunk in split_text(text, " ")
    ]
    if len(partials) == 1:
        return partials[0]
    trigrams, counts = map(np.concatenate, zip(*partials))
    distinct, inverse = np.unique(trigrams, return_inverse=True)
    return distinct, np.bincount(inverse, counts).astype(np.int64)


def _weights(counts: np.ndarray) -> np.ndarray:
    """Apply square-root scaling to dampen repeated words, rounded so that sums are exact."""
    return np.rint(4 * np.sqrt(counts))


def _bundle_trigram_vectors(
    trigrams: np.ndarray,
    weights: np.ndarray,
    sizes: list[int],
    dimensions: int,
    seed: int,
) -> np.ndarray:
    """Sum the weighted trigram vectors of each text. ``sizes`` holds the trigram count per text.

    A set bit encodes -1, so XOR multiplies vectors and counting bits adds them. The cost depends
    only on each text's trigram count, regardless of how few trigrams the texts share.
    """
    text_ids = np.repeat(np.arange(len(sizes)), sizes)
    order = np.lexsort((weights, text_ids))
    trigrams = trigrams[order]
    weights = weights[order]
    code_points = (
        trigrams >> _LETTER_BITS * np.arange(3)[:, None] & (1 << _LETTER_BITS) - 1
    )
    encoded = pa.array(code_points.ravel()).dictionary_encode()
    rotated = _rotated_vectors(encoded.dictionary.to_pylist(), dimensions, seed)

    slots = _stack_heights(text_ids, weights)
    stack_starts = np.flatnonzero(slots == 0)
    stacks = np.full((3, _STACK_HEIGHT, len(stack_starts)), len(encoded.dictionary))
    stacks[:, slots, np.cumsum(slots == 0) - 1] = encoded.indices.to_numpy().reshape(
        code_points.shape
    )

    negative_sums = np.zeros((len(sizes), 8, dimensions // 8))
    for start in range(0, len(stack_starts), _STACK_BATCH_SIZE):
        chunk = slice(start, start + _STACK_BATCH_SIZE)
        vectors = rotated[0].take(stacks[0, :, chunk], axis=0)
        for position in (1, 2):
            vectors ^= rotated[position].take(stacks[position, :, chunk], axis=0)
        rows = text_ids[stack_starts[chunk]]
        weight_matrix = (np.arange(rows[0], rows[-1] + 1)[:, None] == rows) * weights[
            stack_starts[chunk]
        ]
        negative_sums[rows[0] : rows[-1] + 1] += np.tensordot(
            weight_matrix, _count_set_bits(vectors), 1
        )
    negative_sums = negative_sums.transpose(0, 2, 1).reshape(len(sizes), dimensions)
    return np.bincount(text_ids, weights, len(sizes))[:, None] - 2 * negative_sums


def _rotated_vectors(
    alphabet: list[int], dimensions: int, seed: int
) -> list[np.ndarray]:
    """Return the uint64-packed letter vectors per trigram position, plus a trailing zero vector."""
    digests = [
        hashlib.shake_128(b"%d:%d" % (seed, p)).digest(dimensions // 8)
        for p in alphabet
    ]
    vectors = np.frombuffer(b"".join([*digests, bytes(dimensions // 8)]), np.uint8)
    vectors = vectors.reshape(-1, dimensions // 8)
    return [np.roll(vectors, position, axis=1).view(np.uint64) for position in range(3)]


def _stack_heights(text_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Split runs of equal text id and weight into stacks; return each entry's 0-based slot."""
    is_run_start = (np.diff(text_ids, prepend=-1) != 0) | (
        np.diff(weights, prepend=-1) != 0
    )
    indices = np.arange(len(text_ids))
    return (indices - np.maximum.accumulate(indices * is_run_start)) % _STACK_HEIGHT


def _count_set_bits(vectors: np.ndarray) -> np.ndarray:
    """Count the set bits of a (slot, stack, word) array, returning shape (stack, bit, byte).

    Each word packs 16 four-bit counters, so one addition updates 16 dimensions.
    """
    sums = [
        (vectors >> shift & _EVERY_FOURTH_BIT).sum(axis=0) for shift in (3, 2, 1, 0)
    ]
    counters = np.stack(sums, axis=1).view(np.uint8)
    return np.concatenate([counters >> 4, counters & 15], axis=1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _group_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            yield language, batch.filter(pc.equal(batch["language"], language))


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = letter_table()
    for language, rows in _group_by_language(batches):
        for texts in iter_text_chunks([rows["text"]]):
            trigrams, counts = _trigram_counts(" ".join(texts.to_pylist()), table)
            columns = [pa.repeat(language, len(counts)), trigrams, counts]
            yield pa.record_batch(columns, ["language", "trigram", "n"])
