"""Tests for marginal likelihood over subword lattices. The small vocabulary is synthetic."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.llm.support import make_documents, sample
from tests.support import (
    assert_matches_sql,
    assert_rows,
    collect_rows,
    sample_tables_dir,
)
from tickertone.llm.lattice import PieceModel
from tickertone.llm.likelihood import score_documents
from tickertone.llm.queries import likelihood_scores
from tickertone.llm.sql import WORD_UNIGRAM_SCORES

SCORES = {
    b" ": -2,
    b"a": -1,
    b"b": -2.5,
    b" a": -3,
    b"ab": -2,
    b"aa": -4,
    b"bab": -3.5,
    b"c": -9,
}
SCORES |= {"é".encode(): -5, b"a b": -1}
MODEL = PieceModel(SCORES)
DOCS = [
    (1, "ab AB\tbab\r\nÉé", "train"),
    (1, "ab AB\tbab\r\nÉé", "train"),
    (None, " aab  ab c ", "train"),
    (3, None, "train"),
    (4, "", "test"),
    (5, "ab unseen 株\0", "test"),
    (6, "a" * 3000 + " ab" * 100_000, None),
]


def segmentations(text, pieces):
    if not text:
        yield []
    for n in range(1, len(text) + 1):
        if text[:n] in pieces:
            yield from ([text[:n], *rest] for rest in segmentations(text[n:], pieces))


def reference_log10(text, model):
    """Compute a full document's log10 likelihood with the forward algorithm, byte by byte."""
    scores = dict(zip(model.pieces, model.scores))
    data = b"".join(b" " + word for word in reference_tokens(text)[:-1])
    forward = [0.0]
    max_len = max(map(len, scores))
    for end in range(1, len(data) + 1):
        starts = [
            start
            for start in range(max(end - max_len, 0), end)
            if data[start:end] in scores
        ]
        paths = [forward[start] + scores[data[start:end]] for start in starts]
        forward.append(
            max(paths) + math.log(sum(math.exp(path - max(paths)) for path in paths))
        )
    return (forward[-1] + scores[b""]) / math.log(10)


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def reference_expected_counts(word_counts, model):
    probs = dict(zip(model.pieces, np.exp(model.scores)))
    counts = Counter()
    for word, freq in word_counts.items():
        paths = list(segmentations(b" " + word, probs)) if word else [[b""]]
        weights = [math.prod(probs[piece] for piece in path) for path in paths]
        for path, weight in zip(paths, weights):
            for piece in path:
                counts[piece] += freq * weight / sum(weights)
    return np.array([counts[piece] for piece in model.pieces])


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("aabé?", max_size=9), max_size=6), st.sampled_from([1, 8, 1000])
)
def test_lattice_marginalizes_over_all_segmentations(words, window_bytes):
    model = PieceModel(SCORES, window_bytes)
    encoded_words = [word.encode() for word in words]
    probs = dict(zip(model.pieces, np.exp(model.scores)))
    paths = [
        segmentations(b" " + word, probs) if word else [[b""]] for word in encoded_words
    ]
    totals = [
        sum(math.prod(probs[piece] for piece in path) for path in word_paths)
        for word_paths in paths
    ]
    word_array = pa.array(words, pa.string())
    assert np.allclose(model.log_probabilities(word_array), np.log(totals))
    expected = 3 * reference_expected_counts(Counter(encoded_words), model)
    assert np.allclose(
        model.expected_counts(word_array, np.full(len(words), 3)), expected
    )


@settings(deadline=None, max_examples=30)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "ab", "é", "c"]), st.integers(1, 300)),
        max_size=4,
    ),
    st.sampled_from([5, 64, 100]),
)
def test_long_word_scores_are_independent_of_window_size(runs, window_bytes):
    word = "".join(unit * repeats for unit, repeats in runs)
    words = pa.array(["ab", word, "", word[::-1]])
    freqs = np.array([1, 2, 3, 4])
    windowed_model = PieceModel(SCORES, window_bytes)
    assert np.allclose(
        windowed_model.log_probabilities(words),
        MODEL.log_probabilities(words),
        rtol=1e-12,
    )
    assert np.allclose(
        windowed_model.expected_counts(words, freqs),
        MODEL.expected_counts(words, freqs),
    )


def test_long_dash_run_matches_reference_score():
    model = PieceModel.from_file()
    dashes = "-" * 70_000
    actual = model.log_probabilities(pa.array([dashes, ""])).sum() / math.log(10)
    assert actual == pytest.approx(reference_log10(dashes, model), rel=1e-10)


def test_very_long_word_is_fully_counted_in_bounded_memory():
    model = PieceModel.from_file()
    n_letters = 1_000_000
    tracemalloc.start()
    try:
        counts = model.expected_counts(pa.array(["a" * n_letters]), np.ones(1))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert counts @ [len(piece) for piece in model.pieces] == pytest.approx(
        1 + n_letters
    )
    assert peak < 100 << 20


def test_rank_file_yields_distribution_favouring_earlier_pieces():
    model = PieceModel.from_file()
    scores = dict(zip(model.pieces, model.scores))
    assert np.exp(model.scores).sum() == pytest.approx(1)
    assert scores[b" the"] > scores[b" market"] > scores[b"\xff"] > -20
    text = sample()[0]["text"]
    words = pa.array(reference_tokens(text)).cast(pa.string())
    actual = model.log_probabilities(words).sum() / math.log(10)
    assert actual == pytest.approx(reference_log10(text, model))


@pytest.mark.parametrize("rounds, head_bytes", [(0, 1 << 20), (2, 80), (1, 0)])
def test_scores_match_reference_on_edge_cases(spark, rounds, head_bytes):
    counts = Counter(
        word
        for _, text, split in DOCS
        if split == "train"
        for word in reference_tokens(text)
    )
    model = MODEL
    for _ in range(rounds):
        model = MODEL.updated(reference_expected_counts(counts, model))
    expected, total = [], counts.total()
    for doc_id, text, _ in DOCS:
        freqs = [counts[token] for token in reference_tokens(text)]
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        n_known = sum(map(bool, freqs))
        expected.append(
            (
                doc_id,
                len(freqs),
                n_known,
                total,
                unigram_score,
                reference_log10(text, model),
            )
        )
    docs = make_documents(spark, DOCS)
    is_training = col("lang") == "train"
    assert_rows(score_documents(docs, MODEL, is_training, rounds, head_bytes), expected)


def test_vocabulary_scores_are_unchanged_without_training_rows(spark):
    scored_df = score_documents(
        make_documents(spark, [(1, "ab")]), MODEL, is_training=False
    )
    assert_rows(scored_df, [(1, 2, 0, 0, 0.0, reference_log10("ab", MODEL))])
    assert not collect_rows(score_documents(make_documents(spark, []), MODEL))


def test_adaptation_favours_held_out_prose_over_shuffled_text(spark):
    def shuffle_chars(text):
        return "".join(random.Random(1).sample(text, len(text)))

    def compute_mean_scores(rounds):
        scored_df = score_documents(
            docs, PieceModel.from_file(), col("doc_id") >= 100, rounds
        )
        score_by_id = dict(collect_rows(scored_df.select("doc_id", "score")))
        return [
            mean(score_by_id[n] / len(texts[n]) for n in range(i, i + 50))
            for i in (0, 50)
        ]

    texts = [row["text"] for row in sample() if len(row["text"]) > 500][:400]
    texts = [*map(shuffle_chars, texts[:50]), *texts]
    docs = make_documents(spark, list(enumerate(texts)))
    (shuffled_before, prose_before), (shuffled_after, prose_after) = (
        compute_mean_scores(0),
        compute_mean_scores(2),
    )
    assert (
        prose_after > prose_before > shuffled_before
        and prose_after > 0.7 * shuffled_after
    )


def test_job_unigram_scores_match_reference_sql(spark):
    sf_dir = sample_tables_dir("sf0.01")
    ids = [row["doc_id"] for row in sample()]
    folds = ", ".join(f"({n}, {zlib.crc32(str(n).encode()) % 7 == 2})" for n in ids)
    sql = (
        f"WITH folds(doc_id, held_out) AS (VALUES {folds}) FROM ({WORD_UNIGRAM_SCORES})"
    )
    scored_df = likelihood_scores(spark, sf_dir)
    assert_matches_sql(scored_df.drop("score"), sf_dir, sql)
    assert all(
        -math.inf < score < 0 for (score,) in collect_rows(scored_df.select("score"))
    )
