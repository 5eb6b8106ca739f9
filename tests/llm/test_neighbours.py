import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import sample
from tests.support import collect_rows, sample_tables_dir
from tickertone.llm.collisions import (
    CollisionSearchConfig,
    SortedProjections,
    TopK,
    threshold_bitsets,
)
from tickertone.llm.neighbours import nearest_neighbours
from tickertone.llm.queries import embedding_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string"


def unpack_bits(words):
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little")


def recall(retrieved_pairs, vectors, query_ids, k):
    exact_pairs = set()
    for query_id in query_ids:
        order = np.argsort(-(vectors @ vectors[query_id]), kind="stable")
        exact_pairs |= {
            (query_id, neighbour_id) for neighbour_id in order[order != query_id][:k]
        }
    return len(exact_pairs & set(retrieved_pairs)) / len(exact_pairs)


@pytest.mark.parametrize("n", [1, 2, 3, 7, 8, 33])
def test_threshold_bitsets_matches_naive_counting(n):
    bitsets = np.random.default_rng(n).integers(0, 2**64, (n, 5, 4), np.uint64)
    for threshold in range(1, n + 3):
        actual = unpack_bits(threshold_bitsets(iter(bitsets), threshold))
        assert np.array_equal(actual, unpack_bits(bitsets).sum(axis=0) >= threshold)


def test_window_contains_exactly_the_projections_within_radius():
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(100, 6))
    directions = rng.normal(size=(9, 7))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    centres = rng.normal(size=(9, 4))
    radii = np.array([0.0, 0.2, 1.0, np.inf])
    windows = SortedProjections(vectors, directions).windows(centres, radii)
    for direction, centre, window in zip(directions, centres, windows):
        within_radius = (
            np.abs(vectors @ direction[:-1] - centre[:, None]) <= radii[:, None]
        )
        assert np.array_equal(unpack_bits(window)[:, :100], within_radius)


@pytest.mark.parametrize("shape", ["unit", "uneven norms", "clusters"])
def test_recall_is_high_with_few_candidates_verified(shape):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(12_000, 48))
    if shape == "clusters":
        vectors += 3 * rng.normal(size=(40, 48))[rng.integers(0, 40, len(vectors))]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    if shape == "uneven norms":
        vectors *= rng.lognormal(0, 0.5, (len(vectors), 1))
    query_ids = np.arange(0, len(vectors), 200)
    top_k = TopK(20, len(query_ids), query_ids)
    CollisionSearchConfig().search(
        vectors[query_ids], vectors, np.arange(len(vectors)), top_k
    )
    assert (
        recall(zip(query_ids[top_k.queries], top_k.ids), vectors, query_ids, 20) >= 0.97
    )
    assert top_k.n_verified < 0.25 * len(query_ids) * len(vectors)


def test_handles_edge_cases_ties_and_negative_scores(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (3, [2.0, 0.0]),
        (4, [-3.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_embeddings, 10)]
    vectors_df = spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    actual_df = nearest_neighbours(
        vectors_df.filter("vec_id NOT IN (4, 5)"), vectors_df, 4, block_values=4
    )
    assert sorted(collect_rows(actual_df)) == [
        (1, 1, 3, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 5, 2.0),
        (1, 4, 4, -3.0),
        (3, 1, 5, 4.0),
        (3, 2, 1, 2.0),
        (3, 3, 4, -6.0),
    ]


def test_identical_vectors_tie_break_by_smallest_id_across_blocks(spark):
    vectors = np.random.default_rng(0).normal(size=(900, 16))
    vectors[::3] = 5 * vectors[0]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(900), "embedding": list(vectors)})
    )
    queries_df = vectors_df.filter("vec_id % 30 = 0")
    actual_df = nearest_neighbours(queries_df, vectors_df, 3, block_values=400)
    assert sorted(collect_rows(actual_df.drop("score"))) == [
        (query_id, rank, neighbour_id)
        for query_id in range(0, 900, 30)
        for rank, neighbour_id in enumerate([0, 3, 6] if query_id else [3, 6, 9], 1)
    ]


def test_includes_extreme_magnitude_and_heavily_duplicated_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [1e160, 0.0]),
        (3, [1e-170, 0.0]),
        *[(4, [-1.0, 0.0])] * 5000,
    ]
    vectors_df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    actual_df = nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df, 4)
    expected = [(1, 1, 2, 1e160), (1, 2, 3, 1e-170), (1, 3, 4, -1.0), (1, 4, 4, -1.0)]
    assert sorted(collect_rows(actual_df)) == expected


def test_empty_queries_or_corpus_returns_no_rows(spark):
    df = spark.createDataFrame([(1, [1.0], None)], SCHEMA)
    assert nearest_neighbours(df, df.limit(0), 5).isEmpty()
    assert nearest_neighbours(df.limit(0), df, 5).isEmpty()


def test_job_has_exact_scores_and_high_recall(spark):
    vectors = np.array([row["embedding"] for row in sample("embeddings", "sf0.1")])
    actual = collect_rows(embedding_neighbours(spark, sample_tables_dir("sf0.1")))
    query_ids = range(0, len(vectors), 20)
    assert sorted(row[:2] for row in actual) == [
        (q, rank) for q in query_ids for rank in range(1, 21)
    ]
    assert all(
        abs(score - vectors[q] @ vectors[v]) < 1e-14 for q, _, v, score in actual
    )
    assert recall([(q, v) for q, _, v, _ in actual], vectors, query_ids, 20) >= 0.97
