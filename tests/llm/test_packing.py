import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import row_counts, make_documents, reference_token_ids, sample
from tests.support import collect_rows, sample_tables_dir
from tickertone.llm.packing import (
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    pack_sum_of_squares,
)
from tickertone.llm.queries import packed_layout
from tickertone.llm.tokens import Encoder


def reference_pieces(docs, capacity):
    for doc_id, text in docs:
        ids = np.array(reference_token_ids(text), "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(packed_df, capacity) -> int:
    """Assert that every sequence is contiguous and within capacity; return the sequence count."""
    seq_lengths = defaultdict(int)
    layout_df = packed_df.select("sequence_id", "offset", "length")
    for seq_id, offset, length in sorted(collect_rows(layout_df)):
        assert offset == seq_lengths[seq_id] and offset + length <= capacity
        seq_lengths[seq_id] += length
    return len(seq_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def compute_cost(candidate_id, length):
        new_gaps = [
            gap - length * (seq_id == candidate_id) for seq_id, gap in gaps.items()
        ]
        return sum(n * n for gap, n in Counter(new_gaps).items() if gap)

    gaps = {}
    for length, seq_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        candidates = [
            (compute_cost(s, length), gap) for s, gap in gaps.items() if gap >= length
        ]
        if candidates:
            assert (compute_cost(seq_id, length), gaps[seq_id]) == min(candidates)
        assert offset == 12 - gaps.setdefault(seq_id, 12)
        gaps[seq_id] -= length
        assert gaps[seq_id] >= 0


def test_length_exceeding_capacity_raises():
    with pytest.raises(ValueError, match="between 1 and 12"):
        pack_sum_of_squares([13], 12)


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [(1, None), (2, ""), (3, "a " * 15), (4, "a " * 16), (None, "no id")]
    rows += [(5, "b c"), (5, "b c"), (6, " ".join(f"word{i}" for i in range(2000)))]
    pieces_df = split_into_pieces(make_documents(spark, rows), Encoder(spark), 16)
    pieces_df = pieces_df.selectExpr("*", "'old' AS offset", "7 AS shard")
    packed_df = pack_pieces(pieces_df, 16, shard_pieces=100)
    actual = collect_rows(packed_df)
    assert Counter(row[:5] for row in actual) == Counter(reference_pieces(rows, 16))
    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    assert validate_and_count_sequences(packed_df, 16) == len(sequences)
    for *_, ids, shard, seq_id, offset in actual:
        assert shard == 7 and sequences[seq_id][4 * offset :].startswith(ids)


def test_layout_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr("id", "id * 7 % 16 + 1 AS length")
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(n), 16, shard_pieces=100) for n in (1, 5)
    )
    assert row_counts(first_df) == row_counts(second_df)


def test_duplicate_rows_are_balanced_across_shards_and_packed_tightly(spark):
    pieces_df = spark.range(1600).selectExpr("7 AS doc_id", "2 AS length")
    first_df, second_df = (
        pack_pieces(pieces_df.repartition(n), 17, shard_pieces=160) for n in (1, 5)
    )
    shard_counts = Counter(
        seq_id % 10 for (seq_id,) in collect_rows(first_df.select("sequence_id"))
    )
    assert shard_counts == dict.fromkeys(range(10), 160)
    assert validate_and_count_sequences(first_df, 17) == 200 and row_counts(
        first_df
    ) == row_counts(second_df)


def test_empty_input_returns_no_rows(spark):
    packed_df = pack_pieces(
        split_into_pieces(make_documents(spark, []), Encoder(spark))
    )
    assert packed_df.isEmpty() and assemble_sequences(packed_df).isEmpty()


def test_short_pieces_with_map_column_pack_near_optimally(spark):
    pieces_df = spark.range(99_999).selectExpr(
        "id % 9 + 1 AS length", "map('n', id) AS notes"
    )
    assert validate_and_count_sequences(
        pack_pieces(pieces_df), 4096
    ) <= 1.01 * math.ceil(99_999 * 5 / 4096)


def test_job_matches_reference_pieces_and_packs_near_optimally(spark):
    docs = [(doc["doc_id"], doc["text"]) for doc in sample(scale="sf0.001")]
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in reference_pieces(docs, 4096)
    ]
    packed_df = packed_layout(spark, sample_tables_dir("sf0.001"))
    assert row_counts(packed_df.drop("sequence_id", "offset")) == Counter(expected)
    assert (
        validate_and_count_sequences(packed_df, 4096)
        <= math.ceil(sum(p[3] for p in expected) / 4096) + 1
    )
