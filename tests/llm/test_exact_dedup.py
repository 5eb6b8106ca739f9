import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import row_counts, make_documents
from tests.support import assert_rows, sample_tables_dir
from tickertone.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicate_fingerprints,
)
from tickertone.llm.queries import exact_duplicate_groups
from tickertone.llm.quotient_filter import QuotientFilter
from tickertone.llm.sql import EQUAL_TEXT_GROUPS

LONG_TEXT = "word " * 200_000
ROWS = [
    (1, "Same Text"),
    (7, "same text"),
    (3, "SAME TEXT"),
    (4, "same  text"),
    (5, "École"),
    (6, "école"),
    (8, None),
    (9, ""),
    (10, LONG_TEXT + "a"),
    (11, LONG_TEXT + "A"),
    (12, LONG_TEXT + "b"),
    (13, "twice"),
    (13, "twice"),
    (14, "twice"),
    (14, "another text under a used id"),
    (None, "same text"),
    (None, "no id"),
    (-(2**63), "x"),
    (2**63 - 1, "X"),
]


def brute_force_duplicates(rows):
    dedup_keys = [(text or "").encode().lower() for _, text in rows]
    for (doc_id, _), key in zip(rows, dedup_keys):
        group = [
            other_id
            for (other_id, _), other_key in zip(rows, dedup_keys)
            if other_key == key
        ]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, hashlib.sha256(
            key
        ).hexdigest()


def make_filter(values, bits):
    return QuotientFilter.of(
        *np.unique(np.array(values, np.uint64), return_counts=True), bits
    )


@settings(deadline=None)
@given(st.data(), st.sampled_from([1, 3, 8, 9, 31, 56]))
def test_quotient_filter_merge_is_lossless(data, bits):
    parts = data.draw(
        st.lists(st.lists(st.integers(0, 2**bits - 1), min_size=1), min_size=1)
    )
    merged = QuotientFilter.merge([make_filter(part, bits) for part in parts])
    all_values = sum(parts, [])
    assert list(zip(*merged.entries())) == sorted(Counter(all_values).items())
    assert merged == make_filter(all_values, bits)


def test_finds_only_duplicate_fingerprints_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).selectExpr(
        "if(id % 3 = 0, 5, id % 4990) AS fingerprint"
    )
    assert row_counts(find_duplicate_fingerprints(df, 13)) == row_counts(
        df.groupBy("fingerprint").count().filter("count > 1")
    )


@pytest.mark.parametrize("options", [{}, {"fingerprint_bits": 2, "broadcast_rows": 0}])
def test_groups_match_brute_force_despite_fingerprint_collisions(spark, options):
    assert row_counts(
        exact_duplicates(make_documents(spark, ROWS), **options)
    ) == Counter(brute_force_duplicates(ROWS))


@pytest.mark.parametrize("options", [{}, {"fingerprint_bits": 2, "broadcast_rows": 0}])
def test_dedup_keeps_one_unchanged_row_per_text(spark, options):
    docs = make_documents(spark, [*ROWS, (20, "again"), (20, "again")])
    deduped_df = drop_exact_duplicates(docs, **options)
    assert deduped_df.columns == docs.columns
    expected = [
        row for row, result in zip(ROWS, brute_force_duplicates(ROWS)) if result[3]
    ]
    assert row_counts(deduped_df.select("doc_id", "text")) == Counter(
        [*expected, (20, "again")]
    )


def test_empty_input_returns_no_rows(spark):
    assert exact_duplicates(make_documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark):
    sf_dir = sample_tables_dir("sf0.01")
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sf_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(EQUAL_TEXT_GROUPS)
        actual_df = exact_duplicate_groups(spark, sf_dir)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())


def test_tie_break_on_same_id_and_text_is_order_independent(spark):
    docs = make_documents(spark, [(1, "same", None, source) for source in "abcdef"])
    asc_df, desc_df = (
        docs.orderBy("source", ascending=asc).coalesce(1) for asc in (True, False)
    )
    deduped_counts = row_counts(drop_exact_duplicates(asc_df))
    assert deduped_counts.total() == 1 and deduped_counts == row_counts(
        drop_exact_duplicates(desc_df)
    )
