from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.llm.support import row_counts, make_documents, is_native_plan, sample
from tests.support import configured, collect_rows, sample_tables_dir
from tickertone.llm.mixing import Mix, mix_documents, plan_mix
from tickertone.llm.queries import source_mix

CYCLIC_MIX = Mix((1, 2, 3))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining = Fraction(sum(sizes.values()) - sum(capped.values()))
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | shares
        capped |= over_cap


def assert_meets_targets(plan_df, docs):
    """Assert that the plan meets each source's target.

    ``docs`` holds a (doc_id, text, source) tuple for every input row.
    """
    sizes = defaultdict(list)
    for _, text, source in docs:
        sizes[source].append(len((text or "").encode().split()))
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    rows = collect_rows(
        plan_df.select("source", "size", "source_size", "target", "copies")
    )
    assert Counter(row[:2] for row in rows) == Counter(
        (s, n) for s in sizes for n in sizes[s]
    )
    sampled_words = Counter()
    for source, size, source_size, target, copies in rows:
        assert source_size == sum(sizes[source]) and target == pytest.approx(
            targets[source]
        )
        assert abs(copies - (target / source_size if size else 0)) < 1 and copies <= 3
        sampled_words[source] += size * copies
    assert all(
        abs(sampled_words[source] - targets[source]) <= max(sizes[source])
        for source in sizes
    )


def make_skewed_rows():
    counts = {"a": 300, "B": 40, "é": 3, "\uffff": 25, "🙂": 60, "": 9, None: 30}
    sources = [source for source, count in counts.items() for _ in range(count)]
    return [(i, "w\t" * (i * 7 % 23), None, source) for i, source in enumerate(sources)]


def test_plan_meets_targets_with_edge_cases_and_capped_sources(spark):
    rows = [
        *make_skewed_rows(),
        (900, None, None, "empty"),
        (901, " \n", None, "empty"),
    ]
    rows += [(None, "no\xa0id", None, "a"), *[(902, "long " * 2000, None, "a")] * 2]
    plan_df = plan_mix(make_documents(spark, rows), CYCLIC_MIX)
    assert_meets_targets(plan_df, [(row[0], row[1], row[3]) for row in rows])


def test_copy_counts_match_reference_systematic_sampling(spark):
    rows = [*make_skewed_rows(), (999, "long " * 300_000, None, "a")]
    plan_df = plan_mix(make_documents(spark, rows), Mix((1, 2, 3), budget=0.01))
    hash_exprs = (
        "xxhash64(row_hash, 0) AS lot",
        "pmod(xxhash64(source IS NULL, source, 0), 1000000000)",
    )
    sampling_df = plan_df.selectExpr(
        "source", "size", *hash_exprs, "target / source_size", "copies"
    )
    prefix_sums, count_pairs = {}, []
    for source, size, _, offset, rate, copies in collect_rows(
        sampling_df.orderBy("size", "lot")
    ):
        start = prefix_sums.get(source, offset / 1e9)
        prefix_sums[source] = start + (rate if size else 0)
        count_pairs.append((copies, int(prefix_sums[source]) - int(start)))
    assert (
        all(copies == expected for copies, expected in count_pairs)
        and len(set(count_pairs)) == 4
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    docs = make_documents(spark, make_skewed_rows())
    baseline = row_counts(plan_mix(docs, CYCLIC_MIX))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert row_counts(plan_mix(docs.repartition(7), CYCLIC_MIX)) == baseline
    assert row_counts(plan_mix(docs, Mix((1, 2, 3), seed=1))) != baseline


def test_rows_are_emitted_unchanged_with_planned_copy_counts(spark):
    null_source_rows = [
        (1, "a b", None, None),
        (1, "a b", None, None),
        (None, "c d", None, None),
    ]
    rows = [
        *null_source_rows,
        (2, "w " * 12, None, "large"),
        (3, "w " * 12, None, "unnamed"),
        (4, None),
    ]
    docs = make_documents(spark, rows)
    mixed_df = mix_documents(docs, Mix({None: 9, "large": 1}))
    assert mixed_df.dtypes == docs.dtypes and is_native_plan(mixed_df)
    assert Counter(row[:4] for row in collect_rows(mixed_df)) == Counter(
        [*null_source_rows * 3, rows[3]]
    )


@pytest.mark.parametrize("repeated", [False, True])
def test_emitted_rows_match_plan(spark, repeated):
    ids = [7] * 100 if repeated else [None, *range(1, 100)]
    rows = [(doc_id, "a b", None, "common") for doc_id in ids]
    rows += [(doc_id, "c d", None, "rare") for doc_id in range(100, 160)]
    docs = make_documents(spark, rows)
    config = Mix({"common": 1, "rare": 3})
    emitted = collect_rows(mix_documents(docs, config).select("doc_id", "source"))
    assert Counter(source for _, source in emitted) == {"common": 40, "rare": 120}
    planned = collect_rows(plan_mix(docs, config).select("doc_id", "source", "copies"))
    assert Counter(emitted) == Counter(
        row[:2] for row in planned for _ in range(row[2])
    )


def test_handles_empty_input_and_empty_text(spark):
    assert mix_documents(make_documents(spark, []), CYCLIC_MIX).isEmpty()
    plan_df = plan_mix(make_documents(spark, [(1, "")]), CYCLIC_MIX).drop("row_hash")
    assert collect_rows(plan_df) == [(1, None, 0, 0, 0.0, 0)]


def test_job_meets_source_targets(spark):
    plan_df = source_mix(spark, sample_tables_dir("sf0.01"))
    assert plan_df.filter("taken != size * copies").isEmpty()
    assert_meets_targets(
        plan_df, [(doc["doc_id"], doc["text"], doc["source"]) for doc in sample()]
    )
