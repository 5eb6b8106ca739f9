from itertools import accumulate

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, spark_partition_id

from tests.llm.support import row_counts, evaluate
from tests.support import configured, get_physical_plan
from tickertone.llm.batches import chunk_slices
from tickertone.llm.expressions import prefix_scan
from tickertone.llm.relational import (
    broadcast_if_small,
    prepare_shuffle_hash_join,
    look_up,
    with_group_totals,
    with_running_total,
)

NO_COALESCE_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_skewed_df(spark):
    """Return a 3000-row DataFrame in which two thirds of the rows have key 0."""
    return spark.range(0, 3000, 1, 12).selectExpr(
        "id", "if(id % 3 = 0, id % 7 + 1, 0) AS key"
    )


def skewed_key(i):
    return i % 7 + 1 if i % 3 == 0 else 0


def max_partition_size(df) -> int:
    rows_with_partition_id = df.select("*", spark_partition_id()).collect()
    return max(row_counts([row[-1:] for row in rows_with_partition_id]).values())


def test_chunk_slices_respect_size_limit_and_cover_input():
    actual = list(chunk_slices(np.array([3, 3, 9, 1, 1, 4]), 6))
    assert actual == [slice(0, 2), slice(2, 3), slice(3, 6)]
    assert list(chunk_slices(np.array([]), 6)) == []


def test_prefix_scan_handles_varying_array_lengths(spark):
    lengths = [0, 1, 2, 3, 4, 7, 8, 9, 100]
    numbers = F.slice(sequence(lit(1), lit(200)), 1, col("text").cast("int"))
    actual = evaluate(spark, list(map(str, lengths)), prefix_scan(numbers))
    assert actual == [list(accumulate(range(1, n + 1))) for n in lengths]


def test_group_totals_spread_hot_key_across_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        result_df = with_group_totals(
            make_skewed_df(spark), "key", "id", last=F.max("id")
        )
        max_ids = {skewed_key(i): i for i in range(3000)}
        assert row_counts(result_df) == row_counts(
            [(skewed_key(i), i, max_ids[skewed_key(i)]) for i in range(3000)]
        )
        assert max_partition_size(result_df) < 500


def test_running_total_spreads_hot_key_across_partitions(spark):
    with configured(spark, NO_COALESCE_CONF):
        result_df = with_running_total(
            make_skewed_df(spark), "total", col("id"), ["id"], ("key",)
        )
        totals, expected = {}, []
        for i in range(3000):
            totals[skewed_key(i)] = totals.get(skewed_key(i), 0) + i
            expected.append((i, skewed_key(i), totals[skewed_key(i)]))
        assert row_counts(result_df) == row_counts(expected)
        assert max_partition_size(result_df) < 1500


def test_running_total_is_deterministic_after_shuffle_output_loss(spark):
    with configured(spark, NO_COALESCE_CONF):
        result_df = with_running_total(
            make_skewed_df(spark), "total", col("id"), ["id"]
        )
        before = row_counts(result_df)
        spark_env = spark._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert row_counts(result_df) == before and (2999, 0, 2999 * 1500) in before


def test_look_up_matches_inner_join_without_partition_skew(spark):
    with configured(spark, NO_COALESCE_CONF):
        skewed_df = make_skewed_df(spark)
        counts_df = skewed_df.groupBy("key").count().filter("key != 3")
        result_df = look_up(skewed_df, counts_df, "key", "count", hot_keys=2)
        assert row_counts(result_df) == row_counts(skewed_df.join(counts_df, "key"))
        assert max_partition_size(result_df) < 800


def test_broadcast_if_small_respects_row_threshold(spark):
    with configured(spark, NO_COALESCE_CONF):
        small_df, large_df = (
            broadcast_if_small(spark.range(n), broadcast_rows=5) for n in (5, 6)
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            make_skewed_df(spark).join(small_df, "id")
        )
        assert "ShuffledHashJoin" in get_physical_plan(
            make_skewed_df(spark).join(large_df, "id")
        )


def test_shuffle_hash_join_partitions_scale_with_build_side(spark):
    with configured(spark, NO_COALESCE_CONF):
        for rows_per_partition, expected_partitions in (1000, 12), (100, 30):
            build_df = prepare_shuffle_hash_join(
                spark.range(3000), ["id"], 3000, rows_per_partition
            )
            joined_df = make_skewed_df(spark).join(build_df, "id")
            assert row_counts(joined_df) == row_counts(make_skewed_df(spark))
            assert joined_df.rdd.getNumPartitions() == expected_partitions
            assert "ShuffledHashJoin" in get_physical_plan(joined_df)
