"""Tests for query plan scalability and fault tolerance on large clusters."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_rows,
    configured,
    get_physical_plan,
    collect_rows,
    sample_tables_dir,
)
from tickertone import runtime
from tickertone.operators.asof import asof_join
from tickertone.operators.keys import skew_safe_join, with_new_ids
from tickertone.plans import activity, features, prices
from tickertone.sources.table import Table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


@pytest.fixture
def source():
    return sample_tables_dir("sf0.001")


def test_scans_prune_columns_and_push_down_filters(spark, source):
    assert "content" not in get_physical_plan(features.daily_features(spark, source))
    assert "EqualTo(company_id," in get_physical_plan(
        prices.price_history(spark, source)
    )
    assert "GreaterThanOrEqual(post_time" in get_physical_plan(
        activity.top_mentioned_stocks(spark, source)
    )


def test_holdout_feature_scaling_adds_no_shuffle(spark, source):
    def count_shuffles(report):
        return get_physical_plan(report(spark, source)).count(
            "Exchange hashpartitioning"
        )

    assert count_shuffles(features.holdout_scaled_features) == count_shuffles(
        features.daily_features
    )


def make_skewed_df(spark):
    """Build a DataFrame in which a third of the rows share the same key and timestamp."""
    time_expr = "make_timestamp_ntz(2024, 1, 2, int(id % 3), 0, 0) AS time"
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 500) AS key", time_expr
    )


def test_skew_safe_join_splits_skewed_partition(spark):
    with configured(spark, SKEW_JOIN_CONF):
        joined = skew_safe_join(
            make_skewed_df(spark), make_skewed_df(spark).groupBy("key").count(), ["key"]
        )
        assert len(joined.toArrow()) == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_asof_join_splits_skewed_partition(spark):
    since_expr = "make_timestamp_ntz(2023, 1, 1, int(id % 24), 0, 0) AS since"
    quotes = spark.range(500).selectExpr("id AS key", since_expr)
    with configured(spark, SKEW_JOIN_CONF):
        joined = asof_join(make_skewed_df(spark), quotes, "key", "time", "since")
        assert len(joined.toArrow().drop_null()) == 60_000
        assert "skew=true" in get_physical_plan(joined)


def test_retried_tasks_write_same_rows_and_ids(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Staged loss of a task")

    def make_df_with_ids(n_partitions):
        return with_new_ids(
            spark.range(0, 50_000, 1, n_partitions), "new_id", 2**62, ["id"]
        )

    table = Table(spark, tmp_path, id_columns=["new_id"])
    assert (
        table.append(
            make_df_with_ids(3).mapInArrow(
                fail_first_attempt, "new_id bigint, id bigint"
            )
        )
        == 50_000
    )
    stored_rows = collect_rows(table.read())
    assert_rows(stored_rows, make_df_with_ids(7))
    ids = {new_id for new_id, _ in stored_rows}
    assert (
        len(ids) == 50_000 and min(ids) > 2**62 and max(ids) == table.highest("new_id")
    )


def test_ids_are_stable_after_shuffle_output_loss(spark):
    df = with_new_ids(spark.range(0, 5000, 1, 3), "new_id", 0, ["id"])
    rows_before = collect_rows(df)
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(df, rows_before)


def test_observed_metrics_fall_back_to_aggregation_on_timeout(spark):
    metrics = runtime.ObservedMetrics(spark.range(5), n_rows="count(*)")
    assert metrics.result(lambda: spark.range(5), patience=0.1) == {"n_rows": 5}


def test_only_small_scans_are_repartitioned(spark):
    assert "Exchange" in get_physical_plan(
        runtime.repartition_small_scan(spark.range(0, 99, 1, 1), "id")
    )
    assert "Exchange" not in get_physical_plan(
        runtime.repartition_small_scan(spark.range(0, 99, 1, 64), "id")
    )


def test_intermediate_data_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with configured(
        session, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert runtime.new_folder(session, "job").startswith(f"{tmp_path}/")
    runtime.checkpoint(session.range(1))
    assert list(tmp_path.glob("*/rdd-*"))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
