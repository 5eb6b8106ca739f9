"""Skew-resistant joins and running totals for data with hot keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from tickertone.runtime import checkpoint, new_folder

BROADCAST_ROWS = 1_000_000
HASH_TABLE_ROWS = 1_000_000
HOT_KEYS = 10_000
SALT_BUCKETS = 4096


def stored(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Materialise ``df`` as Parquet in the shared folder and read it back.

    Unlike a checkpoint, the result has accurate size statistics and input splits to match.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(
    keys_df: DataFrame, broadcast_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Prepare a DataFrame of short keys for a join with full documents.

    This triggers a count. With at most ``broadcast_rows`` rows, it is broadcast to avoid shuffling
    the documents. Otherwise a shuffle hash join shuffles them once, without sorting.
    """
    keys_df = checkpoint(keys_df)
    n_rows = keys_df.count()
    if n_rows <= broadcast_rows:
        return broadcast(keys_df)
    return prepare_shuffle_hash_join(keys_df, keys_df.columns, n_rows)


def prepare_shuffle_hash_join(
    build_df: DataFrame,
    keys: list[str],
    n_rows: int,
    rows_per_partition: int = HASH_TABLE_ROWS,
) -> DataFrame:
    """Prepare the build side of a shuffle hash join.

    Expects at most ``n_rows`` narrow rows with unique ``keys``. A task's hash table cannot spill,
    so the join uses enough partitions to keep each table near ``rows_per_partition`` rows.
    """
    n_partitions = math.ceil(n_rows / rows_per_partition)
    if n_partitions > int(
        build_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ):
        build_df = build_df.repartition(n_partitions, *keys)
    return build_df.hint("shuffle_hash")


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    count_column: str,
    hot_keys: int = HOT_KEYS,
) -> DataFrame:
    """Inner join ``df`` to a lookup table with one row per ``key``, handling skewed keys.

    ``count_column`` in ``lookup_df`` holds each key's row count in ``df``. The ``hot_keys`` most
    frequent keys use a broadcast join, so their rows are not shuffled. No key in the remaining
    shuffle can account for more than ``1 / hot_keys`` of all rows. Both sides are read twice.
    """
    hot_lookup_df = lookup_df.orderBy(desc(count_column), key).limit(hot_keys)
    non_skewed_df = df.join(broadcast(hot_lookup_df.select(key)), key, "left_anti")
    return df.join(broadcast(hot_lookup_df), key).unionByName(
        non_skewed_df.join(lookup_df, key)
    )


def with_group_totals(
    df: DataFrame, key: str, salt_by: str, **aggregations: Column
) -> DataFrame:
    """Add aggregates for each non-null ``key``, using a salted join to avoid skew.

    Rows are salted by a hash of ``salt_by``, and each key's aggregates are replicated only to the
    salt buckets that contain its rows.
    """
    salted_df = df.withColumn("_lane", pmod(xxhash64(salt_by), lit(SALT_BUCKETS)))
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    agg_df = salted_df.groupBy(key).agg(*agg_exprs, collect_set("_lane").alias("_lane"))
    return salted_df.join(
        agg_df.withColumn("_lane", explode("_lane")), [key, "_lane"]
    ).drop("_lane")


def with_running_total(
    df: DataFrame,
    output_column: str,
    value: Column,
    order_by: list[str],
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Add an inclusive running total of ``value`` for each non-null ``partition_by`` key.

    Rows are split into evenly sized range partitions. Each partition computes a local running
    total, offset by the totals of the preceding partitions, so only the partition totals are ever
    shuffled to a single task.
    """
    partitioned_df = df.repartitionByRange(*partition_by, *order_by)
    partitioned_df = checkpoint(
        partitioned_df.withColumns({"_range": spark_partition_id(), "_value": value})
    )
    keys = [*partition_by, "_range"]
    cumulative_sum = F.sum("_value").over(
        Window.partitionBy(*partition_by).orderBy("_range")
    )
    totals_df = partitioned_df.groupBy(*keys).agg(F.sum("_value").alias("_value"))
    offsets_df = totals_df.select(
        *keys, (cumulative_sum - col("_value")).alias("_before")
    )
    local_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_before") + F.sum("_value").over(local_window)
    return partitioned_df.join(offsets_df, keys).select(
        *df.columns, running_total.alias(output_column)
    )
