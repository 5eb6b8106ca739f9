"""Spark session utilities for shared storage, checkpointing and parallelism."""

from __future__ import annotations

import queue
import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession

from tickertone.functions import named_columns
from tickertone.sources.folder import scratch_folder

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    **ROCKSDB_STATE_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def session_builder(app_name: str = "tickertone") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


@contextmanager
def preferring(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The settings are visible to concurrent jobs in the session, so they must not affect results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held outside the executor heap, and Spark's default is 64 MB.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, 4 << 20)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tickertone-")
    if not checkpoint_dir or urlparse(folder).path.rstrip("/") not in checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path in shared storage for a job with no explicit output path."""
    return f"{shared_folder(spark).rstrip('/')}/tickertone/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ObservedMetrics:
    """Aggregate metrics collected during a DataFrame write, without an extra pass."""

    def __init__(self, rows: DataFrame, **metrics: str):
        self._metrics = named_columns(**metrics)
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._metrics)

    def result(
        self, read_output: Callable[[], DataFrame], patience: float = 60
    ) -> dict[str, Any]:
        """Return the metrics after ``rows`` has been written.

        Spark reports them through a listener event that may be dropped under load. To avoid
        blocking forever, they are recomputed from ``read_output()`` after ``patience`` seconds.
        """
        results = queue.SimpleQueue()
        threading.Thread(
            target=lambda: results.put(self._observation.get), daemon=True
        ).start()
        try:
            return results.get(timeout=patience)
        except queue.Empty:
            return read_output().agg(*self._metrics).first().asDict()


def checkpoint_observed(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and collect the aggregate ``metrics`` in the same pass."""
    observed = ObservedMetrics(rows, **metrics)
    checkpointed_df = checkpoint(observed.rows)
    return checkpointed_df, observed.result(lambda: checkpointed_df)


@contextmanager
def settled(
    rows: DataFrame, **metrics: str
) -> Iterator[tuple[DataFrame, dict[str, Any]]]:
    """Temporarily materialize ``rows`` in shared storage; yield the result and its ``metrics``."""
    spark = rows.sparkSession
    with scratch_folder(spark, shared_folder(spark)) as path:
        observed = ObservedMetrics(rows, **metrics) if metrics else None
        (observed.rows if observed else rows).write.parquet(path)
        materialized_df = spark.read.schema(rows.schema).parquet(path)
        yield materialized_df, (
            observed.result(lambda: materialized_df) if observed else {}
        )


def collect_if_small(rows: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows if there are at most ``limit``; else return None so callers can fall back."""
    collected = rows.take(limit + 1)
    return collected if len(collected) <= limit else None


def with_computed(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, evaluating each only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it.
    A generator prevents this while still allowing predicate pushdown on other columns.
    """
    fields = ", ".join(f"{sql} AS {name}" for name, sql in expressions.items())
    return rows.selectExpr("*", f"inline(array(struct({fields})))")


def repartition_small_scan(
    scan: DataFrame, *id_columns: str, splits_per_core: int = 1
) -> DataFrame:
    """Repartition a small scan across all cores before expensive per-row processing.

    Text compresses so well that one file split can take minutes to parse. A scan with at least
    ``splits_per_core`` partitions per core is returned unchanged, so large inputs are not shuffled.
    Use 2 for very expensive work, as a file with few row groups leaves most of its splits empty.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() >= splits_per_core * cores:
        return scan
    return scan.repartition(cores, *id_columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
