"""Streaming deduplication of tweets."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions.times import as_utc_timestamp
from tickertone.ingest import RUN_HOURS
from tickertone.ingest.sheets import is_on_time, tweet_rows
from tickertone.streaming import files

_TWEETS_SCHEMA = "stock_name string, mock_time timestamp_ntz, tweet string"


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def deduplicate_stream(
    stream: DataFrame, time_col: str, watermark_delay: str
) -> DataFrame:
    """Drop duplicate rows, retaining state until ``time_col`` advances by ``watermark_delay``.

    Stateful deduplication shuffles all duplicates of a row to one task with no partial aggregation,
    so each Arrow batch is deduplicated map-side first. The state stores a hash, not the full row.
    """
    locally_deduped = stream.mapInArrow(_deduplicate_batches, stream.schema)
    digest_expr = "unhex(sha2(to_json(struct(*)), 256)) AS digest"
    keyed = locally_deduped.selectExpr(
        "*", f"{as_utc_timestamp(time_col)} AS event_time", digest_expr
    )
    key_cols = ["event_time", "digest"]
    return (
        keyed.withWatermark("event_time", watermark_delay)
        .dropDuplicates(key_cols)
        .drop(*key_cols)
    )


class LiveDistinctTweets:
    """Writes the deduplicated, on-time tweets from a ``tweet_sheets`` stream.

    Sheets must arrive in fetch order. A tweet is on time if it falls within the lookback window of
    its sheet's fetch time. Once it is older, no duplicate can follow and its state is evicted.

    State partitioning is fixed on the first run by ``spark.sql.shuffle.partitions``; one partition
    per core is recommended. ``session_builder`` configures RocksDB to keep state off the executor heap.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lookback_hours: int = RUN_HOURS
    ):
        self._spark = spark
        self._folder = folder
        self._lookback_hours = lookback_hours

    def start(
        self, sheets: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        on_time_filter = is_on_time("mock_time", self._lookback_hours)
        tweets = (
            tweet_rows(sheets)
            .filter(
                f"stock_name IS NOT NULL AND tweet IS NOT NULL AND {on_time_filter}"
            )
            .selectExpr("stock_name", "mock_time", "tweet")
        )
        # The lookback is inclusive, but a row exactly at the watermark is late, so add one second.
        deduped = deduplicate_stream(
            tweets, "mock_time", f"{self._lookback_hours} hours 1 second"
        )
        writer = deduped.writeStream.format("parquet").option(
            "path", f"{self._folder}/tweets"
        )
        return files.start(writer, f"{self._folder}/_progress", trigger_interval)

    def read(self) -> DataFrame:
        return self._spark.read.load(
            f"{self._folder}/tweets", "parquet", _TWEETS_SCHEMA
        )
