"""Streaming sentiment per price bar, computed from the posts in the hour after each bar's start.

Bars and posts are matched with a watermarked stream-stream join. The join key includes the company
and an hourly time bucket, so each row is only compared with rows close to it in event time. To
handle skew, posts are salted and each hour's few bars are replicated to every salt bucket, which
spreads even a burst of posts about one company across many state partitions. Matches are written
only as per-bar aggregates. Every row of a micro-batch enters the state store before the watermark
can evict it, so state is kept on disk rather than on the heap.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tickertone.functions import named_columns
from tickertone.functions.times import as_utc_timestamp, floor_time
from tickertone.ingest import RUN_HOURS
from tickertone.operators.totals import SENTIMENT_VALUE, sentiment_totals, with_company
from tickertone.runtime import ROCKSDB_STATE_SETTINGS, preferring
from tickertone.sources.folded import AggregateTable, sum_by
from tickertone.sources.folder import Folder
from tickertone.sources.inputs import Source, read_table
from tickertone.sources.table import Batch, Table
from tickertone.streaming.files import for_each_batch, late_up_to

MAX_POST_SALT_BUCKETS = 8

_STATE_SETTINGS = ROCKSDB_STATE_SETTINGS | {
    # All state stores on an executor share one memory limit, regardless of partition count.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16",
}
_BAR_COLUMNS = ["price_id", "company_id", "bar_time", "close_price"]
_MATCHED_SCHEMA = (
    "price_id bigint, company_id bigint, bar_time timestamp_ntz, close_price decimal(12,2), "
    "n_posts bigint, polarity_total bigint, n_labels bigint"
)
_LATE_ROWS_SCHEMA = "table_name string, row_id bigint, event_time timestamp_ntz"
_BAR_POST_JOIN_CONDITION = """
    company_id = post_company_id AND bar_slot = post_slot AND bar_lane = post_lane
    AND post_at >= bar_at AND post_at < bar_at + INTERVAL 1 HOUR"""


class LiveBarSentiment:
    """Maintains the post count and signed sentiment of each bar with posts in its one-hour window.

    Each stream may be out of order by up to ``delay_hours``, and either may run arbitrarily far
    ahead of the other. Rows that lag both streams by more than the delay can no longer be joined
    and are recorded in the ``late`` table. ``source`` provides the ``company`` and ``analysis``
    tables.

    State partitioning is fixed on the first run by ``spark.sql.shuffle.partitions`` and
    ``salt_buckets``. If omitted, ``salt_buckets`` is derived from the shuffle partition count.
    RocksDB is used unless the session configures another state store provider.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        folder: str,
        delay_hours: int = RUN_HOURS,
        salt_buckets: int | None = None,
    ):
        self._spark = spark
        self._source = source
        # The delay is inclusive, but a row exactly at the watermark is late, so add one second.
        self._delay = f"{delay_hours} hours 1 second"
        self._progress = f"{folder}/_progress"
        self._matched = AggregateTable(
            spark, f"{folder}/matched", _MATCHED_SCHEMA, sum_by(_BAR_COLUMNS)
        )
        self.late = Table(spark, f"{folder}/late")
        self.late.create(_LATE_ROWS_SCHEMA)
        salt_buckets = (
            _choose_salt_bucket_count(spark) if salt_buckets is None else salt_buckets
        )
        self._lanes = _pin_salt_bucket_count(Folder(spark, folder), salt_buckets)

    def start(
        self, bars: DataFrame, posts: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        bars, posts = (df.filter("company_id IS NOT NULL") for df in (bars, posts))
        # Spark only counts the late rows the join drops, so union in all input IDs to identify them.
        input_events = bars.selectExpr(
            "'price' AS table_name", "price_id AS row_id", "bar_time AS event_time"
        ).union(posts.selectExpr("'tweet_headline'", "tweet_id", "post_time"))
        combined = self._pairs(bars, posts).unionByName(
            input_events, allowMissingColumns=True
        )
        with preferring(combined.sparkSession, _STATE_SETTINGS):
            return for_each_batch(
                combined, self._store, self._progress, trigger_interval
            )

    def read(self) -> DataFrame:
        company = read_table(self._spark, self._source, "company")
        sentiment_expr = f"{SENTIMENT_VALUE} AS sentiment_value"
        return with_company(self._matched.read(), company).selectExpr(
            "price_id",
            "stock_symbol",
            "bar_time",
            "close_price",
            "n_posts",
            sentiment_expr,
        )

    def _pairs(self, bars: DataFrame, posts: DataFrame) -> DataFrame:
        hour = floor_time("bar_time", 60)
        hour_buckets = f"if(bar_time = {hour}, array({hour}), array({hour}, {hour} + INTERVAL 1 HOUR))"
        bars = bars.selectExpr(
            *_BAR_COLUMNS,
            f"{as_utc_timestamp('bar_time')} AS bar_at",
            f"explode({hour_buckets}) AS bar_slot",
        )
        bar_salt_expr = f"explode(sequence(0L, {self._lanes - 1}L)) AS bar_lane"
        bars = bars.selectExpr("*", bar_salt_expr).withWatermark("bar_at", self._delay)
        posts = posts.selectExpr(
            "tweet_id",
            "company_id AS post_company_id",
            f"{as_utc_timestamp('post_time')} AS post_at",
            f"{floor_time('post_time', 60)} AS post_slot",
            f"pmod(xxhash64(tweet_id), {self._lanes}) AS post_lane",
        ).withWatermark("post_at", self._delay)
        return bars.join(posts, expr(_BAR_POST_JOIN_CONDITION)).select(
            *_BAR_COLUMNS, "tweet_id"
        )

    def _store(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write a micro-batch's late rows and per-bar sentiment aggregates.

        The batch is persisted to executor disk so the join runs only once. The range of matched
        post IDs is computed first to limit the scan of the ``analysis`` table.
        """
        watermark_ms = late_up_to(self._spark, self._progress, batch)
        is_late = (
            f"{as_utc_timestamp('event_time')} <= timestamp_millis({watermark_ms})"
        )
        agg_exprs = named_columns(
            first="min(tweet_id)", last="max(tweet_id)", n_late=f"count_if({is_late})"
        )
        batch_df.persist(StorageLevel.DISK_ONLY)
        try:
            min_tweet_id, max_tweet_id, n_late = batch_df.agg(*agg_exprs).first()
            if n_late:
                late_rows = batch_df.filter(is_late).select(
                    "table_name", "row_id", "event_time"
                )
                self.late.append(late_rows, batch)
            if min_tweet_id is not None:
                id_filter = f"tweet_id BETWEEN {min_tweet_id}L AND {max_tweet_id}L"
                analysis = read_table(self._spark, self._source, "analysis").filter(
                    id_filter
                )
                self._matched.add(
                    sentiment_totals(
                        batch_df.filter(id_filter), analysis, _BAR_COLUMNS
                    ),
                    batch,
                )
        finally:
            batch_df.unpersist()


def _choose_salt_bucket_count(spark: SparkSession) -> int:
    """Return the salt bucket count that minimizes the largest state partition under worst-case skew.

    With equal numbers of posts and bars, and all posts in one hour, that partition holds
    1 / buckets of the posts and 2 * buckets / partitions of the bars. Beyond the optimum, extra
    buckets add more replicated bars to the partition than they remove posts.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(round(math.sqrt(num_partitions / 2)), MAX_POST_SALT_BUCKETS)


def _pin_salt_bucket_count(folder: Folder, salt_buckets: int) -> int:
    """Save the salt bucket count on first use and return the saved value.

    Changing the count once state exists would cause posts to miss their matching bars.
    """
    if salt_buckets < 1:
        raise ValueError("There must be at least one lane.")
    if not folder.has("_lanes"):
        folder.create_text("_lanes", f"{salt_buckets:d}")
    return int(folder.read_text("_lanes"))
