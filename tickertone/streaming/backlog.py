"""Process a backlog of page or sheet files in size-limited commits.

Spark's file source tracks which files it has delivered and fills each micro-batch with whole files
up to a byte limit. Each micro-batch is one commit. Per-file outcomes are logged before any posts
are written, so a commit that is replayed after an interruption still reports what it added.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tickertone.functions import named_columns
from tickertone.ingest import RUN_HOURS
from tickertone.ingest.intake import ParsedFeed, quarantine_files
from tickertone.ingest.news import news_delivery
from tickertone.ingest.posts import compact_posts, load_posts
from tickertone.ingest.sheets import tweet_delivery
from tickertone.models import Scorer
from tickertone.runtime import settled
from tickertone.sources.fetched_files import pages_of
from tickertone.sources.folded import MAX_UNCOMPACTED_WRITES
from tickertone.sources.folder import Folder
from tickertone.sources.inputs import Source, list_files
from tickertone.sources.sheet_files import sheets_of
from tickertone.sources.table import Batch, Table
from tickertone.sources.warehouse import Warehouse
from tickertone.streaming.files import COMMIT_BYTES, for_each_batch

_OUTCOMES_SCHEMA = (
    "path string, file_id bigint, status string, reason string, n_bytes bigint, commit_no int, "
    "n_kept bigint, n_appended bigint, document_id bigint, batch_no bigint"
)


class _Backlog:
    """Base class that loads a feed's files and logs each file's outcome in the warehouse."""

    feed: str
    _table: str
    # SQL expression that identifies the source file of a row.
    _document_id: str

    def __init__(self, warehouse: Warehouse, lookback_hours: int = RUN_HOURS):
        self._warehouse = warehouse
        self._lookback_hours = lookback_hours
        path = f"{warehouse.folder}/intake/{self.feed}"
        self._ledger = Table(warehouse.spark, path, id_columns=["commit_no"])
        self._ledger.create(_OUTCOMES_SCHEMA)
        self._finished = Folder(warehouse.spark, f"{path}/_finished")

    def work_off(
        self,
        source: Source,
        followed_df: DataFrame,
        scorer: Scorer,
        max_bytes: int = COMMIT_BYTES,
        max_commits: int | None = None,
    ) -> None:
        """Load unprocessed files, oldest first, stopping after ``max_commits`` commits if set.

        Each commit holds whole files totalling at most ``max_bytes``, or a single larger file.
        This is a no-op if the source has no raw files for this feed.
        """
        file_stream = list_files(
            self._warehouse.spark, source, self._table, True, max_bytes
        )
        if file_stream is None:
            return
        n_commits, is_paused = 0, False

        def process_batch(files_df: DataFrame, batch: Batch) -> None:
            nonlocal n_commits, is_paused
            if self._finished.has(str(batch.number)) and self._ledger.has_batch(batch):
                return
            if is_paused := n_commits == max_commits:
                # Raising is the only way to leave the batch uncommitted for the next call.
                raise InterruptedError(
                    f"Pausing after {max_commits} commits, as asked."
                )
            n_commits += self._commit(files_df, batch, followed_df, scorer)

        try:
            for_each_batch(
                file_stream, process_batch, f"{self._ledger.path}/_progress"
            ).awaitTermination()
        except StreamingQueryException:
            if not is_paused:
                raise

    def outcomes(self) -> DataFrame:
        """Return one row per file in the completed commits.

        ``n_kept`` counts the file's rows that were eligible for loading, and ``n_appended`` those
        inserted as posts. A post duplicated across files in a commit is attributed to one of them.
        A file's rejected rows carry its ``document_id``.
        """
        last_batch = self._ledger.version().last_batch
        last_completed = (
            last_batch if self._finished.has(str(last_batch)) else last_batch - 1
        )
        completed_df = (
            self._ledger.read().filter(f"batch_no <= {last_completed}").drop("batch_no")
        )
        return completed_df.selectExpr(f"'{self.feed}' AS feed", "*")

    def _deliver(self, files_df: DataFrame) -> ParsedFeed:
        raise NotImplementedError

    def _commit(
        self, files_df: DataFrame, batch: Batch, followed_df: DataFrame, scorer: Scorer
    ) -> bool:
        """Load one micro-batch and return whether it contained any valid files."""
        files_df = files_df.selectExpr("*", f"{self._document_id} AS document_id")
        count_exprs = {"n_files": "count(*)", "n_bad": "count(reason)"}
        with settled(files_df.drop("content"), **count_exprs) as (listing_df, stats):

            def record_outcomes(eligible_df: DataFrame, new_df: DataFrame) -> None:
                commit_no = self._ledger.highest("commit_no") + 1
                self._ledger.append(
                    _build_file_outcomes(
                        listing_df, eligible_df, new_df, commit_no, batch
                    ),
                    batch,
                )

            if stats["n_bad"]:
                quarantine_files(self._warehouse, self._table, listing_df)
            parsed_feed = self._deliver(files_df.filter("reason IS NULL"))
            load_posts(
                self._warehouse, parsed_feed, followed_df, scorer, record_outcomes
            )
        compact_posts(self._warehouse)
        self._ledger.compact(MAX_UNCOMPACTED_WRITES)
        self._finished.create_text(str(batch.number), "")
        return stats["n_files"] > stats["n_bad"]


class NewsBacklog(_Backlog):
    """Backlog loader for saved quote pages."""

    feed, _table = "news", "news_pages"
    # Hash the path, because a fetcher might assign the same page id to two files.
    _document_id = "xxhash64(path)"

    def _deliver(self, files_df: DataFrame) -> ParsedFeed:
        pages_df = pages_of(files_df.withColumn("tag", col("document_id")))
        return news_delivery(pages_df, self._lookback_hours)


class TweetBacklog(_Backlog):
    """Backlog loader for saved tweet sheets.

    The CSV files do not distinguish empty cells from missing ones, so both become null.
    """

    feed, _table = "tweets", "tweet_sheets"
    _document_id = "sheet_id"

    def __init__(
        self,
        warehouse: Warehouse,
        lookback_hours: int = RUN_HOURS,
        time_formats: Sequence[str] | None = None,
    ):
        super().__init__(warehouse, lookback_hours)
        self._time_formats = time_formats

    def _deliver(self, files_df: DataFrame) -> ParsedFeed:
        cleaned_grid = expr(
            "transform(grid, cells -> transform(cells, cell -> nullif(cell, '')))"
        )
        sheets_df = sheets_of(files_df).withColumn("grid", cleaned_grid)
        return tweet_delivery(
            sheets_df, self._lookback_hours, time_formats=self._time_formats
        )


def _build_file_outcomes(
    files_df: DataFrame,
    eligible_df: DataFrame,
    new_df: DataFrame,
    commit_no: int,
    batch: Batch,
) -> DataFrame:
    flagged_df = eligible_df.selectExpr("document_id", "false AS is_new")
    counts_df = (
        flagged_df.union(new_df.selectExpr("document_id", "true"))
        .groupBy("document_id")
        .agg(
            *named_columns(n_kept="count_if(NOT is_new)", n_appended="count_if(is_new)")
        )
    )
    return files_df.join(counts_df, "document_id", "left").selectExpr(
        "path",
        "try_cast(tag AS BIGINT) AS file_id",
        "if(reason IS NULL, 'loaded', 'quarantined') AS status",
        "reason",
        "n_bytes",
        f"CASE WHEN reason IS NULL THEN {commit_no:d} END AS commit_no",
        "coalesce(n_kept, 0) AS n_kept",
        "coalesce(n_appended, 0) AS n_appended",
        "document_id",
        f"{batch.number:d}L AS batch_no",
    )
