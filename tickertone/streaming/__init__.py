"""Structured Streaming jobs for the loads and the daily tables.

Every job implements ``start``, which takes streaming DataFrames and returns the running query, and
``read``, which returns the current result. By default the query processes all available data and
stops; with ``every="1 minute"`` it keeps running at that trigger interval. Checkpoints are stored
next to the job's tables and writes are idempotent, so restarts never lose or duplicate rows.
"""

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class LiveJob(Protocol):
    """The common interface of all streaming jobs."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> StreamingQuery: ...

    def read(self) -> DataFrame: ...
