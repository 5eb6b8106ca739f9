"""A materialised daily summary, updated on each load so that reports need not rescan history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickertone.operators.keys import filter_to_id_range
from tickertone.operators.totals import (
    AVERAGE_PRICE,
    COMPANY_DATE,
    SENTIMENT_VALUE,
    bar_totals,
    post_totals,
    with_company,
)
from tickertone.sources.folded import AggregateTable, sum_by
from tickertone.sources.table import Batch

_TOTALS_SCHEMA = (
    "company_id bigint, date date, "
    "n_bars bigint, volume_total bigint, close_total decimal(22,2), n_closes bigint, "
    "n_posts bigint, n_analyses bigint, n_verdicts bigint, "
    "score_total double, n_scores bigint, polarity_total bigint, n_labels bigint"
)


class DailySummary:
    """Aggregate table of ``bar_totals`` and ``post_totals`` per company and day.

    Sums are stored rather than means, so the result is independent of batch boundaries and order,
    and rows may arrive arbitrarily late. A redelivered ``batch`` is counted only once. Posts are
    aggregated with the analyses available at merge time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.totals = AggregateTable(spark, path, _TOTALS_SCHEMA, sum_by(COMPANY_DATE))

    def merge(
        self,
        batch: Batch,
        bars: DataFrame | None = None,
        posts: DataFrame | None = None,
        analysis: DataFrame | None = None,
    ) -> None:
        """Merge a batch of bars, posts or both. ``posts`` requires the ``analysis`` table."""
        if self.totals.parts.has_batch(batch):
            return
        partial_totals = [] if bars is None else [bar_totals(bars)]
        if posts is not None:
            partial_totals.append(
                post_totals(posts, filter_to_id_range(analysis, posts, "tweet_id"))
            )
        self.add(partial_totals, batch)

    def add(
        self,
        partial_totals: list[DataFrame],
        batch: Batch | None = None,
        covers: list[str] | None = None,
    ) -> None:
        """Add bar and post totals to the summary, ignoring rows with a null ``company_id``."""
        deltas = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            partial_totals,
        )
        self.totals.add(deltas.filter("company_id IS NOT NULL"), batch, covers)

    def read(self, company: DataFrame) -> DataFrame:
        """Return bar and post counts, mean price and signed sentiment per ticker and day."""
        return with_company(self.totals.read(), company).selectExpr(
            "stock_symbol",
            "company_name",
            "date",
            "coalesce(n_bars, 0) AS n_bars",
            "coalesce(n_posts, 0) AS n_posts",
            f"{AVERAGE_PRICE} AS average_stock_price",
            f"{SENTIMENT_VALUE} AS sentiment_value",
        )
