"""Setup and input helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, lit

from tickertone.functions import named_columns
from tickertone.ingest.running_totals import DAILY_TOTALS, current_totals
from tickertone.models import Scorer
from tickertone.models.lexicon import LexiconScorer
from tickertone.models.phrase_model import phrase_scorer
from tickertone.models.pretrained import onnx_scorer
from tickertone.operators.features import (
    MOVING_AVERAGE_ROWS,
    to_stock_series,
    features_from_totals,
)
from tickertone.operators.totals import (
    TimeGrain,
    activity_totals,
    bar_totals,
    post_counts,
    post_totals,
    trading_totals,
    with_company,
)
from tickertone.schemas import STORED_SCHEMAS
from tickertone.sources.folder import Folder
from tickertone.sources.inputs import (
    Source,
    find_table,
    is_folder,
    filter_by_companies,
    read_table,
    read_tables,
)
from tickertone.sources.table import Table
from tickertone.sources.warehouse import Warehouse

POST_TABLES = ("company", "tweet_headline", "analysis")


def open_warehouse(
    spark: SparkSession, source: Source, folder: str | None, *needed: str
) -> Warehouse:
    """Open the warehouse in ``folder``, seeding missing tables from the source where available.

    Without a folder, create a temporary warehouse containing only the ``needed`` tables.
    """
    table_names = needed if needed and folder is None else STORED_SCHEMAS
    store = Warehouse(spark, folder)
    missing_tables = [name for name in table_names if not store.tables[name].exists()]
    return store.create(
        {name: find_table(spark, source, name) for name in missing_tables}
    )


def lexicon_scorer(spark: SparkSession, source: Source) -> Scorer:
    """Build a lexicon-based scorer from the source's ``sentiment_lexicon`` table."""
    return LexiconScorer(read_table(spark, source, "sentiment_lexicon"))


def saved_scorer(folder: str) -> Scorer:
    """Return a scorer for the ``train_phrase_scorer`` output or ONNX export in ``folder``."""

    def score(df: DataFrame, text_column: str) -> DataFrame:
        phrases = Table(df.sparkSession, f"{folder}/phrases")
        scorer = (
            phrase_scorer(phrases.read()) if phrases.exists() else onnx_scorer(folder)
        )
        return scorer(df, text_column)

    return score


class Totals:
    """Aggregates of a source per company and date; see ``operators.totals`` for the columns.

    ``tickers`` and ``company_name`` filter both ``company`` and the aggregates. If the source is a
    warehouse with up-to-date running totals, daily queries use those and scan no bars or posts.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        tickers: str | Sequence[str] | None = None,
        company_name: str | None = None,
        grain: TimeGrain = TimeGrain.DAY,
    ):
        self._spark = spark
        self._source = source
        self._grain = grain
        self._is_narrowed = tickers is not None or company_name is not None
        self.company = read_table(spark, source, "company")
        if tickers is not None:
            self.company = self.company.filter(
                col("ticker_symbol").isin(_as_ticker_list(tickers))
            )
        if company_name is not None:
            self.company = self.company.filter(col("company_name") == company_name)

    def bars(self) -> DataFrame:
        """Return bar totals for dates with at least one bar."""
        return self._obtain(bar_totals, ["price"], "n_bars > 0")

    def mentions(self) -> DataFrame:
        """Return post counts for dates with at least one post."""
        return self._obtain(post_counts, ["tweet_headline"], "n_posts > 0")

    def posts(self) -> DataFrame:
        """Return post and analysis totals for dates with at least one post."""
        return self._obtain(post_totals, ["tweet_headline", "analysis"], "n_posts > 0")

    def activity(self) -> DataFrame:
        """Return ``bars`` joined with ``mentions`` for dates with at least one bar."""
        return self._obtain(activity_totals, ["price", "tweet_headline"], "n_bars > 0")

    def trading(self) -> DataFrame:
        """Return ``bars`` joined with ``posts`` for dates with at least one bar."""
        return self._obtain(
            trading_totals, ["price", "tweet_headline", "analysis"], "n_bars > 0"
        )

    def features(self, window: int = MOVING_AVERAGE_ROWS) -> DataFrame:
        """Return the daily features, with a moving average over ``window`` rows."""
        return features_from_totals(self.trading(), self.company, window)

    def _obtain(
        self,
        aggregate: Callable[..., DataFrame],
        fact_tables: list[str],
        predicate: str,
    ) -> DataFrame:
        stored = self._stored()
        tables = (
            read_tables(self._spark, self._source, *fact_tables)
            if stored is None
            else [stored]
        )
        if self._is_narrowed:
            tables = filter_by_companies(self.company, tables)
        return (
            aggregate(*tables, self._grain)
            if stored is None
            else tables[0].filter(predicate)
        )

    def _stored(self) -> DataFrame | None:
        primary_source = (
            self._source[0] if isinstance(self._source, list) else self._source
        )
        if self._grain is TimeGrain.DAY and is_folder(primary_source):
            if Folder(self._spark, primary_source).has(DAILY_TOTALS):
                return current_totals(Warehouse(self._spark, primary_source))
        return None


def stock_series(
    spark: SparkSession, source: Source, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return daily features for ``tickers`` (default: all), keyed by ``stock`` for the models."""
    return to_stock_series(Totals(spark, source, tickers).features())


def select_stocks(
    spark: SparkSession, source: Source, tickers: Sequence[str] | None = None
) -> DataFrame:
    """Return a ``stock`` column of ``tickers``, even unknown ones; defaults to all companies."""
    if tickers is None:
        return read_table(spark, source, "company").selectExpr("ticker_symbol AS stock")
    ticker_array = lit(sorted(set(_as_ticker_list(tickers)))).cast("array<string>")
    return spark.range(1, numPartitions=1).select(explode(ticker_array).alias("stock"))


def _as_ticker_list(tickers: str | Sequence[str]) -> list[str]:
    return [tickers] if isinstance(tickers, str) else list(tickers)


def recent_mentions(
    spark: SparkSession, source: Source, today: date, days: int
) -> DataFrame:
    """Rank companies by ``count_of_mentions`` since midnight ``days`` days before ``today``."""
    posts = read_table(
        spark, source, "tweet_headline", since=today - timedelta(days=days)
    )
    counts = posts.groupBy("company_id").agg(
        *named_columns(count_of_mentions="count(*)")
    )
    return with_company(counts, read_table(spark, source, "company")).orderBy(
        desc("count_of_mentions"), "stock_symbol"
    )
