"""Resample price bars to longer intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickertone.functions import named_columns


def aggregate_bars(
    bars: DataFrame, keys: Sequence[str], time: str = "bar_time"
) -> DataFrame:
    """Aggregate bars into one OHLCV row with ``n_bars`` per key, ignoring nulls.

    ``bars`` must have at most one row per key and ``time``.
    """
    return bars.groupBy(*keys).agg(
        *named_columns(
            open_price=f"min_by(open_price, {time}) FILTER (WHERE open_price IS NOT NULL)",
            close_price=f"max_by(close_price, {time}) FILTER (WHERE close_price IS NOT NULL)",
            high_price="max(high_price)",
            low_price="min(low_price)",
            volume="sum(volume)",
            n_bars="count(*)",
        )
    )
