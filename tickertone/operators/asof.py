"""As-of join that matches each event to the latest quote at or before its timestamp."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickertone.functions import named_columns
from tickertone.functions.times import floor_time


def asof_join(
    events: DataFrame,
    quotes: DataFrame,
    key: str,
    event_time: str,
    quote_time: str,
    slot_minutes: int = 24 * 60,
) -> DataFrame:
    """Left-join each event to its key's latest quote as of the event time, with no lookback limit.

    ``quotes`` must have at most one row per key and time. Time is bucketed into slots, and each slot
    is split into quote validity intervals; the first interval is forward-filled from earlier slots.
    Events are then equi-joined to intervals on key and slot. This avoids sorting events within a
    key and lets adaptive query execution split any slot that is still skewed. Choose
    ``slot_minutes`` so that a slot holds at most a few hundred quotes per key.
    """
    quote_fields = ", ".join(name for name in quotes.columns if name != key)
    slot_window = "OVER (PARTITION BY span_key, slot ORDER BY valid_from)"
    quote_intervals = (
        quotes.selectExpr(
            f"{key} AS span_key",
            f"{floor_time(quote_time, slot_minutes)} AS slot",
            f"{quote_time} AS valid_from",
            f"struct({quote_fields}) AS quote",
        )
        # Filter once here so that both branches below reuse the same scan and shuffle.
        .filter(
            "span_key IS NOT NULL AND slot IS NOT NULL AND valid_from IS NOT NULL"
        ).selectExpr("*", f"lead(valid_from) {slot_window} AS valid_until")
    )
    closing_quotes = (
        quote_intervals.selectExpr("*", f"first(valid_from) {slot_window} AS opens_at")
        .filter("valid_until IS NULL")
        .selectExpr("span_key", "slot", "opens_at", "quote")
    )
    slotted_events = events.selectExpr(
        "*", f"{floor_time(event_time, slot_minutes)} AS event_slot"
    )
    event_slots = slotted_events.selectExpr(
        f"{key} AS span_key", "event_slot AS slot"
    ).distinct()

    lookback_window = "PARTITION BY span_key ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    forward_filled = (
        closing_quotes.unionByName(event_slots, allowMissingColumns=True)
        .groupBy("span_key", "slot")
        .agg(
            *named_columns(
                valid_until="min(opens_at)", closing="max_by(quote, opens_at)"
            )
        )
        .selectExpr(
            "span_key",
            "slot",
            "slot AS valid_from",
            f"last(closing, true) OVER ({lookback_window}) AS quote",
            "valid_until",
        )
    )
    intervals = forward_filled.unionByName(quote_intervals)

    join_condition = expr(
        f"{key} = span_key AND event_slot = slot AND {event_time} >= valid_from "
        f"AND (valid_until IS NULL OR {event_time} < valid_until)"
    )
    return slotted_events.join(intervals, join_condition, "left").selectExpr(
        *events.columns, "quote.*"
    )
