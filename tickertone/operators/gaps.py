"""Find the market days that are missing from a company's history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickertone.functions import named_columns
from tickertone.operators.totals import COMPANY_DATE


def market_calendar(company_days: DataFrame) -> DataFrame:
    """Return each ``date`` in ``company_days``, flagged as a market day if most companies traded.

    ``day_no`` is the running count of market days, including the date itself. The unpartitioned
    window processes only one row per date, regardless of the number of companies.
    """
    is_first = "date = min(date) OVER (PARTITION BY company_id) AS is_first"
    counts = named_columns(n_trading="count(*)", n_new="count_if(is_first)")
    return (
        company_days.selectExpr("date", is_first)
        .groupBy("date")
        .agg(*counts)
        .selectExpr("date", "2 * n_trading > sum(n_new) OVER () AS is_market_day")
        .selectExpr("*", "count_if(is_market_day) OVER (ORDER BY date) AS day_no")
    )


def find_missing_days(company_days: DataFrame) -> DataFrame:
    """Return the market days after a company's first trading day on which it did not trade.

    Consecutive missing days share a ``gap`` number. They are generated between a company's adjacent
    trading days, which avoids a cross join of companies with the calendar.
    """
    calendar = market_calendar(company_days).selectExpr(
        "*", "max(day_no) OVER () AS last_day_no"
    )
    by_company = "PARTITION BY company_id"
    gap_end = f"lead(day_no - int(is_market_day)) OVER ({by_company} ORDER BY date)"
    gap_range = "sequence(day_no + 1, last_missed)"
    missing_days = (
        company_days.join(calendar, "date")
        .selectExpr(
            "*",
            f"coalesce({gap_end}, last_day_no) AS last_missed",
            f"max(date) OVER ({by_company}) AS last_traded",
        )
        .filter("last_missed > day_no")
        .selectExpr("company_id", "last_traded", f"explode({gap_range}) AS day_no")
    )
    gap_id = f"day_no - row_number() OVER ({by_company} ORDER BY day_no) AS gap"
    missing_dates = missing_days.join(calendar.filter("is_market_day"), "day_no")
    return missing_dates.selectExpr(*COMPANY_DATE, "last_traded", gap_id)
