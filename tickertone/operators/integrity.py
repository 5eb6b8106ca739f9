"""Data quality checks and column profiling for stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tickertone.functions import named_columns
from tickertone.functions.numbers import is_known_label
from tickertone.operators.keys import (
    find_dangling_references,
    find_orphans,
    find_duplicates,
    find_rows_with_duplicate_key,
    union_by_name,
)
from tickertone.schemas import (
    MAX_NAME_LENGTH,
    MAX_SECTOR_LENGTH,
    MAX_TICKER_LENGTH,
    PRIMARY_KEYS,
)

# The failing rows of every check, by table and check name.
Checks = Mapping[str, Mapping[str, DataFrame]]


def integrity_checks(
    company: DataFrame, price: DataFrame, posts: DataFrame, analysis: DataFrame
) -> Checks:
    """Check for broken references, rerun duplicates and invalid values. A row may fail several checks."""
    post_ids = posts.select("tweet_id")
    analysis_counts = analysis.groupBy("tweet_id").count()
    return {
        "price": {
            "bar_without_company": find_orphans(price, company, "company_id"),
            "bar_repeated": find_duplicates(
                price, ["company_id", "bar_time"], "price_id"
            ),
            "bar_without_close": price.filter("close_price IS NULL"),
        },
        "tweet_headline": {
            "post_without_company": find_orphans(posts, company, "company_id"),
            "post_repeated": find_duplicates(
                posts, ["company_id", "post_time", "content"], "tweet_id"
            ),
            "post_without_analysis": post_ids.join(
                analysis_counts, "tweet_id", "left_anti"
            ),
            "post_many_analyses": post_ids.join(
                analysis_counts.filter("count > 1"), "tweet_id"
            ),
        },
        "analysis": {
            "analysis_without_post": find_orphans(analysis, posts, "tweet_id"),
            "analysis_bad_label": analysis.filter(
                f"NOT {is_known_label('sentiment_label')}"
            ),
            "analysis_bad_score": analysis.filter(
                "(sentiment_score BETWEEN 0 AND 1) IS NOT TRUE"
            ),
        },
    }


def constraint_checks(
    company: DataFrame, price: DataFrame, posts: DataFrame, analysis: DataFrame
) -> Checks:
    """Check the not-null, unique, length and foreign key constraints that files cannot enforce."""
    is_too_long = (
        f"length(ticker_symbol) > {MAX_TICKER_LENGTH} OR length(company_name) > {MAX_NAME_LENGTH} "
        f"OR length(sector) > {MAX_SECTOR_LENGTH}"
    )

    def find_incomplete(df: DataFrame, *required: str) -> DataFrame:
        return df.filter(" OR ".join(f"{name} IS NULL" for name in required))

    return {
        "company": {
            "company_incomplete": find_incomplete(
                company, "company_id", "company_name", "ticker_symbol"
            ),
            "company_id_not_unique": find_rows_with_duplicate_key(
                company, "company_id"
            ),
            "ticker_not_unique": find_rows_with_duplicate_key(company, "ticker_symbol"),
            "company_text_too_long": company.filter(is_too_long),
        },
        "price": {
            "bar_incomplete": find_incomplete(price, "price_id", "bar_time"),
            "bar_id_not_unique": find_rows_with_duplicate_key(price, "price_id"),
            "bar_unknown_company": find_dangling_references(
                price, company, "company_id"
            ),
        },
        "tweet_headline": {
            "post_incomplete": find_incomplete(posts, "tweet_id", "post_time"),
            "post_id_not_unique": find_rows_with_duplicate_key(posts, "tweet_id"),
            "post_unknown_company": find_dangling_references(
                posts, company, "company_id"
            ),
        },
        "analysis": {
            "analysis_incomplete": find_incomplete(analysis, "analysis_id"),
            "analysis_id_not_unique": find_rows_with_duplicate_key(
                analysis, "analysis_id"
            ),
            "analysis_unknown_post": find_dangling_references(
                analysis, posts, "tweet_id"
            ),
        },
    }


def failing_rows(checks: Checks) -> DataFrame:
    """Return the ``check_name`` and ``row_id`` of every failure."""
    return union_by_name(
        failed_df.selectExpr(
            f"'{check}' AS check_name", f"{PRIMARY_KEYS[table]} AS row_id"
        )
        for table, table_checks in checks.items()
        for check, failed_df in table_checks.items()
    )


def summarise_checks(
    checks: Checks, tables: Mapping[str, DataFrame], failures: DataFrame
) -> DataFrame:
    """Return ``n_checked`` and ``n_failed`` for every check, including those with no failures."""
    row_counts = union_by_name(
        tables[table]
        .selectExpr("count(*) AS n_checked")
        .selectExpr(
            f"explode(split('{' '.join(table_checks)}', ' ')) AS check_name",
            "n_checked",
        )
        for table, table_checks in checks.items()
    )
    return row_counts.join(
        failures.groupBy("check_name").count(), "check_name", "left"
    ).selectExpr("check_name", "n_checked", "coalesce(count, 0) AS n_failed")


def column_profile(df: DataFrame) -> DataFrame:
    """Compute the row count, null count and exact distinct count of every column in one scan."""
    stats = ", ".join(
        f"struct('{name}' AS column_name, count(*) AS n_rows, "
        f"count(*) - count({name}) AS n_nulls, count(DISTINCT {name}) AS n_distinct)"
        for name in df.columns
    )
    return df.agg(*named_columns(figures=f"array({stats})")).selectExpr(
        "inline(figures)"
    )
