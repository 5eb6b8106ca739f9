"""Add new watchlist tickers to the company table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from tickertone.functions import first_matching_rule, named_columns
from tickertone.ingest.intake import quarantine_misnamed
from tickertone.operators.keys import with_new_ids
from tickertone.runtime import settled, run_concurrently
from tickertone.schemas import MAX_NAME_LENGTH, MAX_SECTOR_LENGTH, MAX_TICKER_LENGTH
from tickertone.sources.inputs import Source, read_tables
from tickertone.sources.warehouse import Warehouse

# Spark ignores trailing content after a JSON value. To detect it, wrap the profile in an array and
# append a sentinel the input cannot contain: its own hash. The sentinel is the second element only
# if the input is exactly one JSON value.
_SENTINEL = "sha2(info_json, 256)"
_PARSED_PROFILES = f"""from_json(
    concat('[', info_json, ', {{"sector": "', {_SENTINEL}, '"}}]'),
    'array<struct<longName: string, sector: string>>',
    map('allowSingleQuotes', 'false'))"""


def validate_candidates(
    company_df: DataFrame, watchlist_df: DataFrame, profiles_df: DataFrame
) -> DataFrame:
    """Return each new watchlist ticker with the name and sector from its latest profile.

    ``reason`` holds the validation failure, if any. There is no fallback to older profiles.
    """
    watchlist_tickers_df = watchlist_df.selectExpr("ticker", "true AS is_unseen")
    existing_tickers_df = company_df.selectExpr("ticker_symbol", "false")
    aggregations = named_columns(
        is_unseen="every(is_unseen)",
        fetched_at="max(fetched_at)",
        info_json="max_by(info_json, fetched_at)",
    )
    latest_profiles_df = (
        watchlist_tickers_df.union(existing_tickers_df)
        .unionByName(profiles_df, allowMissingColumns=True)
        .groupBy("ticker")
        .agg(*aggregations)
        .filter("is_unseen")
    )
    name = "get(parsed, 0).longName"
    sector = "get(parsed, 0).sector"
    reason = first_matching_rule(
        ticker_too_long=f"length(ticker) > {MAX_TICKER_LENGTH}",
        no_profile="fetched_at IS NULL",
        bad_profile=f"(get(parsed, 1).sector = {_SENTINEL}) IS NOT TRUE",
        no_name=f"{name} IS NULL",
        name_too_long=f"length({name}) > {MAX_NAME_LENGTH}",
        sector_too_long=f"length({sector}) > {MAX_SECTOR_LENGTH}",
    )
    return latest_profiles_df.selectExpr(
        "*", f"{_PARSED_PROFILES} AS parsed"
    ).selectExpr(
        "ticker",
        "fetched_at",
        f"{name} AS company_name",
        f"{sector} AS sector",
        f"{reason} AS reason",
    )


def add_companies(
    warehouse: Warehouse, watchlist_df: DataFrame, profiles_df: DataFrame
) -> int:
    """Append valid candidates, quarantine the rest, and return the number added."""

    def append_companies(accepted_df: DataFrame) -> None:
        new_df = accepted_df.selectExpr(
            "company_name", "ticker AS ticker_symbol", "sector"
        )
        last_id = warehouse.last_id("company_id")
        warehouse.company.append(
            with_new_ids(new_df, "company_id", last_id, ["ticker_symbol"])
        )

    def quarantine(rejected_df: DataFrame) -> None:
        warehouse.quarantine("companies", rejected_df, ["ticker", "reason"])

    count_exprs = {
        "n_accepted": "count_if(reason IS NULL)",
        "n_rejected": "count(reason)",
    }
    with warehouse.lock("company"):
        validated_df = validate_candidates(
            warehouse.company.read(), watchlist_df, profiles_df
        )
        with settled(validated_df, **count_exprs) as (candidates_df, metrics):
            steps = {
                "n_accepted": partial(
                    append_companies, candidates_df.filter("reason IS NULL")
                ),
                "n_rejected": partial(
                    quarantine, candidates_df.filter("reason IS NOT NULL")
                ),
            }
            run_concurrently(
                warehouse.spark,
                *(step for metric, step in steps.items() if metrics[metric]),
            )
    return metrics["n_accepted"]


def sync_watchlist(warehouse: Warehouse, source: Source) -> DataFrame:
    """Add new companies, then return ``ticker`` and ``company_id`` for all watchlist companies."""
    watchlist_df, profiles_df = read_tables(
        warehouse.spark, source, "watchlist", "company_profiles"
    )
    quarantine_misnamed(warehouse, source, "company_profiles")
    add_companies(warehouse, watchlist_df, profiles_df)
    company_df = warehouse.company.read().selectExpr(
        "ticker_symbol AS ticker", "company_id"
    )
    return company_df.join(watchlist_df, "ticker", "left_semi")
